"""Scaling and principal components, fitted from moments.

Moments add up, so one pass over the rows serves every cross-validation fold: the fit without a fold
comes from the sum of the other folds' moments.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructType

from panelrank.functions.sql import to_aliased_columns
from panelrank.learning.data import sum_arrays_by_key
from panelrank.operators.batches import columns_to_matrix, matrix_to_list_column
from panelrank.operators.reshape import stack_columns

# An eigenvalue below this is floating-point noise.
MIN_VARIANCE = 1e-8


@dataclass(frozen=True)
class Projection:
    """The linear map ``(row - origin) * scale @ axes``, with the variance of the fitted rows per axis."""

    columns: Sequence[str]
    origin: np.ndarray
    scale: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    def apply(self, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Project one batch inside a task."""
        return (
            (columns_to_matrix(batch, self.columns) - self.origin)
            * self.scale
            @ self.axes
        )

    def transform(
        self, rows: DataFrame, keep: Sequence[str], name: str = "components"
    ) -> DataFrame:
        """Project any rows, fitted or not, to an array column beside the `keep` columns."""

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.select(keep).append_column(
                    name, matrix_to_list_column(self.apply(batch))
                )

        schema = StructType([rows.schema[column] for column in keep]).add(
            name, ArrayType(DoubleType())
        )
        return rows.selectExpr(*dict.fromkeys([*keep, *self.columns])).mapInArrow(
            project, schema
        )


@dataclass(frozen=True)
class Moments:
    """The count, extremes, means and sample covariance of columns without nulls."""

    columns: Sequence[str]
    count: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    def extremes(self, column: str) -> tuple[float, float]:
        place = self.columns.index(column)
        return float(self.low[place]), float(self.high[place])

    def scaling(
        self, features: Sequence[str], width: float, unscaled: Sequence[str] = ()
    ) -> Projection:
        """Centre the features and stretch the range of each, except the `unscaled` ones, to `width`."""
        places = [self.columns.index(name) for name in features]
        spans = (self.high - self.low)[places]
        scale = np.where(
            np.isin(features, unscaled), 1.0, width / np.where(spans > 0, spans, 1.0)
        )
        variances = np.diag(self.covariance)[places] * scale**2
        return Projection(
            features, self.mean[places], scale, np.eye(len(places)), variances
        )

    def components(
        self, features: Sequence[str], width: float, unscaled: Sequence[str] = ()
    ) -> Projection:
        """All principal components of the scaled features, by descending variance."""
        scaled = self.scaling(features, width, unscaled)
        places = [self.columns.index(name) for name in features]
        variances, axes = np.linalg.eigh(
            self.covariance[np.ix_(places, places)]
            * np.outer(scaled.scale, scaled.scale)
        )
        variances = np.where(variances < MIN_VARIANCE, 0.0, variances)[::-1]
        axes = axes[:, ::-1]
        signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(places))])
        return Projection(
            features, scaled.origin, scaled.scale, axes * signs, variances
        )


class FoldMoments:
    """The moments of each fold of a table, gathered in two passes whatever the number of folds."""

    def __init__(self, rows: DataFrame, columns: Sequence[str], fold: str = "0"):
        self.columns = columns = list(columns)
        rows = rows.selectExpr(
            f"{fold} AS _fold", *[f"double({name}) AS {name}" for name in columns]
        )
        ends = to_aliased_columns({"low": "min(value)", "high": "max(value)"})
        extremes = (
            stack_columns(rows, columns, ["_fold"])
            .groupBy("_fold", "column_no")
            .agg(*ends)
            .toArrow()
        )
        extremes = extremes.sort_by(
            [("_fold", "ascending"), ("column_no", "ascending")]
        )
        self.folds = extremes["_fold"].to_numpy()[:: len(columns)]
        self.lows, self.highs = (
            extremes[end].to_numpy().reshape(-1, len(columns))
            for end in ("low", "high")
        )
        self.origin = origin = self.lows.min(axis=0, initial=np.inf)

        def products(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
            values = np.column_stack(
                [np.ones(batch.num_rows), columns_to_matrix(batch, columns) - origin]
            )
            folds = batch["_fold"].to_numpy()
            for number in np.unique(folds):
                members = values[folds == number]
                yield number, members.T @ members

        self.products = sum_arrays_by_key(rows, products)

    def counts(self) -> dict[int, int]:
        """The number of rows in each fold that has any."""
        return {fold: int(products[0]) for fold, products in self.products.items()}

    def without(self, fold: int | None = None) -> Moments | None:
        """The moments of all rows outside a fold; None if there are no such rows."""
        kept = self.folds != fold
        if not kept.any():
            return None
        products = sum(self.products[number] for number in self.folds[kept]).reshape(
            len(self.columns) + 1, -1
        )
        count, sums = products[0, 0], products[0, 1:]
        covariance = (products[1:, 1:] - np.outer(sums, sums) / count) / max(
            count - 1, 1
        )
        low = self.lows[kept].min(axis=0)
        high = self.highs[kept].max(axis=0)
        return Moments(
            self.columns, int(count), low, high, self.origin + sums / count, covariance
        )
