"""Scalable support vector regression with an RBF kernel.

The regression function is a weighted sum of kernels centred on a fixed number of landmark rows (the Nystroem
approximation). The weights minimise the squared epsilon-insensitive loss over all training rows, using
Newton steps whose statistics are aggregated in Spark. Models that are fitted together share every data pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelrank.functions.draws import random_bits
from panelrank.learning.components import Projection
from panelrank.learning.data import sum_arrays_by_key


@dataclass(frozen=True)
class KernelSettings:
    """SVR hyperparameters. `epsilon` applies to the target scaled to [0, 1]; `cost` trades off error and smoothness.

    Training converges when a pass changes the predictions by less than `tolerance` on the same scale.
    """

    cost: float = 1.0
    epsilon: float = 0.1
    n_landmarks: int = 128
    tolerance: float = 1e-4
    max_passes: int = 50


@dataclass(frozen=True)
class RegressionProblem:
    """Specification of one model to fit: its input projection, training target range and held-out fold."""

    inputs: Projection
    target_range: tuple[float, float]
    held_out: int


class Regression(Protocol):
    """Interface for any regression model, kernel or otherwise, that is fitted to a `problem` and scores batches."""

    problem: RegressionProblem

    def predict(self, batch: pa.RecordBatch) -> np.ndarray: ...


@dataclass
class KernelModel:
    """A kernel regression model with one weight per landmark, followed by the intercept."""

    problem: RegressionProblem
    landmarks: np.ndarray
    weights: np.ndarray

    def basis(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's kernel values at the landmarks, followed by an intercept column."""
        gamma = 1 / (self.problem.inputs.variances.sum() or 1.0)
        sq_dists = (
            (inputs**2).sum(axis=1)[:, None]
            + (self.landmarks**2).sum(axis=1)
            - 2 * inputs @ self.landmarks.T
        )
        return np.column_stack(
            [np.exp(-gamma * np.maximum(sq_dists, 0)), np.ones(len(inputs))]
        )

    def predict(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return predictions on the original target scale."""
        low, high = self.problem.target_range
        return low + ((high - low) or 1.0) * (
            self.basis(self.problem.inputs.apply(batch)) @ self.weights
        )

    def support_products(self, batch: pa.RecordBatch, epsilon: float) -> np.ndarray:
        """Compute the cross products of basis and target over the training rows outside the epsilon tube."""
        is_training = batch["fold"].to_numpy() != self.problem.held_out
        low, high = self.problem.target_range
        target = (batch["target"].to_numpy()[is_training] - low) / ((high - low) or 1.0)
        basis = self.basis(self.problem.inputs.apply(batch)[is_training])
        residuals = target - basis @ self.weights
        support = np.column_stack([basis, target - epsilon * np.sign(residuals)])[
            np.abs(residuals) >= epsilon
        ]
        return support.T @ support

    def take_newton_step(self, products: np.ndarray, cost: float) -> float:
        """Optimise the weights for the current support vectors and return the RMS change in their predictions."""
        size = len(self.weights)
        products = products.reshape(size + 1, size + 1)
        if products[size - 1, size - 1] == 0:
            return 0.0
        hessian = 2 * cost * products[:size, :size] + 1e-8 * np.eye(size)
        hessian[:-1, :-1] += self.basis(self.landmarks)[:, :-1]
        step = np.linalg.solve(hessian, 2 * cost * products[:size, size]) - self.weights
        self.weights = self.weights + step
        return np.sqrt(
            abs(step @ products[:size, :size] @ step) / products[size - 1, size - 1]
        )


def fit_kernel_models(
    df: DataFrame,
    keys: Sequence[str],
    problems: Sequence[RegressionProblem],
    settings: KernelSettings = KernelSettings(),
) -> list[KernelModel]:
    """Fit one model per problem. Requires ``fold`` and ``target`` columns and at least one training row per problem."""
    if not problems:
        return []
    candidates = _sample_landmark_candidates(df, keys, settings.n_landmarks)
    models = []
    for problem in problems:
        landmarks = candidates.filter(
            candidates["fold"].to_numpy() != problem.held_out
        ).slice(0, settings.n_landmarks)
        models.append(
            KernelModel(
                problem,
                problem.inputs.apply(landmarks),
                np.zeros(landmarks.num_rows + 1),
            )
        )

    def run_newton_pass(subset: list[KernelModel], epsilon: float) -> list[float]:
        sums = sum_arrays_by_key(
            df,
            lambda batch: enumerate(
                model.support_products(batch, epsilon) for model in subset
            ),
        )
        return [
            model.take_newton_step(sums[i], settings.cost)
            for i, model in enumerate(subset)
        ]

    # Warm-start the Newton steps with kernel ridge regression, which is a single pass with epsilon = 0.
    run_newton_pass(models, 0.0)
    unconverged = models
    for _ in range(settings.max_passes):
        deltas = run_newton_pass(unconverged, settings.epsilon)
        if not (
            unconverged := [
                model
                for model, delta in zip(unconverged, deltas)
                if delta >= settings.tolerance
            ]
        ):
            break
    return models


def predict_kernel_models(
    df: DataFrame,
    models: Sequence[Regression],
    keep_cols: Sequence[str],
    held_out_only: bool,
) -> DataFrame:
    """Return (`keep_cols`, model_no, prediction) for each model, scoring all rows or only its held-out fold."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, model in enumerate(models):
                subset = (
                    batch.filter(batch["fold"].to_numpy() == model.problem.held_out)
                    if held_out_only
                    else batch
                )
                output = subset.select(keep_cols).append_column(
                    "model_no", pa.array(np.full(subset.num_rows, i))
                )
                yield output.append_column(
                    "prediction", pa.array(model.predict(subset))
                )

    schema = (
        StructType([df.schema[name] for name in keep_cols])
        .add("model_no", "long")
        .add("prediction", "double")
    )
    return df.mapInArrow(predict_batches, schema)


def _sample_landmark_candidates(
    df: DataFrame, keys: Sequence[str], count: int
) -> pa.Table:
    """Return a shuffled random sample that covers at least two folds if the input has more than one."""
    random_key = F.expr(random_bits(keys, "landmark"))
    sample = df.orderBy(random_key).limit(2 * count).toArrow()
    folds = set(sample["fold"].to_pylist())
    if len(folds) > 1:
        return sample
    return pa.concat_tables(
        [
            sample,
            df.filter(f"fold != {folds.pop()}")
            .orderBy(random_key)
            .limit(count)
            .toArrow(),
        ]
    )
