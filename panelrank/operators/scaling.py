"""Linear scaling of scalar columns.

Spark ML's scalers work on vectors, reject nulls, use the sample standard deviation and map a constant column
to the middle of the range. These scalers work on columns, preserve nulls and divide a constant column by 1.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.sql import array, assign, literal
from panelrank.sources import files


@dataclass(frozen=True)
class Scaler:
    """Linearly maps each column from its fitted range to [`low`, `high`].

    A column that had no values to fit has the range (None, None) and scales to null.
    """

    ranges: Mapping[str, Sequence[float | None]]
    low: float = 0.0
    high: float = 1.0

    def scaled(self, column: str) -> str:
        """Return the SQL expression for a column's scaled value."""
        return self._scale(column, *self._start_and_width(column))

    def scaled_array(self) -> str:
        """Return the SQL expression for an array of all scaled columns."""
        starts, widths = map(array, zip(*map(self._start_and_width, self.ranges)))
        return f"transform({array(self.ranges)}, (x, i) -> {self._scale('x', f'{starts}[i]', f'{widths}[i]')})"

    def unscaled(self, column: str, value_expr: str) -> str:
        """Return the SQL expression that inverse-transforms `value_expr` to the original units of `column`."""
        start, width = self._start_and_width(column)
        return f"({value_expr} - {literal(self.low)}) / {literal(self.high - self.low)} * {width} + {start}"

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values. Values outside the fitted range are not clipped."""
        return assign(df, {column: self.scaled(column) for column in self.ranges})

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        return cls(**files.read_json(spark, path))

    def _scale(self, value_expr: str, start: str, width: str) -> str:
        normalized_expr = f"({value_expr} - {start}) / {width}"
        if (self.low, self.high) == (0, 1):
            return normalized_expr
        return (
            f"{normalized_expr} * {literal(self.high - self.low)} + {literal(self.low)}"
        )

    def _start_and_width(self, column: str) -> tuple[str, str]:
        start, end = self.ranges[column]
        return literal(start), literal(None if start is None else (end - start) or 1.0)


def fit_min_max(
    df: DataFrame, columns: Sequence[str], low: float = 0.0, high: float = 1.0
) -> Scaler:
    """Fit a scaler that maps each column's min and max to `low` and `high`."""
    return Scaler(_collect_statistics(df, columns, ["min", "max"]), low, high)


def fit_standard(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that standardizes to mean 0 and population standard deviation 1; a constant column becomes 0."""
    stats = _collect_statistics(df, columns, ["min", "max", "avg", "stddev_pop"])
    return Scaler(
        {
            name: (low, high) if low == high else (mean, mean + std)
            for name, (low, high, mean, std) in stats.items()
        }
    )


def fit_max_abs(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that divides by the maximum absolute value, which preserves zeros and thus sparsity."""
    stats = _collect_statistics(df, columns, ["min", "max"])
    return Scaler(
        {
            name: (0.0, max(abs(bound or 0.0) for bound in bounds))
            for name, bounds in stats.items()
        }
    )


def _collect_statistics(
    df: DataFrame, columns: Sequence[str], functions: Sequence[str]
) -> dict[str, list[float | None]]:
    stats_expr = array(
        array(f"double({function}({name}))" for function in functions)
        for name in columns
    )
    return dict(zip(columns, df.agg(F.expr(stats_expr)).first()[0]))
