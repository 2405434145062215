"""Single-pass count, mean, standard deviation, min and max for multiple columns."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions.numbers import finite_or_null_sql
from creditloom.functions.verdicts import is_labelled


@dataclass(frozen=True)
class Moments:
    """Summary statistics for a column with ``count`` finite and ``missing`` null or non-finite values."""

    count: int = 0
    missing: int = 0
    mean: float | None = None
    squared_deviations: float = 0.0
    low: float | None = None
    high: float | None = None

    @property
    def rows(self) -> int:
        """The total row count, including missing values."""
        return self.count + self.missing

    @property
    def varies(self) -> bool:
        """Whether there are at least two distinct values. Unlike variance, this has no rounding error."""
        return self.low != self.high

    @property
    def stddev(self) -> float | None:
        """The sample standard deviation, or None if there are fewer than two values."""
        if self.count < 2:
            return None
        return (
            math.sqrt(self.squared_deviations / (self.count - 1))
            if self.varies
            else 0.0
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the statistics of two sets of rows."""
        parts = [part for part in (self, other) if part.count]
        count = self.count + other.count
        missing = self.missing + other.missing
        if not parts:
            return Moments(missing=missing)
        delta = parts[-1].mean - parts[0].mean
        between_sum_squares = delta * delta * self.count * other.count / count
        return Moments(
            count,
            missing,
            mean=parts[0].mean + delta * other.count / count,
            squared_deviations=self.squared_deviations
            + other.squared_deviations
            + between_sum_squares,
            low=min(part.low for part in parts),
            high=max(part.high for part in parts),
        )

    def filled_with(self, value: float) -> "Moments":
        """Return the statistics after imputing missing values with ``value``, avoiding a second pass."""
        return self + Moments(self.missing, -self.missing, value, 0.0, value, value)


def moments_of(column: str) -> Column:
    """Build a struct aggregate with the fields of ``Moments``, aliased to the column's name."""
    x = f"double({finite_or_null_sql(column)})"
    return F.expr(f"""struct(
            count({x}) AS count,
            count(*) - count({x}) AS missing,
            if(min({x}) = max({x}), min({x}), avg({x})) AS mean,
            coalesce(var_pop({x}) * count({x}), 0) AS squared_deviations,
            min({x}) AS low,
            max({x}) AS high
        ) AS `{column}`""")


def _row_to_moments(row: Row, columns: Sequence[str]) -> dict[str, Moments]:
    return {name: Moments(**row[name].asDict()) for name in columns}


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column."""
    return _row_to_moments(df.agg(*map(moments_of, columns)).first(), columns)


def group_moments(
    df: DataFrame, columns: Sequence[str], by: str
) -> dict[int, tuple[int, dict[str, Moments]]]:
    """Collect the row count and column moments per group, sorted by the low-cardinality key ``by``."""
    rows = df.groupBy(by).agg(F.count("*"), *map(moments_of, columns)).collect()
    return {
        row[0]: (row[1], _row_to_moments(row, columns))
        for row in sorted(rows, key=lambda row: row[0])
    }


def class_moments(
    df: DataFrame, columns: Sequence[str], label: str
) -> dict[int, dict[str, Moments]]:
    """Compute the column moments for each class (0 or 1) present in the data."""
    class_stats = group_moments(df.filter(is_labelled(label)), columns, label)
    return {value: moments for value, (_, moments) in class_stats.items()}


def pool_moments(
    by_class: dict[int, dict[str, Moments]], columns: Sequence[str]
) -> dict[str, Moments]:
    """Pool the moments of each column across all classes."""
    return {
        name: sum((moments[name] for moments in by_class.values()), Moments())
        for name in columns
    }
