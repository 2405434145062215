"""Imputation and feature scaling for numeric columns.

Results match MLlib's imputer and scalers, but imputation and scaling are fitted in one pass
instead of two and applied as compiled column expressions. Infinities are treated as missing.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from creditloom.functions.numbers import finite_or_null, finite_or_null_sql, is_finite
from creditloom.operators.moments import Moments, column_moments
from creditloom.sources.tables import create_small_df


def _sql_double(value: float) -> str:
    return f"double('{value!r}')"


class ColumnScale(NamedTuple):
    """Imputation and scaling parameters for one column. A ``stddev`` of 0 maps every value to 0.

    Expressions are SQL strings so that a saved MLlib pipeline can reuse them unchanged.
    """

    column: str
    fill: float
    mean: float
    stddev: float

    @property
    def filled_sql(self) -> str:
        """SQL that casts the column to double and replaces null, NaN and infinity with ``fill``."""
        return f"coalesce(double({finite_or_null_sql(self.column)}), {_sql_double(self.fill)})"

    @property
    def scaled_sql(self) -> str:
        """SQL that computes the z-score of the imputed value."""
        if not self.stddev:
            return _sql_double(0.0)
        return f"({self.filled_sql} - {_sql_double(self.mean)}) / {_sql_double(self.stddev)}"

    def scale(self, value: float) -> float:
        """Standardize a single number."""
        return (value - self.mean) / self.stddev if self.stddev else 0.0


@dataclass(frozen=True)
class Standardizer:
    """Mean-imputes each column, then scales it to zero mean and unit sample standard deviation."""

    scales: Sequence[ColumnScale]
    fitted_rows: int

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], keep_integers: bool = False
    ) -> "Standardizer":
        """Fit in one pass. With ``keep_integers``, integer columns get a truncated fill value."""
        int_cols = [f.name for f in df.schema if isinstance(f.dataType, IntegralType)]
        return cls.from_moments(
            column_moments(df, columns), int_cols if keep_integers else ()
        )

    @classmethod
    def from_moments(
        cls, moments: Mapping[str, Moments], truncate_cols: Collection[str] = ()
    ) -> "Standardizer":
        """Build a standardizer from precomputed moments. Empty columns are imputed with 0."""
        scales = []
        for name, observed in moments.items():
            fill_value = observed.mean or 0.0
            if name in truncate_cols:
                fill_value = float(math.trunc(fill_value))
            imputed = observed.filled_with(fill_value)
            scales.append(
                ColumnScale(
                    name, fill_value, imputed.mean or 0.0, imputed.stddev or 0.0
                )
            )
        return cls(
            scales, max((observed.rows for observed in moments.values()), default=0)
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Standardizer":
        """Restore a standardizer from the output of ``to_frame``."""
        row = df.first()
        return cls([ColumnScale(*scale) for scale in row.scales], row.fitted_rows)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a single-row DataFrame."""
        return create_small_df(
            spark,
            [([scale._asdict() for scale in self.scales], self.fitted_rows)],
            "scales array<struct<column string, fill double, mean double, stddev double>>, "
            "fitted_rows bigint",
        )

    def rounded(self, digits: int = 12) -> "Standardizer":
        """Return a copy rounded to remove floating-point noise caused by summation order."""
        scales = [
            ColumnScale(column, *(float(f"{value:.{digits}g}") for value in values))
            for column, *values in self.scales
        ]
        return Standardizer(scales, self.fitted_rows)

    def filled(self) -> list[Column]:
        """Return the imputed columns as doubles."""
        return [F.expr(scale.filled_sql) for scale in self.scales]

    def scaled(self) -> list[Column]:
        """Return the imputed and standardized columns."""
        return [F.expr(scale.scaled_sql) for scale in self.scales]

    def vector(self) -> Column:
        """Return the imputed and standardized columns as a ``scaled_features`` array."""
        return F.array(*self.scaled()).alias("scaled_features")


def with_min_max_scaled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_scaled``, min-max scaled to [0, 1]. Constant columns map to 0.5."""

    def scale_column(name: str, moments: Moments) -> Column:
        if not moments.varies:
            return F.when(is_finite(name), 0.5)
        return (finite_or_null(name) - moments.low) / (moments.high - moments.low)

    stats = column_moments(df, columns)
    return df.withColumns(
        {f"{name}_scaled": scale_column(name, stats[name]) for name in columns}
    )
