"""Missing value imputation and outlier removal."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import finite_or_null
from creditloom.operators.medians import approx_median, exact_median_values
from creditloom.operators.moments import column_moments
from creditloom.schema import UNKNOWN

# Lower and upper outlier bounds, as multiples of the column median.
BAND_FACTORS = (0.05, 2.0)


def fill_numbers(
    df: DataFrame, values: Mapping[str, float | None], suffix: str = ""
) -> DataFrame:
    """Impute missing numerics with per-column values, truncated toward zero for integer columns."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name
            + suffix: F.coalesce(finite_or_null(name), F.lit(value).cast(dtypes[name]))
            for name, value in values.items()
        }
    )


def with_mean_filled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_filled``, with missing values imputed with the column mean."""
    means = {
        name: moments.mean for name, moments in column_moments(df, columns).items()
    }
    return fill_numbers(df, means, suffix="_filled")


def median_values(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> dict[str, float | None]:
    """Return exact column medians, or approximate to ``rank_error`` to avoid shuffling values."""
    if not rank_error:
        return dict.fromkeys(columns) | exact_median_values(df, columns)
    approx_medians = df.agg(
        *(approx_median(name, rank_error) for name in columns)
    ).first()
    return dict(zip(columns, approx_medians))


def fill_with_medians(
    df: DataFrame,
    columns: Sequence[str],
    rank_error: float = 0.0,
    medians_of: DataFrame | None = None,
) -> DataFrame:
    """Impute missing values with column medians computed on ``medians_of`` (default: ``df``)."""
    reference_df = df if medians_of is None else medians_of
    return fill_numbers(df, median_values(reference_df, columns, rank_error))


def fill_categories(
    df: DataFrame, columns: Sequence[str], value: str = UNKNOWN
) -> DataFrame:
    """Replace null strings with a placeholder category. Empty strings are left unchanged."""
    return df.fillna(value, subset=list(columns))


class Band(NamedTuple):
    """A column's non-outlier range. If the median is None, no value is in range."""

    column: str
    median: float | None
    lower: float | None
    upper: float | None

    @classmethod
    def around(
        cls, column: str, median: float | None, factors: tuple[float, float]
    ) -> "Band":
        """Create a band bounded by two multiples of the median."""
        return cls(
            column, median, *(None if median is None else median * f for f in factors)
        )

    def holds(self) -> Column:
        """Return a predicate that checks whether the value is within the bounds, inclusive."""
        return F.col(self.column).between(F.lit(self.lower), F.lit(self.upper))


def median_bands(
    df: DataFrame,
    columns: Sequence[str],
    factors: tuple[float, float] = BAND_FACTORS,
    rank_error: float = 0.0,
) -> list[Band]:
    """Compute a band around each column's median.

    Each median is computed after filtering by the preceding bands, so column order matters and
    each column requires its own scan.
    """
    bands = []
    for name in columns:
        median = median_values(filter_within_bands(df, bands), [name], rank_error)[name]
        bands.append(Band.around(name, median, factors))
    return bands


def filter_within_bands(df: DataFrame, bands: Sequence[Band]) -> DataFrame:
    """Keep the rows that fall within every band."""
    return reduce(lambda acc, band: acc.filter(band.holds()), bands, df)


def drop_outliers(
    df: DataFrame,
    columns: Sequence[str],
    factors: tuple[float, float] = BAND_FACTORS,
    rank_error: float = 0.0,
) -> DataFrame:
    """Keep the rows within the ``median_bands`` of the columns."""
    return filter_within_bands(df, median_bands(df, columns, factors, rank_error))


def drop_outliers_approximately(
    df: DataFrame, columns: Sequence[str], factors: tuple[float, float] = BAND_FACTORS
) -> tuple[DataFrame, dict[Band, int]]:
    """Like ``drop_outliers``, but uses approximate medians to avoid shuffling values.

    Returns the filtered DataFrame and a mapping from each band to its input row count.
    """
    input_counts = {}
    for name in columns:
        num_rows, median = df.agg(F.count("*"), approx_median(name)).first()
        band = Band.around(name, median, factors)
        input_counts[band] = num_rows
        df = df.filter(band.holds())
    return df, input_counts
