"""Missing value imputation, deduplication and outlier removal for the loan history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.cleaning import (
    drop_outliers,
    drop_outliers_approximately,
    fill_categories,
    fill_with_medians,
    with_mean_filled,
)
from creditloom.operators.keys import (
    UniquenessSplit,
    first_per_key,
    split_by_key_uniqueness,
)
from creditloom.schema import CATEGORICALS, MAIN_NUMERICS, MEAN_FILLED_NUMERICS
from creditloom.sources.store import Commit, Store
from creditloom.sources.tables import (
    read_table_at,
    read_table,
    create_small_df,
    table_path,
)
from creditloom.workspace import new_folder


def cleaned(
    loans: DataFrame,
    numeric_cols: Sequence[str] = MAIN_NUMERICS,
    rank_error: float = 0.0,
    id_split: UniquenessSplit | None = None,
) -> DataFrame:
    """Deduplicate by loan ID, keeping the earliest ingested record, and impute missing values.

    Numeric columns use medians computed before deduplication, and categoricals use 'Unknown'.
    Pass ``id_split`` to reuse an existing uniqueness split on loan ID.
    """
    id_split = id_split or split_by_key_uniqueness(loans, ["loan_id"])
    deduplicated_df = id_split.reduced(
        lambda df: first_per_key(df, ["loan_id"], "record_id")
    )
    imputed_df = fill_with_medians(
        deduplicated_df, numeric_cols, rank_error, medians_of=loans
    )
    return fill_categories(imputed_df, CATEGORICALS)


def screen_outliers(spark: SparkSession, loans: str, output: str) -> Commit:
    """Drop outliers using approximate medians, and write ``loans`` and a ``steps`` audit table."""
    filtered_df, rows_in = drop_outliers_approximately(
        read_table_at(spark, loans, "loans"), MAIN_NUMERICS
    )
    with Store(spark, output).commit() as commit:
        commit.write(loans=filtered_df)
        counts = [*rows_in.values(), commit.read("loans").count()]
        steps = [
            (
                step,
                band.column,
                counts[step - 1],
                band.median,
                band.lower,
                band.upper,
                counts[step],
            )
            for step, band in enumerate(rows_in, start=1)
        ]
        schema = (
            "step_no int, column_name string, rows_in bigint, median_value double, "
            "lower_bound double, upper_bound double, rows_out bigint"
        )
        commit.write(steps=create_small_df(spark, steps, schema))
    return commit


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute six numeric loan columns with their means, truncated for integer columns."""
    imputed_df = with_mean_filled(
        read_table(spark, data_dir, "loans"), MEAN_FILLED_NUMERICS
    )
    return imputed_df.select(
        "record_id", *(f"{name}_filled" for name in MEAN_FILLED_NUMERICS)
    )


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the loan history by ID and impute the main numeric and categorical columns."""
    return cleaned(read_table(spark, data_dir, "loans"))


def median_band_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep loans within 0.05 to 2 times the median, filtering each main numeric column in turn."""
    loans = read_table(spark, data_dir, "loans").select(
        "record_id", "loan_id", *MAIN_NUMERICS
    )
    return drop_outliers(loans, MAIN_NUMERICS)


def approx_median_band_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop outliers using approximate medians, and report each step's bounds and row counts."""
    loans_path = table_path(data_dir, "loans")
    return screen_outliers(spark, loans_path, new_folder(spark, "screened")).read(
        "steps"
    )
