"""Loan history overview: summary statistics, nulls, duplicates, classes and rule violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators import profile
from creditloom.operators.cleaning import fill_categories
from creditloom.operators.keys import find_duplicate_keys, split_by_key_uniqueness
from creditloom.operators.reshape import preview, union_all
from creditloom.operators.sizing import materialize_and_measure
from creditloom.schema import (
    CATEGORICALS,
    FORM_CHOICES,
    FORM_LIMITS,
    LABEL,
    LOAN_COLUMNS,
)
from creditloom.sources.tables import read_table


def preview_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows in load order."""
    return preview(read_table(spark, data_dir, "loans"), "record_id")


def describe_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, sample stddev, min and max per loan column, ignoring missing values."""
    return profile.describe(read_table(spark, data_dir, "loans"), LOAN_COLUMNS)


def null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of nulls in each loan column."""
    return profile.profile_nulls(read_table(spark, data_dir, "loans"), LOAN_COLUMNS)


def duplicate_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loan IDs, distinguishing exact duplicates from conflicting versions.

    ``duplicate_ids`` counts the duplicated IDs, not the extra rows.
    """
    key_split = split_by_key_uniqueness(
        read_table(spark, data_dir, "loans"), ["loan_id"]
    )
    duplicates = materialize_and_measure(
        find_duplicate_keys(key_split.suspects, ["loan_id"], "record_id"), "duplicates"
    )
    return duplicates.frame.select(
        "first_record_id",
        "loan_id",
        "row_count",
        "version_count",
        F.lit(duplicates.rows).cast("bigint").alias("duplicate_ids"),
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label value to show class imbalance and invalid labels."""
    return profile.profile_labels(read_table(spark, data_dir, "loans"), LABEL)


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate of labelled loans per category, treating null as 'Unknown'."""
    loans_df = fill_categories(read_table(spark, data_dir, "loans"), CATEGORICALS)
    return profile.default_rates(loans_df, CATEGORICALS, LABEL)


def validation_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each form validation rule in the loan history and the applications."""
    sources = {
        "loans": read_table(spark, data_dir, "loans"),
        "form_applications": read_table(
            spark, data_dir, "form_applications"
        ).distinct(),
    }
    return union_all(
        profile.build_validation_report(df, FORM_LIMITS, FORM_CHOICES).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name, df in sources.items()
    )
