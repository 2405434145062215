"""Data profiling reports. Each report shares its scans across all profiled columns."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import finite_or_null
from creditloom.functions.rules import Choices, Limits
from creditloom.functions.verdicts import is_labelled
from creditloom.operators.reshape import build_struct, aggregate_to_rows, union_all

# Number of rows sampled to get the initial min and max of each string column.
_EXTREMES_SAMPLE_ROWS = 1000


def _describe_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, min and max of string columns.

    Spark compares strings much faster than it aggregates them, so min and max are aggregated only
    over rows outside the range of an initial sample. No other row can change the result.
    """
    sample_rows = df.select(*(F.col(name).cast("binary") for name in columns)).head(
        _EXTREMES_SAMPLE_ROWS
    )
    conditions = []
    min_max_exprs = []
    count_exprs = []
    structs = []
    for n, name in enumerate(columns):
        sample_values = [row[n] for row in sample_rows if row[n] is not None]
        low, high = (
            F.lit(agg_func(sample_values, default=None)).cast("string")
            for agg_func in (min, max)
        )
        conditions.append(
            ~F.col(name).between(low, high) if sample_values else F.isnotnull(name)
        )
        min_max_exprs.append(F.least(F.min(name), low).alias(f"_min{n}"))
        min_max_exprs.append(F.greatest(F.max(name), high).alias(f"_max{n}"))
        count_exprs.append(F.count(name).alias(f"_count{n}"))
        count, min_text, max_text = (
            F.max(f"_{stat}{n}") for stat in ("count", "min", "max")
        )
        structs.append(
            build_struct(
                column_name=name,
                value_count=count,
                min_text=min_text,
                max_text=max_text,
            )
        )
    out_of_range_df = df.filter(reduce(or_, conditions))
    return aggregate_to_rows(
        union_all([df.agg(*count_exprs), out_of_range_df.agg(*min_max_exprs)]), structs
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, min and max per column, plus mean and sample standard deviation if numeric.

    Numeric and string columns are aggregated separately, each scan reading only its own columns,
    because string min/max would prevent Spark from using its fast fixed-width aggregation.
    """

    def build_numeric_stats(name: str) -> Column:
        value = finite_or_null(name).cast("double")
        return build_struct(
            column_name=name,
            value_count=F.count(value),
            mean_value=F.avg(value),
            stddev_value=F.stddev_samp(value),
            min_value=F.min(value),
            max_value=F.max(value),
        )

    dtypes = dict(df.dtypes)
    numeric_stats = [
        build_numeric_stats(name) for name in columns if dtypes[name] != "string"
    ]
    string_columns = [name for name in columns if dtypes[name] == "string"]
    summaries = [aggregate_to_rows(df, numeric_stats)] if numeric_stats else []
    summaries += (
        [_describe_string_columns(df, string_columns)] if string_columns else []
    )
    return union_all(summaries)


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and fraction per column. NaN and empty strings don't count as null."""

    def build_null_stats(name: str) -> Column:
        total_rows = F.count("*")
        null_count = F.count_if(F.isnull(name))
        return build_struct(
            column_name=name,
            total_rows=total_rows,
            null_count=null_count,
            null_fraction=F.try_divide(null_count, total_rows),
        )

    return aggregate_to_rows(df, [build_null_stats(name) for name in columns])


def profile_labels(df: DataFrame, label: str) -> DataFrame:
    """Return the row count and share per label value, including null and unexpected values."""
    total_rows = F.lit(df.count()).cast("bigint")
    counts_df = df.groupBy(label).agg(F.count("*").alias("row_count"))
    return counts_df.withColumns(
        {"total_rows": total_rows, "class_share": F.try_divide("row_count", total_rows)}
    )


def default_rates(df: DataFrame, categoricals: Sequence[str], label: str) -> DataFrame:
    """Return the labelled loan count, default count and default rate per column and category."""
    unpivoted_df = df.filter(is_labelled(label)).unpivot(
        label, list(categoricals), "column_name", "category"
    )
    counts_df = unpivoted_df.groupBy("column_name", "category").agg(
        F.count("*").alias("loan_count"), F.sum(label).alias("default_count")
    )
    return counts_df.withColumn(
        "default_rate", F.col("default_count") / F.col("loan_count")
    )


def build_validation_report(
    df: DataFrame, limits: Limits, choices: Choices
) -> DataFrame:
    """Count the missing, below-range, above-range, unlisted and valid values per column."""
    zero = F.lit(0).cast("bigint")

    def build_counts(
        name: str, value: Column, below: Column, above: Column, unlisted: Column
    ) -> Column:
        return build_struct(
            column_name=name,
            missing_count=F.count("*") - F.count(value),
            below_count=below,
            above_count=above,
            unlisted_count=unlisted,
            valid_count=F.count(value) - below - above - unlisted,
        )

    structs = []
    for name, (low, high) in limits.items():
        number = finite_or_null(name)
        structs.append(
            build_counts(
                name, number, F.count_if(number < low), F.count_if(number > high), zero
            )
        )
    for name, allowed_values in choices.items():
        category = F.col(name)
        structs.append(
            build_counts(
                name, category, zero, zero, F.count_if(~category.isin(*allowed_values))
            )
        )
    return aggregate_to_rows(df, structs)
