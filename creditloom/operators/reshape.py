"""Helpers for selecting, unioning and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_struct(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def explode_structs(structs: Iterable[Column | str]) -> Column:
    """Return an expression that explodes each input row into one row per struct."""
    return F.inline(F.array(*structs))


def aggregate_to_rows(
    df: DataFrame, structs: Iterable[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute structs of aggregates in one pass and return one row per group and struct."""
    agg_exprs = {f"_line_{i}": struct for i, struct in enumerate(structs)}
    summary_df = df.groupBy(*by).agg(
        *(struct.alias(name) for name, struct in agg_exprs.items())
    )
    return summary_df.select(*by, explode_structs(agg_exprs))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every downstream filter that references
    it. Generator output is not inlined, so the columns pass through a single-row generator.
    """
    return df.withColumns(dict(columns)).select(
        *df.columns, explode_structs([F.struct(*columns)])
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fill_missing_keys(
    report_df: DataFrame, keys_df: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Add a report row for each missing key, with zeros in ``count_columns`` and nulls elsewhere."""
    return keys_df.join(report_df, keys_df.columns, "left").fillna(
        0, subset=list(count_columns)
    )


def preview(df: DataFrame, order_by: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, numbered from 1 in ``row_no``."""
    row_no = F.row_number().over(Window.orderBy(order_by))
    return (
        df.orderBy(order_by).limit(num_rows).select(row_no.alias("row_no"), *df.columns)
    )
