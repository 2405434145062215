"""Numeric helpers that return null for missing or undefined values instead of failing the job."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def _is_finite_sql(column: str) -> str:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return f"(`{column}` IS NOT NULL AND abs(double(`{column}`)) < double('inf'))"


def finite_or_null_sql(column: str) -> str:
    """Return ``finite_or_null`` as a SQL expression string."""
    return f"if({_is_finite_sql(column)}, `{column}`, NULL)"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null, preserving the column's data type."""
    return F.expr(finite_or_null_sql(column))


def is_finite(column: str) -> Column:
    """Check that the value is not null, NaN or infinite. The result is never null."""
    return F.expr(_is_finite_sql(column))


def all_finite(columns: Iterable[str]) -> Column:
    """Check that all of the columns are non-null and finite."""
    return F.expr(" AND ".join(map(_is_finite_sql, columns)))


def add_up(terms: Iterable[Column | str]) -> Column:
    """Sum the terms from left to right."""
    return reduce(operator.add, map(as_column, terms))


def ratio_or_zero(part: Column, total: Column) -> Column:
    """Return ``part / total``, or 0 if ``total`` is 0."""
    return F.when(total == 0, 0.0).otherwise(part / total)
