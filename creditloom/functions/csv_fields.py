"""Strict parsing of a single CSV line.

Spark's CSV reader tolerates stray quotes, ``+5``, ``NaN`` and padded numbers. A lender needs to
detect such lines, so these expressions reject them.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers give linear-time matching and constant stack depth at any field length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_VALID_LINE_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"
_INT_PATTERN = r"\A-?[0-9]++\z"
_DOUBLE_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    without_quotes = F.when(~line.contains('"'), F.split(line, ","))
    return without_quotes.when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to ``int``, ``double`` or ``string``. Empty or invalid values become null."""
    if data_type == "int":
        return F.when(field.rlike(_INT_PATTERN), field.try_cast("int"))
    if data_type == "double":
        number = field.try_cast("double")
        return F.when(field.rlike(_DOUBLE_PATTERN) & (F.abs(number) < math.inf), number)
    return F.when(field != "", field)
