"""Validation and parsing of uploaded CSV files.

Files are represented as one row per line: ``file_name``, ``uploaded_at``, a one-based ``line_no``
and ``line_text``. An upload is identified by its file name and timestamp, and line 1 is its header.
No step moves a whole upload into a single task, so files can be arbitrarily large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.csv_fields import split_fields, cast_field
from creditloom.operators.lookup import lookup
from creditloom.operators.reshape import with_columns_evaluated_once
from creditloom.operators.sizing import SizedTable, materialize_and_measure
from creditloom.schema import CSV_HEADER, LOAN_COLUMNS, LOAN_FIELDS, WIRE_NAMES

UPLOAD_KEY = ("file_name", "uploaded_at")
LINE_KEY = (*UPLOAD_KEY, "line_no")

# Ordered narrowest to widest: each type accepts all values of the preceding types.
_INFERRED_TYPES = ("int", "double", "string")

# Broadcast per-file metadata up to this multiple of the usual threshold (by default 250 MB, or
# millions of files), since the alternative is to shuffle every line of those files.
_PER_FILE_ALLOWANCE = 25


def join_file_metadata(
    lines: DataFrame,
    file_metadata: SizedTable,
    on: Sequence[str] = UPLOAD_KEY,
    spread_by: str = "line_no",
    how: str = "inner",
) -> DataFrame:
    """Join per-file metadata onto the lines, handling skew from large files."""
    return lookup(lines, file_metadata, on, spread_by, how, _PER_FILE_ALLOWANCE)


def _is_standard_header() -> Column:
    return (F.col("line_no") == 1) & (F.col("line_text") == CSV_HEADER)


def get_latest_uploads(lines: DataFrame) -> DataFrame:
    """Return the latest ``uploaded_at`` for each ``file_name``."""
    return lines.groupBy("file_name").agg(F.max("uploaded_at").alias("uploaded_at"))


def with_loan_fields(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed loan columns, with errors in ``reason`` and ``bad_column``.

    ``reason`` is 'shape' for malformed quoting or a wrong field count, 'type' if the field named in
    ``bad_column`` cannot be cast to its column's type, and null for a valid line.
    """
    raw_values = {field: F.get("_fields", i) for i, field in enumerate(LOAN_FIELDS)}
    split_df = with_columns_evaluated_once(
        lines, {"_fields": split_fields(F.col("line_text"))}
    )
    typed_df = with_columns_evaluated_once(
        split_df,
        {field.name: cast_field(raw, field.kind) for field, raw in raw_values.items()},
    )
    is_well_formed = F.size("_fields").eqNullSafe(len(LOAN_FIELDS))
    cast_errors = [
        F.when(F.isnull(field.name) & (raw != ""), field.wire_name)
        for field, raw in raw_values.items()
        if field.kind != "string"
    ]
    validated_df = with_columns_evaluated_once(
        typed_df, {"bad_column": F.when(is_well_formed, F.coalesce(*cast_errors))}
    )
    reason = F.when(~is_well_formed, "shape").when(F.isnotnull("bad_column"), "type")
    return validated_df.withColumn("reason", reason).drop("_fields")


def parse_data_lines(lines: DataFrame, required_cols: Sequence[str] = ()) -> DataFrame:
    """Apply ``with_loan_fields`` to non-header lines. Only rejected lines keep their raw text.

    Adds two rejection reasons: 'header' for every line of an upload without the standard header,
    and 'missing' for an otherwise valid line with a null in one of ``required_cols``.
    """
    valid_headers = lines.filter(_is_standard_header()).select(
        *UPLOAD_KEY, F.lit(True).alias("_standard")
    )
    data_lines = join_file_metadata(
        lines.filter("line_no > 1"),
        materialize_and_measure(valid_headers, "headers"),
        how="left",
    )
    null_checks = (F.when(F.isnull(name), WIRE_NAMES[name]) for name in required_cols)
    parsed_df = with_columns_evaluated_once(
        with_loan_fields(data_lines),
        {"_gap": F.coalesce(*null_checks, F.lit(None).cast("string"))},
    )
    line_reason = F.coalesce("reason", F.when(F.isnotnull("_gap"), "missing"))
    reason, invalid_col, missing_col = map(F.col, ("reason", "bad_column", "_gap"))
    return (
        parsed_df.withColumn(
            "reason", F.when(F.isnull("_standard"), "header").otherwise(line_reason)
        )
        .withColumn(
            "bad_column",
            F.when(reason == "type", invalid_col).when(
                reason == "missing", missing_col
            ),
        )
        .withColumn("line_text", F.when(reason.isNotNull(), F.col("line_text")))
        .drop("_standard", "_gap")
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return valid loan records with their source upload and line number."""
    return parsed_df.filter(F.isnull("reason")).select(*LINE_KEY, *LOAN_COLUMNS)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their source location, raw text and rejection reason."""
    return parsed_df.filter(F.isnotnull("reason")).select(
        *LINE_KEY, "line_text", "reason", "bad_column"
    )


def build_upload_audit(lines: DataFrame) -> DataFrame:
    """Count received, sent, lost, good and bad lines per upload, and flag each file's latest."""
    is_data = F.col("line_no") > 1
    counts = (
        with_loan_fields(lines)
        .groupBy(*UPLOAD_KEY)
        .agg(
            F.count("*").alias("received_lines"),
            F.max("sent_lines").alias("sent_lines"),
            F.bool_or(_is_standard_header()).alias("header_ok"),
            F.count_if(is_data).alias("_data_lines"),
            F.count_if(is_data & F.isnull("reason")).alias("_fitting_lines"),
        )
    )
    good_lines = F.when(F.col("header_ok"), F.col("_fitting_lines")).otherwise(0)
    latest_uploads = materialize_and_measure(
        get_latest_uploads(lines).withColumnRenamed("uploaded_at", "_newest"), "newest"
    )
    return lookup(counts, latest_uploads, ["file_name"], "uploaded_at").select(
        *UPLOAD_KEY,
        "received_lines",
        "sent_lines",
        (F.col("sent_lines") - F.col("received_lines")).alias("lost_lines"),
        "header_ok",
        good_lines.alias("good_lines"),
        (F.col("_data_lines") - good_lines).alias("bad_lines"),
        (F.col("uploaded_at") == F.col("_newest")).alias("is_current"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file's latest upload, with any header.

    Lines are aggregated by field count and only the aggregates are joined to the headers. This
    excludes lines with the wrong field count without a line-level join.
    """
    split_df = with_columns_evaluated_once(
        lines, {"_fields": split_fields(F.col("line_text"))}
    )
    fields = split_df.withColumn("_width", F.size("_fields")).select(
        *LINE_KEY, "_width", F.posexplode("_fields").alias("_place", "_text")
    )
    column_key = [*UPLOAD_KEY, "_width", "_place"]

    raw = F.col("_text")
    narrowest_type_index = F.coalesce(
        *(
            F.when(F.isnotnull(cast_field(raw, dtype)), i)
            for i, dtype in enumerate(_INFERRED_TYPES)
        )
    )
    column_stats = (
        fields.filter(F.col("line_no") > 1)
        .groupBy(*column_key)
        .agg(
            F.max(narrowest_type_index).alias("_type_no"),
            F.count_if(raw != "").alias("value_count"),
            F.count_if(raw == "").alias("null_count"),
        )
    )
    headers = fields.filter(F.col("line_no") == 1).join(
        get_latest_uploads(lines), list(UPLOAD_KEY), "semi"
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(_INFERRED_TYPES)), "_type_no"), F.lit("string")
    )
    return headers.join(column_stats, column_key, "left").select(
        "file_name",
        (F.col("_place") + 1).alias("column_no"),
        cast_field(raw, "string").alias("column_name"),
        inferred_type.alias("inferred_type"),
        F.zeroifnull("value_count").alias("value_count"),
        F.zeroifnull("null_count").alias("null_count"),
    )


def parse_loans_by_header(lines: DataFrame) -> DataFrame:
    """Parse loans from each file's latest upload, resolving columns by header name.

    Columns may be reordered, missing or unknown; for duplicate names the leftmost is used. Numeric
    fields are cast to double, and failed casts become null and are listed in ``unparsed_columns``.
    Lines are dropped only if they have malformed quoting, have a different field count than the
    header, or repeat the header.
    """
    header_lines = lines.filter("line_no = 1").join(
        get_latest_uploads(lines), list(UPLOAD_KEY), "semi"
    )
    headers = header_lines.withColumn(
        "_names", split_fields(F.col("line_text"))
    ).select(
        *UPLOAD_KEY,
        F.col("line_text").alias("_header"),
        F.array_size("_names").alias("_width"),
        *(
            (F.array_position("_names", field.wire_name) - 1)
            .cast("int")
            .alias(f"_at_{field.name}")
            for field in LOAN_FIELDS
        ),
    )
    data_lines = join_file_metadata(
        lines.filter("line_no > 1"), materialize_and_measure(headers, "headers")
    )
    split_df = with_columns_evaluated_once(
        data_lines, {"_fields": split_fields(F.col("line_text"))}
    )
    valid_df = split_df.filter("array_size(_fields) = _width AND line_text != _header")

    raw_values = {name: F.get("_fields", f"_at_{name}") for name in LOAN_COLUMNS}
    numeric_cols = [field.name for field in LOAN_FIELDS if field.kind != "string"]
    dtypes = dict.fromkeys(LOAN_COLUMNS, "string") | dict.fromkeys(
        numeric_cols, "double"
    )
    typed_df = with_columns_evaluated_once(
        valid_df,
        {name: cast_field(raw_values[name], dtypes[name]) for name in raw_values},
    )
    cast_errors = (
        F.when(F.isnull(name) & (raw_values[name] != ""), WIRE_NAMES[name])
        for name in numeric_cols
    )
    unparsed_columns = F.array_compact(F.array(*cast_errors)).alias("unparsed_columns")
    return typed_df.select("file_name", "line_no", *LOAN_COLUMNS, unparsed_columns)
