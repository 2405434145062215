"""Encode and decode applications as JSON messages with a string ``LoanID`` and nine numeric fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import all_finite, finite_or_null
from creditloom.functions.rules import failed_checks
from creditloom.operators.reshape import with_columns_evaluated_once
from creditloom.schema import NUMERICS, WIRE_NAMES

MESSAGE_ID_COLUMNS = ("topic_partition", "topic_offset")
APPLICATION_COLUMNS = ("loan_id", *NUMERICS)

# By default, Spark's JSON parser is more lenient than RFC 8259 and adds size limits of its own.
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "error",
}

# The canonical format used by producers: exactly the ten fields in order, with a plain ASCII id.
_JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_CANONICAL_PAYLOAD_PATTERN = (
    r'\A\{"LoanID": ?+"[ !#-\[\]-~]*+"'
    + "".join(
        f', ?+"{WIRE_NAMES[name]}": ?+{_JSON_NUMBER_PATTERN}' for name in NUMERICS
    )
    + r"\}\z"
)


def is_encodable() -> Column:
    """Check that a loan has the non-null id and finite numeric fields that a message requires."""
    return F.isnotnull("loan_id") & all_finite(NUMERICS)


def encode_payload() -> Column:
    """Serialize the loan as single-line UTF-8 JSON, excluding its label and categorical columns."""
    fields = [F.col(name).alias(WIRE_NAMES[name]) for name in APPLICATION_COLUMNS]
    return F.to_json(F.struct(*fields)).cast("binary")


def _payload_sentinel() -> Column:
    return F.xxhash64("payload").cast("string")


def _parse_with_sentinels(field_type: str) -> Column:
    """Parse the payload as a JSON array element between two sentinel objects.

    Spark's parser normally stops after the first value and ignores trailing content. With sentinels,
    any text that isn't exactly one value either invalidates the array or displaces a sentinel. The
    sentinel is the payload's own hash, so the payload can't forge it.
    """
    text = F.col("payload").cast("string")
    sentinel = F.concat(F.lit('{"LoanID":"'), _payload_sentinel(), F.lit('"}'))
    envelope = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    fields = ", ".join(
        f"{WIRE_NAMES[name]} {field_type}" for name in APPLICATION_COLUMNS
    )
    schema = f"items array<struct<{fields}>>, error string"
    return F.when(F.is_valid_utf8(text), F.from_json(envelope, schema, _STRICT_JSON))


def _extract_single_object(parsed: Column) -> Column:
    """Return the payload's fields if it is exactly one JSON object, otherwise null."""
    leading, fields, trailing = (F.get(parsed["items"], i) for i in range(3))
    sentinels_match = (leading["LoanID"].cast("string") == _payload_sentinel()) & (
        trailing["LoanID"].cast("string") == _payload_sentinel()
    )
    # Variant parsing rejects some valid JSON, such as duplicate keys; string parsing fails only on
    # syntax errors.
    is_valid = F.isnull(parsed["error"]) | F.isnull(
        _parse_with_sentinels("string")["error"]
    )
    return F.when(sentinels_match, F.when(is_valid, fields))


def _extract_canonical_fields(tokens: Column) -> Column:
    """Extract the id and numeric literals as strings from a canonical payload split on quotes."""
    numbers = (F.get(tokens, 6 + 2 * i) for i in range(len(NUMERICS)))
    return F.array(
        F.get(tokens, 3), *(F.btrim(number, F.lit(":, }")) for number in numbers)
    )


def _stringify_fields(fields: Column) -> Column:
    """Return an array of the id (null unless it is a string) and each numeric field as JSON text."""
    loan_id, *numbers = (fields[WIRE_NAMES[name]] for name in APPLICATION_COLUMNS)
    string_id = F.when(F.schema_of_variant(loan_id) == "STRING", loan_id.cast("string"))
    return F.array(string_id, *map(F.to_json, numbers))


def _with_field_texts(messages_df: DataFrame) -> DataFrame:
    """Add ``_texts``: the ten required fields as strings, or null if the payload isn't one object.

    Nearly all messages use the canonical format, and splitting those is several times cheaper than
    parsing them. Only the rest fall back to the JSON parser.
    """
    text = F.col("payload").cast("string")
    tokens = F.col("_pieces")
    fields = F.col("_fields")
    steps = {
        "_pieces": F.when(text.rlike(_CANONICAL_PAYLOAD_PATTERN), F.split(text, '"')),
        "_parsed": F.when(tokens.isNull(), _parse_with_sentinels("variant")),
        "_fields": _extract_single_object(F.col("_parsed")),
        "_texts": F.when(tokens.isNotNull(), _extract_canonical_fields(tokens)).when(
            fields.isNotNull(), _stringify_fields(fields)
        ),
    }
    for name, step in steps.items():
        messages_df = with_columns_evaluated_once(messages_df, {name: step})
    return messages_df.drop("_pieces", "_parsed", "_fields")


def decode(messages_df: DataFrame) -> DataFrame:
    """Decode each ``payload`` into application columns, adding a ``reason`` if it is invalid.

    The reason is 'empty', 'malformed' (not one strict JSON object in UTF-8), 'bad_field' or null.
    ``bad_fields`` lists the required fields that are missing, null or of the wrong type, including
    quoted numbers. Numeric fields are returned as doubles. Invalid payloads never fail the job.
    """
    raw_values = {
        name: F.get("_texts", i) for i, name in enumerate(APPLICATION_COLUMNS)
    }
    # Numbers are the only JSON values whose serialized form casts to a double.
    values = raw_values | {
        name: raw_values[name].try_cast("double") for name in NUMERICS
    }
    typed_df = with_columns_evaluated_once(_with_field_texts(messages_df), values)
    typed_df = typed_df.withColumns({name: finite_or_null(name) for name in NUMERICS})

    is_malformed = F.isnull("_texts")
    bad_fields = failed_checks(
        {
            WIRE_NAMES[name]: is_malformed | F.isnotnull(name)
            for name in APPLICATION_COLUMNS
        }
    )
    reason = (
        F.when(F.zeroifnull(F.octet_length("payload")) == 0, "empty")
        .when(is_malformed, "malformed")
        .when(~is_encodable(), "bad_field")
    )
    return typed_df.withColumns({"reason": reason, "bad_fields": bad_fields}).drop(
        "_texts"
    )


def get_valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that were successfully decoded into an application."""
    return decoded_df.filter(F.isnull("reason"))


def get_malformed_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, with their raw payload and error details."""
    return decoded_df.filter(F.isnotnull("reason")).select(
        *MESSAGE_ID_COLUMNS, "produced_at", "payload", "reason", "bad_fields"
    )
