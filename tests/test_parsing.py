"""Tests comparing message and CSV parsing with Python's parsers on synthetic and fuzzed input."""

import csv
import io
import json
import math
import random

from pyspark.sql import functions as F

from creditloom.functions.csv_fields import split_fields
from creditloom.operators.messages import decode
from creditloom.schema import NUMERICS, WIRE_NAMES
from creditloom.sources.tables import create_small_df
from tests import made_up


def refuse(constant):
    raise ValueError(constant)


def decode_in_python(payload):
    if not payload:
        return "empty", [], None
    try:
        fields = json.loads(
            payload.decode("utf-8"), parse_constant=refuse, parse_int=float
        )
    except ValueError:
        return "malformed", [], None
    if not isinstance(fields, dict):
        return "malformed", [], None
    numeric_fields = {
        WIRE_NAMES[name]: fields.get(WIRE_NAMES[name]) for name in NUMERICS
    }
    bad_fields = [] if isinstance(fields.get("LoanID"), str) else ["LoanID"]
    bad_fields += [
        name
        for name, x in numeric_fields.items()
        if not (type(x) is float and math.isfinite(x))
    ]
    return (
        ("bad_field", bad_fields, None)
        if bad_fields
        else (None, [], [fields["LoanID"], *numeric_fields.values()])
    )


def generate_corrupted_payloads(count):
    rng = random.Random(0)
    nested = (
        made_up.payload()[:-1]
        + b', "Notes": {"a": [1, "b\\n", null, true], "Age": -2.5e3}}'
    )
    for _ in range(count):
        payload = bytearray(rng.choice([made_up.payload(), nested]))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(payload) + 1)
            inserted = rng.choices(
                b"{}[]\",:\\ \n\t\x0c\x00\xff'0.eE-+uN/", k=rng.randint(0, 2)
            )
            payload[position : position + rng.randint(0, 2)] = bytes(inserted)
        yield bytes(payload)


def test_decode_matches_strict_python_json_parser(spark):
    payloads = [
        *made_up.make_edge_case_payloads(),
        *generate_corrupted_payloads(20_000),
    ]
    decoded = decode(
        create_small_df(spark, [(p,) for p in payloads], "payload binary").repartition(
            4
        )
    )
    rows = decoded.collect()
    assert len(rows) == len(payloads)
    assert {row.reason for row in rows} == {None, "empty", "malformed", "bad_field"}
    for row in rows:
        values = None if row.reason else [row[name] for name in ("loan_id", *NUMERICS)]
        assert (row.reason, row.bad_fields, values) == decode_in_python(
            row.payload
        ), row.payload


def test_decode_ignores_deeply_nested_and_long_extra_fields(spark):
    extras = [b"[" * 5000 + b"]" * 5000, b"1" * 5000]
    payloads = [
        (made_up.payload()[:-1] + b', "x": ' + extra + b"}",) for extra in extras
    ]
    decoded = decode(create_small_df(spark, payloads, "payload binary")).collect()
    assert [(row.reason, row.age) for row in decoded] == [(None, 40.0)] * 2


def split_csv_lines(spark, lines):
    df = create_small_df(spark, [(line,) for line in lines], "line string")
    return [row[0] for row in df.select(split_fields(F.col("line"))).collect()]


def test_split_fields_round_trips_python_csv_output(spark):
    rng = random.Random(0)
    records, lines = [], []
    for _ in range(2000):
        fields = [
            "".join(rng.choices('a,," \\\t\u00e9\U0001f600', k=rng.randint(0, 4)))
            for _ in range(rng.randint(1, 6))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        records.append(fields)
        lines.append(buffer.getvalue())
    assert split_csv_lines(spark, lines) == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['"', 'a"b', '"a"b', 'a,"b', ' "a"', '"a" ,b', '"a""', '"a","b"c"']
    assert split_csv_lines(spark, lines) == [None] * len(lines)
