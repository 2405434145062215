"""Builders for small synthetic test tables. Many rows are intentionally malformed."""

import json
import math
import random
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.schema import CSV_HEADER, LOAN_COLUMNS, NUMERICS, WIRE_NAMES
from creditloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}

_DEFAULT_VALUES = ("L1", 40, 52000, 12000, 640, 60, 4, 9.5, 36, 31.25)
_DEFAULT_CATEGORIES = ("Bachelor", "Full-time", "Married", "No", "Yes", "Auto", "No")


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after an arbitrary fixed midnight (UTC)."""
    return datetime(2024, 5, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_loan(**overrides: object) -> dict:
    """Build a valid, non-defaulted loan, overriding or adding the given fields."""
    return (
        dict(zip(LOAN_COLUMNS, (*_DEFAULT_VALUES, *_DEFAULT_CATEGORIES, 0))) | overrides
    )


def make_random_loans(count: int, seed: int = 1) -> list[dict]:
    """Generate valid loans whose default probability increases as credit score decreases."""
    rng = random.Random(seed)
    return [
        make_loan(
            loan_id=f"V{seed}-{number}",
            age=rng.randint(20, 70),
            income=rng.randint(20_000, 90_000),
            loan_amount=rng.randint(2_000, 30_000),
            credit_score=(credit_score := rng.randint(400, 850)),
            months_employed=rng.randint(0, 150),
            interest_rate=round(rng.uniform(2, 25), 2),
            loan_term=rng.choice([12, 36, 60]),
            dti_ratio=round(rng.uniform(5, 70), 2),
            education=rng.choice(["High School", "Bachelor", "Master"]),
            loan_purpose=rng.choice(["Auto", "Auto", "Home"]),
            defaulted=int(rng.uniform(300, 700) > credit_score),
        )
        for number in range(count)
    ]


def make_csv_line(**overrides: object) -> str:
    """Serialize a loan as a CSV line without quoting or escaping its values."""
    return ",".join(
        "" if value is None else str(value) for value in make_loan(**overrides).values()
    )


def make_upload(
    file_name: str, hours: float, lines: list[str], header: str | None = CSV_HEADER
) -> list[dict]:
    """Build the rows for one CSV upload. Line 1 is omitted if ``header`` is None."""
    metadata = {
        "file_name": file_name,
        "uploaded_at": at(hours),
        "sent_lines": len(lines) + 1,
    }
    return [
        metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate([header, *lines], start=1)
        if text is not None
    ]


def payload(**overrides: object) -> bytes:
    """Serialize a loan as the JSON payload of an application message."""
    loan = make_loan(**overrides)
    return json.dumps(
        {WIRE_NAMES[name]: loan[name] for name in ("loan_id", *NUMERICS)}
    ).encode()


def make_message(
    offset: int, content: bytes | None, hours: float = 30, partition: int = 0
) -> dict:
    """Build an ``application_messages`` row."""
    position = {"topic_partition": partition, "topic_offset": offset}
    return position | {"produced_at": at(hours), "payload": content}


def score(
    score_id: int,
    loan_id: str | None,
    model: str,
    probability: float,
    label: int | None,
    hours: float = 1,
) -> dict:
    """Build a ``model_scores`` row."""
    metadata = {
        "score_id": score_id,
        "loan_id": loan_id,
        "model_name": model,
        "scored_at": at(hours),
    }
    return metadata | {
        "probability": [1 - probability, probability],
        "defaulted": label,
    }


def make_saved_model(model_id: int, hours: float, intercept: float = -0.5) -> dict:
    """Build a ``saved_models`` row in which one feature has zero standard deviation."""
    return {
        "model_id": model_id,
        "saved_at": at(hours),
        "intercept": intercept,
        "coefficients": [-0.3, -0.5, 0.1, -0.9, -0.2, 0.1, 0.3, 5.0, 0.6],
        "means": [42.0, 50000.0, 15000.0, 650.0, 60.0, 4.0, 11.0, 60.0, 32.0],
        "stddevs": [12.0, 25000.0, 10000.0, 90.0, 45.0, 2.5, 4.0, 0.0, 12.5],
    }


def make_edge_case_payloads() -> list[bytes | None]:
    """Build valid and malformed payloads that cover parsing edge cases."""
    valid = payload()

    def append_field(field: bytes) -> bytes:
        return valid[:-1] + b", " + field + b"}"

    ages = [
        b"40.5",
        b"4e1",
        b"-0",
        b"1" + b"0" * 30,
        b"1e999",
        b"NaN",
        b"Infinity",
        b"040",
        b"+40",
    ]
    ages += [
        b"40.",
        b".5",
        b'"40"',
        b'"NaN"',
        b"true",
        b"null",
        b"[40]",
        b'{"a": 1, "a": 2}',
    ]
    ids = [
        b'""',
        b'" l1 "',
        b'"pr\\u00eat \\ud83d\\ude00"',
        b'"a\\"b\\\\c\\n"',
        b"7",
        b"1e999",
    ]
    ids += [
        b"null",
        b'["L1"]',
        b"'L1'",
        b'"tab\there"',
        b'"\\q"',
        b'"a\\q',
        b'"caf\xe9"',
    ]
    extra_fields = [
        b'"Age": 41',
        b'"Age": "41"',
        b'"Age": null',
        b'"age": 1',
        b'"\\u0041ge": 43',
    ]
    extra_fields += [
        b'"x": {"Age": "no", "x": [1, {"y": null}], "x": 2}',
        b'"x": NaN',
        b'"x": "NaN, ]"',
    ]
    extra_fields += [
        b'"x": [1,]',
        b"x: 1",
        b'"x": "' + b"long " * 20_000 + b'"',
        b'"error": 1',
    ]
    return [
        *(
            None,
            b"",
            b" ",
            b"ping",
            b"null",
            b"7",
            b'"text"',
            b"{}",
            b"[]",
            b"[" + valid + b"]",
        ),
        *(
            valid,
            b" \t\r\n" + valid + b"\n",
            valid[:-1],
            valid[:40],
            valid[:-1] + b",}",
            valid.lower(),
        ),
        *(
            valid + b" x",
            valid + valid,
            valid + b"," + valid,
            valid + b"]",
            valid + b"]}",
            valid + b"//",
        ),
        *(
            b"\xef\xbb\xbf" + valid,
            valid.decode().encode("utf-16"),
            b'{}],"items":[{},' + valid,
        ),
        *(valid.replace(b'"Age": 40', b'"Age": ' + age) for age in ages),
        *(valid.replace(b'"L1"', loan_id) for loan_id in ids),
        *map(append_field, extra_fields),
    ]


def _make_edge_case_loans() -> list[dict]:
    null_row = dict.fromkeys(LOAN_COLUMNS)
    return [
        *make_random_loans(40),
        *(row | {"loan_id": "0000000000"} for row in make_random_loans(25, seed=2)),
        *(
            make_loan(),
            make_loan(),
            make_loan(age=41),
            make_loan(loan_id="l1"),
            make_loan(loan_id=" L1"),
            make_loan(loan_id=""),
        ),
        *(null_row, null_row, make_loan(loan_id=None, defaulted=1)),
        *(
            make_loan(loan_id="nan", dti_ratio=math.nan),
            make_loan(loan_id="nan", dti_ratio=math.nan),
        ),
        make_loan(loan_id="infinite", interest_rate=math.inf, dti_ratio=-math.inf),
        *(
            make_loan(loan_id=f"income {n}", income=n)
            for n in (0, -1, -2500, 2**31 - 1, -(2**31))
        ),
        *(make_loan(loan_id=f"label {n}", defaulted=n) for n in (-1, 2, None)),
        *(make_loan(**{"loan_id": f"no {name}", name: None}) for name in LOAN_COLUMNS),
        *(
            make_loan(loan_id=f"text {n}", loan_purpose=text, education=text)
            for n, text in enumerate(
                [
                    "",
                    " ",
                    "auto",
                    "Unknown",
                    "\u00e9",
                    "e\u0301",
                    "\uff21",
                    "\U0001f600",
                    "it's",
                ]
            )
        ),
        make_loan(loan_id="long", loan_purpose="roof, `door` and \\ " * 100),
        *(
            make_loan(loan_id=f"tied {n}", credit_score=300, dti_ratio=100.0)
            for n in range(3)
        ),
    ]


def _make_edge_case_lines() -> list[dict]:
    ints = [
        "",
        '""',
        '"40"',
        "-0",
        "007",
        "+4",
        " 4",
        "4 ",
        "4.0",
        "1e2",
        "N/A",
        '"8,700"',
    ]
    ints += ["2147483647", "2147483648", "-2147483648", "\u0664", "-"]
    doubles = [
        "9",
        "-9.50",
        "1e2",
        "1.5E-3",
        "1e+999",
        "9.",
        ".5",
        "9.5%",
        "NaN",
        "Infinity",
        "9d",
    ]
    texts = [
        '"Home, garden"',
        '"a ""b"" c"',
        '""""',
        'a"b',
        '"open',
        '"a"b',
        ' "a"',
        " auto ",
    ]
    texts += [
        "\u4f4f\u5b85",
        "back\\slash",
        "mid\rline",
        '"' + 'x, ""y"" ' * 5000 + '"',
    ]
    lines = [
        *(make_csv_line(**row) for row in make_random_loans(30, seed=3)),
        *(
            make_csv_line(),
            make_csv_line(),
            "",
            ",",
            "," * 17,
            CSV_HEADER,
            make_csv_line() + ",",
            make_csv_line()[:-2],
        ),
        *(
            make_csv_line() + "\r",
            make_csv_line(defaulted="yes"),
            make_csv_line(age="x", income="y"),
        ),
        *(make_csv_line(**{name: None}) for name in LOAN_COLUMNS),
        *(make_csv_line(income=text) for text in ints),
        *(make_csv_line(interest_rate=text) for text in doubles),
        *(make_csv_line(loan_purpose=text) for text in texts),
    ]
    return [
        *make_upload("main.csv", 5, lines),
        *make_upload("main.csv", 1, [make_csv_line(loan_id="outdated"), "broken"]),
        *make_upload("Main.csv ", 2, [make_csv_line(loan_id="other name")]),
        *make_upload(
            "a/b %20+\u00e9=*.csv",
            2,
            [make_csv_line(income=3_000_000_000), make_csv_line()],
        ),
        *make_upload("", 2, [make_csv_line(loan_id="no name")]),
        *make_upload("emptied.csv", 1, [make_csv_line()]),
        *make_upload("emptied.csv", 2, []),
        *make_upload(
            "swapped.csv",
            1,
            [make_csv_line()],
            CSV_HEADER.replace("Age,Income", "Income,Age"),
        ),
        *make_upload("marked.csv", 1, [make_csv_line()], "\ufeff" + CSV_HEADER),
        *make_upload("other.csv", 1, ["1,,x", "2.5,,", "3"], 'id,"","a ""b"""'),
        *make_upload("blank.csv", 1, ["", "5"], ""),
        *make_upload("quoted.csv", 1, ["1,2"], 'a,"b'),
        *(
            row | {"sent_lines": None}
            for row in make_upload(
                "headless.csv", 1, [CSV_HEADER, make_csv_line()], header=None
            )
        ),
        *make_upload("gaps.csv", 1, [make_csv_line(age=n) for n in range(20, 26)])[::2],
    ]


def _make_edge_case_messages() -> list[dict]:
    rows = [
        make_message(3 * n, content, n * 0.9 - 2)
        for n, content in enumerate(make_edge_case_payloads())
    ]
    rows += [
        make_message(
            n,
            payload(**row | {"loan_id": "stuck"}),
            hours=24 + n // 8,
            partition=1 + n % 2,
        )
        for n, row in enumerate(make_random_loans(20, seed=4))
    ]
    rows += [
        make_message(
            2**62, payload(loan_id="far", age=101, dti_ratio=100), partition=2**40
        ),
        make_message(
            -1,
            payload(loan_id="before 1970", age=17.5),
            hours=-500_000.25,
            partition=-1,
        ),
    ]
    return rows + rows[::3]


def _make_edge_case_scores() -> list[dict]:
    rng = random.Random(5)
    loan_ids = (
        [f"V1-{n}" for n in range(12)]
        + ["0000000000"] * 6
        + [None, "unknown", "no loan_purpose"]
    )
    probabilities = [0.0, 0.07, 0.29, 0.5, 0.5, math.nextafter(0.5, 1), 0.57, 0.58, 1.0]
    probabilities += [-0.1, 1.1, math.nan]
    rows = [
        score(
            n,
            rng.choice(loan_ids),
            rng.choice(["lr", "rf", "gbt", "dt"]),
            rng.choice([*probabilities, rng.random(), rng.random()]),
            rng.choice([0, 0, 0, 1, 1, None, 2]),
            hours=rng.choice([0, 23.999, 24, 70]),
        )
        for n in range(400)
    ]
    rows += [
        score(400 + n, "even", model, 0.5, 0)
        for n, model in enumerate(["lr", "rf", "gbt"])
    ]
    rows += [
        score(410, "V1-1", "LR", 0.2, label=0),
        score(411, "V1-1", "", 0.9, label=1),
    ]
    malformed_vectors = [None, [], [0.3], [0.3, None], [None, 0.4, 0.6]]
    rows += [
        score(420 + n, "V1-2", "lr", 0, 0) | {"probability": p}
        for n, p in enumerate(malformed_vectors)
    ]
    return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, duplicates, ties, extreme values and malformed text throughout."""
    loans = _make_edge_case_loans()
    changes = [
        ("L1", 2),
        ("L1", 2),
        ("L1", 1),
        ("new", 3),
        (None, 1),
        ("0000000000", 4),
        ("", 1),
    ]
    updates = [
        make_loan(
            update_id=n, changed_at=at(hours), loan_id=loan_id, age=20 + n, income=None
        )
        for n, (loan_id, hours) in enumerate(changes)
    ]
    boundary_loans = [
        make_loan(age=18, dti_ratio=100.0),
        make_loan(age=17, interest_rate=30.001, loan_term=361),
    ]
    forms = [
        row | {"submission_id": n, "submitted_at": at(n)}
        for n, row in enumerate(loans + boundary_loans)
    ]
    vectors = [
        None,
        [],
        [1.0, math.nan, 2.0],
        [29, 50, 35],
        [4, 5, 6],
        [29, 50, 35],
        [0, 0, 0],
    ]
    vectors += [
        [29, 50, 35.1],
        [1, 2],
        [1, None, 2],
        [math.inf, 1, 2],
        [3e38, -3e38, 1e-38],
    ]
    return {
        "loans": [row | {"record_id": 3 * n - 10} for n, row in enumerate(loans)][::-1],
        "loan_updates": updates + updates[::2],
        "loan_csv_lines": _make_edge_case_lines()[::-1],
        "application_messages": _make_edge_case_messages(),
        "form_applications": forms + forms[::4],
        "model_scores": _make_edge_case_scores()[::-1],
        "embeddings": [{"vec_id": n, "embedding": v} for n, v in enumerate(vectors)][
            ::-1
        ],
    }


def _make_risk_driven_loans(count: int) -> list[dict]:
    """Generate loans with a default rate near 1/8, driven mainly by low credit score or high DTI."""
    rng = random.Random(6)
    loans = make_random_loans(count, seed=7)
    for row in loans:
        row["num_credit_lines"] = rng.randint(1, 12)
        row["employment_type"] = rng.choices(
            ["Full-time", "Part-time", "None"], [7, 2, 1]
        )[0]
        for flag in ("has_mortgage", "has_dependents", "has_cosigner"):
            row[flag] = rng.choice(["Yes", "No"])
        log_odds = (
            -2.8
            - (row["credit_score"] - 625) / 125
            + (row["dti_ratio"] - 37) / 25
            - (row["income"] - 55_000) / 40_000
            + (row["employment_type"] == "None")
        )
        row["defaulted"] = int(rng.random() < 1 / (1 + math.exp(-log_odds)))
    return loans


def make_learnable_tables() -> dict[str, list[dict]]:
    """Build the edge-case tables with enough risk-driven loans added to evaluate models.

    Incomes at the int32 limits are excluded because one such outlier would dominate all other rows.
    """
    tables = make_edge_case_tables()
    valid_loans = _make_risk_driven_loans(12_000)
    edge_case_loans = [
        row for row in _make_edge_case_loans() if abs(row["income"] or 0) < 10**9
    ]
    csv_rows = make_upload(
        "regular.csv", 1, [make_csv_line(**row) for row in valid_loans[:3000]]
    )
    csv_rows += [
        row for row in tables["loan_csv_lines"] if "214748364" not in row["line_text"]
    ]
    messages = [
        make_message(n, payload(**row), partition=9)
        for n, row in enumerate(valid_loans[-300:])
    ]
    return tables | {
        "loans": [
            row | {"record_id": n}
            for n, row in enumerate(valid_loans + edge_case_loans)
        ],
        "loan_csv_lines": csv_rows,
        "application_messages": messages + tables["application_messages"],
        "form_applications": [
            row | {"submission_id": n, "submitted_at": at(0)}
            for n, row in 2 * list(enumerate(valid_loans[:500] + edge_case_loans))
        ],
    }


def make_tied_tables() -> dict[str, list[dict]]:
    """Generate random low-cardinality tables to exercise tie-breaking."""
    rng = random.Random(8)

    def sample_loans(count: int) -> list[dict]:
        return [
            make_loan(
                loan_id=rng.choice(["A", "B", "C", "D", "E", "F", None]),
                age=rng.choice([2, 40, 40, 80]),
                credit_score=rng.choice([400, 800]),
                interest_rate=rng.choice([0.1, None]),
                dti_ratio=rng.choice([0.0, -0.0, 100.0]),
                education=rng.choice(["PhD", "Unknown", None]),
                defaulted=rng.choice([0, 1, 1]),
            )
            for _ in range(count)
        ]

    def sample_hours() -> int:
        return rng.choice([0, 24])

    indexed_loans = list(enumerate(sample_loans(30)))
    return {
        "loans": [row | {"record_id": -n} for n, row in enumerate(sample_loans(30))],
        "loan_updates": [
            row | {"update_id": n, "changed_at": at(sample_hours())}
            for n, row in indexed_loans
        ],
        "loan_csv_lines": make_upload(
            "tied.csv", 0, [make_csv_line(**row) for row in sample_loans(12)]
        ),
        "application_messages": [
            make_message(n // 3, payload(**row), sample_hours(), partition=n % 3)
            for n, row in indexed_loans
        ],
        "form_applications": [
            r | {"submission_id": n, "submitted_at": at(0)} for n, r in indexed_loans
        ],
        "model_scores": [
            score(
                n,
                row["loan_id"],
                ("lr", "rf", "gbt")[n % 3],
                n % 5 / 4,
                row["defaulted"],
            )
            for n, row in enumerate(sample_loans(90))
        ],
        "embeddings": [{"vec_id": n, "embedding": [1.0, n % 2]} for n in range(4)],
    }


def make_single_row_tables() -> dict[str, list[dict]]:
    """Build single-record tables in which some columns are entirely null."""
    return {
        "loans": [make_loan(record_id=1, income=None, has_cosigner=None)],
        "loan_updates": [make_loan(update_id=1, changed_at=at(0))],
        "loan_csv_lines": make_upload("one.csv", 0, [make_csv_line(income=None)]),
        "application_messages": [make_message(0, payload())],
        "form_applications": [make_loan(submission_id=1, submitted_at=at(0))],
        "model_scores": [score(1, "L1", "lr", 0.25, label=0)],
        "embeddings": [{"vec_id": 1, "embedding": [0.0]}],
    }


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables as Parquet. Omitted tables are written empty, except ``saved_models``."""
    default_models = [
        make_saved_model(2, 0),
        make_saved_model(7, 24, 0.3),
        make_saved_model(5, 40, -2.0),
    ]
    for table_name in SCHEMAS:
        rows = ({"saved_models": default_models} | tables).get(table_name, [])
        pq.write_table(
            _to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def append_data_file(table_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append rows to ``table_dir`` as a new Parquet file with the schema of ``table_name``."""
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(table_dir)
