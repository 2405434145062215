"""Test queries on small inputs with hand-computed results, covering ties, nulls and boundaries."""

import hashlib
import math
from datetime import date

import pytest

from creditloom.catalog import all_queries
from creditloom.schema import CSV_HEADER
from tests import made_up
from tests.made_up import (
    at,
    make_csv_line,
    make_loan,
    make_message,
    payload,
    score,
    make_upload,
)

QUERIES = all_queries()


def make_age_model(model_id, weight=1.0):
    """Build a saved model row whose log-odds are ``weight * (age - 40) / 10``."""
    params = {
        "coefficients": [weight] + [0.0] * 8,
        "means": [40.0] * 9,
        "stddevs": [10.0] * 9,
    }
    return {"model_id": model_id, "saved_at": at(0), "intercept": 0.0} | params


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def loans(**columns):
    """Build loan rows with record IDs starting at 1, overriding the given columns."""
    row_overrides = (
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    )
    return [
        make_loan(record_id=i, **overrides)
        for i, overrides in enumerate(row_overrides, start=1)
    ]


def make_submission(submission_id, **overrides):
    return make_loan(submission_id=submission_id, submitted_at=at(0), **overrides)


def log(*entries):
    """Build score rows one hour apart from (loan ID, model, probability, label) tuples."""
    return [score(i, *entry, hours=i) for i, entry in enumerate(entries, start=1)]


def close(*values):
    return tuple(
        pytest.approx(v, abs=1e-9) if isinstance(v, (float, list)) else v
        for v in values
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given tables and keys rows by leading columns."""

    def run_query(name, num_keys=1, **tables):
        data_dir = made_up.write_tables(
            tmp_path, {"saved_models": [make_age_model(1)]} | tables
        )
        rows = [
            tuple(row.values())
            for row in QUERIES[name](spark, data_dir).toArrow().to_pylist()
        ]
        rows_by_key = {
            row[:num_keys] if num_keys > 1 else row[0]: row[num_keys:] for row in rows
        }
        assert len(rows_by_key) == len(rows)
        return rows_by_key

    return run_query


def test_upload_audit_counts_missing_valid_and_malformed_lines(run):
    lines = make_upload("a", 1, [make_csv_line(), "", make_csv_line(), "lost"])[
        :-1
    ] + make_upload("a", 2, [])
    lines += [
        row | {"sent_lines": None}
        for row in make_upload("b", 1, [make_csv_line()], header=None)
    ]
    assert run("audit_uploads", 2, loan_csv_lines=lines) == {
        ("a", at(1)): (4, 5, 1, True, 2, 1, False),
        ("a", at(2)): (1, 1, 0, True, 0, 0, True),
        ("b", at(1)): (1, None, None, False, 0, 1, True),
    }


def test_single_nonconforming_value_widens_inferred_type(run):
    data = ["-2147483648,2147483648, 1,", '"7",1,2,""', "x,too few", 'x",1,2,3']
    lines = make_upload("a", 2, data, header="i,d,s,e") + make_upload(
        "a", 1, ["1"], header="old"
    )
    assert run("infer_csv_schema", 2, loan_csv_lines=lines) == {
        ("a", 1): ("i", "int", 2, 0),
        ("a", 2): ("d", "double", 2, 0),
        ("a", 3): ("s", "string", 2, 0),
        ("a", 4): ("e", "string", 0, 2),
    }


def test_csv_reader_resolves_columns_by_name_and_nulls_unparseable_fields(run):
    header = 'Note,Income,"LoanID",Age,Age,Default'
    data = [
        "x,3000000000,007,41.5,9,1",
        'x,"8,700",,N/A,9,',
        header,
        "short",
        'x",1,2,3,4,5',
    ]
    lines = make_upload("a", 2, data, header) + make_upload(
        "a", 1, [make_csv_line()] * 9
    )
    lines += make_upload("b", 1, [make_csv_line()], None) + make_upload(
        "c", 1, [make_csv_line()], f'{CSV_HEADER}"'
    )
    assert run("read_csv_by_name", 2, loan_csv_lines=lines) == {
        ("a", 2): ("007", 41.5, 3e9, *[None] * 14, 1.0, []),
        ("a", 3): (*[None] * 18, ["Age", "Income"]),
    }


def test_describe_skips_null_and_non_finite_values_but_counts_empty_strings(run):
    rates = [1.0, 3.0, math.nan, math.inf]
    ids = ["", "a", "Z", None]
    rows = loans(
        interest_rate=rates, loan_id=ids, age=[7, None, None, None], income=[None] * 4
    )
    actual = run("describe_loans", loans=rows)
    assert actual["interest_rate"] == close(2, 2.0, math.sqrt(2), 1.0, 3.0, None, None)
    assert actual["age"] == (1, 7.0, None, 7.0, 7.0, None, None)
    assert actual["income"] == (0, *[None] * 6)
    assert actual["loan_id"] == (3, None, None, None, None, "", "a")


def test_null_fractions_do_not_count_nan_or_placeholders_as_null(run):
    rows = loans(
        dti_ratio=[None, math.nan, 999.0, 1.0], education=["", "Unknown", None, None]
    )
    actual = run("null_fractions", loans=rows)
    null_stats = [actual[name] for name in ("dti_ratio", "education", "age")]
    assert null_stats == [(4, 1, 0.25), (4, 2, 0.5), (4, 0, 0.0)] and len(actual) == 18


def test_duplicate_report_separates_exact_duplicates_from_conflicts_and_groups_null_ids(
    run,
):
    ratios = [1.0, 1.0, 2.0, 1.0, math.nan, math.nan]
    rows = loans(loan_id=["A", "A", "A", "a", None, None], dti_ratio=ratios)
    assert run("duplicate_loan_ids", loans=rows) == {
        1: ("A", 3, 2, 2),
        5: (None, 2, 1, 2),
    }


def test_default_rate_maps_null_categories_to_unknown_and_excludes_invalid_labels(run):
    rows = loans(
        loan_purpose=[None, "Unknown", "Auto", "auto", "Auto"],
        defaulted=[1, 0, 0, 1, 2],
    )
    actual = run("default_rate_by_category", 2, loans=rows)
    purposes = {
        value: stats
        for (name, value), stats in actual.items()
        if name == "loan_purpose"
    }
    assert purposes == {
        "Unknown": (2, 1, 0.5),
        "Auto": (1, 0, 0.0),
        "auto": (1, 1, 1.0),
    }


def test_validation_bounds_are_inclusive_and_forms_are_deduplicated(run):
    rows = loans(
        age=[17, 18, 100, 101, None], education=["PhD", "phd", " PhD", None, "Master"]
    )
    forms = [make_submission(1, dti_ratio=math.inf)] * 2
    actual = run("validation_rule_report", 2, loans=rows, form_applications=forms)
    assert actual["loans", "age"] == (1, 1, 1, 0, 2)
    assert actual["loans", "education"] == (1, 0, 0, 2, 2)
    assert (
        actual["form_applications", "dti_ratio"] == (1, 0, 0, 0, 0)
        and len(actual) == 28
    )


def test_ratios_and_logs_are_null_exactly_where_undefined(run):
    rows = loans(
        income=[9, 0, -1],
        loan_amount=[3, 0, 5],
        credit_score=[425, None, 850],
        dti_ratio=[2.5, math.nan, math.inf],
    )
    assert run("credit_ratios_and_logs", loans=rows) == {
        1: close(2.5, 1 / 3, 0.5, math.log(10), math.log(4)),
        2: (None, None, None, 0.0, 0.0),
        3: close(None, -5.0, 1.0, None, math.log(6)),
    }


def test_indexed_feature_table_is_fitted_on_complete_rows_only(run):
    rows = loans(age=[30, 40, 50, 90, None], education=["b", "a", "B", None, "b"])
    actual = run("indexed_feature_table", loans=rows)
    assert {record_id: row[-2:] for record_id, row in actual.items()} == {
        record_id: close([index] + [0] * 6, [scaled] + [0.0] * 8)
        for record_id, index, scaled in [(1, 2, -1.0), (2, 1, 0.0), (3, 0, 1.0)]
    }


def test_applications_use_training_scale_and_extra_index_for_unseen_categories(run):
    rows = loans(age=[30, 33, None], education=["b", "a", None])
    forms = [make_submission(1, age=36, education="b")] * 2 + [
        make_submission(2, age=None, education="new", income=1)
    ]
    assert run("transform_applications", loans=rows, form_applications=forms) == {
        1: close([3.0] + [0.0] * 8, [1, 0, 0, 0, 0]),
        2: close([0.0] * 9, [2, 0, 0, 0, 0]),
    }


def hash_to_unit_interval(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


TRAIN_IDS = [
    name for name in "ABCDEFGHIJKLMNOPé" if hash_to_unit_interval(f"42:{name}") < 0.8
]
TEST_ID = next(name for name in "ABCDEFGHIJKLMNOP" if name not in TRAIN_IDS)


def test_keyed_split_depends_only_on_loan_id(run):
    loan_id = TRAIN_IDS[-1]
    expected = (loan_id, "train", int(5 * hash_to_unit_interval(f"42:fold:{loan_id}")))
    actual = run(
        "keyed_split_and_folds", loans=loans(loan_id=[loan_id, loan_id, TEST_ID, None])
    )
    assert actual == {
        1: expected,
        2: expected,
        3: (TEST_ID, "test", None),
        4: (None, None, None),
    }


def test_holdout_loans_do_not_leak_into_scaling_or_oversampling(run):
    a, b, c = TRAIN_IDS[:3]
    ids = [a, a, b, c, TEST_ID, b]
    rows = loans(
        loan_id=ids, defaulted=[None, 1, 0, 0, 1, 1], age=[99, 30, 40, 50, 70, 99]
    )
    actual = run("leak_free_training_set", 2, loans=rows)
    assert {key: (*row[:2], row[2][0]) for key, row in actual.items()} == {
        (a, 1): ("train", 1, -1.0),
        (a, 2): ("train", 1, -1.0),
        (b, 1): ("train", 0, 0.0),
        (c, 1): ("train", 0, 1.0),
        (TEST_ID, 1): ("test", 1, 3.0),
    }


def test_predicted_defaulters_use_exclusive_threshold_and_break_ties_by_record_id(run):
    rows = loans(loan_id=["A", "B", "C", "D", "D", None], age=[50, 60, 50, 40, 90, 90])
    assert run("predicted_defaulters", loans=rows) == {
        "B": close(2, 12000, sigmoid(2), 1),
        "A": close(1, 12000, sigmoid(1), 2),
        "C": close(3, 12000, sigmoid(1), 3),
    }


def test_backtest_compares_each_model_version_with_latest(run):
    rows = loans(age=[30, 40, 40, 50, None], defaulted=[0, 0, 1, 1, 1])
    actual = run(
        "backtest_saved_models",
        loans=rows,
        saved_models=[make_age_model(9), make_age_model(2, -1.0)],
    )
    assert actual == {9: (4, 1, 0, 0.75, 3.5 / 4), 2: (4, 1, 2, 0.25, 0.5 / 4)}


def test_reason_codes_list_adverse_contributions_in_descending_order(run):
    model = make_age_model(1) | {"coefficients": [1.0, 0, 0, 0, 0.5, 1, 0, 9, -1]}
    model["stddevs"][7] = 0.0
    forms = [make_submission(1, age=50, dti_ratio=20.0)] * 2 + [
        make_submission(2, age=None)
    ]
    contributions = [1.0, 0, 0, 0, 1, -3.6, 0, 0, 2]
    actual = run("explain_verdicts", form_applications=forms, saved_models=[model])
    assert actual == {
        1: (
            *close(sigmoid(0.4), 1, contributions),
            ["dti_ratio", "age", "months_employed"],
        )
    }


def test_scoring_queries_return_no_scores_without_saved_model(run):
    tables = {
        "loans": loans(age=[30]),
        "form_applications": [make_submission(1)],
        "saved_models": [],
    }
    assert (
        run("backtest_saved_models", **tables)
        == run("explain_verdicts", **tables)
        == {}
    )
    actual = run(
        "stream_model_rollover",
        2,
        application_messages=[make_message(5, payload())],
        **tables,
    )
    assert actual == {(0, 5): ("L1", None, None, None)}


def test_drift_is_measured_per_utc_day_in_training_stddevs(run):
    messages = [
        make_message(0, payload(age=50), 0),
        make_message(1, payload(age=70), 23.9),
    ] * 2
    messages += [make_message(2, payload(age=35), 24), make_message(3, b"{", 48)]
    actual = run(
        "serving_drift",
        2,
        loans=loans(age=[30, 40, 50, None]),
        application_messages=messages,
    )
    assert actual[date(2024, 5, 1), "age"] == close(
        2, 60.0, math.sqrt(200), 40.0, 10.0, 2.0
    )
    assert actual[date(2024, 5, 2), "age"] == close(1, 35.0, None, 40.0, 10.0, -0.5)
    assert actual[date(2024, 5, 2), "income"][-2:] == (0.0, None) and len(actual) == 18


def test_class_centroid_distances_use_standardized_features(run):
    rows = loans(age=[30, 40, 50, 99], defaulted=[0, 0, 1, None])
    forms = [
        make_submission(1, age=60),
        make_submission(1, age=60),
        make_submission(2),
        make_submission(3, income=None),
    ]
    assert run(
        "application_class_distances", 2, loans=rows, form_applications=forms
    ) == {
        (1, 0): close(-1.0, 2.5, 2.5, 2.5),
        (1, 1): close(1.0, 1.0, 1.0, 1.0),
        (2, 0): close(None, 0.5, 0.5, 0.5),
        (2, 1): close(None, 1.0, 1.0, 1.0),
    }


def test_vector_distances_use_first_valid_vector_as_reference(run):
    vectors = [[math.nan, 1.0], [3.0, 0.0], [0.0, 4.0], [0.0, 0.0], [3.0], None]
    rows = [{"vec_id": n, "embedding": vector} for n, vector in enumerate(vectors)]
    assert run("vector_distances", embeddings=rows) == dict.fromkeys(
        [0, 4, 5], (None,) * 4
    ) | {
        1: (1.0, 0.0, 0.0, 0.0),
        2: close(0.0, 5.0, 7.0, 91 ** (1 / 3)),
        3: close(None, 3.0, 3.0, 3.0),
    }


def test_score_equal_to_threshold_is_predicted_negative(run):
    scores = log(
        ("A", "m", 0.07, 1), (None, "m", 1.0, 0), ("A", "m", 0.0, 1), ("B", "m", 1.5, 1)
    )
    actual = run("threshold_sweep", 2, model_scores=scores)
    assert actual["m", 0] == actual["m", 6] == (1, 1, 1, 0, 0.5, 1.0, 0.5)
    assert actual["m", 7] == (0, 1, 2, 0, 0.0, 1.0, 0.0)
    assert actual["m", 100] == (0, 0, 2, 1, 0.0, 0.0, None) and len(actual) == 101


def test_equal_scores_share_a_decile(run):
    entries = [
        (None, "m", p, label) for p, label in [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)]
    ]
    assert run(
        "risk_deciles", 2, model_scores=log(*entries, ("A", "safe", 0.2, 0))
    ) == {
        ("m", 1): (1, 1, 0.9, 0.9, 0.9, 1.0, 2.0, 0.5),
        ("m", 3): (2, 1, 0.5, 0.5, 0.5, 0.5, 1.0, 1.0),
        ("m", 8): (1, 0, 0.1, 0.1, 0.1, 0.0, 0.0, 1.0),
        ("safe", 1): (1, 0, 0.2, 0.2, 0.2, 0.0, None, None),
    }


def test_model_ranking_uses_latest_score_per_loan_and_sorts_null_auc_last(run):
    entries = [
        ("A", "b", 0.1, 1),
        ("A", "b", 0.9, 1),
        ("B", "b", 0.2, 0),
        (None, "b", 0.9, 0),
    ]
    entries += [("A", "c", 0.5, 1), ("B", "c", 0.2, 0), ("A", "a", 0.9, 1)]
    assert run("compare_models", model_scores=log(*entries)) == {
        "b": (2, 1.0, 1.0, 1.0, 0.5, False, 1),
        "c": close(2, 1.0, 0.5, 1 / 3, 0.5, True, 2),
        "a": (1, None, 1.0, 1.0, 1.0, True, 3),
    }


def test_segment_metrics_use_first_record_per_loan(run):
    rows = loans(loan_id=["A", "A", "B"], loan_purpose=["Home", "Auto", None])
    entries = [("A", "m", 0.5, 1), ("A", "m", 0.5, 0)]
    entries += [(loan_id, "m", 0.75, 1) for loan_id in ("B", "absent", None)]
    assert run("metrics_by_segment", 2, loans=rows, model_scores=log(*entries)) == {
        ("m", "Home"): (2, 0.5, 0.5, 0.5, 0.5),
        ("m", "Unknown"): (3, 1.0, 0.75, 1.0, None),
    }


PREDICTION_LOG = log(
    *[
        ("A", "lr", 0.9, 0),
        ("A", "rf", 0.5, 0),
        ("A", "gbt", 0.75, 0),
        ("A", "lr", 0.25, 1),
    ],
    *[
        ("B", "lr", 0.25, 0),
        ("B", "rf", 0.75, 0),
        ("B", "gbt", 0.125, 0),
        ("B", "rf", 7.0, 0),
    ],
    *[("C", "LR", 0.5, 0), ("C", "rf", 0.5, 0), ("C", "gbt", 0.5, 0)],
)


def test_ensemble_averages_latest_valid_scores_with_inclusive_threshold(run):
    actual = run("ensemble_scores", model_scores=PREDICTION_LOG)
    assert actual == {
        "A": (1, 0.25, 0.5, 0.75, 0.5, 1),
        "B": (0, 0.25, 0.75, 0.125, 0.375, 0),
    }


def test_members_and_ensemble_are_evaluated_on_same_loans(run):
    assert run("ensemble_versus_members", model_scores=PREDICTION_LOG) == {
        "lr": (2, 0.5, 0.5, 0.5),
        "rf": (2, 0.0, 0.0, 0.0),
        "gbt": (2, 1.0, 1.0, 1.0),
        "ensemble": (2, 1.0, 1.0, 1.0),
    }


def test_streaming_ensemble_uses_timestamp_of_latest_contributing_score(run):
    actual = run("stream_ensemble_scores", model_scores=PREDICTION_LOG[::-1])
    assert actual == {"A": (0.5, 1, at(4)), "B": (0.375, 0, at(7))}


MESSAGES = [
    *[make_message(3, payload(age=50), hours=2, partition=1)] * 2,
    make_message(7, payload(age=40), hours=2),
    make_message(8, payload(age=60), hours=1.99),
    make_message(9, b"", hours=5),
    make_message(2, payload(loan_id="l1", age=40), hours=2.5),
]


def test_hourly_windows_are_start_inclusive_and_deduplicate_messages(run):
    assert run("stream_hourly_verdicts", application_messages=MESSAGES) == {
        at(1): close(0, 1, 0, sigmoid(2)),
        at(2): close(0, 1, 2, (sigmoid(1) + 1) / 3),
        at(5): (1, 0, 0, None),
    }


def test_latest_verdict_breaks_timestamp_ties_by_highest_partition(run):
    assert run("stream_latest_verdicts", application_messages=MESSAGES) == {
        "L1": close(3, at(2), sigmoid(1), 1, "did not repay"),
        "l1": (1, at(2.5), 0.5, 0, "repaid"),
    }


def test_stream_writes_each_message_exactly_once_across_restarts(run):
    actual = run("stream_restart_recovery", application_messages=MESSAGES)
    assert actual == {0: (3, 1, 1, 2, 9), 1: (1, 0, 1, 3, 3)}
