"""Tests comparing the model selection study's large-dataset code paths with the standard ones."""

import pytest
from pyspark.sql import functions as F

from creditloom.models import binning
from creditloom.models.importance import Importances
from creditloom.models.learners import logistic_regression, random_forest
from creditloom.models.training import fit_models, scan_oversampled
from creditloom.operators import keys, profile
from creditloom.operators.sampling import oversample
from creditloom.plans.features.cleaning import cleaned
from creditloom.plans.training.selection import run_study
from creditloom.schema import CATEGORICALS, NUMERICS
from creditloom.sources.store import Store
from tests.comparison import physical_plan
from tests.test_large_trees import FEATURES, in_blocks, make_synthetic_loans, scores


@pytest.fixture(scope="module")
def history(spark):
    """Return synthetic loans with null and placeholder IDs and exact and conflicting duplicates."""
    id_expr = "if(id % 40 = 3, id - 1, id)"
    return spark.range(4000).selectExpr(
        "id AS record_id",
        f"""CASE WHEN id % 50 = 0 THEN 'none' WHEN id % 101 = 0 THEN NULL
            ELSE concat('L', {id_expr} % 3900) END AS loan_id""",
        *(
            f"int(nullif(40 + {id_expr} % {31 + n}, 45)) AS {name}"
            for n, name in enumerate(NUMERICS)
        ),
        *(f"nullif(string({id_expr} % 3), '0') AS {name}" for name in CATEGORICALS),
        f"int({id_expr} % 7 = 0) AS defaulted",
    )


def collect_sorted(df):
    return sorted(df.collect(), key=str)


@pytest.mark.parametrize("words, most_suspects", [(2**20, 700), (1, 4000)])
def test_duplicate_key_prefilter_has_no_false_negatives(
    history, words, most_suspects, monkeypatch
):
    expected = collect_sorted(cleaned(history))
    duplicates = collect_sorted(
        keys.find_duplicate_keys(history, ["loan_id"], "record_id")
    )
    monkeypatch.setattr(keys, "MIN_SIFTED_ROWS", 0)
    monkeypatch.setattr(keys, "_MAX_WORDS", words)
    candidates, unique = keys.split_by_key_uniqueness(history, ["loan_id"])
    assert 4000 - unique.count() == candidates.count() <= most_suspects
    assert (
        collect_sorted(keys.find_duplicate_keys(candidates, ["loan_id"], "record_id"))
        == duplicates
    )
    assert collect_sorted(cleaned(history)) == expected


@pytest.mark.parametrize("rows", [0, 300])
def test_unique_keys_produce_no_duplicate_candidates(spark, rows, monkeypatch):
    monkeypatch.setattr(keys, "MIN_SIFTED_ROWS", 0)
    assert [
        df.count() for df in keys.split_by_key_uniqueness(spark.range(rows), ["id"])
    ] == [0, rows]


def test_describe_prefilters_strings_and_matches_full_aggregation(spark):
    df = spark.range(3000).selectExpr(
        "lpad(string(id), 4, '0') AS rising",
        "CASE id WHEN 2500 THEN '' WHEN 2600 THEN 'é' ELSE string(id % 5) END AS rare",
        "if(id > 2000, string(id), NULL) AS late",
        "if(id < 10, string(id), NULL) AS early",
        "string(NULL) AS never",
    )
    summary = profile.describe(df, df.columns)
    assert "Filter" in physical_plan(summary)
    expected = [
        (col, *df.agg(F.count(col), F.min(col), F.max(col)).first())
        for col in df.columns
    ]
    assert list(map(tuple, summary.collect())) == expected


def test_feature_selection_and_balanced_fits_encode_rows_once(spark, monkeypatch):
    loans = make_synthetic_loans(spark, 3000)
    selected = FEATURES.only(["age", "education"])
    balanced = oversample(loans, "record_id", "defaulted")
    learners = {"lr": logistic_regression(), "rf": random_forest(3, 3)}
    with in_blocks():
        expected_importances = Importances.of(loans, FEATURES).shares
        expected = scores(fit_models(balanced, selected, learners), loans)
        calls, original_fn = [], binning._dealt
        monkeypatch.setattr(
            binning,
            "_dealt",
            lambda *args, **kwargs: calls.append(1) or original_fn(*args, **kwargs),
        )
        loans_scan, (summary, pack) = scan_oversampled(balanced, FEATURES)
        assert (
            Importances.of(loans, FEATURES, scanned=loans_scan).shares
            == expected_importances
        )
        actual = scores(
            fit_models(balanced, selected, learners, summary=summary, pack=pack), loans
        )
    assert actual.equals(expected) and len(calls) == 1


def test_study_commits_nothing_when_input_profiling_fails(
    spark, history, tmp_path, monkeypatch
):
    def fail(*_):
        raise RuntimeError("stopped for the test")

    loans_path = str(tmp_path / "loans")
    output_path = str(tmp_path / "study")
    history.filter("record_id < 200").coalesce(1).write.parquet(loans_path)
    monkeypatch.setattr(profile, "describe", fail)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        run_study(spark, loans_path, output_path, rank_error=0.01)
    assert not Store(spark, output_path).exists()
