"""Test large-scale packing, fitting and scoring optimizations against unoptimized equivalents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.models import large_logistic, large_trees, tree_nodes
from creditloom.models.binning import Encoding, packed_rows
from creditloom.models.learners import boosted_trees, logistic_regression, random_forest
from creditloom.models.preparation import FeatureSet, Preparation
from tests.test_large_fits import as_mllib_models, fail_if_called
from tests.test_large_trees import FEATURES, fit_in_blocks, make_synthetic_loans, scores


@pytest.fixture(scope="module")
def loans(spark):
    return make_synthetic_loans(spark, 3000)


def trees(loans, learner):
    return [
        tree.tobytes()
        for tree in fit_in_blocks(loans, {"it": learner}).fits["it"].trees
    ]


@pytest.mark.parametrize(
    "key", ["nullif(record_id, 7) - 500", "concat('#', record_id)"]
)
def test_packed_blocks_match_repartition_and_sort(loans, key, monkeypatch):
    df = loans.union(loans.filter("record_id % 9 = 0")).withColumn("key", F.expr(key))
    encoding = Encoding.of(Preparation.fit(df, FeatureSet(("age",))))
    sorted_df = df.repartition(5, "key").sortWithinPartitions("key")
    expected = sorted_df.select("defaulted", "age").rdd.map(tuple).glom().collect()
    fail_if_called(monkeypatch, type(df), "sortWithinPartitions")
    with packed_rows(df, "key", encoding, 5, F.lit(0)) as packed:
        assert [
            list(zip(labels, ages)) for labels, _, ages in packed.blocks.collect()
        ] == expected


def test_categorical_codes_are_packed_into_shared_columns(spark):
    vocab_sizes = [1, 255, 256, *[7] * 20]
    encoding = Encoding(
        [], {f"c{n}": list(map(str, range(size))) for n, size in enumerate(vocab_sizes)}
    )
    exprs = (
        f"string((id + {n}) % {size + 1} - 1) AS c{n}"
        for n, size in enumerate(vocab_sizes)
    )
    packed_table = (
        spark.range(300).selectExpr(*exprs).select(*encoding.columns()).toArrow()
    )
    assert packed_table.num_columns == 2
    expected = [(np.arange(300) + n) % (size + 1) for n, size in enumerate(vocab_sizes)]
    assert np.array_equal(encoding.lines(packed_table.columns), expected)


def test_grouped_logistic_loss_and_derivatives_match_per_row_computation():
    rng = np.random.default_rng(5)
    encoding = Encoding([], {f"c{n}": ["yes"] for n in range(70)})
    labels, *feature_cols = rng.integers(2, size=(71, 500), dtype=np.uint8)
    feature_cols[4:] = [feature_cols[4]] * 66
    weights = rng.normal(size=71) / 9
    design_matrix = np.array([*feature_cols, np.ones(500)])
    probs = 1 / (1 + np.exp(-weights @ design_matrix))
    actual = large_logistic._compute_loss_and_derivatives(
        encoding, encoding, weights, [labels, labels, *feature_cols]
    )
    assert actual[:-2] == pytest.approx(
        design_matrix * probs * (1 - probs) @ design_matrix.T
    )
    assert actual[-2] == pytest.approx(design_matrix @ (probs - labels))
    assert actual[-1, 0] == pytest.approx(
        -np.log(np.where(labels, probs, 1 - probs)).sum()
    )


def test_histogram_subtraction_scans_only_smaller_sibling_nodes(monkeypatch):
    rng = np.random.default_rng(3)
    codes = rng.integers(8, size=(3, 300), dtype=np.uint8)
    labels = (codes[0] * rng.random(300) > 3).astype(np.uint8)
    sample_weights = rng.poisson(size=300)
    split_features, split_bins = np.array(
        [(n, code) for n in range(3) for code in range(1, 8)]
    ).T
    splits = tree_nodes.Splits(
        3, split_features, split_features, split_bins, np.full(21, 31), split_bins
    )
    rows = tree_nodes.Rows(splits, codes, labels)
    tree = tree_nodes.leaves(1, 0)
    histograms = None
    scanned_weights = []
    original_tally = tree_nodes.FeatureBundle.tally
    monkeypatch.setattr(
        tree_nodes.FeatureBundle,
        "tally",
        lambda *args: scanned_weights.append(args[3]) or original_tally(*args),
    )
    for depth in range(5):
        level = tree_nodes.Level(tree, splits, 2, rng)
        histograms = level.all_tallies(
            level.smaller_tallies(rows, sample_weights), histograms
        )
        assert scanned_weights[-1].sum() <= sample_weights.sum() / (2 if depth else 1)
        assert np.array_equal(
            level.offered_sums(histograms), level.sums(rows, sample_weights)
        )
        tree = level.grown(level.offered_sums(histograms))
    assert tree["depth"][-1] == 5 and (tree["split"][tree["depth"] < 4] < 0).any()


def test_forest_is_identical_without_histogram_caching(loans, monkeypatch):
    monkeypatch.setattr(large_trees, "_MAX_KEPT_TALLIES", 200)
    actual = trees(loans, random_forest(3, 6))
    monkeypatch.setattr(large_trees, "_MAX_KEPT_TALLIES", 0)
    assert actual == trees(loans, random_forest(3, 6))


def test_early_boosting_rounds_do_not_recache_rows(loans, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(large_trees, "cached", lambda _: pytest.fail("cached again"))
        actual = trees(loans, boosted_trees(3, 2))
    monkeypatch.setattr(large_trees, "_FEW_TREES", 0)
    assert actual == trees(loans, boosted_trees(3, 2))


@pytest.mark.parametrize("columns", [["income"], ["loan_purpose", "education"]])
def test_scoring_combined_arrow_batches_preserves_row_alignment(
    loans, columns, setting
):
    learners = {"lr": logistic_regression(), "rf": random_forest(2, 2)}
    fitted = fit_in_blocks(loans, learners, FEATURES.only(columns))
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    actual = scores(fitted, loans)
    expected = scores(as_mllib_models(fitted), loans)
    for column in ("lr_prob", "rf_prob"):
        assert list(actual[column]) == pytest.approx(list(expected[column]), abs=1e-14)
