"""Fitting, scoring and measuring from packed blocks, against the same work done row by row."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from creditloom.models import training, tree_nodes
from creditloom.models.large_logistic import is_solvable
from creditloom.models.learners import (
    boosted_trees,
    decision_tree,
    logistic_regression,
    random_forest,
)
from creditloom.models.serving import TrainedModel, load_model
from creditloom.models.training import FittedModels, evaluate_scored, fit_models
from creditloom.models.validation import cross_validate, evaluate_on_holdout
from creditloom.operators import metrics
from creditloom.operators.sampling import oversample, with_folds
from tests.test_large_trees import (
    FEATURES,
    fit_in_blocks,
    in_blocks,
    make_synthetic_loans,
    scores,
)


@pytest.fixture(scope="module")
def loans(spark):
    return make_synthetic_loans(spark, 3000)


@pytest.fixture(scope="module")
def strangers(loans):
    """Return synthetic loans with feature values not seen during training."""
    record_id = F.col("record_id")
    income = F.when(record_id % 7 == 0, float("inf")).when(
        record_id % 7 > 1, F.col("income") * 3
    )
    purpose = F.when(record_id % 5 == 0, "unseen").when(
        record_id % 5 > 1, F.col("loan_purpose")
    )
    return loans.withColumns({"income": income, "loan_purpose": purpose})


def fail_if_called(monkeypatch, target, name):
    monkeypatch.setattr(target, name, lambda *_: pytest.fail("done row by row"))


def as_mllib_models(fitted):
    return FittedModels(fitted.preparation, fitted.models)


def test_bundled_histograms_of_deep_bagged_tree_match_per_node_counts():
    rng = np.random.default_rng(3)
    bin_counts = 32, 32, 5, 3, 2, 2
    codes = np.array(
        [rng.integers(num_bins, size=20_003) for num_bins in bin_counts], np.uint8
    )
    labels = rng.integers(2, size=20_003, dtype=np.uint8)
    weights = rng.poisson(size=20_003).astype(np.int32)
    column, first_bin = np.array(
        [(i, b) for i, n in enumerate(bin_counts) for b in range(1, n)]
    ).T
    splits = tree_nodes.Splits(
        6, column, column, first_bin, np.where(column < 3, 31, first_bin), first_bin
    )
    rows = tree_nodes.Rows(splits, codes, labels)
    tree = tree_nodes.leaves(1, 0)
    assert len(rows.bundles(0)) == 2
    for _ in range(11):
        level = tree_nodes.Level(tree, splits, 3, rng)
        tree = level.grown(level.sums(rows, weights))
    assert tree["depth"][-1] == 11

    node_masks = {0: np.ones(len(labels), bool)}
    for node_id, node in enumerate(tree):
        mask, split = node_masks[node_id], node["split"]
        assert list(node["sums"]) == [
            weights[mask].sum(),
            *[(weights * labels)[mask].sum()] * 2,
        ]
        if split >= 0:
            column_codes = codes[column[split]]
            right_mask = (first_bin[split] <= column_codes) & (
                column_codes <= splits.last[split]
            )
            node_masks |= {
                node["left"]: mask & ~right_mask,
                node["left"] + 1: mask & right_mask,
            }


def test_deep_forest_scores_match_mllib_without_vector_assembly(
    loans, strangers, monkeypatch
):
    fitted = fit_in_blocks(
        loans, {"deep": random_forest(3, 10), "wide": random_forest(4, 2)}
    )
    expected = scores(as_mllib_models(fitted), strangers)
    fail_if_called(monkeypatch, VectorAssembler, "_transform")
    assert scores(fitted, strangers).equals(expected)


def test_cross_validation_packs_rows_once_and_matches_separate_fits(loans, monkeypatch):
    learners = {"rf": random_forest(3, 2), "gbt": boosted_trees(2, 1)}
    df = with_folds(loans, "record_id", 3)
    calls = []
    original_pack = training.packed_rows
    monkeypatch.setattr(
        training,
        "packed_rows",
        lambda *args: calls.append(args) or original_pack(*args),
    )
    with in_blocks():
        fold_results = cross_validate(loans, FEATURES, learners, 3)
        assert len(calls) == 1
        for fold_no, fold_result in enumerate(fold_results):
            train_test_dfs = df.filter(f"fold_no != {fold_no}"), df.filter(
                f"fold_no = {fold_no}"
            )
            assert fold_result == evaluate_on_holdout(
                *train_test_dfs, FEATURES, learners
            )


def test_gbt_node_stats_equal_sum_of_child_stats(loans):
    for tree in fit_in_blocks(loans, {"gbt": boosted_trees(2, 3)}).fits["gbt"].trees:
        parents = tree[tree["split"] >= 0]
        child_sums = tree["sums"][parents["left"]] + tree["sums"][parents["left"] + 1]
        assert child_sums == pytest.approx(parents["sums"])
        count, total, sum_squares = tree["sums"].T
        assert (sum_squares >= total**2 / count - 1e-9).all()


def test_block_logistic_fit_converges_to_mllib_optimum(loans, strangers, monkeypatch):
    learners = {
        "free": logistic_regression(),
        "ridge": logistic_regression(penalty=0.1),
    }
    reference_learners = {
        name: learner.copy().setTol(1e-12) for name, learner in learners.items()
    }
    expected = scores(fit_models(loans, FEATURES, reference_learners), strangers)
    fail_if_called(monkeypatch, LogisticRegression, "_fit")
    actual = scores(fit_in_blocks(loans, learners), strangers)
    for column in ("free_prob", "ridge_prob"):
        assert list(actual[column]) == pytest.approx(list(expected[column]), abs=1e-6)


def test_solver_dependent_logistic_fits_fall_back_to_mllib(spark):
    unsupported = [
        logistic_regression(max_iter=10),
        logistic_regression().setTol(0.1),
        logistic_regression().setWeightCol("copies"),
        logistic_regression(penalty=0.1).setElasticNetParam(1.0),
    ]
    assert not any(is_solvable(learner, 9) for learner in unsupported)
    assert is_solvable(logistic_regression(), 9) and not is_solvable(
        logistic_regression(), 1000
    )


def test_ranking_scores_in_sorted_runs_gives_same_metrics(loans, monkeypatch):
    record_id = F.col("record_id")
    scored = loans.repartition(3).withColumns(
        {
            "fine_prob": F.when(record_id % 50 > 0, 1 / (1 + F.exp("income"))),
            "tied_prob": F.round(F.col("age") / 100, 1),
            "flat_prob": F.lit(0.5),
            "split": F.when(record_id < 20, "unlabelled").when(
                record_id % 3 > 0, "train"
            ),
            "defaulted": F.when(record_id >= 30, F.col("defaulted")),
        }
    )
    models = ["fine", "tied", "flat"]
    expected = evaluate_scored(scored, models, by=["split"]).collect()
    monkeypatch.setattr(metrics, "SCORES_PER_TASK", 800)
    fail_if_called(monkeypatch, metrics, "_sliced_tallies")
    actual = evaluate_scored(scored, models, by=["split"]).collect()
    assert set(actual) == set(expected) and len(actual) == 9


def test_all_model_families_score_in_one_batch_pass(loans, strangers, monkeypatch):
    learners = {
        "lr": logistic_regression(10),
        "dt": decision_tree(3),
        "rf": random_forest(3, 2),
        "gbt": boosted_trees(2, 2),
    }
    fitted = fit_in_blocks(loans, learners)
    expected = scores(as_mllib_models(fitted), strangers)
    fail_if_called(monkeypatch, VectorAssembler, "_transform")
    actual = scores(fitted, strangers)
    assert list(actual.columns) == list(expected.columns)
    for column in (f"{name}_prob" for name in learners):
        assert list(actual[column]) == pytest.approx(list(expected[column]), abs=1e-14)


@pytest.mark.parametrize("condition", ["true", "defaulted = 0", "defaulted = 1"])
def test_block_logistic_model_save_load_round_trip(
    spark, loans, tmp_path, condition, monkeypatch
):
    fail_if_called(monkeypatch, LogisticRegression, "_fit")
    df = loans.filter(condition)
    fitted = fit_in_blocks(df, {"lr": logistic_regression()})
    fitted.for_serving("lr").save(spark, str(tmp_path))
    scored = scores(fitted, df)
    served = scores(load_model(spark, str(tmp_path)), df)
    assert scored.lr_prob.mean() == pytest.approx(scored.defaulted.mean(), abs=1e-9)
    assert list(served.p_default) == pytest.approx(list(scored.lr_prob), abs=1e-14)


def test_block_logistic_fit_includes_all_oversampled_rows(loans, monkeypatch):
    balanced = oversample(loans, "record_id", "defaulted")
    reference_fit = fit_models(
        balanced, FEATURES, {"lr": logistic_regression().setTol(1e-12)}
    )
    fail_if_called(monkeypatch, LogisticRegression, "_fit")
    actual = scores(
        fit_in_blocks(balanced, {"lr": logistic_regression()}), loans
    ).lr_prob
    assert list(actual) == pytest.approx(
        list(scores(reference_fit, loans).lr_prob), abs=1e-6
    )


def test_in_memory_forest_matches_pipeline_without_vector_assembly(
    loans, strangers, monkeypatch
):
    model = fit_in_blocks(loans, {"rf": random_forest(5, 3)}).for_serving("rf")
    expected = scores(TrainedModel(model.pipeline), strangers)
    fail_if_called(monkeypatch, VectorAssembler, "_transform")
    assert scores(model, strangers).equals(expected)
