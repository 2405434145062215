"""Tests comparing tree models trained on binned blocks with their MLlib equivalents."""

from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from creditloom.models.importance import Importances
from creditloom.models.large_trees import tree_families
from creditloom.models.learners import (
    boosted_trees,
    decision_tree,
    logistic_regression,
    random_forest,
)
from creditloom.models.preparation import FeatureSet
from creditloom.models.serving import load_model
from creditloom.models.training import fit_models
from creditloom.plans.training.classifiers import train_random_forest
from tests.brute_force import pairwise_auc

FEATURES = FeatureSet(("income", "age", "loan_term"), ("loan_purpose", "education"))


def make_synthetic_loans(spark, count):
    """Generate loans with nulls, tied values, a constant column and a high-cardinality category."""
    rng = np.random.default_rng(7)
    income = rng.normal(size=count)
    age = rng.integers(20, 70, count).clip(30)
    purpose = rng.integers(40, size=count)
    education_level = rng.integers(3, size=count)
    log_odds = -1 - income + (age < 35) + 3 * (purpose % 13 == 0) - education_level / 2
    columns = {
        "record_id": np.arange(count),
        "income": np.where(rng.random(count) < 0.05, np.nan, income),
        "age": age,
        "loan_term": 36,
        "loan_purpose": [f"#{n}" for n in purpose],
        "education": np.array(["Master", "Bachelor", None])[education_level],
        "defaulted": (rng.logistic(size=count) < log_odds).astype("int32"),
    }
    return spark.createDataFrame(pa.Table.from_pandas(pd.DataFrame(columns)))


@pytest.fixture(scope="module")
def loans(spark):
    return make_synthetic_loans(spark, 3000)


def fail_on_mllib_tree_fit(monkeypatch):
    for estimator_cls in (DecisionTreeRegressor, RandomForestRegressor, GBTClassifier):
        monkeypatch.setattr(
            estimator_cls, "_fit", lambda *_: pytest.fail("fitted row by row")
        )


@contextmanager
def in_blocks():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("creditloom.models.training.MIN_BINNED_ROWS", 0)
        patch.setattr("creditloom.models.binning._MIN_ROWS_PER_BLOCK", 1500)
        fail_on_mllib_tree_fit(patch)
        yield


def fit_in_blocks(loans, learners, features=FEATURES):
    with in_blocks():
        return fit_models(loans, features, learners)


def scores(fitted, loans):
    return fitted.score(loans).toPandas().set_index("record_id").sort_index()


def shape(model):
    return model.toDebugString.partition("\n")[2]


def test_large_input_trains_servable_forest_without_mllib_fit(
    spark, loans, tmp_path, monkeypatch
):
    fail_on_mllib_tree_fit(monkeypatch)
    replica_ids = F.explode(
        F.sequence(F.col("record_id") * 90, F.col("record_id") * 90 + 89)
    )
    fitted = fit_models(
        loans.withColumn("record_id", replica_ids), FEATURES, {"rf": random_forest(20)}
    )
    assert fitted.train_rows == 270_000 and fitted.models["rf"].getNumTrees == 20
    assert max(tree.depth for tree in fitted.models["rf"].trees) == 5
    scored = scores(fitted, loans)
    assert scored.rf_prob.mean() == pytest.approx(scored.defaulted.mean(), abs=0.002)
    fitted.for_serving("rf").save(spark, str(tmp_path))
    assert list(scores(load_model(spark, str(tmp_path)), loans).p_default) == list(
        scored.rf_prob
    )


def test_binned_forest_approximates_mllib_forest(loans):
    learners = {"rf": random_forest(300, 4)}
    fits = fit_in_blocks(loans, learners), fit_models(loans, FEATURES, learners)
    binned, mllib = (scores(fitted, loans) for fitted in fits)
    assert binned.rf_prob.corr(mllib.rf_prob) > 0.98
    expected_auc = pairwise_auc(mllib.defaulted, mllib.rf_prob)
    assert pairwise_auc(binned.defaulted, binned.rf_prob) == pytest.approx(
        expected_auc, abs=0.01
    )
    binned, mllib = (
        fitted.models["rf"].featureImportances.toArray() for fitted in fits
    )
    assert binned == pytest.approx(mllib, abs=0.08)


def test_binned_forest_is_independent_of_partitioning_and_row_order(loans):
    layouts = loans, loans.repartition(5).sortWithinPartitions(F.desc("income"))
    first, second = (fit_in_blocks(df, {"rf": random_forest(4, 2)}) for df in layouts)
    assert shape(first.models["rf"]) == shape(second.models["rf"])


def test_unsupported_tree_params_fall_back_to_mllib(spark):
    learners = {
        "leaves": decision_tree().setMinInstancesPerNode(50),
        "subset": random_forest().setFeatureSubsetStrategy("all"),
        "bins": boosted_trees().setMaxBins(64),
        "plain": random_forest(),
    }
    assert [list(family) for family in tree_families(learners)] == [["plain"]]


def test_forests_fitted_as_grid_match_individual_fits(loans):
    grid = {"wide": random_forest(6, 2), "deep": random_forest(3, 4)}
    assert len(tree_families(grid)) == 1
    grid_models = fit_in_blocks(loans, grid).models
    for name, learner in grid.items():
        assert shape(grid_models[name]) == shape(
            fit_in_blocks(loans, {name: learner}).models[name]
        )


def test_binned_gbt_matches_mllib_probabilities(loans):
    learners = {"gbt": boosted_trees(4, 3)}
    expected = scores(fit_models(loans, FEATURES, learners), loans).gbt_prob
    actual = scores(fit_in_blocks(loans, learners), loans).gbt_prob
    assert list(actual) == pytest.approx(list(expected), abs=1e-12)


def test_models_sharing_initial_trees_or_levels_match_mllib(loans):
    learners = {
        "short": boosted_trees(2, 2),
        "long": boosted_trees(3, 2),
        "stumps": boosted_trees(2, 1),
        "shallow": decision_tree(2),
        "deep": decision_tree(4),
    }
    assert len(tree_families(learners)) == 3
    expected = scores(fit_models(loans, FEATURES, learners), loans)
    actual = scores(fit_in_blocks(loans, learners), loans)
    pd.testing.assert_frame_equal(actual, expected, rtol=0, atol=1e-12)


def test_deep_binned_tree_matches_mllib_probabilities(loans):
    learners = {"dt": decision_tree(10)}
    noisy_label = (
        F.col("defaulted") + (F.xxhash64("record_id", "copy") % 5 == 0).cast("int")
    ) % 2
    df = loans.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(2))))
    df = df.withColumns({"defaulted": noisy_label, "income": F.round("income")})
    features = FeatureSet(("income",), ("education",))
    expected = scores(fit_models(df, features, learners), df).dt_prob
    actual = scores(fit_in_blocks(df, learners, features), df).dt_prob
    assert list(actual) == pytest.approx(list(expected), abs=1e-12)


@pytest.mark.parametrize(
    "condition, features",
    [("defaulted = 0", FEATURES), ("true", FeatureSet(("loan_term",)))],
)
def test_constant_label_or_features_produce_single_node_trees(
    loans, condition, features
):
    learners = {"dt": decision_tree(), "rf": random_forest(3), "gbt": boosted_trees(2)}
    df = loans.where(condition).withColumn("record_id", F.lit(None).cast("bigint"))
    fitted = fit_in_blocks(df, learners, features)
    tree, forest, boosted = fitted.models.values()
    assert (tree.numNodes, forest.totalNumNodes, boosted.totalNumNodes) == (1, 3, 2)
    scored = fitted.score(df).toPandas()
    assert np.allclose(scored.dt_prob, scored.defaulted.mean())


def test_fits_linear_and_binned_models_together(loans):
    learners = {
        "gbt": boosted_trees(2, 2),
        "lr": logistic_regression(5),
        "rf": random_forest(9, 2),
    }
    fitted = fit_in_blocks(loans, learners)
    assert list(fitted.models) == list(learners)
    actual = scores(fitted, loans)
    expected = scores(fit_models(loans, FEATURES, learners), loans)
    for column in ("lr_prob", "gbt_prob"):
        assert list(actual[column]) == pytest.approx(list(expected[column]), abs=1e-9)
    assert actual.rf_prob.mean() == pytest.approx(actual.defaulted.mean(), abs=0.02)


def test_100_tree_binned_forest_reaches_expected_holdout_auc(spark, medium_dir):
    with in_blocks():
        scored = train_random_forest(spark, medium_dir).toPandas()
    train = scored.query("split == 'train'")
    test = scored.query("split == 'test'")
    assert train.p_default.mean() == pytest.approx(train.defaulted.mean(), abs=0.002)
    assert 0.72 < pairwise_auc(test.defaulted, test.p_default) < 0.92


def test_binned_importances_select_same_features_as_mllib(loans):
    expected = Importances.of(loans, FEATURES)
    with in_blocks():
        actual = Importances.of(loans, FEATURES)
    assert (
        actual.selected()
        == expected.selected()
        == ["income", "age", "loan_purpose", "education"]
    )
    assert actual.shares == pytest.approx(expected.shares, abs=0.1)
    assert sum(actual.shares.values()) == pytest.approx(1)
