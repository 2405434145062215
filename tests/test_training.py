"""Test trained models against single-machine reference fits and on held-out loans."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from creditloom.functions.verdicts import is_labelled
from creditloom.models.learners import decision_tree, logistic_regression, random_forest
from creditloom.models.preparation import NUMERIC_FEATURES, FeatureSet, Summary
from creditloom.models.training import fit_models
from creditloom.plans.training import (
    classifiers,
    coefficients,
    comparisons,
    production,
    selection,
    tuning,
)
from creditloom.schema import (
    CATEGORICALS,
    FORM_CATEGORICALS,
    NUMERICS,
    REQUIRED_NUMERICS,
)
from creditloom.sources.store import Store
from creditloom.sources.tables import read_table_at, read_table, table_path
from tests import brute_force, made_up
from tests.brute_force import (
    is_rate_within_tolerance,
    read_labelled_loans,
    log_loss,
    logistic,
    pairwise_auc,
)

NUMERIC_COLUMNS = list(NUMERICS)
CONFUSION_MATRIX_COLUMNS = ["true_pos", "false_pos", "false_neg", "true_neg"]


def to_pandas_by_record_id(df):
    return df.toPandas().set_index("record_id").sort_index()


def standardize(features):
    return ((features - features.mean()) / features.std()).fillna(0)


def compute_holdout_auc(scored, score_col="p_default"):
    test = scored[scored.split == "test"]
    return pairwise_auc(test.defaulted, test[score_col])


def test_logistic_fit_matches_reference_on_standardized_and_raw_scales(
    spark, loans_dir
):
    loans = read_labelled_loans(loans_dir).dropna(subset=NUMERIC_COLUMNS)
    features = standardize(loans[NUMERIC_COLUMNS])
    expected_weights = brute_force.fit_logistic(features, loans.defaulted)
    report = coefficients.fit_logistic(spark, loans_dir).toPandas()
    assert list(report.term) == ["intercept", *NUMERIC_COLUMNS]
    assert list(report.coefficient) == pytest.approx(expected_weights, abs=1e-3)
    probabilities = logistic(features, report.coefficient)
    assert logistic(loans[NUMERIC_COLUMNS], report.raw_coefficient) == pytest.approx(
        probabilities
    )
    assert set(report.train_rows) == {len(loans)}
    assert list(report.log_loss) == pytest.approx(
        [log_loss(loans.defaulted, probabilities)] * 10
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_ridge_fits_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    loans = read_labelled_loans(data_dir).dropna(subset=NUMERIC_COLUMNS)
    features = standardize(loans[NUMERIC_COLUMNS])
    report = coefficients.fit_ridge_logistic(spark, data_dir).toPandas()
    assert set(report.penalty) == {0.01, 0.1}
    for penalty, terms in report.groupby("penalty"):
        expected_weights = brute_force.fit_logistic(features, loans.defaulted, penalty)
        expected_objective = log_loss(
            loans.defaulted, logistic(features, expected_weights)
        )
        expected_objective += penalty / 2 * sum(expected_weights[1:] ** 2)
        assert list(terms.coefficient) == pytest.approx(expected_weights, abs=1e-3)
        assert list(terms.objective) == pytest.approx([expected_objective] * 10)


def test_saved_model_is_logit_linear_in_imputed_features_and_near_optimal(
    spark, loans_dir
):
    silver = brute_force.read(loans_dir).dropna(subset=list(REQUIRED_NUMERICS))
    means = silver[NUMERIC_COLUMNS].mean()
    fill_values = (
        np.trunc(means).to_dict() | means[["interest_rate", "dti_ratio"]].to_dict()
    )
    loans = (
        read_labelled_loans(loans_dir)
        .dropna(subset=list(REQUIRED_NUMERICS))
        .fillna(fill_values)
    )
    scored = to_pandas_by_record_id(production.train_and_save_model(spark, loans_dir))
    assert list(scored.index) == list(loans.index)
    assert (scored.prediction == (scored.p_default > 0.5)).all()
    assert brute_force.is_logit_linear_in(loans[NUMERIC_COLUMNS], scored.p_default)

    train = scored[scored.split == "train"]
    features = standardize(loans.loc[train.index, NUMERIC_COLUMNS])
    optimal_probs = logistic(
        features, brute_force.fit_logistic(features, train.defaulted)
    )
    assert log_loss(train.defaulted, train.p_default) < 1.005 * log_loss(
        train.defaulted, optimal_probs
    )


def test_reloaded_model_approximates_reference_scores_on_raw_forms(spark, loans_dir):
    loans = read_labelled_loans(loans_dir)
    forms = brute_force.read(loans_dir, "form_applications").drop_duplicates(
        "submission_id"
    )
    forms = forms.sort_values("submission_id")
    mean = loans[NUMERIC_COLUMNS].mean()
    stddev = loans[NUMERIC_COLUMNS].fillna(mean).std()

    def encode(pdf):
        one_hot = pd.get_dummies(
            pdf[list(FORM_CATEGORICALS)].fillna("Unknown"), dtype=float
        )
        return ((pdf[NUMERIC_COLUMNS] - mean) / stddev).fillna(0).join(one_hot)

    train_features = encode(loans)
    weights = brute_force.fit_logistic(train_features, loans.defaulted, penalty=1e-7)
    expected = logistic(
        encode(forms).reindex(columns=train_features.columns, fill_value=0), weights
    )
    scored = (
        production.model_reload_parity(spark, loans_dir)
        .orderBy("submission_id")
        .toPandas()
    )
    assert list(scored.submission_id) == list(forms.submission_id)
    assert (scored.p_before == scored.p_after).all()
    assert np.abs(scored.p_after - expected).mean() < 0.01


def test_saved_model_replaces_previous_version_and_uses_only_mllib_stages(
    spark, small_dir, odd_dir, tmp_path
):
    production.train_form_model(spark, table_path(small_dir, "loans"), str(tmp_path))
    latest_model = production.train_form_model(
        spark, table_path(odd_dir, "loans"), str(tmp_path)
    )
    loaded = PipelineModel.load(Store(spark, str(tmp_path)).latest().path("pipeline"))
    assert all(
        type(stage).__module__.startswith("pyspark.ml") for stage in loaded.stages
    )
    assert (
        loaded.stages[-1].coefficients == latest_model.pipeline.stages[-1].coefficients
    )


@pytest.mark.parametrize(
    "query, least_auc",
    [
        (classifiers.train_decision_tree, 0.58),
        (classifiers.train_random_forest, 0.72),
        (classifiers.train_boosted_trees, 0.72),
    ],
)
def test_tree_model_holdout_auc_is_in_expected_range(
    spark, loans_dir, query, least_auc
):
    scored = to_pandas_by_record_id(query(spark, loans_dir))
    assert list(scored.index) == list(read_labelled_loans(loans_dir).index)
    assert scored.p_default.between(0, 1).all()
    assert (scored.prediction == (scored.p_default > 0.5)).all()
    assert least_auc < compute_holdout_auc(scored) < 0.92


def test_tree_probability_equals_leaf_default_rate(spark, small_dir):
    train = to_pandas_by_record_id(
        classifiers.train_decision_tree(spark, small_dir)
    ).query("split == 'train'")
    default_rates = train.groupby("p_default").defaulted.mean()
    assert list(default_rates) == pytest.approx(list(default_rates.index), abs=1e-12)


def test_decision_tree_matches_gini_tree_predictions_with_more_leaves(
    spark, learnable_dir
):
    loans = read_table(spark, learnable_dir, "loans").where(
        is_labelled() & (F.col("age") < 50)
    )
    custom_tree = decision_tree(max_depth=4)
    gini_tree = DecisionTreeClassifier(
        featuresCol=custom_tree.getFeaturesCol(),
        labelCol="defaulted",
        probabilityCol="_probability",
        maxDepth=4,
    )
    fitted = fit_models(
        loans, NUMERIC_FEATURES, {"ours": custom_tree, "gini": gini_tree}
    )
    scored = fitted.score(loans).toPandas()
    assert ((scored.ours_prob > 0.5) == (scored.gini_prob > 0.5)).all()
    assert np.allclose(
        scored.groupby("gini_prob").ours_prob.transform("mean"), scored.gini_prob
    )
    assert scored.ours_prob.nunique() > scored.gini_prob.nunique() > 1


def test_ensemble_averages_three_models_per_loan(spark, loans_dir):
    scored = to_pandas_by_record_id(classifiers.train_ensemble(spark, loans_dir))
    member_cols = ["lr_prob", "rf_prob", "gbt_prob"]
    assert list(scored.index) == list(read_labelled_loans(loans_dir).index)
    assert is_rate_within_tolerance(scored.split == "train", 0.7)
    assert np.allclose(scored.ensemble_prob, scored[member_cols].mean(axis=1))
    assert (scored.ensemble_prediction == (scored.ensemble_prob >= 0.5)).all()
    assert all(
        0.68 < compute_holdout_auc(scored, name) < 0.92
        for name in [*member_cols, "ensemble_prob"]
    )


def test_four_model_comparison_uses_same_test_set(spark, loans_dir):
    report = (
        comparisons.four_model_comparison(spark, loans_dir)
        .toPandas()
        .set_index("model_name")
    )
    assert sorted(report.index) == ["dt", "gbt", "lr", "rf"]
    assert report.test_rows.nunique() == 1
    assert (report[CONFUSION_MATRIX_COLUMNS].sum(axis=1) == report.test_rows).all()
    assert (
        report.roc_auc.drop("dt").between(0.72, 0.92).all()
        and report.roc_auc["dt"] > 0.58
    )


def test_overfitting_is_highest_for_deep_tree_and_low_for_logistic_regression(
    spark, loans_dir
):
    report = (
        comparisons.overfitting_by_family(spark, loans_dir)
        .toPandas()
        .set_index("model_name")
    )
    assert np.allclose(report.auc_gap, report.train_auc - report.test_auc)
    assert report.auc_gap.idxmax() == "dt" and abs(report.auc_gap["lr"]) < 0.05


def test_class_balancing_improves_recall_without_resampling_test_set(spark, loans_dir):
    report = (
        comparisons.compare_class_balancing(spark, loans_dir)
        .toPandas()
        .set_index("strategy")
    )
    baseline = report.loc["none"]
    balanced = report.loc[["oversample", "undersample"]]
    assert (balanced.train_defaults / balanced.train_repaid).between(0.85, 1.15).all()
    assert report.train_repaid["oversample"] == baseline.train_repaid
    assert report.train_defaults["undersample"] == baseline.train_defaults
    test_rows = (
        len(read_labelled_loans(loans_dir))
        - baseline.train_defaults
        - baseline.train_repaid
    )
    assert (report[CONFUSION_MATRIX_COLUMNS].sum(axis=1) == test_rows).all()
    assert (balanced.default_recall > 2 * baseline.default_recall).all()
    assert report.roc_auc.between(0.72, 0.92).all()


def test_feature_importance_ranks_predictive_features_higher(spark, loans_dir):
    report = (
        selection.feature_importance(spark, loans_dir)
        .toPandas()
        .set_index("feature_name")
    )
    rank = report.importance_rank
    assert (
        list(rank) == list(range(1, 12)) and report.importance.is_monotonic_decreasing
    )
    assert report.importance.sum() == pytest.approx(1)
    assert rank["credit_utilization"] <= 3
    assert rank["dti"] < min(rank["has_mortgage"], rank["has_dependents"])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_final_vectors_contain_exactly_the_selected_features(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    loans = read_labelled_loans(data_dir).dropna(
        subset=["dti_ratio", "credit_score", "loan_term"]
    )
    slots = {
        "dti": [loans.dti_ratio],
        "credit_utilization": [loans.credit_score / 850],
        "loan_term": [loans.loan_term],
    }
    for name in CATEGORICALS:
        values = loans[name].fillna("Unknown")
        ranked = sorted(
            (-count, value) for value, count in values.value_counts().items()
        )
        slots[name] = [values == value for _, value in ranked[:-1]]

    result = to_pandas_by_record_id(selection.select_features(spark, data_dir))
    selected = [
        name
        for name, importance in zip(slots, result.importances.iloc[0])
        if importance > 0.001
    ]
    assert {tuple(names) for names in result.selected_features} == {tuple(selected)}
    assert {"dti", "credit_utilization"} <= set(selected)
    expected = np.column_stack([slot for name in selected for slot in slots[name]])
    assert np.array_equal(np.stack(result.final_features), expected)


def test_study_reports_every_step_and_flags_best_model(spark, loans_dir, tmp_path):
    reports = selection.run_study(spark, table_path(loans_dir, "loans"), str(tmp_path))
    row_counts = [
        reports.read(name).count() for name in ("summary", "nulls", "correlations")
    ]
    assert row_counts == [18, 18, 16] and reports.read("duplicates").count() > 0
    importances = reports.read("importances").collect()
    expected_features = {
        row.feature_name for row in importances if row.importance > 0.001
    }
    models = reports.read("models").toPandas().set_index("model_name")
    assert sorted(models.index) == ["ensemble", "gbt", "lr", "rf"]
    assert all(set(features) == expected_features for features in models.features)
    assert models.row_count.nunique() == 1 and models.roc_auc.between(0.66, 0.92).all()
    assert list(models.index[models.is_best]) == [models.roc_auc.idxmax()]
    assert (
        models.positives / models.row_count < 0.2
    ).all(), "test loans must not be oversampled"


def test_forest_tuning_evaluates_only_best_model_on_test_set(spark, loans_dir):
    report = tuning.tune_forest_holdout(spark, loans_dir).toPandas()
    assert list(zip(report.num_trees, report.max_depth)) == [
        (50, 5),
        (50, 10),
        (100, 5),
        (100, 10),
    ]
    fractions = report[["fit_rows", "validation_rows", "test_rows"]] / len(
        read_labelled_loans(loans_dir)
    )
    assert np.allclose(fractions, [0.56, 0.14, 0.3], atol=0.02) and np.allclose(
        fractions.sum(axis=1), 1
    )
    assert list(report.index[report.is_best]) == [report.validation_auc.idxmax()]
    assert (report.test_auc.between(0.68, 0.92) == report.is_best).all()
    assert report.validation_auc.between(0.68, 0.92).all()


def test_cross_validation_holds_out_every_loan_once(spark, loans_dir):
    report = tuning.cross_validate_models(spark, loans_dir).toPandas()
    assert set(report.model_name) == {"lr", "rf", "gbt"}
    assert report.fold_auc.between(0.68, 0.92).all()
    for _, folds in report.groupby("model_name"):
        assert list(folds.fold_no) == [0, 1, 2, 3, 4]
        assert folds.fold_rows.sum() == len(read_labelled_loans(loans_dir))
        assert np.allclose(folds.mean_auc, folds.fold_auc.mean())


def test_grid_search_evaluates_only_best_overall_model_on_test_set(spark, loans_dir):
    report = tuning.grid_search_cv(spark, loans_dir).toPandas()
    assert list(report.setting) == [3, 5, 5, 10, 0.01, 0.1, 50, 100]
    fold_aucs = np.stack(report.fold_aucs)
    assert (
        fold_aucs.shape == (8, 3) and 0.65 < fold_aucs.min() and fold_aucs.max() < 0.92
    )
    assert np.allclose(report.mean_auc, fold_aucs.mean(axis=1))
    assert list(report.index[report.is_best]) == [report.mean_auc.idxmax()]
    assert (report.test_auc.between(0.65, 0.92) == report.is_best).all()


@pytest.mark.parametrize(
    "query, rows",
    [
        (comparisons.compare_class_balancing, 3),
        (comparisons.four_model_comparison, 4),
        (selection.model_selection_study, 4),
        (selection.feature_importance, 11),
    ],
)
def test_training_reports_handle_edge_case_loans(spark, odd_dir, query, rows):
    report = query(spark, odd_dir).toPandas()
    if "roc_auc" in report:
        pair_counts = (report.true_pos + report.false_neg) * (
            report.true_neg + report.false_pos
        )
        assert (report.pop("roc_auc").between(0, 1) == (pair_counts > 0)).all()
    assert len(report) == len(report.dropna()) == rows


def test_evaluate_reports_every_model_on_empty_test_set(spark, odd_dir):
    loans = read_table(spark, odd_dir, "loans").where(is_labelled())
    fitted = fit_models(
        loans, NUMERIC_FEATURES, {"lr": logistic_regression(max_iter=1)}
    )
    report = fitted.evaluate(loans.where("false"))
    actual = report.select("model_name", "row_count", "true_pos", "roc_auc").collect()
    assert actual == [("lr", 0, 0, None)]


def test_ensemble_scores_all_labelled_edge_case_loans(spark, odd_dir):
    scored = to_pandas_by_record_id(classifiers.train_ensemble(spark, odd_dir))
    assert list(scored.index) == list(read_labelled_loans(odd_dir).index)
    assert scored.ensemble_prob.between(0, 1).all()


def test_forest_is_deterministic_across_parallelism_levels(
    spark, medium_dir, monkeypatch
):
    loans = read_table(spark, medium_dir, "loans").where(is_labelled())
    replica_id = F.explode(
        F.sequence(F.col("record_id") * 3, F.col("record_id") * 3 + 2)
    )
    replicated_df = loans.withColumn("record_id", replica_id)
    features = FeatureSet(NUMERICS, ("loan_purpose",))
    results = []
    for cores in (2, 8):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        repartitioned_df = replicated_df.repartition(cores).sortWithinPartitions(
            F.desc("income")
        )
        fitted = fit_models(repartitioned_df, features, {"rf": random_forest(trees=5)})
        assert fitted.train_rows > 40_000
        probabilities = to_pandas_by_record_id(fitted.score(loans)).rf_prob
        results.append(
            [*fitted.models["rf"].featureImportances.toArray(), *probabilities]
        )
    assert results[0] == results[1]


def test_rare_categories_are_encoded_up_to_vocabulary_size_limit(
    spark, tmp_path, monkeypatch
):
    rows = [
        made_up.make_loan(record_id=n, loan_purpose=f"#{n}", defaulted=n % 2)
        for n in range(2000)
    ]
    loans = read_table_at(
        spark, made_up.append_data_file(tmp_path, "loans", rows), "loans"
    )
    features = FeatureSet(("credit_score",), ("loan_purpose",), drop_last=False)
    fitted = fit_models(loans, features, {"lr": logistic_regression(max_iter=3)})
    assert len(fitted.preparation.slot_sources) == 1 + 2000
    scored = to_pandas_by_record_id(fitted.score(loans))
    assert ((scored.lr_prob > 0.5) == (scored.defaulted == 1)).all()

    monkeypatch.setattr("creditloom.models.preparation.MAX_VOCABULARY_BYTES", 10_000)
    with pytest.raises(ValueError, match="too many for a model"):
        fit_models(loans, features, {"lr": logistic_regression()})


def test_merged_partial_summaries_match_full_summary(spark, odd_dir):
    loans = read_table(spark, odd_dir, "loans")
    features = FeatureSet(NUMERICS, CATEGORICALS)
    expected = Summary.of(loans, features)
    merged = sum(
        Summary.by_part(loans, features, F.col("record_id") % 3).values(), Summary()
    )
    assert (merged.rows, merged.categories) == (expected.rows, expected.categories)
    for name in NUMERICS:
        assert vars(merged.moments[name]) == pytest.approx(vars(expected.moments[name]))


def test_single_class_training_predicts_only_that_class(spark, tmp_path):
    repaid = [
        r | {"record_id": n, "defaulted": 0}
        for n, r in enumerate(made_up.make_random_loans(30))
    ]
    scored = classifiers.train_ensemble(
        spark, made_up.write_tables(tmp_path, {"loans": repaid})
    )
    assert [row.ensemble_prediction for row in scored.collect()] == [0] * 30


@pytest.mark.parametrize(
    "query", [classifiers.train_decision_tree, production.train_and_save_model]
)
def test_training_without_labelled_loans_raises_value_error(spark, empty_dir, query):
    with pytest.raises(ValueError, match="no labelled rows"):
        query(spark, empty_dir)
