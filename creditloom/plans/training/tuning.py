"""Hyperparameter tuning with holdout validation and cross-validation."""

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.credit import credit_ratios
from creditloom.functions.verdicts import is_labelled
from creditloom.models.learners import (
    boosted_trees,
    decision_tree,
    ensemble_members,
    logistic_regression,
    random_forest,
)
from creditloom.models.preparation import NUMERIC_FEATURES, PROFILE_FEATURES, FeatureSet
from creditloom.models.validation import (
    select_best_learner,
    cross_validate,
    mean_auc,
    evaluate_on_holdout,
)
from creditloom.operators.sampling import (
    downsample_to_limit,
    get_train_test_splits,
    with_split,
    with_stratified_split,
)
from creditloom.plans.training.coefficients import RIDGE_PENALTIES
from creditloom.schema import LABEL
from creditloom.sources.tables import read_table, create_small_df

# (num_trees, max_depth) combinations. Ties go to the earlier, cheaper one.
FOREST_GRID = tuple(product((50, 100), (5, 10)))

# Model family -> (learner factory, hyperparameter name, candidate values), in order of preference.
FAMILY_GRID = {
    "dt": (decision_tree, "max_depth", (3, 5)),
    "gbt": (boosted_trees, "rounds", (5, 10)),
    "lr": (logistic_regression, "penalty", RIDGE_PENALTIES),
    "rf": (random_forest, "trees", (50, 100)),
}


def search_forests(
    train_df: DataFrame,
    test_df: DataFrame,
    features: FeatureSet,
    grid: Sequence[tuple[int, int]] = FOREST_GRID,
    max_rows: int | None = None,
) -> DataFrame:
    """Validate each forest on 20% of ``train_df``, then refit the best on all of it and test it.

    The search fits on the remaining 80%, or on a stratified sample of it if ``max_rows`` is set.
    """
    fit_df, validation_df = get_train_test_splits(
        with_split(train_df, "record_id", 0.8, purpose="validation")
    )
    params_by_name = {f"rf_{trees}_{depth}": (trees, depth) for trees, depth in grid}
    forests = {name: random_forest(*params) for name, params in params_by_name.items()}
    sample_df = downsample_to_limit(fit_df, "record_id", LABEL, max_rows)
    search_result = evaluate_on_holdout(sample_df, validation_df, features, forests)
    best_name = select_best_learner(search_result.roc_auc)
    test_result = evaluate_on_holdout(
        train_df, test_df, features, {best_name: forests[best_name]}
    )
    row_counts = (
        search_result.fit_rows,
        search_result.held_out_rows,
        test_result.held_out_rows,
    )
    return create_small_df(
        train_df.sparkSession,
        [
            (
                *params,
                *row_counts,
                search_result.roc_auc[name],
                name == best_name,
                test_result.roc_auc.get(name),
            )
            for name, params in params_by_name.items()
        ],
        "num_trees int, max_depth int, fit_rows bigint, validation_rows bigint, test_rows bigint, "
        "validation_auc double, is_best boolean, test_auc double",
    )


def search_families(
    train_df: DataFrame,
    test_df: DataFrame,
    features: FeatureSet,
    num_folds: int = 3,
    grid: Mapping[str, tuple[Callable, str, Sequence[float]]] = FAMILY_GRID,
) -> DataFrame:
    """Cross-validate every candidate in the grid on ``train_df``, then refit and test the best."""
    candidates, learners = {}, {}
    for family, (make_learner, param_name, values) in grid.items():
        for index, value in enumerate(values):
            candidates[f"{family}_{index}"] = (family, float(value))
            learners[f"{family}_{index}"] = make_learner(**{param_name: value})
    fold_results = cross_validate(train_df, features, learners, num_folds)
    mean_aucs = {name: mean_auc(fold_results, name) for name in learners}
    best_name = select_best_learner(mean_aucs)
    test_result = evaluate_on_holdout(
        train_df, test_df, features, {best_name: learners[best_name]}
    )

    def build_result_row(name: str) -> tuple:
        fold_aucs = [fold.roc_auc[name] for fold in fold_results]
        return (
            *candidates[name],
            fold_aucs,
            mean_aucs[name],
            name == best_name,
            test_result.roc_auc.get(name),
        )

    return create_small_df(
        train_df.sparkSession,
        map(build_result_row, candidates),
        "model_name string, setting double, fold_aucs array<double>, mean_auc double, "
        "is_best boolean, test_auc double",
    )


def _read_labelled_with_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "loans")
        .filter(is_labelled())
        .withColumns(credit_ratios())
    )


def tune_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation ROC AUC for four random forests and test ROC AUC for the best."""
    split_df = with_split(
        _read_labelled_with_ratios(spark, data_dir), "record_id", train_share=0.7
    )
    return search_forests(*get_train_test_splits(split_df), PROFILE_FEATURES)


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold and mean ROC AUC for the three ensemble members over five folds."""
    learners = ensemble_members()
    fold_results = cross_validate(
        _read_labelled_with_ratios(spark, data_dir), PROFILE_FEATURES, learners, 5
    )
    return create_small_df(
        spark,
        [
            (
                name,
                fold_no,
                fold.held_out_rows,
                fold.roc_auc[name],
                mean_auc(fold_results, name),
            )
            for name in learners
            for fold_no, fold in enumerate(fold_results)
        ],
        "model_name string, fold_no int, fold_rows bigint, fold_auc double, mean_auc double",
    )


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 3-fold ROC AUCs for four families at two settings each, and test AUC for the best."""
    split_df = with_stratified_split(
        read_table(spark, data_dir, "loans"), "record_id", LABEL
    )
    return search_families(*get_train_test_splits(split_df), NUMERIC_FEATURES)
