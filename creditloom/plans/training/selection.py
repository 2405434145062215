"""Feature selection by random forest importance, and the end-to-end model selection study."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.functions.credit import credit_ratios
from creditloom.functions.numbers import all_finite
from creditloom.functions.verdicts import is_labelled
from creditloom.models.importance import Importances
from creditloom.models.learners import ensemble_members
from creditloom.models.preparation import (
    CANDIDATE_FEATURES,
    PROFILE_FEATURES,
    FeatureSet,
)
from creditloom.models.training import (
    FittedModels,
    evaluate_scored,
    fit_models,
    scan_oversampled,
)
from creditloom.operators import profile
from creditloom.operators.cleaning import drop_outliers
from creditloom.operators.correlation import Correlations
from creditloom.operators.ensemble import ENSEMBLE, MEMBERS, with_ensemble
from creditloom.operators.keys import (
    UniquenessSplit,
    find_duplicate_keys,
    split_by_key_uniqueness,
)
from creditloom.operators.metrics import CONFUSION_COLUMNS
from creditloom.operators.sampling import oversample, get_train_test_splits, with_split
from creditloom.plans.features.cleaning import cleaned
from creditloom.schema import CATEGORICALS, LABEL, LOAN_COLUMNS, MAIN_NUMERICS
from creditloom.sources.store import Commit, Store
from creditloom.sources.tables import read_table_at, read_table, table_path
from creditloom.workspace import materialize, new_folder


def _select_and_fit(
    train_df: DataFrame, reports: Commit, max_rows: int | None
) -> tuple[FeatureSet, FittedModels]:
    """Select features and fit the ensemble members on oversampled training data.

    Drops highly correlated numerics, then low-importance features. Each step writes a report.
    """
    spark = train_df.sparkSession
    candidates = CANDIDATE_FEATURES
    correlations = Correlations.of(train_df, candidates.numerics)
    reports.write(correlations=correlations.to_frame(spark))
    non_redundant = candidates.only(
        set(candidates.columns) - set(correlations.redundant())
    )
    balanced_df = oversample(train_df, "record_id", LABEL)
    original_scan, (summary, pack) = scan_oversampled(balanced_df, non_redundant)
    importances = Importances.of(
        train_df, non_redundant, max_rows=max_rows, scanned=original_scan
    )
    reports.write(importances=importances.to_frame(spark))
    # A forest with no splits gives no basis for dropping features, so keep them all.
    features = non_redundant.only(importances.selected() or non_redundant.columns)
    return features, fit_models(
        balanced_df, features, ensemble_members(), summary=summary, pack=pack
    )


def _mark_best(model_metrics_df: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.orderBy(F.desc("roc_auc"), "model_name"))
    return model_metrics_df.withColumn("is_best", rank == 1)


def _write_input_reports(
    history: DataFrame, by_id: UniquenessSplit, reports: Commit
) -> None:
    reports.write(
        summary=profile.describe(history, LOAN_COLUMNS),
        nulls=profile.profile_nulls(history, LOAN_COLUMNS),
        duplicates=find_duplicate_keys(by_id.suspects, ["loan_id"], "record_id"),
    )


def run_study(
    spark: SparkSession,
    loans: str,
    output: str,
    rank_error: float = 0.0,
    max_rows: int | None = None,
) -> Commit:
    """Profile and clean the loans, select features, and compare three models and their ensemble.

    The 30% test split is held out before feature selection and minority class oversampling.
    Writes the ``summary``, ``nulls``, ``duplicates``, ``correlations``, ``importances`` and
    ``models`` tables. Medians are exact unless ``rank_error`` is nonzero, and importances use all
    training rows unless ``max_rows`` is set.
    """
    history = read_table_at(spark, loans, "loans")
    by_id = split_by_key_uniqueness(history, ["loan_id"])
    with Store(spark, output).commit() as reports, ThreadPoolExecutor(1) as pool:
        # No step depends on these reports, so run them concurrently on cores idle during cleaning.
        write_reports = inheritable_thread_target(spark)(_write_input_reports)
        reports_future = pool.submit(write_reports, history, by_id, reports)
        numeric_cols = (*MAIN_NUMERICS, "loan_term", "dti_ratio")
        imputed_df = cleaned(history, numeric_cols, rank_error, by_id)
        projected_df = materialize(
            imputed_df.select("record_id", LABEL, *numeric_cols, *CATEGORICALS),
            "cleaned",
        )
        clean_df = drop_outliers(projected_df, MAIN_NUMERICS, rank_error=rank_error)
        labelled_df = clean_df.filter(is_labelled()).withColumns(credit_ratios())
        train_df, test_df = get_train_test_splits(
            with_split(labelled_df, "record_id", train_share=0.7)
        )

        features, fitted = _select_and_fit(train_df, reports, max_rows)
        metrics_df = evaluate_scored(
            with_ensemble(fitted.score(test_df)), [*MEMBERS, ENSEMBLE]
        )
        results_df = metrics_df.withColumn("features", F.lit(list(features.columns)))
        reports.write(models=_mark_best(results_df))
        reports_future.result()
    return reports


def _read_trainable_loans(
    spark: SparkSession, data_dir: str, features: FeatureSet
) -> DataFrame:
    loans_df = read_table(spark, data_dir, "loans").withColumns(credit_ratios())
    return loans_df.filter(is_labelled() & all_finite(features.numerics))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the credit ratios, loan term and categorical features by random forest importance."""
    loans_df = _read_trainable_loans(spark, data_dir, CANDIDATE_FEATURES)
    return Importances.of(loans_df, CANDIDATE_FEATURES).to_frame(spark)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each labelled loan's feature vector from the features with importance above 0.001."""
    loans_df = _read_trainable_loans(spark, data_dir, PROFILE_FEATURES)
    importances = Importances.of(loans_df, PROFILE_FEATURES)
    selected = PROFILE_FEATURES.only(importances.selected())
    numeric_values = F.array(*selected.numerics).cast("array<double>")
    encoded_categoricals = map(importances.preparation.slots_of, selected.categoricals)
    return importances.preparation.transform(loans_df).select(
        "record_id",
        LABEL,
        F.lit(list(importances.shares.values())).alias("importances"),
        F.lit(list(selected.columns)).cast("array<string>").alias("selected_features"),
        F.concat(numeric_values, *encoded_categoricals).alias("final_features"),
    )


def model_selection_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study and return each model's test metrics; ``is_best`` marks the top AUC."""
    reports = run_study(
        spark, table_path(data_dir, "loans"), new_folder(spark, "study")
    )
    return reports.read("models").select(
        "model_name",
        "features",
        F.col("row_count").alias("test_rows"),
        *CONFUSION_COLUMNS,
        "accuracy",
        "roc_auc",
        "is_best",
    )
