"""Pipelines that build model-ready feature tables from fitted transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.credit import credit_ratios, log_amounts
from creditloom.functions.numbers import all_finite
from creditloom.operators.cleaning import drop_outliers
from creditloom.operators.correlation import Correlations
from creditloom.operators.profile import profile_labels
from creditloom.operators.scaling import Standardizer, with_min_max_scaled
from creditloom.operators.vocabulary import Vocabulary, category_indexes
from creditloom.plans.features.cleaning import cleaned
from creditloom.plans.profiling.distributions import RATIOS_AND_TERM
from creditloom.schema import (
    CATEGORICALS,
    FORM_CATEGORICALS,
    LABEL,
    MAIN_NUMERICS,
    NUMERICS,
    REQUIRED_NUMERICS,
)
from creditloom.sources.store import Commit, Store
from creditloom.sources.tables import read_table_at, read_table, table_path
from creditloom.workspace import materialize, new_folder


def build_lean_silver(spark: SparkSession, loans: str, silver: str) -> Commit:
    """Write complete loans with category indexes and standardized numerics, without imputation."""
    history_df = read_table_at(spark, loans, "loans")
    complete_df = history_df.dropna(subset=CATEGORICALS).filter(all_finite(NUMERICS))
    standardizer = Standardizer.fit(complete_df, NUMERICS)
    vocabulary = Vocabulary.fit(complete_df, CATEGORICALS)
    silver_df = vocabulary.with_indexes(complete_df, "record_id").select(
        *complete_df.columns, category_indexes(CATEGORICALS), standardizer.vector()
    )
    return Store(spark, silver).replace(
        loans=silver_df,
        scaling=standardizer.to_frame(spark),
        vocabulary=vocabulary.to_frame(),
    )


def prepare_analysis(
    spark: SparkSession, loans: str, output: str, rank_error: float = 0.0
) -> Commit:
    """Clean and encode the loan history, drop outliers, and write ``features`` and two reports.

    Category indexes and min-max scaling are fitted before outlier removal. The ``classes`` and
    ``correlations`` reports describe the remaining loans. Medians are exact if ``rank_error`` is 0.
    """
    cleaned_df = materialize(
        cleaned(read_table_at(spark, loans, "loans"), rank_error=rank_error), "cleaned"
    )
    scaled_df = with_min_max_scaled(cleaned_df, MAIN_NUMERICS)
    inliers_df = drop_outliers(scaled_df, MAIN_NUMERICS, rank_error=rank_error)
    derived_columns = log_amounts() | credit_ratios()
    inliers_df = inliers_df.withColumns(derived_columns)
    correlations = Correlations.of(inliers_df, RATIOS_AND_TERM)
    features_df = Vocabulary.fit(cleaned_df, CATEGORICALS).with_indexes(
        inliers_df, "record_id"
    )
    return Store(spark, output).replace(
        features=features_df.select(
            "record_id",
            "loan_id",
            LABEL,
            category_indexes(CATEGORICALS),
            F.array(*(f"{name}_scaled" for name in MAIN_NUMERICS)).alias(
                "scaled_features"
            ),
            *derived_columns,
            F.lit(list(correlations.redundant())).cast("array<string>").alias("pruned"),
        ),
        classes=profile_labels(inliers_df, LABEL),
        correlations=correlations.to_frame(spark),
    )


def fit_application_encoder(spark: SparkSession, loans: str, encoder: str) -> Commit:
    """Fit the standardizer and form field vocabularies on the loan history and save them."""
    history_df = read_table_at(spark, loans, "loans")
    return Store(spark, encoder).replace(
        scaling=Standardizer.fit(history_df, NUMERICS).to_frame(spark),
        vocabulary=Vocabulary.fit(history_df, FORM_CATEGORICALS).to_frame(),
    )


def encode_applications(
    spark: SparkSession, applications: str, encoder: str
) -> DataFrame:
    """Standardize and index form applications using a saved encoder, without refitting it."""
    encoder_commit = Store(spark, encoder).latest()
    standardizer = Standardizer.from_frame(encoder_commit.read("scaling"))
    vocabulary = Vocabulary.from_frame(
        encoder_commit.read("vocabulary"), FORM_CATEGORICALS
    )
    submissions_df = read_table_at(spark, applications, "form_applications").distinct()
    return vocabulary.with_indexes(submissions_df, "submission_id").select(
        "submission_id", standardizer.vector(), category_indexes(FORM_CATEGORICALS)
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-impute and standardize the numeric features of loans with an age, amount and score."""
    loans_df = read_table(spark, data_dir, "loans").dropna(subset=REQUIRED_NUMERICS)
    standardizer = Standardizer.fit(loans_df, NUMERICS, keep_integers=True)
    return loans_df.select("record_id", "loan_id", standardizer.vector())


def indexed_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lean silver table: category indexes and standardized numerics of complete loans."""
    silver_commit = build_lean_silver(
        spark, table_path(data_dir, "loans"), new_folder(spark, "silver")
    )
    return silver_commit.read("loans").select(
        "record_id",
        "loan_id",
        "loan_purpose",
        LABEL,
        "category_indexes",
        "scaled_features",
    )


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table of cleaned, encoded and scaled loans, with ratios and no outliers.

    ``pruned`` lists the redundant ratios: those correlated beyond 0.85 with an earlier feature.
    """
    loans_path = table_path(data_dir, "loans")
    return prepare_analysis(spark, loans_path, new_folder(spark, "analysis")).read(
        "features"
    )


def transform_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform form applications with an encoder fitted on the loan history.

    Missing numeric values become 0, the standardized mean. Null or unseen categories get the first
    index not used by the fitted vocabulary.
    """
    encoder_path = new_folder(spark, "encoder")
    fit_application_encoder(spark, table_path(data_dir, "loans"), encoder_path)
    return encode_applications(
        spark, table_path(data_dir, "form_applications"), encoder_path
    )
