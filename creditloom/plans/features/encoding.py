"""Individual feature transformations: category indexing, one-hot encoding, scaling and ratios."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.credit import credit_ratios, log_amounts
from creditloom.functions.numbers import all_finite
from creditloom.models.preparation import CANDIDATE_FEATURES, FeatureSet
from creditloom.operators.cleaning import fill_categories
from creditloom.operators.reshape import union_all
from creditloom.operators.scaling import with_min_max_scaled
from creditloom.operators.vocabulary import Vocabulary
from creditloom.schema import CATEGORICALS, LABEL, MAIN_NUMERICS
from creditloom.sources.store import Commit, Store
from creditloom.sources.tables import (
    read_table_at,
    read_table,
    create_small_df,
    table_path,
)
from creditloom.workspace import new_folder


def encode_categoricals(
    loans: DataFrame, columns: Sequence[str] = CATEGORICALS
) -> tuple[DataFrame, Vocabulary]:
    """One-hot encode each categorical column as ``<column>_vec``, filling nulls with 'Unknown'.

    Returns the encoded loans and the fitted vocabulary.
    """
    filled_df = fill_categories(loans, columns)
    vocabulary = Vocabulary.fit(filled_df, columns)
    return vocabulary.with_one_hot(filled_df, "record_id"), vocabulary


def build_feature_vector(features: FeatureSet) -> Column:
    """Concatenate the numeric features and the one-hot vectors, in that order, into one array."""
    numeric_values = F.array(*features.numerics).cast("array<double>")
    return F.concat(numeric_values, *(f"{name}_vec" for name in features.categoricals))


def _build_slot_table(
    spark: SparkSession, features: FeatureSet, vocabulary: Vocabulary
) -> DataFrame:
    numeric_slots_df = create_small_df(
        spark, enumerate(features.numerics), "slot int, column_name string"
    )
    return union_all(
        [numeric_slots_df, vocabulary.slot_map(first_slot=len(features.numerics))]
    )


def assemble_features(spark: SparkSession, loans: str, output: str) -> Commit:
    """Write candidate feature vectors to ``features`` and their slot metadata to ``slots``.

    Vocabularies are fitted on all loans, but only loans whose numeric candidate features are all
    finite get a vector.
    """
    encoded_df, vocabulary = encode_categoricals(read_table_at(spark, loans, "loans"))
    vectors_df = (
        encoded_df.withColumns(credit_ratios())
        .filter(all_finite(CANDIDATE_FEATURES.numerics))
        .select(
            "record_id",
            LABEL,
            build_feature_vector(CANDIDATE_FEATURES).alias("raw_features"),
        )
    )
    slots_df = _build_slot_table(spark, CANDIDATE_FEATURES, vocabulary)
    return Store(spark, output).replace(features=vectors_df, slots=slots_df)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index non-null categorical values by descending frequency, breaking ties by value."""
    return Vocabulary.fit(read_table(spark, data_dir, "loans"), CATEGORICALS).to_frame()


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical columns, encoding the least frequent value as all zeros."""
    encoded_df, _ = encode_categoricals(read_table(spark, data_dir, "loans"))
    return encoded_df.select("record_id", *(f"{name}_vec" for name in CATEGORICALS))


def assemble_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feature vectors from the three credit ratios, loan term and one-hot categoricals."""
    loans_path = table_path(data_dir, "loans")
    return assemble_features(spark, loans_path, new_folder(spark, "features")).read(
        "features"
    )


def feature_slot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feature vector slot to its source column and, for one-hot slots, its category."""
    _, vocabulary = encode_categoricals(read_table(spark, data_dir, "loans"))
    return _build_slot_table(spark, CANDIDATE_FEATURES, vocabulary)


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the main numeric columns to [0, 1]."""
    scaled_df = with_min_max_scaled(read_table(spark, data_dir, "loans"), MAIN_NUMERICS)
    return scaled_df.select("record_id", *(f"{name}_scaled" for name in MAIN_NUMERICS))


def credit_ratios_and_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's credit ratios and log amounts, returning null where undefined."""
    derived_columns = credit_ratios() | log_amounts()
    return (
        read_table(spark, data_dir, "loans")
        .withColumns(derived_columns)
        .select("record_id", *derived_columns)
    )
