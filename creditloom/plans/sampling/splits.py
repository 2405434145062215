"""Train/test splits, cross-validation folds, sampling and shuffling of the loan history."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.verdicts import is_labelled
from creditloom.operators import sampling
from creditloom.operators.keys import first_per_key
from creditloom.operators.moments import class_moments, pool_moments
from creditloom.operators.scaling import Standardizer
from creditloom.schema import LABEL, NUMERICS
from creditloom.sources.store import Commit, Store
from creditloom.sources.tables import read_table_at, read_table, table_path
from creditloom.workspace import materialize, new_folder

# Sampling fractions for the tuning set, by label (0 = repaid, 1 = defaulted).
TUNING_FRACTIONS = {0: 0.2, 1: 0.4}


def build_training_sets(spark: SparkSession, loans: str, output: str) -> Commit:
    """Write ``train`` and ``test`` sets with no data leakage between them.

    Loans are first deduplicated and split by loan ID. Only the training set is then used to fit the
    standardizer and to oversample the minority class by an integer factor.
    """
    valid_df = read_table_at(spark, loans, "loans").filter(
        is_labelled() & F.isnotnull("loan_id")
    )
    loans_df = valid_df.select("record_id", "loan_id", LABEL, *NUMERICS)
    split_df = sampling.with_hash_split(
        first_per_key(loans_df, ["loan_id"], "record_id"), "loan_id"
    )
    train_df, test_df = sampling.get_train_test_splits(
        materialize(split_df.drop("fold_no"), "split")
    )

    moments_by_class = class_moments(train_df, NUMERICS, LABEL)
    standardizer = Standardizer.from_moments(pool_moments(moments_by_class, NUMERICS))
    class_counts = {
        label: moments[NUMERICS[0]].rows for label, moments in moments_by_class.items()
    }
    oversampling_factors = {
        label: math.floor(rate)
        for label, rate in sampling.oversampling_rates(class_counts).items()
    }

    columns = ["loan_id", "copy_no", "split", LABEL, standardizer.vector()]
    return Store(spark, output).replace(
        train=sampling.resample(
            train_df, "record_id", LABEL, oversampling_factors
        ).select(*columns),
        test=test_df.withColumn("copy_no", F.lit(1)).select(*columns),
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans").select("record_id", "loan_id", LABEL)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to 'train' (70%) or 'test' (30%) with a reproducible random split."""
    return sampling.with_split(
        _read_labels(spark, data_dir), "record_id", train_share=0.7
    )


def keyed_split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an 80/20 split and five training folds by loan ID, so duplicates stay together."""
    return sampling.with_hash_split(
        _read_labels(spark, data_dir).drop(LABEL), "loan_id"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled rows 80/20, stratified by class to preserve the default rate in both sets."""
    return sampling.with_stratified_split(
        _read_labels(spark, data_dir), "record_id", LABEL
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20% of repaid loans and 40% of defaulted loans as a tuning set."""
    return sampling.sample_classes(
        _read_labels(spark, data_dir), "record_id", LABEL, TUNING_FRACTIONS
    )


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance labelled rows by oversampling the minority class; ``copy_no`` numbers the copies."""
    balanced_df = sampling.oversample(_read_labels(spark, data_dir), "record_id", LABEL)
    return balanced_df.select("record_id", "copy_no", "loan_id", LABEL)


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly undersample the majority class to roughly the size of the minority class."""
    return sampling.undersample(_read_labels(spark, data_dir), "record_id", LABEL)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a seeded random position that is independent of load order and class."""
    return sampling.with_shuffled_position(_read_labels(spark, data_dir), "record_id")


def leak_free_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized train and test rows with no loans in common; only train is resampled."""
    commit = build_training_sets(
        spark, table_path(data_dir, "loans"), new_folder(spark, "sets")
    )
    return commit.read("train").unionByName(commit.read("test"))
