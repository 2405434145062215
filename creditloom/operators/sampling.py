"""Splitting, sampling and balancing rows.

Every choice is a hash of the row's ``key``, so the outcome is the same for any row order,
partitioning or retry. Only ``shuffled`` moves rows between tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.draws import SEED, portable_uniform, uniform
from creditloom.functions.verdicts import is_labelled
from creditloom.operators.ordering import with_rank


def _split_name(draw: Column, train_share: float) -> Column:
    return F.get(F.lit(["train", "test"]), (draw >= train_share).cast("int"))


def get_train_test_splits(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two sides of a table that has a ``split`` column."""
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")


def with_split(
    df: DataFrame,
    key: str,
    train_share: float = 0.7,
    seed: int = SEED,
    purpose: str = "split",
) -> DataFrame:
    """Add ``split``, 'train' or 'test'. Splitting one side again needs another ``purpose``."""
    draw = uniform(key, purpose=purpose, seed=seed)
    return df.withColumn("split", _split_name(draw, train_share))


def with_stratified_split(
    df: DataFrame, key: str, label: str, train_share: float = 0.8, seed: int = SEED
) -> DataFrame:
    """The labelled rows with ``split``, drawn for each class on its own with the same share."""
    draw = uniform(label, key, purpose="stratified split", seed=seed)
    return df.filter(is_labelled(label)).withColumn(
        "split", _split_name(draw, train_share)
    )


def with_folds(df: DataFrame, key: str, folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold_no``, from 0."""
    draw = uniform(key, purpose="fold", seed=seed)
    return df.withColumn("fold_no", (draw * folds).cast("int"))


def with_hash_split(
    df: DataFrame, key: str, train_share: float = 0.8, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add ``split``, and ``fold_no`` for training rows, from the MD5 of a text key.

    Rows that share the key stay together, and other tools can repeat the assignment.
    """
    split = _split_name(portable_uniform(key, f"{seed}:"), train_share)
    fold = (portable_uniform(key, f"{seed}:fold:") * folds).cast("int")
    return df.withColumn("split", split).withColumn(
        "fold_no", F.when(F.col("split") == "train", fold)
    )


def count_rows_by_class(df: DataFrame, label: str) -> dict[int, int]:
    """The number of rows in each of the classes 0 and 1 that occurs."""
    return dict(df.filter(is_labelled(label)).groupBy(label).count().collect())


def oversampling_rates(sizes: Mapping[int, int]) -> dict[int, float]:
    """Copies per row that bring every class up to the largest."""
    return {value: max(sizes.values()) / size for value, size in sizes.items()}


def undersampling_rates(sizes: Mapping[int, int]) -> dict[int, float]:
    """Copies per row that bring every class down to the smallest."""
    return {value: min(sizes.values()) / size for value, size in sizes.items()}


def copy_count(
    key: str, label: str, rates: Mapping[int, float], seed: int = SEED
) -> Column:
    """How often a row appears when each class is resampled at its rate; 0 for other labels.

    A rate of 7.3 gives every row 7 copies and, with chance 0.3, an eighth. This residual
    resampling has the expectation of drawing with replacement and the least variance.
    """
    rate = F.lit(0.0)
    for value, class_rate in rates.items():
        rate = F.when(F.col(label) == value, float(class_rate)).otherwise(rate)
    has_extra = uniform(key, purpose="resample", seed=seed) < rate % 1
    return rate.cast("int") + has_extra.cast("int")


def resample(
    df: DataFrame, key: str, label: str, rates: Mapping[int, float], seed: int = SEED
) -> DataFrame:
    """Repeat or thin each class at its rate. ``copy_no`` numbers the copies of a row from 1."""
    copies = copy_count(key, label, rates, seed)
    return df.filter(copies > 0).withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), copies))
    )


def sample_classes(
    df: DataFrame,
    key: str,
    label: str,
    fractions: Mapping[int, float],
    seed: int = SEED,
) -> DataFrame:
    """Keep each row with the chance given for its class, without replacement."""
    return df.filter(
        F.col(label).isin(*fractions) & (copy_count(key, label, fractions, seed) > 0)
    )


def downsample_to_limit(
    df: DataFrame, key: str, label: str, max_rows: int | None
) -> DataFrame:
    """All rows or, of more than ``max_rows``, about that many with the classes in proportion."""
    if max_rows is None:
        return df
    return df.filter(uniform(label, key, purpose="thinning") * df.count() < max_rows)


def oversample(df: DataFrame, key: str, label: str, seed: int = SEED) -> DataFrame:
    """The labelled rows, with the smaller class repeated up to the size of the larger."""
    return resample(
        df, key, label, oversampling_rates(count_rows_by_class(df, label)), seed
    )


def undersample(df: DataFrame, key: str, label: str, seed: int = SEED) -> DataFrame:
    """The labelled rows, with the larger class thinned down to the size of the smaller."""
    return sample_classes(
        df, key, label, undersampling_rates(count_rows_by_class(df, label)), seed
    )


def with_shuffled_position(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add ``row_position``: a random permutation of 1 to the number of rows."""
    return with_rank(
        df, [uniform(key, purpose="shuffle", seed=seed), key], "row_position"
    )
