"""Tests for random splits, sampling and shuffling: proportions and independence of data layout."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.operators import sampling
from creditloom.plans.sampling import splits
from creditloom.sources.tables import read_table, create_small_df, table_path
from tests.brute_force import is_rate_within_tolerance, read_labelled_loans, read
from tests.comparison import assert_same_table


def assert_uniform_across_load_order(flags, expected_rate):
    assert is_rate_within_tolerance(flags, expected_rate)
    assert all(
        is_rate_within_tolerance(chunk, expected_rate)
        for chunk in np.array_split(np.array(flags), 10)
    )


def test_random_split_is_uniform_across_rows(spark, loans_dir):
    loans = read(loans_dir)
    result = splits.random_split(spark, loans_dir).toPandas()
    joined = loans.merge(result[["record_id", "split"]], validate="1:1").sort_values(
        "record_id"
    )
    assert len(joined) == len(loans) == len(result)
    assert_uniform_across_load_order(joined.split == "train", 0.7)
    for column in ("defaulted", "loan_purpose"):
        groups = [
            group
            for _, group in joined.groupby(column, dropna=False)
            if len(group) >= 100
        ]
        assert all(
            is_rate_within_tolerance(group.split == "train", 0.7) for group in groups
        )


def test_stratified_split_applies_train_fraction_per_class(spark, loans_dir):
    result = (
        splits.stratified_split(spark, loans_dir).toPandas().sort_values("record_id")
    )
    assert list(result.record_id) == list(read_labelled_loans(loans_dir).index)
    assert set(result.split) == {"train", "test"}
    for _, group in result.groupby("defaulted"):
        assert_uniform_across_load_order(group.split == "train", 0.8)


def test_stratified_sample_uses_per_class_fractions(spark, loans_dir):
    loans = read_labelled_loans(loans_dir)
    sampled = splits.stratified_sample(spark, loans_dir).toPandas()
    assert sampled.record_id.is_unique and sampled.record_id.isin(loans.index).all()
    for label, fraction in ((0, 0.2), (1, 0.4)):
        record_ids = loans.index[loans.defaulted == label]
        assert_uniform_across_load_order(record_ids.isin(sampled.record_id), fraction)


def test_oversampling_balances_classes_with_numbered_copies(spark, loans_dir):
    loans = read_labelled_loans(loans_dir)
    oversampled = splits.oversample_minority(spark, loans_dir).toPandas()
    repaid_ids = loans.index[loans.defaulted == 0]
    assert sorted(oversampled.record_id[oversampled.defaulted == 0]) == list(repaid_ids)
    assert abs((oversampled.defaulted == 1).sum() - len(repaid_ids)) <= 5 * math.sqrt(
        len(repaid_ids)
    )
    copy_numbers = oversampled.groupby("record_id").copy_no
    assert (copy_numbers.max() == copy_numbers.nunique()).all() and (
        copy_numbers.max() == copy_numbers.size()
    ).all()


def test_undersampling_reduces_only_majority_class(spark, loans_dir):
    loans = read_labelled_loans(loans_dir)
    sampled = splits.undersample_majority(spark, loans_dir).toPandas()
    repaid_ids, defaulted_ids = (
        loans.index[loans.defaulted == label] for label in (0, 1)
    )
    assert sorted(sampled.record_id[sampled.defaulted == 1]) == list(defaulted_ids)
    assert_uniform_across_load_order(
        repaid_ids.isin(sampled.record_id), len(defaulted_ids) / len(repaid_ids)
    )


def make_labels_df(spark, labels):
    return create_small_df(spark, enumerate(labels), "id bigint, label int")


@pytest.mark.parametrize("balance", [sampling.oversample, sampling.undersample])
@pytest.mark.parametrize("labels", [[0, 1, 0, 1], [1, 1, 1], []])
def test_balanced_or_single_class_data_is_not_resampled(spark, balance, labels):
    balanced = balance(make_labels_df(spark, [*labels, None, 2]), "id", "label")
    assert sorted(row.id for row in balanced.collect()) == list(range(len(labels)))


def test_oversampling_handles_repaid_as_minority_class(spark):
    oversampled = sampling.oversample(
        make_labels_df(spark, [0, 1, 1, 1]), "id", "label"
    )
    assert sorted(row.id for row in oversampled.collect()) == [0, 0, 0, 1, 2, 3]


def test_shuffled_order_is_uncorrelated_with_load_order_and_label(spark, loans_dir):
    shuffled = (
        splits.shuffle_rows(spark, loans_dir).toPandas().sort_values("row_position")
    )
    assert list(shuffled.row_position) == list(range(1, len(read(loans_dir)) + 1))
    rank = shuffled.record_id.rank().to_numpy()
    position = shuffled.row_position
    pairs = [
        (position, rank),
        (position, shuffled.defaulted == 1),
        (rank[1:], rank[:-1]),
    ]
    assert all(
        abs(np.corrcoef(a, b)[0, 1]) < 5 / math.sqrt(len(shuffled)) for a, b in pairs
    )


def test_folds_are_independent_of_split(spark):
    result = sampling.with_folds(
        sampling.with_split(spark.range(20_000), "id"), "id", 5
    ).toPandas()
    for _, group in result.groupby("split"):
        assert all(
            is_rate_within_tolerance(group.fold_no == fold, 0.2) for fold in range(5)
        )


@pytest.fixture(scope="module")
def rearranged_dir(spark, small_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("rearranged"))
    loans = (
        read_table(spark, small_dir, "loans")
        .repartition(5)
        .sortWithinPartitions(F.desc("age"))
    )
    loans.write.parquet(table_path(data_dir, "loans"))
    return data_dir


@pytest.mark.parametrize(
    "query",
    [
        splits.random_split,
        splits.stratified_split,
        splits.stratified_sample,
        splits.oversample_minority,
        splits.undersample_majority,
        splits.shuffle_rows,
    ],
)
def test_result_is_independent_of_order_and_partitioning(
    spark, small_dir, rearranged_dir, query
):
    assert_same_table(query(spark, rearranged_dir), query(spark, small_dir))
