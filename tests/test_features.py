"""Tests for the approximate results and auxiliary outputs of feature and profiling jobs."""

import math

import pytest

from creditloom.plans.evaluation.score_log import roc_auc_approx, roc_auc_exact
from creditloom.plans.features.cleaning import (
    approx_median_band_filter,
    clean_loans,
    cleaned,
    screen_outliers,
)
from creditloom.plans.features.encoding import assemble_features
from creditloom.plans.features.tables import prepare_analysis
from creditloom.plans.profiling.distributions import approx_medians
from creditloom.schema import CATEGORICALS, MAIN_NUMERICS, NUMERICS
from creditloom.sources.tables import table_path
from tests import made_up
from tests.brute_force import read
from tests.comparison import assert_same_table

PARAMETRIZE_DATA_DIRS = pytest.mark.parametrize(
    "folder", ["medium_dir", "odd_dir", "single_dir", "empty_dir"]
)


def assert_approx_median(median, column):
    values = column.dropna()
    if values.empty:
        assert median is None
        return
    assert median in set(values)
    assert max((values < median).sum(), (values > median).sum()) <= math.ceil(
        0.55 * len(values)
    )


@PARAMETRIZE_DATA_DIRS
def test_approx_medians_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    loans = read(data_dir)
    report = approx_medians(spark, data_dir).collect()
    assert [row.column_name for row in report] == list(NUMERICS)
    for row in report:
        assert row.value_count == loans[row.column_name].count()
        assert_approx_median(row.median_value, loans[row.column_name])


@PARAMETRIZE_DATA_DIRS
def test_approx_median_band_filter_reports_exact_row_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    remaining = read(data_dir)
    steps = sorted(approx_median_band_filter(spark, data_dir).collect())
    assert [step[:2] for step in steps] == list(enumerate(MAIN_NUMERICS, start=1))
    for step in steps:
        assert step.rows_in == len(remaining)
        assert_approx_median(step.median_value, remaining[step.column_name])
        median = math.nan if step.median_value is None else step.median_value
        remaining = remaining[
            remaining[step.column_name].between(0.05 * median, 2 * median)
        ]
        assert step.rows_out == len(remaining)


@PARAMETRIZE_DATA_DIRS
def test_approx_roc_auc_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    approx = sorted(roc_auc_approx(spark, data_dir).collect())
    exact = sorted(roc_auc_exact(spark, data_dir).collect())
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert [row.roc_auc for row in approx] == pytest.approx(
        [r.roc_auc for r in exact], abs=0.002
    )


def test_screen_outliers_keeps_all_columns_and_applies_reported_bounds(
    spark, small_dir, tmp_path
):
    output = screen_outliers(spark, table_path(small_dir, "loans"), str(tmp_path))
    filtered = output.read("loans").toPandas()
    assert list(filtered.columns) == list(read(small_dir).columns)
    for step in output.read("steps").collect():
        assert (
            filtered[step.column_name].between(step.lower_bound, step.upper_bound).all()
        )


def test_cleaning_is_idempotent(spark, odd_dir):
    assert_same_table(cleaned(clean_loans(spark, odd_dir)), clean_loans(spark, odd_dir))


def test_slot_map_describes_every_feature_vector_index(spark, odd_dir, tmp_path):
    output = assemble_features(spark, table_path(odd_dir, "loans"), str(tmp_path))
    slots = sorted(output.read("slots").collect())
    categories = (
        read(odd_dir).set_index("record_id")[list(CATEGORICALS)].fillna("Unknown")
    )
    assert [s.column_name for s in slots[:4]] == [
        "dti",
        "pti",
        "credit_utilization",
        "loan_term",
    ]
    for row in output.read("features").collect():
        assert [slot.slot for slot in slots] == list(range(len(row.raw_features)))
        loan = categories.loc[row.record_id]
        assert row.raw_features[4:] == [
            loan[column] == value for _, column, value in slots[4:]
        ]


def test_analysis_reports_on_filtered_rows_and_prunes_correlated_features(
    spark, tmp_path
):
    loans = [
        row | {"record_id": n, "dti_ratio": 100 * row["loan_amount"] / row["income"]}
        for n, row in enumerate(made_up.make_random_loans(200))
    ]
    source = made_up.append_data_file(tmp_path / "loans", "loans", loans)
    output = prepare_analysis(spark, source, str(tmp_path / "analysis"))
    features = output.read("features").toPandas()
    assert {tuple(names) for names in features.pruned} == {("pti",)}
    class_counts = {
        row.defaulted: row.row_count for row in output.read("classes").collect()
    }
    assert class_counts == features.defaulted.value_counts().to_dict()
    assert [row.row_count for row in output.read("correlations").collect()] == [
        len(features)
    ] * 16
