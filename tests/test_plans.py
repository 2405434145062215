"""Tests for physical plans: column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from creditloom.catalog import all_queries
from creditloom.operators.messages import decode, get_valid_messages
from creditloom.operators.uploads import get_accepted_lines, parse_data_lines
from creditloom.sources.store import Store
from creditloom.sources.tables import read_table
from creditloom.streaming import consumer
from tests.comparison import physical_plan

QUERIES = all_queries()


def operators(df):
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("feature_table", 0),
        ("impute_mean", 0),
        ("one_hot_encode", 0),
        ("oversample_minority", 0),
        ("preview_loans", 0),
        ("stratified_split", 0),
        ("vector_distances", 0),
        ("classification_metrics", 1),
        ("clean_loans", 1),
        ("default_rate_by_category", 1),
        ("ensemble_scores", 1),
    ],
)
def test_query_has_expected_shuffle_count(spark, small_dir, name, shuffles):
    assert operators(QUERIES[name](spark, small_dir)).count("Exchange") == shuffles


@pytest.mark.parametrize("name", ["clean_loans", "ensemble_scores", "roc_auc_exact"])
def test_hot_keys_are_partially_aggregated_before_first_shuffle(spark, small_dir, name):
    plan_nodes = operators(QUERIES[name](spark, small_dir))
    assert plan_nodes[plan_nodes.index("Exchange") - 1].endswith("Aggregate")


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = physical_plan(QUERIES["stratified_split"](spark, small_dir))
    assert "ReadSchema: struct<record_id:bigint,loan_id:string,defaulted:int>" in plan
    assert "PushedFilters: [In(defaulted, [0,1])]" in plan


def test_filtering_parsed_columns_does_not_repeat_parsing(spark, small_dir):
    loans = get_accepted_lines(
        parse_data_lines(read_table(spark, small_dir, "loan_csv_lines"))
    )
    applications = get_valid_messages(
        decode(read_table(spark, small_dir, "application_messages"))
    )
    for parsed in (loans, applications):
        assert physical_plan(parsed.filter("age > 30")).count("split(") == 1


def test_deduplication_pushes_batch_range_down_to_seen_offsets_scan(
    spark, small_dir, tmp_path
):
    messages = read_table(spark, small_dir, "application_messages")
    sink = Store(spark, str(tmp_path))
    consumer.apply_batch(messages, sink, {})
    deduplicated = consumer.deduplicate_messages(
        messages.filter("topic_partition = 3"), sink
    )
    _, seen_offsets_filters = re.findall(
        "PushedFilters: .*", physical_plan(deduplicated)
    )
    for condition in ("EqualTo(topic_partition,3)", "GreaterThanOrEqual(block,"):
        assert condition in seen_offsets_filters
    assert deduplicated.isEmpty()
