"""Test that every query expressible in SQL exactly matches its reference SQL result."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from creditloom import plain_sql
from creditloom.catalog import all_queries
from tests.comparison import assert_same_table, physical_plan, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = list(filter(plain_sql.has_statement, QUERIES))
DATA_DIR_FIXTURES = ["small_dir", "odd_dir", "tied_dir", "single_dir", "empty_dir"]

# Queries that switch execution strategy when a table is too large for a broadcast or a single task.
SIZE_DEPENDENT_QUERIES = [
    "audit_uploads",
    "bronze_to_silver",
    "category_vocabulary",
    "compare_models",
    "exact_medians",
    "metrics_by_segment",
    "predicted_defaulters",
    "quarantine_csv_lines",
    "risk_deciles",
    "roc_auc_exact",
    "stream_bronze_ingest",
    "transform_applications",
]


def check(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", physical_plan(result_df)
    )
    assert_same_table(result_df, run_sql(plain_sql.load_statement(name), data_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name):
    data_dirs = [
        request.getfixturevalue(fixture_name) for fixture_name in DATA_DIR_FIXTURES
    ]
    # Each check mostly waits on small Spark jobs, so run them concurrently in one session.
    with ThreadPoolExecutor() as pool:
        list(pool.map(partial(check, spark, name), data_dirs))
