"""Test quality rules against reference SQL and on texts that each violate one rule."""

import re
from importlib import resources

import duckdb
import pyarrow as pa
import pytest

from creditloom.llm.quality_rules import COUNTS, Rule, apply_quality_rules
from creditloom.llm.queries import document_quality
from creditloom.llm.tables import read_corpus_table
from tests.comparison import assert_same_table, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
)

COUNTS_SQL = (resources.files("creditloom.llm") / "text_quality_counts.sql").read_text()


def assert_counts_match_sql(result_df, documents_df):
    with duckdb.connect() as connection:
        connection.register("documents", documents_df.toArrow())
        expected = pa.table(connection.sql(COUNTS_SQL))
    assert_same_table(result_df.select("doc_id", *COUNTS, "base_failed"), expected)


def make_sentence(num_words, seed):
    return f"The {generate_text(num_words - 2, seed)} and"


def test_counts_match_sql_on_edge_case_texts(spark):
    repetitive_texts = [
        "a b c a b c",
        "a a a a",
        "a b c\na b c\n \n \na b c \nA b c",
        "a bc d ab c d #|<>",
    ]
    df = documents(
        spark, [*EDGE_CASE_TEXTS, *repetitive_texts, generate_text(20_000, 0, "ab")]
    )
    assert_counts_match_sql(apply_quality_rules(df), df)


def test_counts_match_sql_on_sample_corpus(spark, small_dir):
    df = read_corpus_table(spark, small_dir, "documents")
    assert_counts_match_sql(document_quality(spark, small_dir), df)


def test_each_rule_flags_its_violation_and_limits_are_inclusive(spark):
    lines = [make_sentence(10, seed) for seed in range(10)]
    clean_text = "\n".join(lines)
    cases = {
        "\n".join(lines[:5]): [],
        "\n".join(lines[:5]).removesuffix(" and"): ["too_short"],
        clean_text + "#" * 10: [],
        clean_text + "#" * 11: ["many_symbols"],
        f"{generate_text(25, 20)} {' '.join(lines[:5])} {generate_text(25, 20)}": [],
        f"{generate_text(26, 20)} {' '.join(lines[:5])} {generate_text(26, 20)}": [
            "repeated_words"
        ],
        clean_text.upper(): ["shouting"],
        generate_text(100, 0, ["xa", "yo", "zu", "qi", "wa"]): ["few_stop_words"],
        clean_text + "x" * 600: ["odd_word_length"],
        clean_text + "7" * 300: ["few_letters"],
        "\nMore\n".join(lines) + "\nMore": ["repeated_lines"],
        "\n".join(f"• {line}" for line in lines): ["mostly_bullets"],
        "... \n".join(lines): ["cut_off_lines"],
    }
    result = collect_sorted_by_id(apply_quality_rules(documents(spark, cases)))
    assert [row.failed_rules for row in result] == list(cases.values())
    assert [row.kept for row in result] == [
        not failed_rules for failed_rules in cases.values()
    ]


@pytest.mark.parametrize(
    "rules, kept", [([], True), ([Rule("long", "n_words", 0, 59)], False)]
)
def test_custom_rules_override_defaults(spark, rules, kept):
    assert (
        apply_quality_rules(documents(spark, [generate_text(60, 0)]), rules)
        .first()
        .kept
        == kept
    )


def test_filtering_on_kept_avoids_python_udfs_shuffles_and_recomputation(
    spark, small_dir
):
    plan = physical_plan(document_quality(spark, small_dir).filter("kept"))
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("sort_array(") == 1
    )
