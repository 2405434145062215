"""Test that all row-wise operators handle edge-case rows, extra columns and empty input."""

from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.llm import workers
from creditloom.llm.byte_bpe import encode_texts
from creditloom.llm.language_id import identify_languages
from creditloom.llm.quality_rules import apply_quality_rules
from creditloom.llm.substring_dedup import remove_repeats
from creditloom.llm.token_counts import UnigramVocabulary, count_tokens
from creditloom.llm.toxicity import Lexicon, score_toxicity
from creditloom.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

# (operator, one of its output columns, expected value of that column for null text)
OPERATORS = [
    (apply_quality_rules, "kept", False),
    (remove_repeats, "removed_chars", 0),
    (
        partial(encode_texts, ranks={bytes([n]): n for n in range(256)}),
        "token_ids",
        b"",
    ),
    (partial(score_toxicity, lexicon=Lexicon({"x": 1})), "score", 0.0),
    (
        partial(count_tokens, vocabulary=UnigramVocabulary({" ": -1, "a": -1})),
        "n_tokens",
        0,
    ),
    (partial(identify_languages, profiles={"aa": [1]}), "lang_pred", "und"),
]


@pytest.mark.parametrize("operator, result, for_null", OPERATORS)
def test_preserves_all_rows_and_passthrough_columns(spark, operator, result, for_null):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, ""),
        (1, "other"),
        (None, None),
        (99, generate_text(40_000, 0)),
    ]
    extra_columns = [
        "row",
        "result",
        "counts",
        "doc_rank",
        "places",
        "cut",
        "dotted.name",
    ]
    df = create_small_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    df = df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in extra_columns}
    )

    output_df = operator(df.withColumn(result.upper(), F.lit("stale")))
    assert [name.lower() for name in output_df.columns].count(result) == 1
    output_rows = output_df.collect()
    assert sorted(str(row.doc_id) for row in output_rows) == sorted(
        str(n) for n, _ in rows
    )
    assert all(row[name] == {name: 1} for row in output_rows for name in extra_columns)
    assert [row[result] for row in output_rows if row.text is None] == [for_null] * 2
    assert operator(df.limit(0)).collect() == []


def test_slices_split_by_byte_size_and_cover_all_texts(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 10)
    texts = pa.array(["abcd", None, "abcd", "abcd", "x" * 50, "", "abcdefgh", "ab"])
    chunks = [texts[row_slice].to_pylist() for row_slice in workers.slices(texts)]
    assert chunks == [
        ["abcd", None, "abcd"],
        ["abcd"],
        ["x" * 50, ""],
        ["abcdefgh", "ab"],
    ]


def test_bounded_cache_evicts_entries_when_over_budget(monkeypatch):
    monkeypatch.setattr(workers.BoundedCache, "BUDGET_BYTES", 2000)
    cache = workers.BoundedCache(str.upper)
    assert all(cache[f"word{n}"] == f"WORD{n}" for n in range(500)) and len(cache) < 20
