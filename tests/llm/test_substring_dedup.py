"""Test line and passage deduplication against a sequential scan of the corpus."""

import random

import pyarrow as pa
import pytest

from creditloom.llm.substring_dedup import STRIDE, _extract_units, remove_repeats
from creditloom.sources.tables import create_small_df
from tests.llm.corpus import documents, collect_sorted_by_id, generate_text


def test_removes_all_duplicate_lines_when_min_words_is_one(spark):
    rng = random.Random(0)
    lines = [generate_text(rng.randint(1, 4), seed) for seed in range(120)]
    texts = ["\n".join(rng.choices(lines, k=5)) for _ in range(60)]
    seen, expected = set(), []
    for text in texts:
        unseen_lines = [
            line for line in dict.fromkeys(text.split("\n")) if line not in seen
        ]
        seen.update(unseen_lines)
        expected.append("\n".join(unseen_lines))
    result_df = remove_repeats(documents(spark, texts).repartition(5), min_words=1)
    assert [row.text for row in collect_sorted_by_id(result_df)] == expected


def test_removes_duplicate_passages_at_any_offset_and_preserves_unique_text(spark):
    rng = random.Random(0)
    passages = [[f"p{n}w{i}" for i in range(50 + 7 * n)] for n in range(12)]
    inserted = [rng.choice(passages) for _ in range(80)]
    unique_words = [[f"d{n}w{i}é" for i in range(60)] for n in range(80)]
    offsets = [rng.randrange(1, 60) for _ in unique_words]
    texts = [
        " ".join(words[:i] + p + words[i:])
        for words, p, i in zip(unique_words, inserted, offsets)
    ]

    for n, row in enumerate(
        collect_sorted_by_id(remove_repeats(documents(spark, texts).repartition(3)))
    ):
        if inserted[n] not in inserted[:n]:
            assert (row.text, row.removed, row.removed_chars) == (texts[n], [], 0)
            continue
        [(start, end)] = row.removed
        assert (
            row.text == texts[n][:start] + texts[n][end:]
            and row.removed_chars == end - start
        )
        removed_words = texts[n][start:end].split()
        assert (
            set(inserted[n][STRIDE - 1 : 1 - STRIDE])
            <= set(removed_words)
            <= set(inserted[n])
        )


def test_matches_normalized_text_and_preserves_line_breaks_and_short_duplicates(spark):
    paragraph = f"ﬁrst {generate_text(24, 1)}"
    short_line = "Yours sincerely"
    variant = paragraph.upper().replace(" ", " \t")
    texts = [
        f"{paragraph}\nalpha\n{short_line}",
        f"😀 beta\n{variant}\r\n\ngamma\n{short_line}",
        f"delta\n\n{paragraph}\n{short_line}\n",
        f" {short_line}\n{paragraph} ",
        f"{paragraph}\nepsilon",
    ]
    result = collect_sorted_by_id(remove_repeats(documents(spark, texts)))
    expected = [texts[0], f"😀 beta\r\n\ngamma\n{short_line}", "delta\n", "", "epsilon"]
    assert [row.text for row in result] == expected
    assert result[1].removed == [(6, 7 + len(variant))]


@pytest.mark.parametrize("words", [41, 70])
def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark, words):
    text = f"{generate_text(words, 0)}\n{generate_text(words, 1)}"
    rows = [(None, text), (4, text), (4, text), (4, text), (6, text)]
    df = create_small_df(spark, rows, "doc_id bigint, text string").coalesce(2)
    result = [(row.doc_id, row.text) for row in remove_repeats(df).collect()]
    assert sorted(result, key=str) == [*rows[1:4], (6, ""), (None, "")]


def test_frequent_line_is_emitted_as_candidate_once_per_task():
    ranks = list(range(100))
    table = pa.table(
        {"doc_rank": ranks, "doc_version": ranks, "text": ["the same line"] * 100}
    )
    units = pa.Table.from_batches(
        _extract_units(50, table.to_batches(max_chunksize=10))
    )
    assert units["is_repeat"].to_pylist() == [False] + [True] * 99


def test_keeps_frequent_line_in_lowest_doc_id_regardless_of_input_order(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    line = generate_text(25, 0)
    doc_ids = [*range(50, 100), 0, *range(49, 0, -1), 0, None]
    rows = [(n, f"own{n}\n{line}") for n in doc_ids]
    df = create_small_df(spark, rows, "doc_id bigint, text string").coalesce(1)
    result = [(row.doc_id, row.text) for row in remove_repeats(df).collect()]
    expected = [(n, text if n == 0 else f"own{n}") for n, text in rows]
    assert sorted(result, key=str) == sorted(expected, key=str)


def test_removes_short_lines_at_document_frequency_threshold(spark):
    texts = [
        f"own{n}\nAll rights reserved.\nmid{n}\nThanks{n // 4}\nend{n}"
        for n in range(5)
    ]
    result = collect_sorted_by_id(
        remove_repeats(documents(spark, texts).repartition(5))
    )
    deduplicated_texts = [
        text.replace("All rights reserved.\n", "") for text in texts[1:]
    ]
    assert [row.text for row in result] == [texts[0], *deduplicated_texts]
    assert [row.removed for row in result] == [[]] + [[(5, 26)]] * 4


def test_document_frequency_counts_each_document_once(spark):
    rows = [(n, f"Chorus\nown{n}\nChorus") for n in range(4)] * 3
    df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(5)
    assert sorted(
        (row.doc_id, row.text) for row in remove_repeats(df).collect()
    ) == sorted(rows)


@pytest.mark.parametrize("partitions", [1, 7])
def test_short_line_frequency_is_counted_across_partitions(
    spark, as_if_large, partitions
):
    rng = random.Random(0)
    lines = [generate_text(1 + seed % 19, seed) for seed in range(60)]
    samples = [
        rng.choices(lines, [1 / n for n in range(1, 61)], k=4) for _ in range(80)
    ]
    frequent_lines = {
        line for line in lines if sum(line in sample for sample in samples) >= 5
    }
    seen, texts, expected = set(), [], []
    for n, sample in enumerate(samples):
        doc_lines = [
            part for i, line in enumerate(sample) for part in (line, f"own{n}x{i}")
        ]
        expected_lines = []
        for line in doc_lines:
            if line not in seen & frequent_lines:
                expected_lines.append(line)
            seen.add(line)
        texts.append("\n".join(doc_lines))
        expected.append("\n".join(expected_lines))
    result_df = remove_repeats(documents(spark, texts).repartition(partitions))
    assert [row.text for row in collect_sorted_by_id(result_df)] == expected
