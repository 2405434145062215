"""Tests for the corpus pipeline, using a synthetic corpus with a test case for each stage."""

import base64
import random
import string

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from creditloom.llm.byte_bpe import unpack_ids
from creditloom.llm.queries import PACKING_TOKENIZER
from creditloom.llm.tables import read_corpus_table, tokenizer_file
from creditloom.sources.tables import create_small_df, table_path
from creditloom.workspace import materialize
from tests.llm.corpus import replace_random_words, generate_text


def write_folder(spark, data_dir, rows, labels):
    docs_df = create_small_df(
        spark, rows, "doc_id bigint, text string, lang string"
    ).withColumns(
        {
            "source": F.lit(None).cast("string"),
            "n_chars": F.length("text").cast("bigint"),
        }
    )
    extra_columns = dict.fromkeys(
        ["score", "predicted", "kept", "removed", "row", "start"], F.lit("own")
    )
    docs_df.withColumns(extra_columns).coalesce(2).write.parquet(
        table_path(str(data_dir), "documents")
    )
    labels_df = create_small_df(spark, labels, "doc_id bigint, toxic int")
    labels_df.coalesce(1).write.parquet(table_path(str(data_dir), "labels"))
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = {
        n: f"{generate_text(100, n)}\n{generate_text(30, 500 + n)}" for n in range(60)
    }
    toxic = {100 + n: f"{generate_text(50, 100 + n)} grub" for n in range(10)}
    unknown_language = {200: None, 201: "", 202: "123 456", 203: "これは 日本語 です"}
    near_duplicates = {
        300: clean[1],
        301: replace_random_words(clean[2], 1, 0),
        None: clean[3],
    }
    duplicate_line = clean[4].split("\n")[1]
    with_duplicate_line = {
        400: f"{generate_text(100, 400)}\n{duplicate_line}",
        401: duplicate_line,
    }
    texts = clean | toxic | unknown_language | near_duplicates | with_duplicate_line
    rows = [
        (n, text, "aa" if n in clean else None)
        for n, text in [*texts.items(), (0, clean[0])]
    ]
    labels = [(n, int(n in toxic)) for n in [*clean, *toxic][:-2]]
    data_dir = write_folder(spark, tmp_path, rows, labels)

    docs_df = input_df = read_corpus_table(spark, data_dir, "documents")
    expected_ids = set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic, unknown_language, near_duplicates, [401]]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        expected_ids -= set(dropped_ids)
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == expected_ids
    assert all(
        row.n_chars == len(row.text) and row.score == "own" for row in docs_df.collect()
    )

    token_ids_by_doc = {}
    for segment in (
        corpus_pipeline.pack(spark, docs_df, data_dir).orderBy("start").collect()
    ):
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            unpack_ids(segment.token_ids)
        )
    decode = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER)).decode
    assert {
        n: decode(token_ids[:-1]) for n, token_ids in token_ids_by_doc.items()
    } == clean | {400: generate_text(100, 400)}


def test_language_filter_drops_unknown_latin_script_text_and_keeps_short_texts(
    spark, tmp_path
):
    syllables = (
        "th he in er an re on at en nd ti es or st ou ly ble wh com pro ver ing ful ack"
    )
    training_rows = [
        (n, generate_text(100, n, syllables.split()), "aa") for n in range(60)
    ]
    short_rows = [
        (n, generate_text(1 + n % 3, n, syllables.split()), None)
        for n in range(100, 130)
    ]
    # Synthetic samples: random letters, base64-encoded random bytes and Finnish.
    unknown_texts = [
        generate_text(300, 0, string.ascii_lowercase),
        base64.b64encode(random.Random(0).randbytes(1500)).decode(),
        "Aamulla järven yllä leijui ohut sumu, ja kalastaja työnsi veneensä hiljaa vesille.",
    ]
    rows = [
        *training_rows,
        *short_rows,
        *((n, text, None) for n, text in enumerate(unknown_texts, 200)),
    ]
    data_dir = write_folder(spark, tmp_path, rows, [])
    docs_df = read_corpus_table(spark, data_dir, "documents")
    retained_rows = corpus_pipeline.drop_unknown_languages(
        spark, docs_df, data_dir
    ).collect()
    assert {row.doc_id for row in retained_rows} == {
        n for n, _, _ in training_rows + short_rows
    }


def test_keeps_only_first_occurrence_of_short_boilerplate(spark, tmp_path):
    rows = [
        *((n, f"own{n}\nRead more", "aa") for n in range(5)),
        (5, "Read more", "aa"),
    ]
    data_dir = write_folder(spark, tmp_path, rows, [])
    deduplicated_df = corpus_pipeline.cut_repeats(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    actual = sorted(
        (row.doc_id, row.text, row.n_chars) for row in deduplicated_df.collect()
    )
    assert actual == [
        (0, "own0\nRead more", 14),
        *((n, f"own{n}", 4) for n in range(1, 5)),
    ]


def test_all_stages_handle_null_and_duplicate_rows(spark, tmp_path):
    rows = [(None, None, None), (1, "", None), (1, "", None)]
    data_dir = write_folder(spark, tmp_path, rows, [])
    docs_df = read_corpus_table(spark, data_dir, "documents")
    counts = [
        stage(spark, docs_df, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [3, 3, 2, 3, 3]


@pytest.mark.parametrize("rows", [[], [(7, "One short text.", "en")]])
def test_pipeline_handles_empty_and_single_document_corpora(spark, tmp_path, rows):
    segments_df = corpus_pipeline.run(spark, write_folder(spark, tmp_path, rows, []))
    assert [(row.doc_id, row.offset) for row in segments_df.collect()] == [
        (7, 0)
    ] * len(rows)
