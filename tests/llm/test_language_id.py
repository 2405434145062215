"""Tests for language identification: parity with a naive n-gram model and held-out accuracy."""

import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditloom.llm.language_id import fit_profiles, identify_languages
from creditloom.llm.queries import document_languages
from creditloom.llm.tables import in_fold, read_corpus_table
from creditloom.sources.tables import create_small_df, table_path
from tests.comparison import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["ka", "ße", "rö"],
    "cc": ["да", "не", "ли"],
}


def ranked(texts, top_k):
    counts = Counter()
    for text in texts:
        normalized = unicodedata.normalize("NFC", text).lower()
        for word in "".join(
            char if char.isalpha() else " " for char in normalized
        ).split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:top_k]


def predict_reference_language(text, profiles):
    doc_profile = ranked([text or ""], 20)
    if not doc_profile:
        return "und", 0
    distance, lang = min(
        (
            sum(
                abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 30
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (30 * len(doc_profile)))


def test_predictions_and_scores_match_reference_out_of_place_distance(spark):
    rows = [
        (lang, generate_text(40, n, SYLLABLES[lang]))
        for lang in SYLLABLES
        for n in (0, 1, 1, 2)
    ]
    invalid_rows = [(None, "zzz"), ("aa", None), ("und", "zzz"), ("dd", "123")]
    training_df = create_small_df(
        spark, rows + invalid_rows, "lang string, text string"
    ).coalesce(2)
    texts = EDGE_CASE_TEXTS + [
        generate_text(n, 9, syllables).title()
        for syllables in SYLLABLES.values()
        for n in (2, 50)
    ]

    profiles = {
        lang: ranked([text for label, text in rows if label == lang], 30)
        for lang in SYLLABLES
    }
    result_df = identify_languages(
        documents(spark, texts), fit_profiles(training_df, 30), 20
    )
    actual = [(row.lang_pred, row.score) for row in collect_sorted_by_id(result_df)]
    assert actual == [predict_reference_language(text, profiles) for text in texts]


def test_language_is_undetermined_without_profiles(spark):
    assert identify_languages(documents(spark, ["words"]), {}).first()[2:] == ("und", 0)


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    result_df = document_languages(spark, medium_dir)
    held_out_pdf = result_df.where("held_out").join(docs_df, "doc_id").toPandas()
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98

    mislabelled_df = docs_df.withColumn(
        "lang", F.when(in_fold(2, 4), "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.write.parquet(table_path(str(tmp_path), "documents"))
    assert_same_table(document_languages(spark, str(tmp_path)), result_df)
