"""Test toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import random
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.llm.folding import fold
from creditloom.llm.lexicon_fitting import fit_lexicon
from creditloom.llm.queries import toxicity_scores
from creditloom.llm.tables import in_fold, read_corpus_table
from creditloom.llm.toxicity import Lexicon, LexiconMatcher, normalized_variants
from creditloom.sources.tables import create_small_df, table_path
from tests.comparison import assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LEXICON = Lexicon(
    {"idiot": 2, "loser": 2, "trash": 1, "useless": 1, "moron*": 2, "go away": 1},
    exceptions=["trash can", "take out the trash", "Moroni"],
)


def scored(text, lexicon=LEXICON):
    return LexiconMatcher(lexicon).score(next(normalized_variants(pa.array([text]))))


@pytest.mark.parametrize(
    "text, terms",
    [
        ("You IDIOT!!", ["idiot"]),
        ("1d10t, 1o$er", ["idiot", "loser"]),
        ("id!ot usele$$", ["idiot", "useless"]),
        ("іdіоt ｌｏｓｅｒ tr\u200bash", ["idiot", "loser", "trash"]),
        ("ídíót", ["idiot"]),
        ("such morons; go,\n away", ["go away", "moron*"]),
        ("a closer look at idiotypes and oxymorons", []),
        ("Take out the TRASH to the tr4sh can in Moroni", []),
        ("a trash can for trash", ["trash"]),
        ("call 10537 or 1 0 5 3", []),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_uses(text, terms):
    score, matched_terms = scored(text)
    assert matched_terms == terms and (score > 0) == bool(terms)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.text("aZl1é!@$і.,;:?\"'()-_ \t\r\n\u200b", max_size=12), min_size=1))
@example([text for text in EDGE_CASE_TEXTS if text is not None])
@example(
    [
        f"{chr(code_point)}a{chr(code_point)} b{chr(code_point)}c"
        for code_point in range(0x250)
    ]
)
def test_batch_normalization_matches_per_text_normalization(texts):
    expected = [
        list(dict.fromkeys([f"{fold(text)} ", f"{fold(text, loosely=True)} "]))
        for text in texts
    ]
    assert list(normalized_variants(pa.array(texts))) == expected


def test_scores_increase_with_term_weight_and_decrease_with_text_length():
    filler = generate_text(400, 0)
    texts = ["idiot loser", "idiot idiot", "idiot", "trash", f"trash {filler}", filler]
    scores = [scored(text)[0] for text in texts]
    assert scores == sorted(set(scores), reverse=True) and scores[0] < 1


def test_words_stems_and_exceptions_are_learned_from_labels(spark):
    rng = random.Random(0)
    suffixes = [vowel + consonant for vowel in "aeiou" for consonant in "bcdfgh"]
    texts, labels = [], []
    for n in range(400):
        is_toxic = n % 8 == 0
        toxic_term = (
            rng.choice(["grub", f"zork{rng.choice(suffixes)}"]) if is_toxic else ""
        )
        benign_phrase = "grub street" if n % 16 == 1 else ""
        texts.append(
            f"{generate_text(20, n)} {toxic_term}{benign_phrase} {generate_text(20, 1000 + n)}"
        )
        labels.append((n, int(is_toxic)))
    labels += [(0, 0), (0, 1), (None, 1), (3, None), (5, 7), (9999, 1)]
    labels_df = create_small_df(spark, labels, "doc_id bigint, toxic int")
    lexicon = fit_lexicon(documents(spark, texts), labels_df)

    assert (set(lexicon.weights), lexicon.exceptions) == (
        {"grub", "zork*"},
        ["grub street"],
    )
    unseen_texts = [
        f"{generate_text(40, -1)} {term}"
        for term in ("ZORKUZ", "9rub", "grub street", "grubby")
    ]
    assert [scored(text, lexicon)[0] >= 0.5 for text in unseen_texts] == [
        True,
        True,
        False,
        False,
    ]
    assert fit_lexicon(
        documents(spark, texts), labels_df.where("toxic = 0")
    ) == Lexicon({})


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, medium_dir):
    large_dir = str(Path(medium_dir).with_name("sf0.1"))
    labels_df = read_corpus_table(spark, large_dir, "labels")
    scores_pdf = toxicity_scores(spark, large_dir).join(labels_df, "doc_id").toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores_pdf.doc_id
    ]
    positive_rate_by_label = (
        scores_pdf[scores_pdf.held_out].groupby("toxic").predicted.mean()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, medium_dir, tmp_path):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    baseline_df = toxicity_scores(spark, medium_dir)
    corrupted_df = labels_df.withColumn(
        "toxic", F.when(in_fold(0, 5), 1).otherwise(F.col("toxic"))
    )
    corrupted_df.write.parquet(table_path(str(tmp_path), "labels"))
    (tmp_path / "documents.parquet").symlink_to(table_path(medium_dir, "documents"))
    assert_same_table(toxicity_scores(spark, str(tmp_path)), baseline_df)
