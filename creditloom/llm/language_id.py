"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a language or a text, most frequent first.
Each text is assigned the language whose profile has the smallest total out-of-place distance.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.workers import ship_library, slices, with_computed_columns

UNDETERMINED = "und"

PROFILE_NGRAMS = 1000
TEXT_NGRAMS = 300

# More labels than real languages indicates the wrong column, and profiles too large to broadcast.
MAX_LANGUAGES = 8000

Profiles = Mapping[str, Sequence[int]]
"""Each language's n-grams in rank order. An n-gram packs up to three 21-bit code points."""

_SPACE = ord(" ")
_CODE_POINT_BITS = 21


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 1- to 3-grams of the text's lowercased words, and their counts.

    A word is a sequence of letters padded with a space on each side.
    """
    padded = f" {unicodedata.normalize('NFC', text).lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.append(True, is_letter[:-1])
    code_points = np.where(is_letter, code_points, _SPACE)[keep_mask].astype(np.int64)
    is_letter = is_letter[keep_mask]
    unigrams = code_points << 2 * _CODE_POINT_BITS
    bigrams = unigrams[:-1] | code_points[1:] << _CODE_POINT_BITS
    trigrams = bigrams[:-1] | code_points[2:]
    ngrams = np.concatenate([unigrams[is_letter], bigrams, trigrams[is_letter[1:-1]]])
    return np.unique(ngrams, return_counts=True)


def _count_language_ngrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per language, pre-aggregated over each slice of texts."""
    for batch in batches:
        for row_slice in slices(batch["text"]):
            counts_by_lang = defaultdict(list)
            for lang, text in zip(*batch[row_slice].to_pydict().values()):
                counts_by_lang[lang].append(count_ngrams(text))
            for lang, text_counts in counts_by_lang.items():
                ngrams, counts = map(np.concatenate, zip(*text_counts))
                by_ngram = pa.table({"gram": ngrams, "n": counts}).group_by(
                    "gram", use_threads=False
                )
                sums = by_ngram.aggregate([("n", "sum")]).select(["gram", "n_sum"])
                yield from sums.append_column(
                    "lang", pa.repeat(lang, len(sums))
                ).to_batches()


def fit_profiles(documents: DataFrame, profile_grams: int = PROFILE_NGRAMS) -> Profiles:
    """Fit a profile for each ``lang`` on the full ``text`` of all its documents.

    Rows with a null in either column, or labelled ``und``, are ignored. Duplicate rows are counted
    each time. Frequency ties are broken by code point. Empty input produces no profiles.
    """
    ship_library(documents.sparkSession)
    labelled = (
        documents.select("lang", "text").dropna().filter(F.col("lang") != UNDETERMINED)
    )
    partial_counts = labelled.mapInArrow(
        _count_language_ngrams, "gram bigint, n_sum bigint, lang string"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n_sum").alias("total"))
    # Spark applies the rank limit before the shuffle, so no task gets all of a language's n-grams.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("total"), "gram")
    )
    top_ngrams = totals.withColumn("rank", rank).filter(F.col("rank") <= profile_grams)
    sorted_ngrams = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    profiles = dict(
        top_ngrams.groupBy("lang")
        .agg(sorted_ngrams)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    return profiles


class LanguageIdentifier:
    """Scores texts against all profiles at once, using an inverted index of n-gram ranks."""

    def __init__(self, profiles: Profiles, text_grams: int = TEXT_NGRAMS) -> None:
        self._languages = sorted(profiles)
        entries = sorted(
            (ngram, lang_index, rank)
            for lang_index, lang in enumerate(self._languages)
            for rank, ngram in enumerate(profiles[lang])
        )
        columns = np.array(entries, np.int64).reshape(-1, 3).T.copy()
        self._grams, self._owners, self._ranks = columns
        self._text_grams = text_grams
        self._penalty = max([text_grams, *map(len, profiles.values())])

    def identify(self, text: str) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self._languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: self._text_grams]]
        starts = np.searchsorted(self._grams, top_ngrams, "left")
        sizes = np.searchsorted(self._grams, top_ngrams, "right") - starts
        text_ranks = np.repeat(np.arange(len(top_ngrams)), sizes)
        entries = (starts + sizes - np.cumsum(sizes))[text_ranks] + np.arange(
            len(text_ranks)
        )
        match_scores = self._penalty - np.abs(self._ranks[entries] - text_ranks)
        similarity = np.bincount(
            self._owners[entries], match_scores, len(self._languages)
        )
        nearest = similarity.argmax()
        return self._languages[nearest], float(
            similarity[nearest] / (self._penalty * len(top_ngrams))
        )


def identify_languages(
    documents: DataFrame, profiles: Profiles, text_grams: int = TEXT_NGRAMS
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed from ``text`` only.

    N-grams are counted over the full text, and the ``text_grams`` most frequent are compared. An
    n-gram missing from a profile incurs a penalty of one profile length. ``score`` ranges from 0
    (no shared n-grams) to 1 (all ranks match). Ties are broken by language name, ascending.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if there are no
    profiles. Each input row, including duplicates, produces one output row. Other columns pass
    through unless their name matches an output column.
    """
    identifier = documents.sparkSession.sparkContext.broadcast(
        LanguageIdentifier(profiles, text_grams)
    )

    def identify_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(identifier.value.identify, texts.to_pylist())))

    return with_computed_columns(
        documents, "text", identify_batch, "lang_pred string, score double"
    )
