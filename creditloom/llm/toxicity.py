"""Score toxicity with a weighted lexicon, matched in one Aho-Corasick pass over normalized text."""

import math
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.folding import fold, fold_words
from creditloom.llm.words import Words
from creditloom.llm.workers import with_computed_columns

STEM_WILDCARD = "*"

# Added to the word count to limit the influence of a single word in a short text.
_SMOOTHING_WORDS = 50


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with positive weights. A trailing ``*`` enables prefix matching.

    Matches contained in one of the ``exceptions``, such as "trash can", are ignored. A text
    whose ``density`` equals ``midpoint`` scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    midpoint: float = 0.1

    def density(self, term_counts: Mapping[str, int], n_words: int) -> float:
        """Return the length-normalized match weight, which changes little if a text is repeated."""
        weight = sum(
            self.weights[term] * math.sqrt(count) for term, count in term_counts.items()
        )
        return weight / math.sqrt(n_words + _SMOOTHING_WORDS)


def pattern_of(entry: str) -> str:
    """Return the normalized search pattern for an entry, with spaces marking word boundaries."""
    return fold(entry) + ("" if entry.endswith(STEM_WILDCARD) else " ")


class LexiconMatcher:
    """Matches a lexicon's terms and exceptions with a single automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        terms = {pattern_of(term): term for term in lexicon.weights}
        for pattern, term in (
            terms | dict.fromkeys(map(pattern_of, lexicon.exceptions))
        ).items():
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def find(self, reading: str) -> Iterator[tuple[int, str]]:
        """Yield (start offset, term) for each match not contained in an exception."""
        raw_matches = self._automaton.iter(reading) if len(self._automaton) else ()
        matches = [
            (last + 1 - length, last, term) for last, (length, term) in raw_matches
        ]
        exception_end = -1
        for start, last, term in sorted(
            matches, key=lambda match: (match[0], bool(match[2]))
        ):
            if term is None:
                exception_end = max(exception_end, last)
            elif last > exception_end:
                yield start, term

    def hits(self, variants: Sequence[str]) -> Counter:
        """Return each term's maximum match count across the normalized variants of a text."""
        term_counts = Counter()
        for variant in variants:
            term_counts |= Counter(term for _, term in self.find(variant))
        return term_counts

    def score(self, variants: Sequence[str]) -> tuple[float, list[str]]:
        """Return a toxicity score from 0 to 1 and the matched terms."""
        term_counts = self.hits(variants)
        density = self._lexicon.density(term_counts, count_words(variants[0]))
        return density / (density + self._lexicon.midpoint), sorted(term_counts)


def count_words(reading: str) -> int:
    """Count the words in a normalized, space-padded text."""
    return reading.count(" ") - 1


def normalized_variants(texts: pa.Array) -> Iterator[list[str]]:
    """Yield each text's standard and, if different, loose normalization, padded with spaces."""
    words = Words.of(texts)
    normalized_texts = (
        words.concatenate(forms).to_pylist() for forms in fold_words(words.distinct)
    )
    for variants in zip(*normalized_texts):
        yield [f"{variant.decode()} " for variant in dict.fromkeys(variants)]


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if the score is at least 0.5) and matched ``toxic_terms``.

    Only ``text`` is read, and it is never truncated. Null, empty and unmatched texts score 0. Each
    input row, including duplicates, produces one output row. Other columns pass through unless
    they share a name with an output column.
    """
    matcher = documents.sparkSession.sparkContext.broadcast(LexiconMatcher(lexicon))

    def score_batch(texts: pa.Array) -> list[Sequence]:
        scores, terms = zip(*map(matcher.value.score, normalized_variants(texts)))
        return [scores, [int(score >= 0.5) for score in scores], terms]

    schema = "score double, predicted int, toxic_terms array<string>"
    return with_computed_columns(documents, "text", score_batch, schema)
