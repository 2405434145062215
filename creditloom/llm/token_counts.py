"""Count tokens for a unigram vocabulary without materializing them.

A unigram tokenizer selects the segmentation with the highest total score. An Aho-Corasick automaton
finds the pieces ending at each position, and a Viterbi pass tracks only the best score and its
token count, so no lattice or backtracking is needed.
"""

import heapq
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from creditloom.llm.words import Words
from creditloom.llm.workers import BoundedCache, with_computed_columns

# SentencePiece's space marker, and its unknown-character penalty below the lowest piece score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores. Without a ``normalizer``, the raw text is matched.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte.
    Otherwise, consecutive unknown characters count as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: SentencePieceProcessor | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load the pieces, scores and normalizer from a SentencePiece model file.

        BPE models can also be loaded, but counts then reflect the highest-scoring segmentation
        rather than the one produced by the model's merges.
        """
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            i for i in piece_ids if not any(check(i) for check in special_checks)
        )
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, any(map(model.is_byte, piece_ids)), model)


class TokenCounter:
    """Counts the tokens in a text's highest-scoring segmentation."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        if not vocabulary.scores:
            raise ValueError("The vocabulary has no pieces.")
        scores = {
            piece.replace(_SPACE_MARKER, " "): s
            for piece, s in vocabulary.scores.items()
        }
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._known = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._spans_words = (
            any(" " in piece.lstrip(" ") for piece in scores) or " " not in scores
        )
        self._byte_fallback = vocabulary.byte_fallback
        self._normalizer = vocabulary.normalizer
        self._word_counts = BoundedCache(self._viterbi)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self._normalizer:
            texts = map(self._normalizer.normalize, texts)
        text_array = pa.array(
            [text.replace(_SPACE_MARKER, " ") for text in texts], pa.large_string()
        )
        words = Words.of(text_array, self._between_tokens)
        return words.add_up(map(self._word_counts.__getitem__, words.spellings()))

    def _between_tokens(self, data: np.ndarray) -> np.ndarray:
        """Mark a token boundary before each run of spaces, unless tokens can span words."""
        is_space = data == ord(" ")
        return is_space[1:] & ~is_space[:-1] & (not self._spans_words)

    def _steps(self, text: str) -> Iterable[tuple[int, tuple[int, float, int]]]:
        """Return transitions as (last index, (length, score, n_tokens)) by index, longest first."""
        matches = self._pieces.iter(text)
        if self._known.issuperset(text):
            return matches
        unknown_matches = (
            (
                index,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self._byte_fallback else 0,
                ),
            )
            for index, char in enumerate(text)
            if char not in self._known
        )
        return heapq.merge(matches, unknown_matches, key=itemgetter(0))

    def _viterbi(self, text: str) -> int:
        best_scores = [0.0] + [-math.inf] * len(text)
        token_counts = [0] * len(best_scores)
        last_unknown_end = None
        for last_index, (length, score, n_tokens) in self._steps(text):
            end = last_index + 1
            start = end - length
            score += best_scores[start]
            if score > best_scores[end]:
                if not n_tokens:
                    n_tokens = int(last_unknown_end != start)
                    last_unknown_end = end
                best_scores[end] = score
                token_counts[end] = token_counts[start] + n_tokens
        return token_counts[-1]


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the unigram token count of ``text``, excluding special tokens.

    Ties are broken as in the SentencePiece and tokenizers libraries: among equal-scoring paths to a
    position, the one with the longest final piece is chosen. Scores are summed in double precision,
    as in tokenizers. SentencePiece uses single precision, so its results can differ when scores
    vary widely in magnitude.

    Null and empty texts have 0 tokens, and long texts are not truncated. Each input row, including
    duplicates, produces one output row. Other columns pass through, and an existing ``n_tokens``
    column is replaced.
    """
    counter = documents.sparkSession.sparkContext.broadcast(TokenCounter(vocabulary))

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [counter.value.count(texts.to_pylist())]

    return with_computed_columns(documents, "text", count_batch, "n_tokens bigint")
