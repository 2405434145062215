"""Test token counts against the Hugging Face and SentencePiece unigram tokenizers."""

import random
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from creditloom.llm.queries import COUNTING_PIECES
from creditloom.llm.tables import tokenizer_file
from creditloom.llm.token_counts import TokenCounter, UnigramVocabulary, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
)

# Appending this protobuf field to a SentencePiece model sets its model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(tokenizer_file(COUNTING_PIECES))


def build_reference_unigram(scores, byte_fallback):
    byte_pieces = [(f"<0x{value:02X}>", 0.0) for value in range(256)]
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


def test_document_token_counts_match_huggingface(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 0),
        "In 1999, 42 cats\npaid $3.50  each.",
    ]
    model = build_reference_unigram(vocabulary.scores, byte_fallback=True)
    expected = [
        len(model.tokenize(vocabulary.normalizer.normalize(text or "")))
        for text in texts
    ]
    result = collect_sorted_by_id(count_tokens(documents(spark, texts), vocabulary))
    assert [row.n_tokens for row in result] == expected


def test_word_token_counts_match_sentencepiece(vocabulary):
    model = Path(tokenizer_file(COUNTING_PIECES)).read_bytes() + UNIGRAM_TRAINER_SPEC
    words = [*generate_text(2000, 0).split(), "Übergrößen", "a𐍈𐍈b", "line\nbreak"]
    expected = map(
        len, SentencePieceProcessor(model_proto=model).encode(words, num_threads=1)
    )
    assert TokenCounter(vocabulary).count(words).tolist() == list(expected)


def test_document_token_counts_match_sentencepiece_with_tied_scores(tmp_path):
    def serialize_piece(piece, score, piece_type=1):
        encoded = piece.encode()
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(encoded),
            encoded,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    # Build a synthetic model by serializing its protobuf fields manually.
    rng = random.Random(0)
    source = generate_text(150, 0).replace(" ", "▁")
    pieces = {
        source[i : i + n]
        for i in range(len(source) - 4)
        for n in (1, rng.randint(2, 4))
    }
    subword_pieces = sorted(piece for piece in pieces if "▁" not in piece[1:])
    entries = [
        serialize_piece(piece, -rng.randint(4, 12) / 4) for piece in subword_pieces
    ]
    (tmp_path / "model").write_bytes(
        b"".join([serialize_piece("<unk>", 0, piece_type=2), *entries])
    )

    vocabulary = UnigramVocabulary.from_sentencepiece(str(tmp_path / "model"))
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *(generate_text(2000, seed) for seed in range(5)),
    ]
    expected = map(len, vocabulary.normalizer.encode(texts, num_threads=1))
    assert TokenCounter(vocabulary).count(texts).tolist() == list(expected)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab ", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
    ),
    st.text("aabb é", max_size=20),
    st.booleans(),
)
def test_ties_unknown_tokens_and_cross_word_pieces_match_huggingface(
    scores, text, byte_fallback
):
    counter = TokenCounter(UnigramVocabulary(scores, byte_fallback))
    assert counter.count([text])[0] == len(
        build_reference_unigram(scores, byte_fallback).tokenize(text)
    )


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1, "b": -1, "cd": -1, "abc": -2, "d": -1, "c": -9}
    assert TokenCounter(UnigramVocabulary(scores)).count(["abcd"])[0] == 3
