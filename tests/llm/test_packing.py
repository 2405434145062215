"""Test that sequence packing emits every token once, in order, with little padding."""

import random
from itertools import groupby
from operator import attrgetter

import pytest
from tokenizers import Tokenizer

from creditloom.llm.byte_bpe import pack_ids, unpack_ids
from creditloom.llm.packing import (
    SequencePacker,
    Piece,
    assemble_sequences,
    pack_sequences,
)
from creditloom.llm.queries import PACKING_TOKENIZER
from creditloom.llm.tables import tokenizer_file
from creditloom.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def reassemble_token_ids(pieces, key_col, offset_col):
    """Return token IDs per document or sequence, asserting that its pieces are contiguous."""
    ids_by_key = {}
    for key, group in groupby(
        sorted(pieces, key=attrgetter(key_col, offset_col)), attrgetter(key_col)
    ):
        ids_by_key[key] = []
        for piece in group:
            assert piece[offset_col] == len(
                ids_by_key[key]
            ) and 4 * piece.length == len(piece.token_ids)
            ids_by_key[key] += unpack_ids(piece.token_ids)
    return ids_by_key


def make_tokenized_df(spark, ids_by_document):
    rows = [(doc_id, pack_ids(ids)) for doc_id, ids in ids_by_document.items()]
    return create_small_df(spark, rows, "doc_id bigint, token_ids binary")


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_packed_ids_match_full_text_tokenization(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(3000, 0)]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    pieces = pack_sequences(documents(spark, texts), tokenizer_file(name)).collect()
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert reassemble_token_ids(pieces, "doc_id", "start") == dict(enumerate(expected))


@pytest.mark.parametrize("lengths", [[0, 3, 20, 40, 62, 63, 64, 127, 500], [35]])
def test_packing_is_lossless_and_limits_padding(spark, monkeypatch, lengths):
    monkeypatch.setattr("creditloom.llm.packing.MERGE_FAN_IN", 2)
    rng = random.Random(0)
    ids_by_document = {
        n: rng.choices(range(1, 70_000), k=rng.choice(lengths)) for n in range(400)
    }
    df = make_tokenized_df(spark, ids_by_document).coalesce(4)
    pieces = pack_sequences(
        df, sequence_length=64, open_windows=8, max_padding=2
    ).collect()

    assert reassemble_token_ids(pieces, "doc_id", "start") == {
        n: [*ids, 0] for n, ids in ids_by_document.items()
    }
    assert all(
        piece.doc_tokens == len(ids_by_document[piece.doc_id]) + 1 for piece in pieces
    )
    sizes = sorted(
        map(len, reassemble_token_ids(pieces, "sequence_id", "offset").values())
    )
    assert (
        sizes[2] >= 62 and sizes[-1] <= 64
    ), "each of the two merges leaves one short sequence"


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = SequencePacker(sequence_length=10, open_windows=2, max_padding=1)

    def add_piece(length):
        emitted = packer.add(Piece(length, length, 0, pack_ids([1] * length)))
        return [[piece.length for piece in pieces] for pieces in emitted]

    assert [add_piece(length) for length in (5, 7, 2, 6)] == [[], [], [], [[7, 2]]]
    assert add_piece(8) == [[6, 4]], "a window with too much room is topped up by a cut"
    assert [[piece.length for piece in pieces] for pieces in packer.drain()] == [[5, 4]]


@pytest.mark.parametrize("length, padded", [(3, 4), (4, 16), (15, 16)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, length, padded
):
    pieces_df = pack_sequences(
        make_tokenized_df(spark, {1: [7] * length}), sequence_length=16
    )
    sequence = assemble_sequences(pieces_df, 16, pad_id=9).first()
    assert list(unpack_ids(sequence.token_ids)) == [7] * length + [0] + [9] * (
        padded - length - 1
    )
