"""Tests for byte-level BPE, using tiktoken as the reference."""

import hashlib
import unicodedata

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import byte_bpe
from creditloom.llm.byte_bpe import (
    BpeCodec,
    decode_ids,
    encode_texts,
    pack_ids,
    unpack_ids,
)
from creditloom.llm.queries import BPE_RANKS, bpe_round_trips
from creditloom.llm.tables import read_corpus_table, tokenizer_file
from creditloom.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
)

SINGLE_BYTES = [bytes([value]) for value in range(256)]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(tokenizer_file(BPE_RANKS))


def build_tiktoken_encoder(ranks):
    kwargs = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **kwargs).encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(5000, 0),
        generate_text(3000, 1).replace(" ", ""),
        "x" + "." * 20_001,
    ]
    rows = collect_sorted_by_id(
        decode_ids(encode_texts(documents(spark, texts), ranks), ranks)
    )
    encode = build_tiktoken_encoder(ranks)
    for row, text in zip(rows, texts, strict=True):
        assert list(unpack_ids(row.token_ids)) == encode(text or "")
        assert row.decoded == (text or "").encode()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=4, max_size=25
    ),
    st.lists(st.text("ab", max_size=40), min_size=3, max_size=3),
)
def test_matches_tiktoken_for_arbitrary_ranks_and_chunk_boundaries(merges, chunks):
    ranks = {
        token: rank
        for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, merges)])
    }
    encoder, text = BpeCodec(ranks), "".join(chunks)
    assert list(unpack_ids(encoder.encode(text))) == build_tiktoken_encoder(ranks)(text)
    a, b, c = (encoder.reduce(chunk.encode()) for chunk in chunks)
    join = encoder.join
    assert join(join(a, b), c) == join(a, join(b, c)) == encoder.reduce(text.encode())


def test_pretokenization_matches_tiktoken_for_new_unicode_letters_and_digits(ranks):
    # A contraction is a separate pre-token after a letter or digit, but not after a symbol.
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    new_chars = [char for char in alphanumerics if unicodedata.category(char) == "Cn"]
    text = " ".join(
        f"a{char}'s 1{char}'ll" for char in [*new_chars, *alphanumerics[::50]]
    )
    assert list(unpack_ids(BpeCodec(ranks).encode(text))) == build_tiktoken_encoder(
        ranks
    )(text)


def test_invalid_token_ids_decode_to_null(spark, ranks):
    rows = [
        (0, None),
        (1, pack_ids([10**6])),
        (2, b"\x01"),
        (3, pack_ids([ranks[b"\xe2"]])),
    ]
    decoded_df = decode_ids(
        create_small_df(spark, rows, "n int, token_ids binary").coalesce(1), ranks
    )
    assert [row.decoded for row in collect_sorted_by_id(decoded_df)] == [
        b"",
        None,
        None,
        b"\xe2",
    ]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        BpeCodec({b"a": 0})


def test_corpus_digests_match_tiktoken(spark, small_dir, ranks):
    docs = collect_sorted_by_id(read_corpus_table(spark, small_dir, "documents"))
    encode = build_tiktoken_encoder(ranks)
    for row, document in zip(
        collect_sorted_by_id(bpe_round_trips(spark, small_dir)), docs, strict=True
    ):
        token_ids = encode(document.text)
        digests = (
            hashlib.sha256(data)
            for data in (pack_ids(token_ids), document.text.encode())
        )
        assert row == (
            document.doc_id,
            len(token_ids),
            *(digest.hexdigest() for digest in digests),
        )
