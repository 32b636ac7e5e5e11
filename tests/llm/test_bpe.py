"""Tests for byte-level BPE, using the pre-tokenization regex and tiktoken as references."""

import hashlib
import itertools
import random
import struct
import tracemalloc

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from reelscope.llm import bpe, queries
from reelscope.llm.arrays import to_binary_array, flatten_bytes, to_python_values
from reelscope.llm.pretokenize import (
    iter_match_offsets,
    all_code_points,
    find_match_offsets,
)
from tests.build import bag, collect_tuples
from tests.llm.conftest import SPLIT_PATTERN
from tests.llm.corpus import EDGE_CASE_ROWS, ordered

RANKS_FILE = "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def codec(ranks) -> bpe.BytePairCodec:
    return bpe.BytePairCodec(ranks)


def test_pretokenization_matches_regex_on_all_short_texts():
    texts = [
        "".join(text)
        for length in range(6)
        for text in itertools.product("é1! \n'srel", repeat=length)
    ]
    data, offsets = flatten_bytes(pa.array(texts))
    pieces = to_python_values(to_binary_array(data, find_match_offsets(data, offsets)))
    assert pieces == [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


def test_unicode_character_classes_match_tiktoken(codec, library_ids):
    characters = all_code_points()
    text = "".join(
        f"{character}'s "
        for character in characters[:0x3400] + characters[0xA000:0x20000:3]
    )
    assert codec.encode(pa.array([text])).values.to_numpy().tolist() == library_ids(
        RANKS_FILE, text
    )


@given(st.lists(st.text() | st.text("ab=' \n", max_size=200), max_size=6))
@settings(deadline=None)
def test_encoding_matches_tiktoken_and_round_trips(codec, library_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library_ids(RANKS_FILE, text) for text in texts]
    assert codec.decode(ids[1:])[0].to_pylist() == [text.encode() for text in texts[1:]]


@pytest.mark.parametrize("window_bytes", [1, 7, 100])
def test_match_offsets_are_independent_of_window_size(window_bytes):
    rng = random.Random(window_bytes)
    parts = [*"é1! \n'srel😀　", "'re", "'ll", "'" * 70, " " * 70, "é" * 70]
    texts = ["".join(rng.choices(parts, k=length)) for length in (0, 200, 1, 0, 150, 0)]
    data, offsets = flatten_bytes(pa.array(texts))
    bounds_by_window = [
        bounds.tolist() for bounds in iter_match_offsets(data, offsets, window_bytes)
    ]
    pieces = [
        data[start:end].tobytes()
        for bounds in bounds_by_window
        for start, end in itertools.pairwise(bounds)
    ]
    assert pieces == [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


def test_chunked_merge_matches_unchunked_merge_for_any_ranks(monkeypatch):
    rng = random.Random(0)
    tokens = [
        bytes(token)
        for length in range(1, 6)
        for token in itertools.product(b"ab", repeat=length)
    ]
    for _ in range(300):
        ranks = {
            token: rank
            for rank, token in enumerate(tokens[:2] + rng.sample(tokens[2:], 30))
        }
        piece = bytes(rng.choices(b"aab", k=120))
        results = []
        for chunk_bytes in (1, 7, 120):
            monkeypatch.setattr(bpe, "STRETCH_BYTES", chunk_bytes)
            results.append(bpe.merge_pairs(piece, ranks))
        assert results[0] == results[1] == results[2]
    # With these ranks later pairs merge first, so each additional byte changes all preceding tokens.
    monkeypatch.setattr(bpe, "STRETCH_BYTES", 1)
    ranks = {bytes([byte]): byte for byte in range(99)} | {
        bytes([byte, byte + 1]): 999 - byte for byte in range(98)
    }
    assert bpe.merge_pairs(bytes(range(99)), ranks) == [0, *range(998, 901, -2)]


def test_merging_long_run_uses_bounded_memory(ranks, library_ids):
    tracemalloc.start()
    ids = bpe.merge_pairs(b"a" * 100_000, ranks)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids == library_ids(RANKS_FILE, "a" * 100_000) and peak_bytes < 4 * 2**20


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"ba": 2, b"aa": 3, b"ab": 4}
    assert [bpe.merge_pairs(piece, ranks) for piece in (b"aaa", b"aba", b"aab")] == [
        [3, 0],
        [0, 2],
        [3, 1],
    ]


def test_edge_case_rows_round_trip_losslessly(odd_docs, ranks, library_ids):
    decoded_df = bpe.decode(bpe.encode(odd_docs, ranks), ranks)
    expected = [
        (doc_id, library_ids(RANKS_FILE, text), (text or "").encode())
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert bag(decoded_df, "doc_id", "token_ids", "decoded") == ordered(expected)


def test_token_offsets_are_start_byte_positions(spark, ranks):
    docs_df = spark.sql(
        "VALUES ('né the end'), (NULL), ('a b') AS docs(text)"
    ).coalesce(1)
    assert collect_tuples(bpe.encode(docs_df, ranks), "token_offsets") == [
        ([0, 1, 3, 7],),
        ([],),
        ([0, 1],),
    ]


def test_invalid_utf8_is_replaced_and_null_ids_decode_to_empty_bytes(spark, ranks):
    assert collect_tuples(
        bpe.round_trip(spark.sql("SELECT string(X'61FF') AS text"), ranks), "decoded"
    ) == [("a�".encode(),)]
    assert collect_tuples(
        bpe.decode(spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids"), ranks),
        "decoded",
    ) == [(b"",)]


def test_rejects_invalid_ids_and_incomplete_ranks(codec):
    with pytest.raises(IndexError):
        codec.decode(pa.array([[60_000]]))
    with pytest.raises(ValueError, match="null"):
        codec.decode(pa.array([[1, None]]))
    with pytest.raises(ValueError, match="256"):
        bpe.BytePairCodec({b"a": 0})


def test_empty_input_returns_no_rows(no_docs, ranks):
    assert collect_tuples(bpe.round_trip(no_docs, ranks)) == []


def test_query_digests_match_tiktoken(spark, sample_dir, sample_rows, library_ids):
    expected = []
    for row in sample_rows:
        ids = library_ids(RANKS_FILE, row["text"])
        payloads = (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert bag(queries.bpe_round_trip(spark, sample_dir)) == expected
