"""Tests for the array helpers and `PieceCache`."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelscope.llm import arrays
from reelscope.llm.piece_cache import PieceCache

BYTE_STRINGS = st.lists(
    st.lists(st.sampled_from(b"ab \n\0"), max_size=45).map(bytes), max_size=30
)


@given(BYTE_STRINGS)
@settings(deadline=None)
def test_split_spans_matches_whitespace_split(texts):
    data, offsets = arrays.flatten_bytes(pa.array([b"skipped", *texts])[1:])
    starts, lengths, bounds = arrays.split_spans(arrays.is_ascii_space(data), offsets)
    words = [
        data[start : start + length].tobytes()
        for start, length in zip(starts, lengths, strict=True)
    ]
    assert [words[bounds[row] : bounds[row + 1]] for row in range(len(texts))] == [
        text.split() for text in texts
    ]


def test_span_hash_depends_on_length_and_every_byte():
    spans = [bytes(length) for length in range(50)]
    spans += [
        bytes(index) + b"\1" + bytes(length - index - 1)
        for length in range(50)
        for index in range(length)
    ]
    data, offsets = arrays.flatten_bytes(pa.array(spans + spans[::-1]))
    hashes = arrays.hash_spans(data, offsets[:-1], np.diff(offsets)).tolist()
    assert hashes == hashes[::-1] and len(set(hashes)) == len(spans)


def test_slices_respect_limits_except_for_single_oversized_value():
    texts = pa.array(["ab", "cd", "toolong", "", "", "", "e"])
    slices = [
        texts[part].to_pylist()
        for part in arrays.iter_bounded_slices(texts, max_size=4, max_rows=3)
    ]
    assert slices == [["ab", "cd"], ["toolong"], ["", "", ""], ["e"]]


def doubled(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return arrays.flatten_ids([list(piece * 2) for piece in pieces.to_pylist()])


@given(st.lists(BYTE_STRINGS, max_size=5), st.sampled_from([16, 512]))
@settings(deadline=None)
def test_cache_collisions_and_resets_do_not_change_results(batches, max_bytes):
    cache = PieceCache(doubled, np.uint32, max_bytes)
    for pieces in (pa.array(batch, pa.binary()) for batch in batches * 2):
        assert all(
            map(
                np.array_equal,
                cache.expand(*arrays.flatten_bytes(pieces)),
                doubled(pieces),
            )
        )


def test_cache_computes_each_piece_once():
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces.to_pylist()) or doubled(pieces),
        np.uint32,
    )
    for batch in ([b"a", b"b", b"a"], [b"b", b"c"]):
        cache.expand(*arrays.flatten_bytes(pa.array(batch)))
    assert cache_misses == [b"a", b"b", b"c"]
