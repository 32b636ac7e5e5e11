"""Byte-level BPE encoding and decoding using a table of merge ranks.

The DataFrame functions add columns row by row without a shuffle, overwriting input columns of the same name.
Null texts and id lists are treated as empty, texts are never truncated, duplicate rows are preserved, and
empty input produces empty output. Special token strings are encoded as ordinary text.
"""

import hashlib
import heapq
from array import array
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from reelscope.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_ids,
    to_list_array,
    lengths_to_offsets,
    to_python_values,
)
from reelscope.llm.documents import sanitize_text
from reelscope.llm.piece_cache import ProcessLocalCacheMixin, PieceCache
from reelscope.llm.pretokenize import iter_match_offsets
from reelscope.llm.workers import with_computed_columns

_IDS = ("token_ids", pa.list_(pa.int32()))
_DECODED = ("decoded", pa.binary())
# Merging uses about 200 bytes of memory per input byte, so pieces longer than this are merged in chunks.
STRETCH_BYTES = 2**13
_DECODE_BATCH_SIZE = 2**19


def _find_token_boundaries(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return each token's start offset, followed by the piece's end offset. Uses a min-heap of merge candidates."""
    get_rank, size = ranks.get, len(piece)
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    # Doubly linked list indexed by token start offset: the token's end and the previous token's start.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [0, *filter(None, ends)]


def _find_token_boundaries_chunked(piece: bytes, ranks: Mapping[bytes, int]) -> array:
    """Compute the same offsets as `_find_token_boundaries` using bounded working memory.

    A token sequence is a valid BPE encoding if every adjacent pair is. Each chunk is therefore merged with an overlap
    of a few preceding tokens and accepted if the first of them is unchanged. Otherwise, the overlap is doubled.
    """
    boundaries = array("q", [0])
    while boundaries[-1] < len(piece):
        stop, overlap = boundaries[-1] + STRETCH_BYTES, 4
        while True:
            anchor = max(len(boundaries) - 1 - overlap, 0)
            recomputed = array(
                "q",
                (
                    boundaries[anchor] + offset
                    for offset in _find_token_boundaries(
                        piece[boundaries[anchor] : stop], ranks
                    )
                ),
            )
            if anchor == 0 or recomputed[1] == boundaries[anchor + 1]:
                break
            overlap *= 2
        boundaries[anchor:] = recomputed
    return boundaries


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    if (token_id := ranks.get(piece)) is not None:
        return [token_id]
    boundaries = (
        _find_token_boundaries(piece, ranks)
        if len(piece) <= STRETCH_BYTES
        else _find_token_boundaries_chunked(piece, ranks)
    )
    return [ranks[piece[start:end]] for start, end in pairwise(boundaries)]


class BytePairCodec(ProcessLocalCacheMixin):
    """Batch BPE encoder and decoder. Token ids are merge ranks, and all 256 single bytes must have a rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("Byte-level ranks must include all 256 single bytes")
        self._ranks = dict(ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._merge, np.uint32)

    def _merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_ids(
            [merge_pairs(piece, self._ranks) for piece in to_python_values(pieces)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        chunks = [np.empty(0, np.uint32)]
        output_offsets = np.zeros_like(offsets)
        for boundaries in iter_match_offsets(data, offsets):
            ids, piece_offsets = self._cache.expand(
                data[boundaries[0] : boundaries[-1]], boundaries - boundaries[0]
            )
            chunks.append(ids)
            output_offsets += piece_offsets.take(
                np.searchsorted(boundaries, offsets), mode="clip"
            )
        return to_list_array(np.concatenate(chunks).view(np.int32), output_offsets)

    def decode(self, ids: pa.ListArray) -> tuple[pa.Array]:
        flat_ids = ids.flatten()
        offsets = ids.offsets.to_numpy()
        chunks = [np.empty(0, np.uint8)]
        output_offsets = np.zeros(len(offsets), np.int64)
        for start in range(0, len(flat_ids), _DECODE_BATCH_SIZE):
            tokens = self._tokens.take(flat_ids[start : start + _DECODE_BATCH_SIZE])
            if tokens.null_count:
                raise ValueError(
                    "Cannot decode an id that is null or not in the vocabulary"
                )
            data, token_offsets = flatten_bytes(tokens)
            chunks.append(data)
            output_offsets += token_offsets.take(
                offsets - offsets[0] - start, mode="clip"
            )
        return (to_binary_array(np.concatenate(chunks), output_offsets),)

    def encode_with_offsets(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = self.encode(texts)
        row_offsets = ids.offsets.to_numpy()
        byte_offsets = lengths_to_offsets(
            np.diff(flatten_bytes(self._tokens)[1]).take(ids.values.to_numpy())
        )
        return ids, to_list_array(
            byte_offsets[:-1]
            - np.repeat(byte_offsets[row_offsets[:-1]], np.diff(row_offsets)),
            row_offsets,
        )

    def round_trip(self, texts: pa.Array) -> tuple:
        ids = self.encode(texts)
        packed_rows = to_python_values(
            to_binary_array(
                ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            )
        )
        return (
            ids,
            ids.value_lengths(),
            [hashlib.sha256(row).hexdigest() for row in packed_rows],
            *self.decode(ids),
        )


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize `text`, adding `token_ids` and `token_offsets` (each token's starting byte offset in the UTF-8 text)."""
    output_schema = pa.schema([_IDS, ("token_offsets", pa.list_(pa.int32()))])
    return with_computed_columns(
        docs, sanitize_text(), BytePairCodec(ranks).encode_with_offsets, output_schema
    )


def decode(rows: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. An out-of-vocabulary id fails the job."""
    ids = coalesce("token_ids", F.array()).cast("array<int>")
    return with_computed_columns(
        rows, ids, BytePairCodec(ranks).decode, pa.schema([_DECODED])
    )


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], decoded_col: str = "decoded"
) -> DataFrame:
    """Encode and decode in one pass, adding `token_ids`, `n_tokens`, `ids_sha256` and the bytes in `decoded_col`.

    The digest is computed over the ids as little-endian 32-bit integers, for comparing output across runs.
    """
    output_schema = pa.schema(
        [
            _IDS,
            ("n_tokens", pa.int64()),
            ("ids_sha256", pa.string()),
            (decoded_col, pa.binary()),
        ]
    )
    return with_computed_columns(
        docs, sanitize_text(), BytePairCodec(ranks).round_trip, output_schema
    )
