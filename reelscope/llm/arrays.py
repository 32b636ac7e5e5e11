"""Vectorised operations on byte strings as flat NumPy arrays, to process batches of text without Python loops.

Throughout the package, `offsets` has one more entry than there are items: item i is `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 2**20
SLICE_ROWS = 4096

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_MAX_VECTORIZED_HASH_LENGTH = 32
# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array in which each value holds one item's raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, many times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flatten_ids(id_lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(list(map(len, id_lists)))
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]), offsets


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as a uint16: `256 * first + second`."""
    return (data[:-1].astype(np.uint16) << 8) | data[1:]


def iter_bounded_slices(
    values: pa.Array, max_size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of strings or lists, bounded by total length and row count. An oversized value gets its own slice."""
    offsets = (
        values.offsets.to_numpy().astype(np.int64)
        if pa.types.is_list(values.type)
        else flatten_bytes(values)[1]
    )
    start = 0
    while start < len(values):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_spans(
    separator_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts on separator bytes and return the starts, lengths and per-text offsets of the non-empty spans."""
    padded_mask = np.concatenate([[True], separator_mask, [True]])
    is_text_boundary = np.zeros(len(separator_mask) + 1, bool)
    is_text_boundary[offsets] = True
    starts = np.flatnonzero(~padded_mask[1:] & (padded_mask[:-1] | is_text_boundary))
    ends = np.flatnonzero(~padded_mask[:-1] & (padded_mask[1:] | is_text_boundary))
    return starts, ends - starts, np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's full contents, reading 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        ^ (lengths.astype(np.uint64) * _MIX_FIRST)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_HASH_LENGTH, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            )
        )
        pending = pending[remaining > 8]
    buffer = memoryview(data)
    spans = zip(starts[pending].tolist(), lengths[pending].tolist(), strict=True)
    hashes[pending] = np.fromiter(
        (
            xxhash.xxh3_64_intdigest(buffer[start : start + length])
            for start, length in spans
        ),
        np.uint64,
    )
    return hashes
