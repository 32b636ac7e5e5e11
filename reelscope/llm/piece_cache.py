"""Cache expensive per-word computations, since most words in a corpus are repeated."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelscope.llm.arrays import to_binary_array, flatten_bytes, hash_spans

CACHE_BYTES = 64 * 2**20
_BYTES_PER_SLOT = 8


class ProcessLocalCacheMixin:
    """Excludes cached properties from pickling so that each executor process rebuilds them."""

    def __getstate__(self) -> dict:
        state_attrs = (
            name
            for name in vars(self)
            if not isinstance(getattr(type(self), name, None), cached_property)
        )
        return {name: vars(self)[name] for name in state_attrs}


def _ensure_capacity(values: np.ndarray, size: int) -> np.ndarray:
    if size <= len(values):
        return values
    resized = np.empty(2 * size, values.dtype)
    resized[: len(values)] = values
    return resized


class _AppendOnlyByteStore:
    """Append-only storage for byte strings. Entry 0 is the empty string."""

    def __init__(self) -> None:
        self._data = np.empty(0, np.uint8)
        self._offsets = np.zeros(2, np.int64)
        self.count = 1

    @property
    def size(self) -> int:
        return int(self._offsets[self.count]) + 8 * self.count

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_bytes(values)
        used_bytes = self._offsets[self.count]
        self._data = _ensure_capacity(self._data, used_bytes + len(data))
        self._offsets = _ensure_capacity(self._offsets, self.count + len(offsets))
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), self.count, buffers).take(
            indices
        )


class PieceCache:
    """Maps byte strings to arrays of `dtype`, calling `compute` only on cache misses.

    `compute` takes distinct pieces and returns their concatenated values and offsets. The cache is direct-mapped:
    each piece hashes to one slot and hits are verified by comparing bytes, so collisions cost time but never affect
    results. The cache is cleared once it exceeds `max_bytes`.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        dtype: type,
        max_bytes: int = CACHE_BYTES,
    ):
        self._compute = compute
        self._dtype = np.dtype(dtype)
        self._max_bytes = max_bytes
        self._slot_bits = (max_bytes // _BYTES_PER_SLOT).bit_length() - 1
        self._clear()

    def _clear(self) -> None:
        self._slots, self._pieces, self._values = (
            np.zeros(2**self._slot_bits, np.int32),
            _AppendOnlyByteStore(),
            _AppendOnlyByteStore(),
        )

    def expand(
        self, data: np.ndarray, piece_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split `data` at `piece_offsets` and return the pieces' concatenated values and per-piece value offsets."""
        if self._pieces.size + self._values.size > self._max_bytes:
            self._clear()
        pieces = to_binary_array(data, piece_offsets)
        slots = (
            hash_spans(data, piece_offsets[:-1], np.diff(piece_offsets))
            >> (64 - self._slot_bits)
        ).view(np.int64)
        indices = self._slots.take(slots)
        misses = np.flatnonzero(
            pc.not_equal(self._pieces.take(indices), pieces).to_numpy(
                zero_copy_only=False
            )
        )
        if len(misses):
            new_pieces = pieces.take(misses).dictionary_encode()
            values = to_binary_array(*self._compute(new_pieces.dictionary))
            self._slots[slots[misses]] = indices[misses] = (
                self._pieces.count + new_pieces.indices.to_numpy()
            )
            self._pieces.extend(new_pieces.dictionary)
            self._values.extend(values)
        values, offsets = flatten_bytes(self._values.take(indices))
        return values.view(self._dtype), offsets // self._dtype.itemsize
