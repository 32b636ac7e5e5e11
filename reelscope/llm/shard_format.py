"""Token shard file format: token ids bit-packed at the minimum width for the vocabulary.

    header    magic, bits per token id
    blocks    token ids packed least significant bit first; each block is byte-aligned and holds whole documents
    index     byte offset and first document index of each block, each with an end sentinel;
              token offset of each document, with an end sentinel; then document ids and their validity flags
    trailer   index offset, number of blocks, number of documents

All integers are little-endian, and those in the index and trailer are 64-bit.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelscope.llm.arrays import lengths_to_offsets

_MAGIC = b"TOKBITS1"
_HEADER = struct.Struct("<8sB")
_TRAILER = struct.Struct("<3q")
# A group of eight ids is byte-aligned at any bit width.
_GROUP_SIZE = 8


def bits_per_token(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids of at most 32 bits each into a bitstream, zero-padded to a byte boundary."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"The id {ids.max()} does not fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(_GROUP_SIZE):
        first_byte, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first `count` ids from a bitstream."""
    n_groups = -(-count // _GROUP_SIZE)
    padded = packed.ljust((n_groups + 1) * bits + 8, b"\0")
    ids = np.empty((n_groups, _GROUP_SIZE), "<u4")
    for lane in range(_GROUP_SIZE):
        first_byte, shift = divmod(lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(n_groups, "<u8", padded, first_byte, (bits,)) >> shift
        ) & (2**bits - 1)
    return ids.ravel()[:count]


class ShardWriter:
    """Streams blocks to a new file. Only the index stays in memory, until `finish` writes it."""

    def __init__(self, stream: pa.NativeFile, bits: int):
        self._stream, self._bits = stream, bits
        self._block_bytes = []
        self._doc_ids = []
        self._lengths = []
        self.n_docs = self.n_tokens = 0
        stream.write(_HEADER.pack(_MAGIC, bits))

    def add_block(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._block_bytes.append(self._stream.write(pack(token_ids, self._bits)))
        # Copy the document ids so that the source batch, including its texts, can be freed.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        doc_ids = pa.concat_arrays(self._doc_ids)
        block_offsets = _HEADER.size + lengths_to_offsets(self._block_bytes)
        index = (
            block_offsets,
            lengths_to_offsets(list(map(len, self._doc_ids))),
            lengths_to_offsets(np.concatenate(self._lengths)),
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
        )
        self._stream.write(np.concatenate(index).astype("<i8").tobytes())
        self._stream.write(
            _TRAILER.pack(block_offsets[-1], len(self._block_bytes), self.n_docs)
        )


class ShardReader:
    """Random-access shard reader. Document i has the id `doc_ids[i]` and the token range `starts[i]:starts[i + 1]`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, self.bits = _HEADER.unpack(file.read_at(_HEADER.size, 0))
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        index_end = file.size() - _TRAILER.size
        index_start, n_blocks, n_docs = _TRAILER.unpack(
            file.read_at(_TRAILER.size, index_end)
        )
        index = np.frombuffer(file.read_at(index_end - index_start, index_start), "<i8")
        sections = np.split(
            index, np.cumsum([n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs])
        )
        self._block_offsets, self._block_docs, self.starts, doc_ids, has_id = sections
        self._block_starts = self.starts[self._block_docs]
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)

    def blocks(self) -> Iterator[slice]:
        """Return a slice of document indices for each block."""
        return map(slice, self._block_docs[:-1], self._block_docs[1:])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range [`start`, `stop`), reading only the bytes needed."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"The shard has no ids {start}:{stop}")
        chunks = [np.empty(0, "<u4")]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            group, n_skipped = divmod(start - self._block_starts[block], _GROUP_SIZE)
            count = n_skipped + min(stop, self._block_starts[block + 1]) - start
            packed = self._file.read_at(
                (count * self.bits + 7) // 8,
                self._block_offsets[block] + group * self.bits,
            )
            chunks.append(unpack(packed, self.bits, count)[n_skipped:])
            start += count - n_skipped
        return np.concatenate(chunks)
