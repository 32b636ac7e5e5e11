"""Build each document's set of word shingles, pruned to those that also occur in other documents.

A shingle unique to one document counts towards its set size but never towards an intersection, so shingle
frequencies are counted first. This rules out most documents, which have too few shared shingles to reach the
similarity threshold, and ranks the shingles of the remaining ones from rare to common.

Documents are processed in blocks. A posting is a 64-bit integer: a 52-bit shingle hash followed by the document's
index in its block. Postings are shuffled as packed arrays, first to a hash bucket and then back to their block.
A block sends only a few postings per shingle and applies the returned rank to the rest locally, so even a passage
shared by a third of the corpus causes no bucket skew. Bounded block and bucket sizes limit each task's memory use.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from reelscope.llm.arrays import (
    GOLDEN_GAMMA,
    iter_bounded_slices,
    flatten_bytes,
    hash_spans,
    is_ascii_space,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_python_values,
    find_run_offsets,
    split_spans,
)
from reelscope.llm.documents import content_hash, sanitize_text
from reelscope.llm.workers import ship_library

SIGNATURE_WORDS = 16
_DOC_INDEX_BITS = 12
_DOC_INDEX_MASK = np.uint64(2**_DOC_INDEX_BITS - 1)
_BLOCK_BYTES = 16 * 2**20
_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_POSTINGS_SENT_PER_SHINGLE = 8

_DOCUMENT_FIELDS = [
    ("doc_id", pa.int64()),
    ("content_hash", pa.int64()),
    ("size", pa.int64()),
]
# A block emits one message per bucket, plus one to itself (negative bucket id) with its document metadata in `roster`.
_MESSAGE_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("block", pa.int64()),
        ("postings", pa.binary()),
        ("ranks", pa.binary()),
        ("roster", pa.list_(pa.struct(_DOCUMENT_FIELDS))),
    ]
)
_SHARED_SHINGLE_FIELDS = [
    ("set_id", pa.binary()),
    ("shared", pa.int64()),
    ("shingles", pa.binary()),
    ("signature", pa.list_(pa.int64())),
    ("prefix", pa.list_(pa.struct([("key", pa.int64()), ("reach", pa.int64())]))),
]
_SHINGLE_SET_SCHEMA = pa.schema(_DOCUMENT_FIELDS + _SHARED_SHINGLE_FIELDS)


def pack_uint64(values: np.ndarray) -> bytes:
    """Serialise values one byte plane at a time, so that the high bytes of sorted values compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_uint64(*packed: bytes) -> np.ndarray:
    planes = np.concatenate(
        [np.frombuffer(chunk, np.uint8).reshape(8, -1) for chunk in (b"", *packed)],
        axis=1,
    )
    return planes.T.copy().view(np.uint64).ravel()


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every `width`-word shingle. The words of a shorter text form one shingle."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    starts, lengths, word_offsets = split_spans(is_ascii_space(data), offsets)
    text_indices = offsets_to_parent_indices(word_offsets)
    # Zero padding after each text stops shingles from spanning texts and completes the single shingle of a short text.
    positions = np.arange(len(starts)) + text_indices * (width - 1)
    n_windows = len(starts) + len(texts) * (width - 1)
    word_hashes = np.zeros(n_windows + width, np.uint64)
    window_hashes = np.zeros(n_windows, np.uint64)
    word_hashes[positions] = hash_spans(data, starts, lengths)
    for step in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += word_hashes[step : step + n_windows]
    last_starts = np.maximum(word_offsets[1:] - width, word_offsets[:-1])
    is_shingle_start = np.arange(len(starts)) <= last_starts[text_indices]
    return (
        mix64(window_hashes[positions[is_shingle_start]]),
        text_indices[is_shingle_start],
    )


def _build_block_postings(texts: pa.Array, width: int) -> np.ndarray:
    chunks = []
    for text_slice in iter_bounded_slices(texts):
        hashes, text_indices = hash_shingles(texts[text_slice], width)
        chunks.append(
            (hashes & ~_DOC_INDEX_MASK)
            | (text_indices + text_slice.start).astype(np.uint64)
        )
    postings = np.concatenate(chunks)
    postings.sort()
    return postings[find_run_offsets(postings)[:-1]]


def _get_doc_indices(postings: np.ndarray) -> np.ndarray:
    return (postings & _DOC_INDEX_MASK).view(np.int64)


def _build_block_messages(
    docs: pa.RecordBatch, block_id: int, width: int, buckets: int
) -> pa.RecordBatch:
    postings = _build_block_postings(docs["text"], width)
    sizes = np.bincount(_get_doc_indices(postings), minlength=len(docs))
    is_overflow = np.zeros(len(postings), bool)
    limit = _POSTINGS_SENT_PER_SHINGLE
    is_overflow[limit:] = (postings[limit:] ^ postings[:-limit]) <= _DOC_INDEX_MASK
    doc_metadata = (
        docs.select(["doc_id", "content_hash"])
        .append_column("size", pa.array(sizes))
        .to_pylist()
    )
    messages = [
        {
            "bucket": ~block_id,
            "block": block_id,
            "postings": pack_uint64(postings[is_overflow]),
            "roster": doc_metadata,
        }
    ]
    postings = postings[~is_overflow]
    bucket_ids = ((postings >> 32) * buckets) >> 32
    for start, stop in pairwise(find_run_offsets(bucket_ids)):
        messages.append(
            {
                "bucket": int(bucket_ids[start]),
                "block": block_id,
                "postings": pack_uint64(postings[start:stop]),
            }
        )
    return pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _emit_postings(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_bounded_slices(
            batch["text"], _BLOCK_BYTES, 2**_DOC_INDEX_BITS
        )
    )
    for block_id, docs in enumerate(blocks, TaskContext.get().partitionId() << 24):
        yield _build_block_messages(docs, block_id, width, buckets)


def _rank_shingles(messages: pa.Table) -> pa.Table:
    """Return one bucket's postings of shared shingles, each with its shingle's rank.

    The top byte of a rank increases with the posting count, and the rest is a hash of the source documents. Shingles
    of a passage shared by the same documents therefore get the same rank, and pair those documents only once.
    """
    if messages["bucket"][0].as_py() < 0:
        return messages
    packed = to_python_values(messages["postings"])
    postings = unpack_uint64(*packed)
    block_ids = np.repeat(
        messages["block"].to_numpy(), [len(chunk) // 8 for chunk in packed]
    )
    order = np.argsort(postings)
    counts = np.diff(find_run_offsets(postings[order] >> _DOC_INDEX_BITS))
    order, counts = order[np.repeat(counts > 1, counts)], counts[counts > 1]
    postings, block_ids = postings[order], block_ids[order]
    doc_hashes = mix64(
        ((block_ids << _DOC_INDEX_BITS) | _get_doc_indices(postings)).view(np.uint64)
    )
    ranks = ((6 * np.log2(counts)).astype(np.uint64) << 56) | (
        np.add.reduceat(doc_hashes, lengths_to_offsets(counts)[:-1]) >> 8
    )
    ranks = np.repeat(ranks, counts)
    order = np.lexsort([ranks, block_ids])
    responses = [
        {
            "block": block_ids[indices[0]],
            "postings": pack_uint64(postings[indices]),
            "ranks": ranks[indices].tobytes(),
        }
        for indices in (
            order[start:stop]
            for start, stop in pairwise(find_run_offsets(block_ids[order]))
        )
    ]
    return pa.Table.from_pylist(responses, _MESSAGE_SCHEMA)


def _build_shared_shingle_fields(
    shingles: np.ndarray, ranks: np.ndarray, min_overlap: int, salt: bytes
) -> dict:
    packed = pack_uint64(np.sort(shingles))
    bits = 64 * SIGNATURE_WORDS
    parities = np.bincount((shingles % bits).view(np.int64), minlength=bits) % 2
    keys, first_indices = np.unique(np.sort(ranks), return_index=True)
    in_prefix = len(shingles) - first_indices >= min_overlap
    max_overlaps = len(shingles) - first_indices[in_prefix]
    return {
        "set_id": xxhash.xxh3_128_digest(packed + salt),
        "shared": len(shingles),
        "shingles": packed,
        "signature": np.packbits(parities).view(np.int64),
        "prefix": list(
            zip(
                keys[in_prefix].view(np.int64).tolist(),
                max_overlaps.tolist(),
                strict=True,
            )
        ),
    }


def _build_set_rows(messages: pa.Table, threshold: Fraction) -> pa.Table:
    """Build one row per document in a block from the block's own message and the bucket responses."""
    block_message = messages.filter(pc.field("roster").is_valid())
    responses = messages.filter(pc.field("ranks").is_valid())
    doc_metadata = block_message["roster"][0].values
    block_id = block_message["block"][0].as_py()
    postings = unpack_uint64(*to_python_values(responses["postings"]))
    order = np.argsort(postings)
    postings = postings[order]
    ranks = np.frombuffer(b"".join(to_python_values(responses["ranks"])), np.uint64)[
        order
    ]
    # An overflow posting sorts right after the postings sent for the same shingle, so it can reuse their rank.
    overflow_postings = unpack_uint64(block_message["postings"][0].as_py())
    ranks = np.concatenate(
        [ranks, ranks[np.searchsorted(postings, overflow_postings) - 1]]
    )
    postings = np.concatenate([postings, overflow_postings])
    order = np.argsort(_get_doc_indices(postings).astype(np.uint16), kind="stable")
    offsets = lengths_to_offsets(
        np.bincount(_get_doc_indices(postings), minlength=len(doc_metadata))
    )
    sizes = doc_metadata.field("size").to_numpy()
    min_overlaps = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    shared_fields = [None] * len(doc_metadata)
    for doc_index in np.flatnonzero(np.diff(offsets) >= min_overlaps):
        indices = order[offsets[doc_index] : offsets[doc_index + 1]]
        salt = (
            b""
            if len(indices) == sizes[doc_index]
            else f"{block_id} {doc_index}".encode()
        )
        shared_fields[doc_index] = _build_shared_shingle_fields(
            postings[indices] >> _DOC_INDEX_BITS,
            ranks[indices],
            min_overlaps[doc_index],
            salt,
        )
    return pa.table(
        [
            *doc_metadata.flatten(),
            *pa.array(shared_fields, pa.struct(_SHARED_SHINGLE_FIELDS)).flatten(),
        ],
        schema=_SHINGLE_SET_SCHEMA,
    )


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per input row: `doc_id`, `content_hash` and the `size` of its set of `width`-word shingles.

    Rows with enough shared shingles to reach a Jaccard similarity of `threshold` also have:

    - `set_id`: an identifier that is the same for identical sets;
    - `shared` and `shingles`: the number of shared shingles and their sorted, packed hashes;
    - `signature`: a bitmap in which each shared shingle flips one bit;
    - `prefix`: prefix-filter keys, which are the ranks of the rarest shingles. Two similar sets always have a key
      in common, and `reach` is an upper bound on their overlap from the first common key onwards.
    """
    spark = docs.sparkSession
    ship_library(spark)
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        text_bytes // _TEXT_BYTES_PER_BUCKET,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    prepared_docs = docs.select(
        col("doc_id").cast("long"),
        content_hash().alias("content_hash"),
        sanitize_text().alias("text"),
    )
    # Sort deterministically so that a retried task builds the same blocks as the failed attempt.
    prepared_docs = prepared_docs.sortWithinPartitions("doc_id", "content_hash")
    messages = prepared_docs.mapInArrow(
        partial(_emit_postings, width, buckets), from_arrow_schema(_MESSAGE_SCHEMA)
    )
    responses = messages.groupBy("bucket").applyInArrow(
        _rank_shingles, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    return responses.groupBy("block").applyInArrow(
        lambda group: _build_set_rows(group, threshold),
        from_arrow_schema(_SHINGLE_SET_SCHEMA),
    )
