"""Tests for bit packing, the token shard format and corpus write/read round trips."""

import itertools
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelscope.llm import queries, shard_format
from reelscope.llm.token_shards import read_token_shards, write_token_shards
from reelscope.llm.vocabularies import load_tokenizer, resolve_vocabulary_path
from tests.build import bag
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, ordered

BYTE_BPE_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(resolve_vocabulary_path(BYTE_BPE_FILE))


def test_bits_per_token_is_minimal_for_vocabulary_size():
    assert [
        shard_format.bits_per_token(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 17]


@pytest.mark.parametrize("count", [0, 1, 7, 8, 9, 100])
def test_packing_is_little_endian_and_round_trips_for_all_bit_widths(count):
    for bits in range(1, 33):
        ids = np.random.default_rng(bits).integers(2**bits, size=count, dtype=np.uint32)
        expected_int = sum(value << bits * i for i, value in enumerate(ids.tolist()))
        packed = shard_format.pack(ids, bits)
        assert packed == expected_int.to_bytes((count * bits + 7) // 8, "little")
        assert shard_format.unpack(packed, bits, count).tolist() == ids.tolist()


def test_pack_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        shard_format.pack(np.array([8], np.uint32), 3)


def test_any_range_can_be_read_across_blocks():
    ids = np.arange(1000, 1040, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    writer = shard_format.ShardWriter(sink, 11)
    writer.add_block(pa.array([None, 7]), ids[:19], np.array([0, 5, 19]))
    writer.add_block(pa.array([8]), ids[19:20], np.array([0, 1]))
    writer.add_block(pa.array([9]), ids[20:], np.array([0, 20]))
    writer.finish()
    shard = shard_format.ShardReader(pa.BufferReader(sink.getvalue()))
    assert (shard.doc_ids.to_pylist(), shard.starts.tolist()) == (
        [None, 7, 8, 9],
        [0, 5, 19, 20, 40],
    )
    for start, stop in itertools.combinations_with_replacement(range(41), 2):
        assert shard.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IndexError):
        shard.read(0, 41)
    with pytest.raises(ValueError, match="Not a token shard"):
        shard_format.ShardReader(pa.BufferReader(bytes(100)))


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, odd_docs, tokenizer, library_ids, tmp_path
):
    output_dir = tmp_path / "with space"
    eos_id = 70_000
    write_token_shards(odd_docs, tokenizer, str(output_dir), eos_id, shard_tokens=100)
    assert len(list(output_dir.glob("shards/*.bin"))) > 2
    # Simulate a partial shard left behind by a lost executor.
    (output_dir / "shards" / "00000000-000000-unfinished.bin").write_bytes(b"TOKBITS1")

    stored_rows = bag(
        read_token_shards(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, lengths, packed = map(list, zip(*stored_rows, strict=True))
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist())
        for doc_id, ids in zip(doc_ids, packed, strict=True)
    ]
    expected = ordered(
        (doc_id, [*library_ids(BYTE_BPE_FILE, text), eos_id])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert ordered(actual) == expected
    assert doc_ids == [doc_id for doc_id, _ in expected]
    assert lengths == [len(ids) for _, ids in actual]
    assert starts == list(itertools.accumulate(lengths[:-1], initial=0))


def test_start_offsets_are_contiguous_across_partitions(
    spark, tokenizer, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_token_shards(
        create_documents_df(spark, ((doc_id, "a b") for doc_id in range(200))),
        tokenizer,
        str(tmp_path),
        2,
    )
    assert len(list(tmp_path.glob("shards/*.bin"))) == 8
    assert bag(read_token_shards(spark, str(tmp_path)), "doc_id", "start") == [
        (i, 3 * i) for i in range(200)
    ]


def test_empty_corpus_is_written_and_cannot_be_overwritten(
    spark, no_docs, tokenizer, tmp_path
):
    write_token_shards(no_docs, tokenizer, str(tmp_path), 2)
    assert bag(read_token_shards(spark, str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_token_shards(no_docs, tokenizer, str(tmp_path), 2)


def test_query_matches_library_token_ids(spark, sample_dir, sample_rows, library_ids):
    expected, start = [], 0
    for row in sample_rows:
        ids = [*library_ids(BYTE_BPE_FILE, row["text"]), 2]
        expected.append(
            (
                row["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert bag(queries.packed_tokens(spark, sample_dir)) == expected
