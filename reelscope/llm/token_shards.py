"""Store a tokenised corpus as bit-packed shard files for random access during training.

    <folder>/shards/*.bin    shard files; see `shard_format`
    <folder>/manifest/       Parquet, one row per shard: file, start, n_docs, n_tokens

Tasks write their shards directly to the folder, which must be on a file system that all executors share and
PyArrow can open. Each task attempt uses unique file names, and Spark commits the manifest rows of only one
attempt, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from reelscope.llm.arrays import to_binary_array, iter_bounded_slices
from reelscope.llm.documents import content_hash, sanitize_text
from reelscope.llm.shard_format import ShardReader, ShardWriter, bits_per_token
from reelscope.llm.vocabularies import LibraryTokenizer
from reelscope.llm.workers import ship_library
from reelscope.sources.files import Location
from reelscope.sources.scratch import materialize, scratch_scope

SHARD_TOKENS = 2**26
_DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def _resolve_shard_folder(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path of the `shards` directory under a Hadoop URI."""
    scheme, rest = folder.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}/shards"
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer: LibraryTokenizer, eos_id: int
) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["text"]):
            ids, offsets = tokenizer.encode(batch["text"][row_slice])
            yield batch["doc_id"][row_slice], np.insert(
                ids, offsets[1:], eos_id
            ), offsets + np.arange(len(offsets))


def _write_shards(
    blocks: Iterator[tuple], folder: str, bits: int, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Write one partition's blocks to shard files whose names sort in document order."""
    fs, path = _resolve_shard_folder(folder)
    for shard_index, block in enumerate(blocks):
        file_name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex[:12]}.bin"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            writer = ShardWriter(stream, bits)
            writer.add_block(*block)
            while writer.n_tokens < shard_tokens and (next_block := next(blocks, None)):
                writer.add_block(*next_block)
            writer.finish()
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_docs": [writer.n_docs],
                "n_tokens": [writer.n_tokens],
            }
        )


def write_token_shards(
    docs: DataFrame,
    tokenizer: LibraryTokenizer,
    folder: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode each text in full, append `eos_id`, and write the token ids to a new `folder` in ascending `doc_id` order.

    A null or empty text produces only `eos_id`. Null document ids sort first, ties are broken by content hash,
    and duplicate rows are all written. Other columns are ignored; empty input gives an empty manifest.
    A shard is closed after the block that brings it to `shard_tokens`, so documents never span shards.
    """
    spark = docs.sparkSession
    folder = str(Location(spark, folder))
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token shards")
    ship_library(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    bits = bits_per_token(max(tokenizer.vocabulary_size, eos_id + 1))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shards(
            _encode_blocks(batches, broadcast_tokenizer.value, eos_id),
            folder,
            bits,
            shard_tokens,
        )

    prepared_docs = docs.select(
        col("doc_id").cast("long"),
        content_hash().alias("content"),
        sanitize_text().alias("text"),
    )
    sorted_docs = prepared_docs.repartitionByRange(
        "doc_id", "content"
    ).sortWithinPartitions("doc_id", "content")
    with scratch_scope():
        shards = materialize(
            sorted_docs.mapInArrow(
                write_partition, "file string, n_docs long, n_tokens long"
            )
        )
        # The unpartitioned window is cheap because it has one row per shard, not per document.
        start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        shards.select("file", start.alias("start"), "n_docs", "n_tokens").write.parquet(
            f"{folder}/manifest"
        )


def _read_shards(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_shard_folder(folder)
    for entry in (entry for batch in manifest for entry in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            reader = ShardReader(file)
            for block in reader.blocks():
                starts = reader.starts[block.start : block.stop + 1]
                ids = to_binary_array(
                    reader.read(starts[0], starts[-1]), starts - starts[0]
                )
                columns = [
                    reader.doc_ids[block],
                    entry["start"] + starts[:-1],
                    np.diff(starts),
                    ids,
                ]
                yield pa.record_batch(columns, schema=_DOCUMENT_SCHEMA)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read a shard folder as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian uint32 token ids, readable with `numpy.frombuffer`.
    """
    ship_library(spark)
    folder = str(Location(spark, folder))
    manifest = spark.read.parquet(f"{folder}/manifest")
    partitioned_by_shard = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    return partitioned_by_shard.mapInArrow(
        partial(_read_shards, folder), from_arrow_schema(_DOCUMENT_SCHEMA)
    )
