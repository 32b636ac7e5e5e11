"""Cached token counting, so that each distinct text is encoded only once per tokenizer.

The cache is an append-only Parquet table: `<cache_dir>/tokenizer=<digest>/` holds (`digest`, `n_tokens`).
The partition digest covers the tokenizer file and its library version; the `digest` column is the text's SHA-256.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from reelscope.llm.documents import sanitize_text
from reelscope.llm.vocabularies import LibraryTokenizer
from reelscope.llm.workers import with_computed_columns
from reelscope.operators.joins import join_summary
from reelscope.operators.keyset import BloomFilter
from reelscope.sources.files import Location
from reelscope.sources.scratch import materialize


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _read_cached_counts(spark: SparkSession, folder: str) -> DataFrame:
    if Location(spark, folder).exists():
        return spark.read.schema("digest binary, n_tokens long").parquet(folder)
    return spark.range(0).selectExpr("CAST(NULL AS binary) AS digest", "id AS n_tokens")


def _count(tokenizer: LibraryTokenizer, texts: pa.Array) -> list[np.ndarray]:
    return [np.diff(tokenizer.encode(texts)[1])]


def _count_uncached_tokens(
    texts: DataFrame, cache_misses: DataFrame, tokenizer: LibraryTokenizer
) -> DataFrame:
    """Count tokens once for each digest missing from the cache.

    A Bloom filter of the materialised cache misses drops nearly all cached texts at scan time, and the rest are
    deduplicated map-side before the shuffle.
    """
    candidates = BloomFilter.of(cache_misses).passed(
        texts.select(_text_digest(), "text")
    )
    uncached_texts = candidates.dropDuplicates(["digest"]).join(
        cache_misses, "digest", "left_semi"
    )
    counts = with_computed_columns(
        uncached_texts,
        col("text"),
        partial(_count, tokenizer),
        pa.schema([("n_tokens", pa.int64())]),
    )
    return counts.select("digest", "n_tokens")


def count_tokens(
    docs: DataFrame, tokenizer: LibraryTokenizer, cache_dir: str
) -> DataFrame:
    """Return one row per input row: `doc_id`, `n_bytes`, `n_tokens`, and whether the count was already `cached`.

    Text is normalised only as the tokenizer would require anyway: nulls become empty strings and invalid UTF-8 is
    repaired. Texts are not truncated, null ids and duplicate rows are preserved, other columns are ignored, and
    empty input gives an empty result. New counts are appended to the cache before this returns; if two runs append
    the same text, their rows are identical and are deduplicated on read.
    """
    spark = docs.sparkSession
    folder = f"{cache_dir}/tokenizer={tokenizer.digest}"
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    doc_digests = materialize(
        texts.select(
            "doc_id", _text_digest(), octet_length("text").cast("long").alias("n_bytes")
        )
    )
    cached_counts = _read_cached_counts(spark, folder)
    counts = materialize(
        doc_digests.select("digest")
        .distinct()
        .join(cached_counts, "digest", "left")
        .distinct()
    )
    cache_misses = materialize(counts.filter("n_tokens IS NULL").select("digest"))
    counts = counts.filter("n_tokens IS NOT NULL").withColumn("cached", lit(True))
    if not cache_misses.isEmpty():
        new_counts = materialize(_count_uncached_tokens(texts, cache_misses, tokenizer))
        new_counts.write.mode("append").parquet(folder)
        counts = counts.unionByName(new_counts.withColumn("cached", lit(False)))
    return join_summary(doc_digests, counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )
