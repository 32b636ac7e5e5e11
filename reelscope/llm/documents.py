"""Document table helpers shared by all operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from reelscope.operators.keyset import KeySet
from reelscope.sources.scratch import materialize


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, using the CRC-32 of its id modulo `num_folds`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def content_hash() -> Column:
    """Hash `text` so that rows sharing a `doc_id` can be kept or dropped independently."""
    return xxhash64("text")


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def keep_rows(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each (`doc_id`, `content_hash`) in `selected_keys`.

    Rows to drop are identified by key alone and filtered out map-side. Text is shuffled only for duplicate rows,
    and for dropped rows if their key set is too large to broadcast.
    """
    key_col = make_temp_column_name()
    key_fields = ("doc_id", "content_hash")
    # Wrap the key in a struct so that null ids compare equal.
    keyed_docs = docs.withColumn(
        key_col,
        struct("doc_id", content_hash()).cast(
            "struct<doc_id: long, content_hash: long>"
        ),
    )
    flagged_keys = keyed_docs.selectExpr(f"{key_col}.*", "false AS stays").unionByName(
        selected_keys.selectExpr(*key_fields, "true AS stays")
    )
    key_stats = flagged_keys.groupBy(*key_fields).agg(
        bool_or("stays").alias("stays"), count_if(~col("stays")).alias("rows")
    )
    affected_keys = materialize(
        key_stats.filter("NOT stays OR rows > 1").select(
            struct(*key_fields).alias(key_col), "stays"
        )
    )
    deduplicated = (
        KeySet.of(affected_keys.filter("stays").select(key_col))
        .matching(keyed_docs)
        .dropDuplicates([key_col])
    )
    return (
        KeySet.of(affected_keys.select(key_col))
        .others(keyed_docs)
        .union(deduplicated)
        .drop(key_col)
    )
