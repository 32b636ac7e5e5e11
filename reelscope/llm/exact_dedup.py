"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition becomes a sorted run of distinct digests, each with its preferred row and a count. Each
round of a k-nomial tree shuffles and merges `fan_in` adjacent runs into one, until a single run remains.
Merged runs are partitioned across all tasks by digest, so the root has the same parallelism as the leaves, and
no merge sees more than `fan_in` entries per text, regardless of the number of duplicates.

To guard against SHA-256 collisions, entries merge only if an independent checksum and the length also match.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from reelscope.llm.documents import content_hash, keep_rows, sanitize_text
from reelscope.sources.scratch import materialize

FAN_IN = 16
_TEXT_KEY_COLUMNS = ["digest", "checksum", "length"]

KeepStrategy = Literal["smallest", "largest"]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster `lower` when the text is pure ASCII."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _hash_rows(docs: DataFrame, keep: KeepStrategy) -> DataFrame:
    """Compute each row's run, text key and an `identifier` that sorts the preferred row first."""
    doc_id = col("doc_id").cast("long")
    identifier = struct(
        doc_id.isNull().alias("unnamed"),
        {"smallest": doc_id, "largest": bitwise_not(doc_id)}[keep].alias("precedence"),
        doc_id.alias("doc_id"),
        "content_hash",
        monotonically_increasing_id().alias("row"),
    )
    texts = docs.select(
        "doc_id", content_hash().alias("content_hash"), sanitize_text().alias("text")
    )
    return texts.withColumn("text", ascii_lower(col("text"))).select(
        spark_partition_id().alias("run"),
        unhex(sha2("text", 256)).alias("digest"),
        xxhash64("text").alias("checksum"),
        octet_length("text").alias("length"),
        identifier.alias("identifier"),
    )


def _tree_merge_runs(hashed_rows: DataFrame, fan_in: int) -> DataFrame:
    """Merge all runs, returning the row to keep (`winner`) and the row count (`copies`) for each text key.

    Spark uses sort-based aggregation for the minimum of a struct, so each round sorts its runs before the shuffle
    and merges them in one ordered pass afterwards, spilling to disk as needed.
    """
    max_run_id = hashed_rows.agg(F.max("run")).first()[0] or 0
    runs = hashed_rows.select(
        "run",
        *_TEXT_KEY_COLUMNS,
        col("identifier").alias("winner"),
        lit(1).alias("copies"),
    )
    while True:
        grouped = runs.groupBy(
            expr(f"run div {fan_in}").alias("run"), *_TEXT_KEY_COLUMNS
        )
        runs = grouped.agg(
            F.min("winner").alias("winner"), F.sum("copies").alias("copies")
        )
        max_run_id //= fan_in
        if max_run_id == 0:
            return runs.drop("run")


def find_exact_duplicate_groups(
    docs: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = FAN_IN
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `content_hash` for each input row.

    Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. Exactly one row
    per group is kept, even among identical rows: the one with the smallest or largest id, with null ids
    ordered last. Other columns are ignored, and empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of at least 2")
    hashed_rows = materialize(_hash_rows(docs, keep))
    duplicate_groups = _tree_merge_runs(hashed_rows, fan_in).filter("copies > 1")
    # Join groups to runs first and then to rows, to avoid skew from sending all duplicates of a text to one task.
    groups_by_run = (
        hashed_rows.select("run", *_TEXT_KEY_COLUMNS)
        .distinct()
        .join(duplicate_groups, _TEXT_KEY_COLUMNS)
    )
    canonical = coalesce("winner", "identifier")
    return hashed_rows.join(groups_by_run, ["run", *_TEXT_KEY_COLUMNS], "left").select(
        "identifier.doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        (canonical["row"] == col("identifier.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "identifier.content_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Deduplicate `docs`, returning the rows that `find_exact_duplicate_groups` marks as kept, with all columns."""
    return keep_rows(
        docs,
        _tree_merge_runs(materialize(_hash_rows(docs, keep)), FAN_IN).select(
            "winner.*"
        ),
    )
