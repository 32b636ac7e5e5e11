"""Row-level change detection between two snapshots of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
    unix_micros,
    when,
    xxhash64,
)

from reelscope.operators.keyset import KeySet
from reelscope.operators.ranking import get_latest_rows
from reelscope.schemas import TableSpec
from reelscope.sources.scratch import materialize

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def row_digest(spec: TableSpec) -> Column:
    """Return a row's SHA-256, truncated to 128 bits. Values are length-prefixed so null differs from any string."""
    values = (
        unix_micros(name) if dtype == "timestamp" else col(name)
        for name, dtype in spec.columns.items()
    )
    strings = (value.cast("string") for value in values)
    encoded = [
        coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
        for text in strings
    ]
    return unhex(substring(sha2(concat(*encoded), 256), 1, 32))


def _find_change_candidates(
    snapshots: list[DataFrame], spec: TableSpec
) -> list[DataFrame]:
    """Filter both snapshots to the keys whose row digests differ. The result may include false positives.

    Keys are shuffled as hashes. The digest also covers the key, so a key hash collision only adds false positives.
    """
    hashed_dfs = [df.withColumn("key_hash", xxhash64(*spec.key)) for df in snapshots]
    old_df, new_df = (
        df.select("key_hash", row_digest(spec).alias("digest")) for df in hashed_dfs
    )
    diff_df = (
        old_df.alias("old")
        .join(new_df.alias("new"), "key_hash", "full")
        .filter("NOT old.digest <=> new.digest")
    )
    changed_keys = KeySet.of(materialize(diff_df.select("key_hash")))
    return [changed_keys.candidates(df).drop("key_hash") for df in hashed_dfs]


def diff_rows(old_df: DataFrame, new_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the new row for each changed key, with `change_type` and, for updates, comma-separated `changed_columns`.

    Deleted rows have only their key populated. Comparison is null-safe and duplicate rows count once. Keys and
    digests are compared first, so text columns are shuffled only for rows that may have changed.
    """
    key_cols = list(spec.key)
    snapshots = [
        df.select(*spec.columns).dropna(subset=key_cols) for df in (old_df, new_df)
    ]
    if spec.is_set:
        snapshots = [df.distinct() for df in snapshots]
    else:
        # Repartition by key so that deduplication and the join share one shuffle and one sort.
        partitioned_dfs = (
            df.repartition(*key_cols) for df in _find_change_candidates(snapshots, spec)
        )
        snapshots = [
            get_latest_rows(df, [*key_cols, *spec.values], key_cols)
            for df in partitioned_dfs
        ]
    before_df, after_df = (df.withColumn("present", lit(True)) for df in snapshots)
    before_df = before_df.alias("old")
    after_df = after_df.alias("new")
    changed_cols = concat_ws(
        ",",
        *(
            expr(f"IF(old.{name} <=> new.{name}, NULL, '{name}')")
            for name in spec.values
        ),
    )
    change_type = (
        when(isnull("old.present"), INSERT)
        .when(isnull("new.present"), DELETE)
        .when(changed_cols != "", UPDATE)
    )
    data_cols = (name if name in key_cols else f"new.{name}" for name in spec.columns)
    metadata_cols = (
        change_type.alias("change_type"),
        when(change_type == UPDATE, changed_cols).alias("changed_columns"),
    )
    return (
        before_df.join(after_df, key_cols, "full")
        .select(*data_cols, *metadata_cols)
        .filter("change_type IS NOT NULL")
    )
