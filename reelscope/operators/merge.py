"""Row-level logic for upserts and cascading deletes. `rewrite` applies the results to a table's files."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from reelscope.operators.joins import join_summary, union_all
from reelscope.operators.keyset import KeySet
from reelscope.operators.ranking import get_latest_rows
from reelscope.schemas import CHANNELS, STORED_TABLES, Tables, TableSpec
from reelscope.sources.scratch import materialize, materialize_all, run_concurrently

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# Every load overwrites this column, so it does not indicate whether a row changed.
_LOAD_TIMESTAMP_COLUMN = "updated_at"


def _conform_to_schema(
    incoming: DataFrame, spec: TableSpec, extra_cols: Sequence[str]
) -> DataFrame:
    """Cast to the table's schema, fill missing columns with defaults, convert NaN to null and drop null-key rows."""
    input_types = dict(incoming.dtypes)

    def build_value_expr(name: str) -> str:
        if name not in input_types:
            return spec.defaults.get(name, "NULL")
        return (
            f"nanvl({name}, NULL)" if input_types[name] in ("float", "double") else name
        )

    cast_exprs = [
        f"CAST({build_value_expr(name)} AS {dtype}) AS {name}"
        for name, dtype in spec.columns.items()
    ]
    typed_df = incoming.selectExpr(
        *cast_exprs, *(name for name in extra_cols if name not in spec.columns)
    )
    return typed_df.dropna(subset=list(spec.key))


def _deduplicate_or_fail(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key, failing the job if a key has conflicting rows."""
    row_struct = struct(*spec.columns)
    min_max_df = df.groupBy(*spec.key).agg(
        F.min(row_struct).alias("low"), F.max(row_struct).alias("high")
    )
    message = concat(
        lit(f"Conflicting rows for one key of {spec.name}: "),
        to_json(struct(*spec.key)),
    )
    return min_max_df.filter(
        isnull(assert_true(col("low") == col("high"), message))
    ).select("low.*")


def deduplicate_by_key(
    incoming: DataFrame, spec: TableSpec, recency: Sequence[str] = ()
) -> DataFrame:
    """Conform to the schema and keep each key's latest row by `recency`. Without it, duplicates must be identical."""
    conformed_df = _conform_to_schema(incoming, spec, recency)
    if spec.is_set:
        return conformed_df.select(*spec.key).distinct()
    if recency:
        return get_latest_rows(conformed_df, spec.key, recency)
    return _deduplicate_or_fail(conformed_df, spec)


@dataclass(frozen=True)
class Load:
    """A materialized batch of `rows`, one per key, to upsert into the table `spec`.

    Stored rows are pre-filtered by `keys`, so only those that may match are shuffled.
    """

    spec: TableSpec
    rows: DataFrame
    keys: KeySet

    @classmethod
    def of(
        cls, incoming: DataFrame, spec: TableSpec, recency: Sequence[str] = ()
    ) -> "Load":
        """Build a load, resolving duplicate keys with `deduplicate_by_key`. The `recency` columns are retained."""
        deduplicated_df = materialize(
            deduplicate_by_key(incoming, spec, recency), dense=True
        )
        return cls(spec, deduplicated_df, KeySet.of(deduplicated_df.select(*spec.key)))

    @property
    def _on_match(self) -> str:
        return KEPT if self.spec.is_set else UPDATED

    def merged(
        self, stored: DataFrame, *passthrough_cols: str, ignoring: Sequence[str] = ()
    ) -> DataFrame:
        """Merge the load into `stored`, adding each row's `outcome` and retaining the stored `passthrough_cols`.

        New keys are inserted. For matched keys, only the `spec.refreshed` columns are overwritten, even with null.
        `changed` is true if any of them not listed in `ignoring` changed value, and null for unmatched rows.
        """
        spec = self.spec
        old_df = stored.selectExpr(
            *spec.columns, *passthrough_cols, "true AS present"
        ).alias("old")
        new_df = self.rows.selectExpr(*spec.columns, "true AS present").alias("new")

        def build_merge_expr(name: str) -> str:
            if name in spec.key:
                return name
            preferred, fallback = (
                ("new", "old") if name in spec.refreshed else ("old", "new")
            )
            return f"IF({preferred}.present, {preferred}.{name}, {fallback}.{name}) AS {name}"

        is_unchanged = (
            " AND ".join(
                f"old.{name} <=> new.{name}"
                for name in spec.refreshed
                if name not in ignoring
            )
            or "true"
        )
        return old_df.join(new_df, list(spec.key), "full").selectExpr(
            *map(build_merge_expr, spec.columns),
            *passthrough_cols,
            f"IF(old.present, IF(new.present, '{self._on_match}', '{KEPT}'), '{INSERTED}') AS outcome",
            f"IF(old.present AND new.present, NOT ({is_unchanged}), NULL) AS changed",
        )

    def onto(self, stored: DataFrame) -> DataFrame:
        """Return the full upserted table in the format of `merged`. A new load timestamp alone is not a change."""
        unmatched_df = self.keys.others(stored).selectExpr(
            *self.spec.columns, f"'{KEPT}' AS outcome", "NULL AS changed"
        )
        return unmatched_df.unionByName(
            self.merged(self.keys.matching(stored), ignoring=[_LOAD_TIMESTAMP_COLUMN])
        )

    def with_outcomes(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        """Add each row's `outcome` to the post-load table `after_df`, reading only the key columns of `before_df`."""
        key_cols = self.spec.key
        matched_df = self.keys.matching(before_df.select(*key_cols)).selectExpr(
            *key_cols, "true AS was_stored"
        )
        flags_df = matched_df.unionByName(
            self.rows.selectExpr(*key_cols, "false AS was_stored")
        )
        outcome = (
            when(bool_or("was_stored"), self._on_match)
            .otherwise(INSERTED)
            .alias("outcome")
        )
        outcomes_df = self.keys.narrowed(
            flags_df.groupBy(*key_cols).agg(outcome)
        ).with_values(after_df)
        return outcomes_df.select(
            *self.spec.columns, coalesce("outcome", lit(KEPT)).alias("outcome")
        )

    def unless_superseded(
        self, stored: DataFrame, versions: DataFrame, recency: Sequence[str]
    ) -> "Load":
        """Drop stale rows, whose key is stored and has a higher `recency` in `versions`. `keys` is left unchanged."""
        key_cols = list(self.spec.key)
        version = struct(*recency)
        stored_versions = self.keys.candidates(versions).select(
            *key_cols, version.alias("theirs")
        )
        stale_df = materialize(
            self.rows.join(stored_versions, key_cols)
            .filter(version < col("theirs"))
            .select(*key_cols)
        )
        if stale_df.isEmpty():
            return self
        superseded_keys = self.keys.narrowed(
            self.keys.narrowed(stale_df).matching(stored.select(*key_cols)).distinct()
        )
        return replace(
            self, rows=materialize(superseded_keys.others(self.rows), dense=True)
        )


def upsert(
    stored: DataFrame, incoming: DataFrame, spec: TableSpec, recency: Sequence[str] = ()
) -> DataFrame:
    """Upsert `incoming` into `stored` and return the resulting table; see `Load.onto`."""
    return Load.of(incoming, spec, recency).onto(stored)


def upsert_all(stored: Tables, incoming: Tables, recency: Sequence[str] = ()) -> Tables:
    table_pairs = zip(stored.with_specs(), incoming, strict=True)
    upserts = (
        partial(upsert, old_df, new_df, spec, recency)
        for (spec, old_df), new_df in table_pairs
    )
    return Tables(*run_concurrently(stored.videos.sparkSession, upserts))


def summarize_changes(merged_tables: Tables) -> DataFrame:
    """Count the inserted, changed, matched but unchanged, and untouched rows of each upserted table."""

    def count_stored_rows(changed: bool | None) -> Column:
        return count_if(
            (col("outcome") != INSERTED) & col("changed").eqNullSafe(changed)
        )

    return union_all(
        df.agg(
            lit(table_name).alias("table_name"),
            count_if(col("outcome") == INSERTED).alias("inserted_rows"),
            count_stored_rows(changed=True).alias("changed_rows"),
            count_stored_rows(changed=False).alias("same_rows"),
            count_stored_rows(changed=None).alias("untouched_rows"),
        )
        for table_name, df in merged_tables.by_name().items()
    )


def _get_requested_ids(requests: DataFrame, target_type: str) -> DataFrame:
    targets = requests.filter(col("target_type") == target_type)
    return targets.selectExpr(f"target_id AS {target_type}_id").distinct()


def find_channels_to_delete(channels: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ids of stored channels targeted by a deletion request."""
    return channels.select("channel_id").join(
        _get_requested_ids(requests, "channel"), "channel_id", "left_semi"
    )


def find_videos_to_delete(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return the ids of stored videos targeted directly or through their stored channel. Each appears at most twice."""
    videos = tables.videos.select("video_id", "channel_id")
    requested_df = videos.join(
        _get_requested_ids(requests, "video"), "video_id", "left_semi"
    )
    cascaded_df = join_summary(
        videos,
        find_channels_to_delete(tables.channels, requests),
        "channel_id",
        "left_semi",
    )
    return requested_df.unionByName(cascaded_df).select("video_id")


def cascade_delete(tables: Tables, requests: DataFrame) -> dict[str, KeySet]:
    """Return the ids to delete from each table, covering the requested channels and videos and all their child rows."""
    id_dfs = materialize_all(
        find_channels_to_delete(tables.channels, requests),
        find_videos_to_delete(tables, requests),
    )
    channel_ids, video_ids = map(KeySet.of, id_dfs)
    return {
        spec.name: channel_ids if spec is CHANNELS else video_ids
        for spec in STORED_TABLES
    }
