"""Change data feed for syncing a replica of the tables at a cost proportional to the changes.

Each version of the feed's store contains one change set covering all four tables:

    <table>_upserts    the full inserted and updated rows, with `change_type` and `changed_columns`
    <table>_deletes    the keys of the deleted rows
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from reelscope.operators.changes import DELETE, diff_rows
from reelscope.operators.joins import union_all
from reelscope.operators.keyset import KeySet
from reelscope.operators.merge import Load
from reelscope.operators.rewrite import Patch, TableFiles, publish_patches
from reelscope.plans.result import JobResult, collect_reports
from reelscope.schemas import STORED_TABLES, TableSpec
from reelscope.sources.scratch import (
    materialize,
    run_concurrently,
    scratch_scope,
    write_dense,
)
from reelscope.sources.store import Store


def make_upserts_spec(spec: TableSpec) -> TableSpec:
    return TableSpec(
        f"{spec.name}_upserts",
        {**spec.columns, "change_type": "string", "changed_columns": "string"},
    )


def make_deletes_spec(spec: TableSpec) -> TableSpec:
    return TableSpec(
        f"{spec.name}_deletes", {name: spec.columns[name] for name in spec.key}
    )


def _diff_snapshots(old: Store, new: Store, spec: TableSpec) -> DataFrame:
    """Return the row changes between two snapshots of a table. Shared files are unchanged, so they are not read."""
    table = TableFiles(new, spec)
    old_paths = set(old.locations(spec.name))
    new_paths = set(new.locations(spec.name))
    old_files = table.files_in(sorted(old_paths - new_paths))
    new_files = table.files_in(sorted(new_paths - old_paths))
    changes = diff_rows(
        table.read(sorted(old_files - new_files)),
        table.read(sorted(new_files - old_files)),
        spec,
    )
    return materialize(changes, dense=True)


def list_changes(feed: Store) -> DataFrame:
    """List the feed's changes with `table_name`, the key (`row_id`, `tag`), `change_type` and `changed_columns`."""

    def list_table_changes(spec: TableSpec) -> DataFrame:
        deletes = feed.table(make_deletes_spec(spec)).withColumn(
            "change_type", lit(DELETE)
        )
        changes = feed.table(make_upserts_spec(spec)).unionByName(
            deletes, allowMissingColumns=True
        )
        key_exprs = (
            f"{spec.key[0]} AS row_id",
            "tag" if "tag" in spec.key else "'' AS tag",
        )
        return changes.selectExpr(
            f"'{spec.name}' AS table_name", *key_exprs, "change_type", "changed_columns"
        )

    return union_all(map(list_table_changes, STORED_TABLES))


@scratch_scope()
def write_changes(
    spark: SparkSession,
    old_dir: str,
    tables_dir: str,
    output_dir: str,
    old_version: int | None = None,
) -> JobResult:
    """Atomically publish the changes to all four tables since an earlier snapshot.

    The snapshot can be any folder or store. If it is an `old_version` of the same store, or the folder the store was
    initialized from, only files replaced or added since then are read. `detail` is the output of `list_changes`.
    """
    old = Store.open(spark, old_dir, old_version)
    new = Store.open(spark, tables_dir)
    diffs = run_concurrently(
        spark, (partial(_diff_snapshots, old, new, spec) for spec in STORED_TABLES)
    )
    is_deleted = col("change_type") == DELETE
    datasets = {
        feed_spec.name: changes.filter(predicate).select(*feed_spec.columns)
        for spec, changes in zip(STORED_TABLES, diffs, strict=True)
        for feed_spec, predicate in (
            (make_upserts_spec(spec), ~is_deleted),
            (make_deletes_spec(spec), is_deleted),
        )
    }
    feed = Store.open(spark, output_dir).publish(datasets, write=write_dense)
    all_changes = list_changes(feed)
    counts = all_changes.groupBy("table_name", "change_type").agg(
        count("*").alias("row_count")
    )
    return JobResult(feed, collect_reports(changed_rows=counts), all_changes)


def _build_patch(feed: Store, table: TableFiles) -> Patch:
    """Build a patch from the feed's upserts and deletes. Unlike a crawl load, it overwrites every column."""
    spec = table.spec
    upserts = feed.table(make_upserts_spec(table.spec))
    load = Load(
        replace(spec, refreshed=tuple(spec.values)),
        upserts,
        KeySet.of(upserts.select(*spec.key)),
    )
    return table.overwrite(load, KeySet.of(feed.table(make_deletes_spec(spec))))


@scratch_scope()
def apply_changes(
    spark: SparkSession,
    changes_dir: str,
    tables_dir: str,
    changes_version: int | None = None,
) -> JobResult:
    """Apply a change set to a replica of the earlier snapshot, atomically across all four tables.

    Only files with changed rows are rewritten. An empty or already applied change set writes nothing.
    A replica that has missed change sets catches up by applying each `changes_version` in order.
    """
    feed = Store.open(spark, changes_dir, changes_version)
    store = Store.open(spark, tables_dir).create_tables()
    patches = run_concurrently(
        spark,
        (
            partial(_build_patch, feed, TableFiles(store, spec))
            for spec in STORED_TABLES
        ),
    )
    return JobResult(publish_patches(store, patches))
