"""Maintenance jobs for the stored tables: audit, repair, delete and compact."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from reelscope.operators import merge
from reelscope.operators.constraints import (
    check_schema,
    constraint_violations,
    row_counts,
    with_reason,
)
from reelscope.operators.extraction import QUARANTINE
from reelscope.operators.joins import union_all
from reelscope.operators.landing import LANDED_FILES, LANDED_PAGES
from reelscope.operators.rewrite import TableFiles, publish_patches
from reelscope.operators.staging import VERDICTS
from reelscope.plans.load import ARRIVALS
from reelscope.plans.result import JobResult, collect_reports
from reelscope.schemas import REMOVAL_REQUESTS, STORED_TABLES, Tables
from reelscope.sources.scratch import (
    truncate_lineage,
    materialize,
    run_concurrently,
    scratch_scope,
)
from reelscope.sources.store import Store
from reelscope.sources.tables import FILE, file_address, list_files, read_table

# Once a table has MIN_SMALL_FILES files under SMALL_FILE_BYTES, they are compacted to about MERGED_FILE_BYTES each.
SMALL_FILE_BYTES, MERGED_FILE_BYTES = 2**24, 2**27
MIN_SMALL_FILES = 256
_GROWING_TABLES = (
    *STORED_TABLES,
    *ARRIVALS.values(),
    VERDICTS,
    QUARANTINE,
    LANDED_FILES,
    LANDED_PAGES,
)

# Maps each quarantine reason to its column in the repair report.
_QUARANTINE_METRIC_NAMES = {
    "too_long": "too_long_rows",
    "off_list": "off_list_rows",
    "missing_value": "incomplete_rows",
    "orphan": "orphan_rows",
    "duplicate_key": "duplicate_rows",
}


def audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each table's schema, failing on a mismatch, then count the rows that violate each constraint."""
    store = Store.open(spark, tables_dir)
    return constraint_violations(
        Tables(*(check_schema(store.read(spec.name), spec) for spec in STORED_TABLES))
    )


def _quarantine(store: Store, judged: dict[str, DataFrame], repair_id: str) -> None:
    """Append invalid rows to the quarantine, replacing any left by an interrupted run with the same `repair_id`."""
    datasets = {}
    for name, df in judged.items():
        datasets[name] = df.filter("reason IS NOT NULL").withColumn(
            "repair_id", lit(repair_id)
        )
        if name in store:
            datasets[name] = datasets[name].unionByName(
                store.read(name).filter(col("repair_id") != repair_id)
            )
    store.publish(datasets)


@scratch_scope()
def repair(spark: SparkSession, tables_dir: str, quarantine_dir: str) -> JobResult:
    """Enforce the table constraints by moving invalid rows and their dependent rows to a quarantine.

    The quarantine has one dataset per table, with the full rows and their `reason`. It is published first, so an
    interrupted run loses no rows. `detail` has each table's row counts before and after, and per quarantine reason.
    """
    store = Store.open(spark, tables_dir)
    quarantine = Store.open(spark, quarantine_dir)
    if quarantine.root == store.root:
        raise ValueError("The quarantine needs a location of its own")
    checked_tables, valid_tables = {}, {}
    for spec, df in store.tables().with_specs():
        checked_tables[spec.name] = materialize(
            with_reason(df, spec, spec.parent and valid_tables[spec.parent.name])
        )
        valid_tables[spec.name] = (
            checked_tables[spec.name].filter("reason IS NULL").drop("reason")
        )
    _quarantine(quarantine, checked_tables, f"{store.root}@{store.version}")
    store = store.publish(valid_tables)
    by_reason = [
        count_if(col("reason") == reason).alias(name)
        for reason, name in _QUARANTINE_METRIC_NAMES.items()
    ]
    counts_before = union_all(
        df.agg(
            lit(name).alias("table_name"), count("*").alias("rows_before"), *by_reason
        )
        for name, df in checked_tables.items()
    )
    counts = truncate_lineage(
        counts_before.join(
            row_counts(store.tables().by_name(), "rows_after"), "table_name"
        )
    )
    return JobResult(store, collect_reports(repaired_rows=counts), counts)


@scratch_scope()
def delete(spark: SparkSession, tables_dir: str, requests_path: str) -> JobResult:
    """Cascade-delete the requested channels and videos, rewriting only the affected files."""
    store = Store.open(spark, tables_dir)
    tables_before = store.tables()
    requests = read_table(spark, REMOVAL_REQUESTS, requests_path)
    keys_to_delete = merge.cascade_delete(tables_before, requests)
    tasks = (
        partial(TableFiles(store, spec).delete, keys_to_delete[spec.name])
        for spec in STORED_TABLES
    )
    store = publish_patches(store, run_concurrently(spark, tasks))
    counts = (
        row_counts(tables_before.by_name(), "rows_before")
        .join(row_counts(store.tables().by_name(), "rows_after"), "table_name")
        .selectExpr(
            "table_name",
            "rows_before",
            "rows_before - rows_after AS rows_deleted",
            "rows_after",
        )
    )
    return JobResult(store, collect_reports(deleted_rows=counts), counts)


def compact(
    spark: SparkSession, tables_dir: str, min_files: int = MIN_SMALL_FILES
) -> JobResult:
    """Compact the small files in each table that has at least `min_files` of them.

    Row contents are unchanged, and large files are not rewritten.
    """
    store = Store.open(spark, tables_dir)
    patches = []
    report_rows = []
    tables = [
        TableFiles(store, spec)
        for spec in _GROWING_TABLES
        if spec in STORED_TABLES or spec.name in store
    ]
    listings = (
        list_files(spark, spec, *store.locations(spec.name)).withColumn(
            "table_name", lit(spec.name)
        )
        for spec in (table.spec for table in tables)
    )
    small_files = union_all(listings).filter(col("length") < SMALL_FILE_BYTES).collect()
    for table in tables:
        sizes = {
            file_address(row[FILE]): row.length
            for row in small_files
            if row.table_name == table.spec.name
        }
        if len(sizes) >= min_files:
            df = table.read(sorted(sizes)).coalesce(
                math.ceil(sum(sizes.values()) / MERGED_FILE_BYTES)
            )
            patches.append(table.replace(list(sizes), df))
            report_rows.append(
                {"table_name": table.spec.name, "file_count": len(sizes)}
            )
    return JobResult(publish_patches(store, patches), {"merged_files": report_rows})


def superseded_files(spark: SparkSession, root: str) -> DataFrame:
    """List the `path` and `length` of files under a store's `data/` that the current version no longer references.

    No job removes them. They can be deleted between jobs once no reader, earlier version or adopting store needs them.
    """
    store = Store.open(spark, root)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    current_files = reader.load(
        [path for paths in store.folders.values() for path in paths]
    ).select("path")
    return (
        reader.load(f"{store.root}/data")
        .select("path", "length")
        .join(current_files, "path", "left_anti")
    )
