"""Export the stored tables to CSV for a dashboard tool, and import those files back as typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    lit,
    xxhash64,
    zeroifnull,
)

from reelscope.operators.joins import fits_broadcast, union_all, with_channel_name
from reelscope.plans.result import JobResult
from reelscope.schemas import CHANNELS, COMMENTS, STORED_TABLES, TAGS, VIDEOS, TableSpec
from reelscope.sources.csv import read_csv
from reelscope.sources.files import TemporaryFolder
from reelscope.sources.mirror import CsvMirror
from reelscope.sources.scratch import run_concurrently
from reelscope.sources.store import Store
from reelscope.sources.tables import FILE, FILE_ID, file_address, list_files, read_table

# Must match the field order of `Tables`.
EXPORT_SPECS = (
    TableSpec("channels", CHANNELS.columns),
    TableSpec("videos", {**VIDEOS.columns, "channel_name": "string"}),
    TableSpec("comments", COMMENTS.columns),
    TableSpec("video_tags", TAGS.columns),
)
_FREE_TEXT_COLUMNS = {
    "channels": "channel_name",
    "videos": "title",
    "comments": "comment_text",
    "video_tags": "tag",
}


def _read_export(store: Store, spec: TableSpec) -> DataFrame:
    return read_csv(store.spark, spec, f"{store.root}/{spec.name}")


def describe_export(store: Store) -> DataFrame:
    """Read the export back and return each dataset's header, row count and free-text length for validation."""
    return union_all(
        _read_export(store, spec).agg(
            lit(spec.name).alias("export_name"),
            lit(",".join(spec.columns)).alias("header_line"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(length(_FREE_TEXT_COLUMNS[spec.name]))).alias(
                "text_chars"
            ),
        )
        for spec in EXPORT_SPECS
    )


def _sources(tables: Store, spec: TableSpec) -> DataFrame:
    """List a table's files, each with a `version` fingerprint of everything its exported rows depend on.

    For videos, the fingerprint covers the names of the channels in that file, but no other channel data.
    """
    files = list_files(tables.spark, spec, *tables.locations(spec.name))
    if spec is not VIDEOS:
        return files.withColumn("version", col(FILE_ID))
    videos = read_table(
        tables.spark, spec, *tables.locations(spec.name), with_file=True
    )
    channels = with_channel_name(
        videos.select(FILE_ID, "channel_id").distinct(), tables.table(CHANNELS)
    )
    name_hashes = channels.select(
        FILE_ID,
        xxhash64("channel_id", "channel_name").cast("decimal(19,0)").alias("name"),
    )
    per_file = files.unionByName(name_hashes, allowMissingColumns=True).groupBy(FILE_ID)
    return per_file.agg(
        F.max(FILE).alias(FILE), xxhash64(FILE_ID, F.sum("name")).alias("version")
    )


def _with_channel_names(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Add `channel_name`, keeping rows from the same source file co-located."""
    names = channels.select("channel_id", "channel_name")
    if fits_broadcast(names):
        return with_channel_name(videos, broadcast(names))
    # Rebalance by file after the shuffle join; otherwise each task would write a part file for every source file.
    return with_channel_name(videos, names).hint("rebalance", FILE_ID)


def _stage_export(tables: Store, spec: TableSpec, mirror: CsvMirror) -> None:
    """Stage CSV output for the table's files that are missing from the export."""
    sources = _sources(tables, spec).collect()
    missing_versions = mirror.follow(source.version for source in sources)
    sources = [source for source in sources if source.version in missing_versions]
    df = read_table(
        tables.spark,
        spec,
        *sorted(file_address(source[FILE]) for source in sources),
        with_file=True,
    )
    if spec is VIDEOS:
        df = _with_channel_names(df, tables.table(CHANNELS))
    mirror.stage(df, FILE_ID, {source[FILE_ID]: source.version for source in sources})


def export(spark: SparkSession, tables_dir: str, output_dir: str) -> JobResult:
    """Sync `<output_dir>/<name>` to contain exactly the current rows of each table as CSV.

    Videos include their channel name. The export is incremental: only files added since the last export are
    converted, so exporting unchanged tables writes nothing. All files are staged before any output directory
    changes. Replaced part files are retained under `data/`.
    """
    tables, store = Store.open(spark, tables_dir), Store.open(spark, output_dir)
    export_paths = {spec.name: str(store.address(spec.name)) for spec in EXPORT_SPECS}
    run_dir = store.new_run()
    staging = TemporaryFolder(spark, f"{store.root}/data", "staging")
    try:
        mirrors = [
            CsvMirror(spark, spec, export_paths[spec.name], f"{staging}/{spec.name}")
            for spec in EXPORT_SPECS
        ]
        run_concurrently(
            spark,
            (
                partial(_stage_export, tables, *pair)
                for pair in zip(STORED_TABLES, mirrors, strict=True)
            ),
        )
        store = store.adopt({name: [path] for name, path in export_paths.items()})
        parts = [
            mirror.swap(f"{run_dir}/replaced/{mirror.spec.name}") for mirror in mirrors
        ]
    finally:
        staging.remove()
    return JobResult(store, {"exported_parts": parts}, describe_export(store))


def import_export(spark: SparkSession, export_dir: str, output_dir: str) -> JobResult:
    """Publish the four CSV datasets as typed Parquet tables. Nothing is published if any record violates its schema."""
    export_store = Store.open(spark, export_dir)
    datasets = {spec.name: _read_export(export_store, spec) for spec in EXPORT_SPECS}
    return JobResult(Store.open(spark, output_dir).publish(datasets))
