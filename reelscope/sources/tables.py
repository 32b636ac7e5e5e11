"""Helpers for reading declared tables as DataFrames and listing their data files."""

import math
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reelscope.schemas import TableSpec
from reelscope.sources.files import Location

REPARTITION_CONFIG_KEY = "spark.reelscope.spreadPartitions"

# Columns for a file's URI and its metadata fingerprint, which changes when the file is overwritten.
FILE, FILE_ID = "file", "file_id"
_FILE_COLUMNS = (
    f"_metadata.file_path AS {FILE}",
    f"xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS {FILE_ID}",
)
_FILE_LISTING_SPEC = TableSpec(
    "files", {FILE: "string", FILE_ID: "bigint", "length": "bigint"}
)

# Maximum number of files sampled to estimate the total input size.
_MAX_SAMPLED_FILES = 256


def group_paths_by_read_options(
    spec: TableSpec, paths: Sequence[str]
) -> Iterator[tuple[list[str], dict[str, str]]]:
    """Yield groups of paths that can be read together, each with its `format` and other reader options.

    A table is JSON Lines if its name ends in `.jsonl`, otherwise Parquet. A plain table may have partition columns,
    so it is read separately from data appended by jobs, and its individual files use the table root as `basePath`.
    """
    root_pattern = re.compile(
        rf"(.*/{re.escape(spec.name)}\.(?:parquet|jsonl)|.*\.jsonl$)(?:/.+)?"
    )
    for table_root, group in groupby(
        paths, lambda path: (match := root_pattern.fullmatch(path)) and match[1]
    ):
        group_paths = list(group)
        options = {
            "format": (
                "json" if table_root and table_root.endswith(".jsonl") else "parquet"
            )
        }
        yield group_paths, (
            options
            if table_root in (None, group_paths[0])
            else {**options, "basePath": table_root}
        )


def read_table(
    spark: SparkSession, spec: TableSpec, *paths: str, with_file: bool = False
) -> DataFrame:
    """Read directories and files with the schema of `spec`, optionally adding the `FILE` and `FILE_ID` columns."""
    metadata_columns = _FILE_COLUMNS if with_file else ()
    if not paths:
        metadata_types = {
            name: _FILE_LISTING_SPEC.columns[name]
            for name in (FILE, FILE_ID)
            if with_file
        }
        return empty_table(
            spark, TableSpec(spec.name, {**spec.columns, **metadata_types})
        )
    dfs = (
        spark.read.load(group, schema=spec.ddl, mode="FAILFAST", **options)
        for group, options in group_paths_by_read_options(spec, paths)
    )
    return reduce(
        DataFrame.unionByName,
        (df.selectExpr(*spec.columns, *metadata_columns) for df in dfs),
    )


def list_files(spark: SparkSession, spec: TableSpec, *paths: str) -> DataFrame:
    """Return the `FILE`, `FILE_ID` and `length` of each file that `read_table` would read, without opening any."""
    dfs = [
        spark.read.load(group, **options | {"format": "binaryFile"})
        for group, options in group_paths_by_read_options(spec, paths)
    ]
    listings = [df.selectExpr(*_FILE_COLUMNS, "length") for df in dfs] or [
        empty_table(spark, _FILE_LISTING_SPEC)
    ]
    return reduce(DataFrame.unionByName, listings)


def file_address(uri: str) -> str:
    """Convert a file URI to a Hadoop path with glob characters escaped."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri).replace(":///", ":/", 1))


def files_of(rows: DataFrame) -> list[str]:
    """Collect the distinct source file paths of `rows`. The driver already holds one path per file to plan a scan."""
    return sorted(
        file_address(uri) for (uri,) in rows.select(FILE).distinct().collect()
    )


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in spec.columns.items())
    )


def repartition_if_configured(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` into the number of partitions in `REPARTITION_CONFIG_KEY`, if set.

    Use before expensive per-row work. The shuffle only pays off with fewer Parquet row groups than cluster cores.
    """
    num_partitions = rows.sparkSession.conf.get(REPARTITION_CONFIG_KEY, None)
    return (
        rows if num_partitions is None else rows.repartition(int(num_partitions), key)
    )


def repartition_by_input_size(
    rows: DataFrame, key_columns: Sequence[str], bytes_per_task: int
) -> DataFrame:
    """Repartition by `key_columns`, with roughly one task per `bytes_per_task` of input files.

    Intended for data that expands heavily after the shuffle, which neither the session's shuffle partition count
    nor adaptive query execution accounts for.
    """
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    sampled_sizes = [
        Location(spark, unquote(uri)).size()
        for uri in files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    ]
    num_tasks = math.ceil(
        sum(sampled_sizes) / max(len(sampled_sizes), 1) * len(files) / bytes_per_task
    )
    return (
        rows.repartition(num_tasks, *key_columns)
        if num_tasks > spark.sparkContext.defaultParallelism
        else rows.repartition(*key_columns)
    )
