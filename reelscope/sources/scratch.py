"""Scratch storage for intermediate results, on a shared file system so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from reelscope.session import is_local_mode
from reelscope.sources.files import TemporaryFolder

T = TypeVar("T")

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root from `spark.checkpoint.dir` or the SparkContext's checkpoint directory.

    One must be set except in local mode, which falls back to a temporary folder deleted on application exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = str(TemporaryFolder(spark, tempfile.gettempdir(), "reelscope"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder under the scratch root, deleted when its `scratch_scope` or the application exits."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), prefix)
    if cleanup := _scope.get():
        cleanup.callback(folder.remove)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this scope on exit. Results used afterwards must not depend on them."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a zstd writer for full table rows, whose text and IDs take about a third less space than with Snappy."""
    return rows.write.option("compression", "zstd")


def write_dense(rows: DataFrame, path: str) -> None:
    compressed_writer(rows).parquet(path)


def materialize(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, using `compressed_writer` if `dense` is set.

    Use for results with multiple consumers: each gets column pruning, predicate pushdown and accurate size statistics.
    """
    path = create_scratch_folder(rows.sparkSession, "step") + "/rows"
    (compressed_writer(rows) if dense else rows.write).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Use for narrow DataFrames that are always read in full, such as iteration state."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
