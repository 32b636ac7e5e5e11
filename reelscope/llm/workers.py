"""Utilities for running this package's Arrow code on Spark executors."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from reelscope.llm.arrays import SLICE_BYTES, iter_bounded_slices
from reelscope.sources.files import Location, TemporaryFolder
from reelscope.sources.scratch import get_scratch_root

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_supplied_contexts = WeakSet()
_supply_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application.

    Does nothing if the library was loaded from an archive, since it was then already submitted with the job.
    """
    with _supply_lock:
        if spark.sparkContext in _supplied_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = Location(
            spark,
            f"{TemporaryFolder(spark, get_scratch_root(spark), 'code')}/{_PACKAGE_DIR.name}-sources.zip",
        )
        zip_path.create(buffer.getvalue())
        spark.sparkContext.addPyFile(str(zip_path))
        _supplied_contexts.add(spark.sparkContext)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Convert a fully qualified Hadoop URI to a PyArrow filesystem and path, for tasks that stream files directly."""
    scheme, path = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Sequence],
    output_schema: pa.Schema,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the `output_schema` columns by applying `compute_fn` to bounded slices of `input_col`, without a shuffle.

    Existing columns with the same names are replaced. `compute_fn` is broadcast, so its size must be bounded
    (e.g. a model or a vocabulary). This lets each worker reuse it and its caches across tasks.
    """
    ship_library(df.sparkSession)
    broadcast_fn = df.sparkSession.sparkContext.broadcast(compute_fn)

    @arrow_udf(from_arrow_schema(output_schema))
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers are reused, so free any earlier step's model, which is in a reference cycle with its cache.
        gc.collect()
        for batch in batches:
            pa.default_memory_pool().release_unused()
            for row_slice in iter_bounded_slices(batch, slice_size):
                yield pa.record_batch(
                    list(broadcast_fn.value(batch[row_slice])), schema=output_schema
                ).to_struct_array()

    result = compute_batches(input_col)
    return df.withColumns({name: result[name] for name in output_schema.names})
