"""Shared helpers for the named queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelscope.sources.folder import DataFolder
from reelscope.sources.scratch import create_scratch_folder


def cast_for_charts(df: DataFrame, count_columns: Sequence[str] = ()) -> DataFrame:
    """Cast decimal columns to double and `count_columns` to bigint, as charting tools expect."""
    target_types = {
        name: "double" for name, dtype in df.dtypes if dtype.startswith("decimal")
    }
    target_types.update(dict.fromkeys(count_columns, "bigint"))
    return df.selectExpr(
        *(
            f"CAST({name} AS {target_types[name]})" if name in target_types else name
            for name in df.columns
        )
    )


def create_scratch_store(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch store that references the tables in `data_dir` without copying them, and return its root."""
    return (
        DataFolder(spark, data_dir)
        .start_store(create_scratch_folder(spark, "tables"))
        .root
    )
