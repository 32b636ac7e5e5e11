"""Skew-safe join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, greatest, octet_length, struct, to_json

BROADCAST_BYTES = 32 * 2**20


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_key: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with many rows per key to a summary already grouped or joined on that key.

    Adaptive query execution splits a skewed partition only when both sides come directly from a shuffle, but the
    planner would reuse the summary's partitioning instead of reshuffling it. Wrapping the join key in
    `greatest(key, key)` hides that partitioning without changing any value. A small summary is still broadcast.
    """
    key_cols = [join_key] if isinstance(join_key, str) else list(join_key)
    return df.join(
        summary_df.withColumns({name: greatest(name, name) for name in key_cols}),
        key_cols,
        how,
    )


def measure_for_broadcast(df: DataFrame, *aggregates: Column) -> tuple:
    """Return whether `df` is small enough to broadcast, followed by any extra aggregates, in a single pass."""
    size_bytes, *agg_values = df.agg(
        F.sum(octet_length(to_json(struct("*")))), *aggregates
    ).first()
    return (size_bytes or 0) <= BROADCAST_BYTES, *agg_values


def fits_broadcast(df: DataFrame) -> bool:
    """Check if `df` fits a broadcast when the planner cannot estimate its size, e.g. after a selective join."""
    return measure_for_broadcast(df)[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small, to avoid shuffling the large side of a join."""
    return broadcast(df) if fits_broadcast(df) else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def with_channel_name(
    videos: DataFrame, channels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `channel_name`. By default, videos with no matching channel are dropped."""
    return videos.join(channels.select("channel_id", "channel_name"), "channel_id", how)


def filter_to_known_channels(videos: DataFrame, channels: DataFrame) -> DataFrame:
    return videos.join(channels, "channel_id", "left_semi")
