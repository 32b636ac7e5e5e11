"""Serving tables for comment lookups by channel, publish date, video, duration or sentiment label.

Comments are denormalized with the video columns that lookups need, which avoids joining large tables. They are
partitioned by the video's publish month and a hash of its channel, and sorted by channel and video within each
partition. Lookups become simple predicates, so Spark can prune partitions and Parquet can skip row groups and pages.
Videos are sorted by id, so a lookup by video id can quickly resolve its months and channels.
"""

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    month,
    pmod,
    substring_index,
    timestamp_seconds,
    unix_seconds,
    xxhash64,
    year,
)

from reelscope.analytics.slicers import CHANNEL, Slicers, matches_slicer
from reelscope.functions.dates import utc_date
from reelscope.operators.joins import with_channel_name
from reelscope.plans.result import JobResult
from reelscope.schemas import COMMENTS, DASHBOARD_FILTERS, VIDEOS, TableSpec
from reelscope.sources.store import Store

_VIDEO_COLUMNS = ("video_id", "channel_id", "title", "published_at", "duration_bucket")
_PARTITION_COLUMNS = {"month": "int", "shard": "string"}

CHANNEL_NAMES = TableSpec(
    "channel_names", {"channel_id": "string", "channel_name": "string"}
)
VIDEOS_BY_ID = TableSpec("videos_by_id", {**VIDEOS.columns, **CHANNEL_NAMES.columns})
# `published_at` is the video's publish time, as slicers expect. The comment's timestamp is `commented_at`.
SERVED_COMMENTS = TableSpec(
    "served_comments",
    {
        **COMMENTS.columns,
        "commented_at": "timestamp",
        **{
            name: VIDEOS_BY_ID.columns[name]
            for name in (*_VIDEO_COLUMNS, "channel_name")
        },
        **_PARTITION_COLUMNS,
    },
)

# Use smaller row groups and pages than the Parquet defaults for finer-grained data skipping.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": 2**25,
    "parquet.page.row.count.limit": 1000,
}
# The default shard count is sqrt(comment count / _SHARD_UNIT), so shard count and size grow at the same rate.
_SHARD_UNIT = 100_000


def _month_partition(timestamp: Column | str) -> Column:
    return year(utc_date(timestamp)) * 100 + month(utc_date(timestamp))


def _shard_partition(channel_id: Column, shards: Column) -> Column:
    """Return a channel's hash shard, e.g. `3-of-16`. The value includes the shard count so readers can recompute it."""
    return concat_ws("-of-", pmod(xxhash64(channel_id), shards), shards)


def _range_partition_and_sort(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


def _write(rows: DataFrame, path: str) -> None:
    rows.write.partitionBy(
        *(name for name in _PARTITION_COLUMNS if name in rows.columns)
    ).options(**_DATA_SKIPPING_OPTIONS).parquet(path)


def write_serving_tables(
    spark: SparkSession, tables_dir: str, output_dir: str, shards: int | None = None
) -> JobResult:
    """Write the current videos and comments as serving tables for repeated lookups.

    Comments with no matching video are dropped. The sort key includes `comment_id`, so a heavily commented video
    is spread across many tasks and files, which avoids skew.
    """
    tables = Store.open(spark, tables_dir).tables()
    shards = shards or max(math.isqrt(tables.comments.count() // _SHARD_UNIT), 1)
    videos = with_channel_name(tables.videos, tables.channels, "left")
    comments = tables.comments.withColumnRenamed("published_at", "commented_at")
    partitions = {
        "month": _month_partition("published_at"),
        "shard": _shard_partition(col(CHANNEL), lit(shards)),
    }
    denormalized = comments.join(
        videos.select(*_VIDEO_COLUMNS, "channel_name"), "video_id"
    ).withColumns(partitions)
    datasets = {
        CHANNEL_NAMES.name: _range_partition_and_sort(
            tables.channels.select(*CHANNEL_NAMES.columns), "channel_name", CHANNEL
        ),
        VIDEOS_BY_ID.name: _range_partition_and_sort(videos, "video_id"),
        SERVED_COMMENTS.name: _range_partition_and_sort(
            denormalized, *_PARTITION_COLUMNS, CHANNEL, "video_id", "comment_id"
        ),
    }
    return JobResult(Store.open(spark, output_dir).publish(datasets, write=_write))


def _shard_predicate(channel_ids: Sequence[str]) -> Column:
    num_shards = substring_index("shard", "-", -1).cast("int")
    return col("shard").isin(
        [_shard_partition(lit(channel_id), num_shards) for channel_id in channel_ids]
    )


def _filter_by_video_ids(
    store: Store, comments: DataFrame, video_ids: Sequence[str]
) -> DataFrame:
    """Filter comments to the given videos. Collects one row per id to the driver to build the partition filter."""
    is_requested = col("video_id").isin(list(video_ids))
    videos = (
        store.table(VIDEOS_BY_ID)
        .filter(is_requested)
        .select(_month_partition("published_at"), CHANNEL)
        .collect()
    )
    months, channel_ids = (list({video[i] for video in videos}) for i in range(2))
    partition_filter = col("month").isin(months) & _shard_predicate(channel_ids)
    return comments.filter(
        partition_filter & col(CHANNEL).isin(channel_ids) & is_requested
    )


def _apply_slicers(comments: DataFrame, slicers: Slicers) -> DataFrame:
    start, end, values = slicers.reach
    if start is not None:
        comments = comments.filter(col("month") >= _month_partition(start))
    if end is not None:
        comments = comments.filter(
            col("month") <= _month_partition(timestamp_seconds(unix_seconds(end) - 1))
        )
    if CHANNEL in values:
        comments = comments.filter(_shard_predicate(values[CHANNEL]))
    selected = slicers.select(comments).filter(
        matches_slicer("sentiment_labels", "sentiment_label")
    )
    columns = (
        "comment_text",
        "comment_likes",
        "sentiment_compound",
        "sentiment_label",
        "commented_at AS published_at",
    )
    return selected.selectExpr(
        "filter_id",
        "comment_id",
        "video_id",
        CHANNEL,
        "channel_name",
        "title",
        *columns,
    )


def lookup_many(store: Store, filters: DataFrame) -> DataFrame:
    """Return the comments matching each saved filter, with their video title and channel, in a single pass."""
    return _apply_slicers(
        store.table(SERVED_COMMENTS), Slicers(filters, store.table(CHANNEL_NAMES))
    )


def lookup(
    spark: SparkSession,
    serving_dir: str,
    channel_names: Sequence[str] = (),
    duration_buckets: Sequence[str] = (),
    date_from: datetime.date | None = None,
    date_to: datetime.date | None = None,
    sentiment_labels: Sequence[str] = (),
    video_ids: Sequence[str] = (),
) -> DataFrame:
    """Return the comments matching the given slicer values, optionally limited to specific videos.

    Omitted or empty arguments apply no filter. Date bounds are inclusive and apply to the video's UTC publish date.
    """
    store = Store.open(spark, serving_dir)
    channels = store.table(CHANNEL_NAMES)
    comments = store.table(SERVED_COMMENTS)
    names, buckets, labels = (
        list(values or ())
        for values in (channel_names, duration_buckets, sentiment_labels)
    )
    if names:
        channels = channels.filter(col("channel_name").isin(names))
    if labels:
        comments = comments.filter(col("sentiment_label").isin(labels))
    if video_ids:
        comments = _filter_by_video_ids(store, comments, video_ids)
    fields = zip(
        (0, names, buckets, date_from, date_to, labels),
        DASHBOARD_FILTERS.columns.items(),
        strict=True,
    )
    filter_df = spark.range(1).select(
        *(lit(value).cast(dtype).alias(name) for value, (name, dtype) in fields)
    )
    return _apply_slicers(comments, Slicers(filter_df, channels)).drop("filter_id")
