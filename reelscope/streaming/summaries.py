"""Hourly, daily and weekly streaming aggregates. Each batch writes only the groups that it updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, window
from pyspark.sql.streaming import StreamingQuery

from reelscope.functions.dates import hour_start, utc_date
from reelscope.functions.metrics import label_counts
from reelscope.functions.numeric import unrounded_mean
from reelscope.operators.sentiment import mean_score, score_aggregates
from reelscope.schemas import DURATION_BUCKETS, TableSpec
from reelscope.sources.pages import (
    ID_ONLY_ITEM,
    RETRYABLE_ERROR_CODES,
    comments_disabled,
    error_code,
    parse_pages,
)
from reelscope.sources.scratch import materialize
from reelscope.sources.store import Store
from reelscope.streaming.copies import deduplicate_pages
from reelscope.streaming.lookups import LookupTable, SlotPartitioner
from reelscope.streaming.sinks import Changes, KeyedTable, start_upsert_stream

CRAWL_HEALTH = KeyedTable(
    TableSpec(
        "crawl_health",
        {"hour_start": "timestamp", "outcome": "string", "page_count": "bigint"},
        key=("hour_start", "outcome"),
    )
)
DAILY_SENTIMENT = KeyedTable(
    TableSpec(
        "daily_sentiment",
        {
            "channel_id": "string",
            "comment_date": "date",
            "comment_count": "bigint",
            "positive_comments": "bigint",
            "neutral_comments": "bigint",
            "negative_comments": "bigint",
            "avg_score": "decimal(6,4)",
            "scored_comments": "bigint",
            "score_sum": "decimal(20,4)",
        },
        key=("channel_id", "comment_date"),
    ),
    slots=SlotPartitioner(("channel_id", "comment_date")),
)
WEEKLY_VELOCITY = KeyedTable(
    TableSpec(
        "weekly_velocity",
        {
            "window_start": "timestamp",
            "window_end": "timestamp",
            "duration_bucket": "string",
            "video_count": "bigint",
            "avg_vvi": "double",
        },
        key=("window_start", "duration_bucket"),
    )
)


def _start_summary_upsert(
    table: KeyedTable, totals: DataFrame, output_dir: str, interval: str | None
) -> StreamingQuery:
    return start_upsert_stream(
        totals, lambda updated_groups, _: {table: updated_groups}, output_dir, interval
    )


def start_crawl_health(
    comment_pages: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of deduplicated comment pages per hour and outcome in `CRAWL_HEALTH`."""
    outcome = (
        when(~col("readable"), "unreadable")
        .when(isnull("error"), "ok")
        .when(comments_disabled(), "disabled")
        .when(error_code().isin(*RETRYABLE_ERROR_CODES), "retried")
        .otherwise("failed")
    )
    responses = parse_pages(comment_pages, ID_ONLY_ITEM)
    pages = responses.select(
        "page_id",
        hour_start("fetched_at").alias("hour_start"),
        outcome.alias("outcome"),
    )
    hourly_counts = (
        deduplicate_pages(pages)
        .groupBy("hour_start", "outcome")
        .agg(count("*").alias("page_count"))
    )
    return _start_summary_upsert(CRAWL_HEALTH, hourly_counts, output_dir, interval)


def start_daily_sentiment(
    comments: DataFrame, videos: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain label counts and the mean score per channel and day in `DAILY_SENTIMENT`. `videos` is static.

    A streaming aggregation would first have to join every comment to its video, with no skew handling for hot
    videos. Instead, each batch is pre-aggregated by video before the join and added to the stored totals.
    """
    channel_lookup = LookupTable(
        "video_channels",
        videos.select("video_id", "channel_id"),
        "video_id",
        output_dir,
    )
    key_columns = DAILY_SENTIMENT.spec.key
    additive_columns = [
        name
        for name in DAILY_SENTIMENT.spec.columns
        if name not in (*key_columns, "avg_score")
    ]

    def aggregate_daily(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in additive_columns)
        )

    def compute_changes(batch_df: DataFrame, store: Store) -> Changes:
        video_totals = materialize(
            batch_df.filter("published_at IS NOT NULL")
            .groupBy("video_id", utc_date("published_at").alias("comment_date"))
            .agg(
                count("*").alias("comment_count"), *label_counts(), *score_aggregates()
            )
        )
        video_channels = channel_lookup.matching(
            video_totals.select("video_id").distinct()
        )
        batch_totals = materialize(
            aggregate_daily(video_channels.join(video_totals, "video_id"))
        )
        previous_totals = DAILY_SENTIMENT.read(
            store, only=batch_totals.select(*key_columns)
        ).drop("avg_score")
        return {
            DAILY_SENTIMENT: aggregate_daily(
                previous_totals.unionByName(batch_totals)
            ).withColumn("avg_score", mean_score())
        }

    return start_upsert_stream(
        comments.drop("comment_id", "comment_text"),
        compute_changes,
        output_dir,
        interval,
    )


def start_weekly_velocity(
    videos: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the mean velocity per duration bucket in `WEEKLY_VELOCITY`.

    Uses seven-day sliding windows that start at every UTC midnight.
    """
    weekly_stats = (
        videos.filter(col("duration_bucket").isin(*DURATION_BUCKETS))
        .groupBy(window("published_at", "7 days", "1 day"), "duration_bucket")
        .agg(count("*").alias("video_count"), unrounded_mean("vvi").alias("avg_vvi"))
        .selectExpr("window.start AS window_start", "window.end AS window_end", "*")
    )
    return _start_summary_upsert(WEEKLY_VELOCITY, weekly_stats, output_dir, interval)
