"""The five standard reports on video performance."""

import datetime
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc_nulls_first,
    format_string,
    lit,
    percent_rank,
    rank,
    when,
)

from reelscope.functions.dates import day_name, upload_slot, utc_date
from reelscope.functions.numeric import (
    exact_mean,
    exact_stddev,
    ntile_from_position,
    integer_mean,
)
from reelscope.functions.text import label_number, nth_label
from reelscope.operators.joins import (
    join_summary,
    filter_to_known_channels,
    with_channel_name,
)
from reelscope.operators.ordered import OrderedGroups, with_rankings
from reelscope.operators.ranking import exact_median
from reelscope.schemas import DURATION_BUCKETS

# Display labels. The padding inside the bucket labels is part of the value.
PERFORMANCE_TIERS = (
    "Top Performer",
    "Above Average",
    "Below Average",
    "Underperformer",
)
BUCKET_LABELS = (
    "1. Short    (<3 min)",
    "2. Medium   (3-10 min)",
    "3. Long     (10-20 min)",
    "4. Extended (>20 min)",
)
SENTIMENT_TIERS = (
    "Q1 — Most Positive",
    "Q2 — Positive",
    "Q3 — Neutral/Mixed",
    "Q4 — Most Negative",
)
PEAK_WINDOW = "Peak Window"
STANDARD_WINDOW = "Standard"
EVERGREEN = "Evergreen"
VIRAL = "Viral Spike"
DECAYING = "Decaying"
STABLE = "Stable"
RECENT = "Recent Upload"

# The fraction of upload slots classified as peak windows.
PEAK_SHARE = 0.2
# The age in days at which a video is considered mature, and the multiples of its channel's mean
# velocity below which a mature video is decaying and above which a recent one is viral.
MATURITY_DAYS = 30
DECAY_THRESHOLD = Decimal("0.5")
VIRAL_THRESHOLD = Decimal("1.5")


def mean_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions for the named video averages, each rounded to its standard precision."""
    decimal_specs = {
        "avg_engagement_rate": ("engagement_rate", 4),
        "avg_idr": ("idr", 4),
        "avg_vii": ("vii", 4),
        "avg_vvi": ("vvi", 2),
        "avg_sentiment": ("avg_sentiment", 4),
    }
    return [
        (
            integer_mean("views")
            if name == "avg_views"
            else exact_mean(*decimal_specs[name])
        ).alias(name)
        for name in names
    ]


def summary_rank(column: str, group_columns: Sequence[str] = ()) -> Column:
    """Rank the rows of a small summary table by a column, descending with nulls first."""
    return (
        rank()
        .over(Window.partitionBy(*group_columns).orderBy(desc_nulls_first(column)))
        .cast("bigint")
    )


def channel_benchmark(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Rank each video within its channel by engagement and by velocity, and assign a tier by engagement quartile."""
    sort_keys = {"by_rate": -col("engagement_rate"), "by_velocity": -col("vvi")}
    ranked = with_rankings(videos, ["channel_id"], sort_keys, "video_id")
    quartile = ntile_from_position(
        col("by_rate.position"), col("by_rate.size"), len(PERFORMANCE_TIERS)
    )
    report = with_channel_name(ranked, channels).select(
        "video_id",
        "channel_name",
        "title",
        utc_date("published_at").alias("published_date"),
        "duration_bucket",
        "views",
        "engagement_rate",
        "vvi",
        col("avg_sentiment").alias("sentiment"),
        col("by_rate.rank").alias("er_rank"),
        col("by_velocity.rank").alias("vvi_rank"),
        nth_label(quartile, PERFORMANCE_TIERS).alias("performance_tier"),
    )
    return report.orderBy("channel_name", "er_rank", "video_id")


def build_duration_matrix(videos: DataFrame) -> DataFrame:
    """Aggregate views, engagement and its standard deviation, discussion and sentiment by duration bucket."""
    bucket = col("duration_bucket")
    per_bucket = (
        videos.filter(bucket.isin(*DURATION_BUCKETS))
        .groupBy(bucket)
        .agg(
            count("*").alias("video_count"),
            *mean_aggregates(
                "avg_views",
                "avg_engagement_rate",
                "avg_idr",
                "avg_vii",
                "avg_vvi",
                "avg_sentiment",
            ),
            exact_stddev("engagement_rate", 4).alias("er_stddev"),
        )
    )
    columns = {
        "duration_bucket": nth_label(
            label_number(bucket, DURATION_BUCKETS), BUCKET_LABELS
        ),
        "engagement_rank": summary_rank("avg_engagement_rate"),
        "views_rank": summary_rank("avg_views"),
    }
    return per_bucket.withColumns(columns).orderBy("engagement_rank", "duration_bucket")


def rated_videos(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the videos that belong to a known channel and have a non-null sentiment score."""
    return filter_to_known_channels(
        videos.filter("avg_sentiment IS NOT NULL"), channels
    )


def sentiment_quartiles(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Aggregate video performance by sentiment quartile, from most to least positive."""
    ordered = OrderedGroups(
        rated_videos(videos, channels), [], -col("avg_sentiment"), "video_id"
    )
    return (
        ordered.with_tile(len(SENTIMENT_TIERS), "quartile")
        .groupBy(nth_label(col("quartile"), SENTIMENT_TIERS).alias("sentiment_tier"))
        .agg(
            count("*").alias("video_count"),
            F.min("avg_sentiment").alias("min_sentiment"),
            F.max("avg_sentiment").alias("max_sentiment"),
            *mean_aggregates(
                "avg_sentiment",
                "avg_vii",
                "avg_engagement_rate",
                "avg_views",
                "avg_idr",
            ),
        )
        .orderBy("sentiment_tier")
    )


def rank_upload_slots(
    videos: DataFrame, group_columns: Sequence[str] = (), min_videos: int = 2
) -> DataFrame:
    """Rank each group's weekday and hour slots with at least `min_videos` uploads by median engagement."""
    slot_keys = [*group_columns, "day_number", "hour_of_day"]
    videos_with_slot = videos.withColumns(upload_slot())
    slots = (
        videos_with_slot.groupBy(*slot_keys)
        .agg(
            count("*").alias("videos_uploaded"),
            *mean_aggregates("avg_engagement_rate", "avg_views", "avg_vvi"),
        )
        .filter(col("videos_uploaded") >= min_videos)
        .join(
            exact_median(
                videos_with_slot,
                slot_keys,
                "engagement_rate",
                4,
                "median_engagement_rate",
            ),
            slot_keys,
            "left",
        )
    )
    # A week has 168 slots, so these windows are small even when unpartitioned.
    rank_window = Window.partitionBy(*group_columns).orderBy(
        desc_nulls_first("median_engagement_rate")
    )
    is_peak = percent_rank().over(rank_window) <= PEAK_SHARE
    return slots.withColumns(
        {
            "day_of_week": day_name(col("day_number")),
            "slot_rank": summary_rank("median_engagement_rate", group_columns),
            "window_type": when(is_peak, PEAK_WINDOW).otherwise(STANDARD_WINDOW),
        }
    )


def rank_publishing_windows(
    videos: DataFrame, channels: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top upload slots across all channels. Ties go to the earlier slot, with weeks starting on Sunday."""
    slots = rank_upload_slots(filter_to_known_channels(videos, channels))
    top_slots = slots.orderBy("slot_rank", col("day_number") % 7, "hour_of_day").limit(
        limit
    )
    return top_slots.select(
        "day_of_week",
        "hour_of_day",
        format_string("%02d:00", "hour_of_day").alias("time_slot"),
        "videos_uploaded",
        "median_engagement_rate",
        "avg_engagement_rate",
        "avg_views",
        "avg_vvi",
        "window_type",
    )


def compute_channel_baseline(videos: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of view velocity per channel, to two decimal places."""
    return videos.groupBy("channel_id").agg(
        exact_mean("vvi", 2).cast("decimal(12,2)").alias("channel_avg_vvi"),
        exact_stddev("vvi", 2).alias("channel_stddev_vvi"),
    )


def with_lifecycle(
    videos: DataFrame, channels: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Return the videos of known channels with their age, deviation from the baseline, and lifecycle class."""
    velocity = col("vvi")
    channel_mean = col("channel_avg_vvi")
    channel_stddev = col("channel_stddev_vvi")
    days_old = datediff(lit(as_of), utc_date("published_at"))
    mature_class = when(velocity >= channel_mean, EVERGREEN).when(
        velocity < channel_mean * DECAY_THRESHOLD, DECAYING
    )
    recent_class = when(velocity > channel_mean * VIRAL_THRESHOLD, VIRAL).otherwise(
        RECENT
    )
    baselines = with_channel_name(compute_channel_baseline(videos), channels)
    return join_summary(videos, baselines, "channel_id").withColumns(
        {
            "published_date": utc_date("published_at"),
            "days_old": days_old,
            "vvi_vs_baseline": velocity - channel_mean,
            "vvi_zscore": when(
                channel_stddev > 0,
                F.round((velocity - channel_mean) / channel_stddev, 2),
            ).otherwise(0),
            "content_lifecycle": when(days_old < MATURITY_DAYS, recent_class).otherwise(
                mature_class.otherwise(STABLE)
            ),
        }
    )


def content_lifecycle(
    videos: DataFrame, channels: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Classify each video's lifecycle on the `as_of` date, listing evergreens, then viral spikes, then the rest."""
    report = with_lifecycle(videos, channels, as_of).select(
        "video_id",
        "channel_name",
        "title",
        "published_date",
        "days_old",
        "duration_bucket",
        "views",
        "vvi",
        "channel_avg_vvi",
        "vvi_vs_baseline",
        "vvi_zscore",
        "avg_sentiment",
        "content_lifecycle",
    )
    lifecycle_order = label_number(col("content_lifecycle"), (EVERGREEN, VIRAL))
    return report.orderBy(
        lifecycle_order, desc_nulls_first("vvi_vs_baseline"), "video_id"
    )
