"""Datasets for the cards and charts on the two dashboard pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    desc_nulls_last,
    lit,
    map_from_entries,
    struct,
    try_divide,
    zeroifnull,
)

from reelscope.analytics import measures
from reelscope.analytics.slicers import Slicers
from reelscope.analytics.totals import VideoTotals, mean_of, sum_and_count, video_sums
from reelscope.functions.dates import day_name
from reelscope.functions.numeric import percentage
from reelscope.functions.text import label_number
from reelscope.operators.joins import join_summary, with_channel_name
from reelscope.operators.ranking import top_n_per_group
from reelscope.schemas import DURATION_BUCKETS

TITLE_WIDTH = 40
TOP_TAGS = 15
# The interaction depth at which the scatter chart draws its baseline.
DEPTH_BASELINE = 10


def _rounded_mean(name: str) -> Column:
    column, scale = measures.MEAN_MEASURES[name]
    return F.round(mean_of(column), scale).alias(name)


def performance_cards(totals: VideoTotals) -> DataFrame:
    """Build the five cards of the performance page."""
    mean_names = ("avg_engagement_rate", "avg_vvi", "avg_sentiment")
    metrics = totals.selected.groupBy("filter_id").agg(
        F.sum("video_count").alias("videos"), *map(_rounded_mean, mean_names)
    )
    cards = measures.top_channel(totals).join(metrics, "filter_id", "left")
    return cards.select(
        "filter_id",
        zeroifnull("videos").alias("total_videos"),
        *mean_names,
        "top_channel_name",
    )


def sentiment_cards(totals: VideoTotals, label_counts: DataFrame) -> DataFrame:
    """Build the five cards of the sentiment page from the output of `measures.count_comments_per_label`."""
    recommendations = measures.strategy_recommendation(totals)
    cards = measures.compute_sentiment_measures(label_counts, totals.slicers).join(
        recommendations, "filter_id"
    )
    return cards.select(
        "filter_id",
        "positive_pct",
        "neutral_pct",
        "negative_pct",
        "sentiment_ratio",
        "recommendation",
    )


def duration_views(totals: VideoTotals) -> DataFrame:
    """Compute mean views and engagement per filter and duration bucket, ordered Short to Extended, then any others."""
    views_sum, views_count = sum_and_count("views")
    return (
        totals.selected.groupBy("filter_id", "duration_bucket")
        .agg(
            label_number(col("duration_bucket"), DURATION_BUCKETS).alias(
                "bucket_order"
            ),
            F.sum("video_count").alias("video_count"),
            try_divide(views_sum.cast("double"), views_count).alias("avg_views"),
            _rounded_mean("avg_engagement_rate"),
        )
        .orderBy("filter_id", "bucket_order", "duration_bucket")
    )


def upload_heatmap(totals: VideoTotals) -> DataFrame:
    """Compute mean engagement per filter and weekday, Monday first, pivoted to one column per hour."""
    slots = totals.selected.groupBy("filter_id", "day_number", "hour_of_day")
    cells = slots.agg(F.round(mean_of("engagement_rate"), 2).alias("rate"))
    rates_by_hour = map_from_entries(collect_list(struct("hour_of_day", "rate"))).alias(
        "rates"
    )
    days = cells.groupBy("filter_id", "day_number").agg(
        day_name(col("day_number")).alias("day_of_week"), rates_by_hour
    )
    hour_columns = (f"rates[{hour}] AS h{hour:02d}" for hour in range(24))
    return days.selectExpr(
        "filter_id", "day_number", "day_of_week", *hour_columns
    ).orderBy("filter_id", "day_number")


def build_video_table(
    videos: DataFrame, channels: DataFrame, channel_totals: DataFrame
) -> DataFrame:
    """Build the unsorted rows of `build_video_ranking`, given the `video_sums` of each channel."""
    return join_summary(
        videos, with_channel_name(channel_totals, channels), "channel_id"
    ).selectExpr(
        "video_id",
        "channel_name",
        f"substring(title, 1, {TITLE_WIDTH}) AS short_title",
        "views",
        "engagement_rate",
        "vvi",
        "idr",
        "avg_sentiment",
        "duration_bucket",
        "published_at",
        "(vvi * vvi_count > vvi_sum) IS TRUE AS above_channel_vvi",
    )


def build_video_ranking(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Build the video table, highest engagement first, flagging videos above their channel's mean view velocity."""
    table = build_video_table(
        videos, channels, videos.groupBy("channel_id").agg(*video_sums())
    )
    return table.orderBy(desc_nulls_last("engagement_rate"), "video_id")


def build_sentiment_breakdown(label_counts: DataFrame) -> DataFrame:
    """Return counts and percentages per filter and label, including unlabelled, from `measures.count_comments_per_label`."""
    total = F.sum("comment_count").over(Window.partitionBy("filter_id"))
    pct = percentage(col("comment_count"), total, 2).alias("pct")
    return label_counts.filter("label_selected").select(
        "filter_id", "sentiment_label", "comment_count", pct
    )


def build_discussion_scatter(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Return one point per video for the scatter chart of interaction depth against views."""
    return with_channel_name(videos, channels).selectExpr(
        "video_id",
        "title",
        "channel_name",
        "views",
        "log10(views) AS log_views",
        "idr",
        f"idr > {DEPTH_BASELINE} AS above_baseline",
        "engagement_rate",
        "vii",
        "avg_sentiment",
    )


def select_top_tag_counts(tag_counts: DataFrame, limit: int = TOP_TAGS) -> DataFrame:
    """Select each filter's top `limit` tags, given a `count` per filter and tag."""
    top_tags = top_n_per_group(
        tag_counts, ["filter_id"], [desc("count"), "tag"], limit, "tag_rank"
    )
    return top_tags.selectExpr("filter_id", "tag_rank", "tag", "count AS video_count")


def top_tags(
    tags: DataFrame, videos: DataFrame, slicers: Slicers, limit: int = TOP_TAGS
) -> DataFrame:
    """Return the most frequently used tags for each filter."""
    return select_top_tag_counts(
        slicers.count_children(tags.withColumn("count", lit(1)), videos), limit
    )
