"""Dashboard measures, each with one row per saved filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    format_string,
    lit,
    when,
    zeroifnull,
)

from reelscope.analytics.slicers import Slicers, is_unrestricted, matches_slicer
from reelscope.analytics.totals import VideoTotals, mean_of
from reelscope.functions.dates import MICROS_PER_WEEK, day_name, micros_between
from reelscope.functions.metrics import COMMENT_WEIGHT, audience_tone
from reelscope.functions.numeric import (
    exact_mean,
    percentage,
    safe_divide,
    ratio_or_zero,
    divide_and_round,
    unrounded_mean,
)
from reelscope.operators.joins import (
    fits_broadcast,
    join_summary,
    union_all,
    with_channel_name,
)
from reelscope.operators.ranking import select_best_candidate
from reelscope.schemas import POSITIVE, SENTIMENT_LABELS, Tables

# Maps each mean measure to its source column and the number of decimal places displayed.
MEAN_MEASURES = {
    "avg_engagement_rate": ("engagement_rate", 2),
    "avg_vvi": ("vvi", 2),
    "avg_idr": ("idr", 2),
    "avg_sentiment": ("avg_sentiment", 4),
}
# Recommendation card text. Placeholders: best duration bucket, best weekday, tone and mean sentiment score.
RECOMMENDATION_TEMPLATE = "Optimal format: %s videos. Best upload day: %s. Audience sentiment is %s (score: %s)."


def core_measures() -> list[Column]:
    """Return the video aggregate expressions for the dashboard cards, usable with any grouping."""
    return [
        count("*").alias("total_videos"),
        F.sum("views").alias("total_views"),
        *(
            exact_mean(column, scale).alias(name)
            for name, (column, scale) in MEAN_MEASURES.items()
        ),
    ]


def video_measures(
    videos: DataFrame, slicers: Slicers, by: Sequence[str] = ()
) -> DataFrame:
    """Compute totals and means over the selected videos. With `by`, return one row per filter and non-empty group."""
    # Unlike the stored `vii`, per-video virality is not rounded before summing.
    likes, comments = (
        zeroifnull(name).cast("decimal(19,0)") for name in ("likes", "comments_count")
    )
    virality = safe_divide(
        ((likes + comments * COMMENT_WEIGHT) * 100).cast("decimal(22,0)"), col("views")
    )
    measures = (
        slicers.select(videos.withColumn("virality", virality))
        .groupBy("filter_id", *by)
        .agg(*core_measures(), F.round(F.sum("virality"), 2).alias("total_virality"))
        .select(
            "filter_id",
            *by,
            "total_videos",
            "total_views",
            "avg_engagement_rate",
            "avg_vvi",
            "total_virality",
            "avg_idr",
            "avg_sentiment",
            ratio_or_zero(col("total_views"), col("total_videos")).alias(
                "views_per_video"
            ),
        )
    )
    return (
        measures
        if by
        else slicers.for_every_filter(
            measures, zeros=["total_videos", "views_per_video"]
        )
    )


def count_labels_per_video(comments: DataFrame) -> DataFrame:
    return comments.groupBy("video_id", "sentiment_label").count()


def mark_selected_labels(counts: DataFrame, slicers: Slicers) -> DataFrame:
    """Add `label_selected` to counts per filter and label, returning the `count_comments_per_label` schema."""
    is_selected = matches_slicer("sentiment_labels", "sentiment_label").alias(
        "label_selected"
    )
    counts_with_filters = counts.join(slicers.filters, "filter_id")
    return counts_with_filters.select(
        "filter_id", "sentiment_label", is_selected, col("count").alias("comment_count")
    )


def count_comments_per_label(
    comments: DataFrame, videos: DataFrame, slicers: Slicers
) -> DataFrame:
    """Count the selected videos' comments per filter and label, flagging labels that match the label slicer.

    Comments are pre-aggregated per video to reduce the largest table before any join.
    """
    return mark_selected_labels(
        slicers.count_children(count_labels_per_video(comments), videos), slicers
    )


def compute_sentiment_measures(label_counts: DataFrame, slicers: Slicers) -> DataFrame:
    """Compute sentiment cards from `count_comments_per_label`. Cards use fixed labels and ignore the label slicer."""
    labelled_count = F.sum("comment_count")

    def count_for_label(label: str) -> Column:
        return F.sum(
            when(col("sentiment_label") == label, col("comment_count")).otherwise(0)
        )

    pct_exprs = [
        concat(percentage(count_for_label(label), labelled_count, 1), lit("%")).alias(
            f"{label.lower()}_pct"
        )
        for label in SENTIMENT_LABELS
    ]
    ratio = ratio_or_zero(count_for_label(POSITIVE), labelled_count).alias(
        "sentiment_ratio"
    )
    groups = label_counts.filter("sentiment_label IS NOT NULL").groupBy("filter_id")
    measures = groups.agg(labelled_count.alias("labelled_comments"), ratio, *pct_exprs)
    return slicers.for_every_filter(
        measures, zeros=["labelled_comments", "sentiment_ratio"]
    )


def compute_rolling_view_velocity(videos: DataFrame, slicers: Slicers) -> DataFrame:
    """Compute the mean view velocity of selected videos over the week ending at each filter's latest upload."""
    selected_videos = slicers.select(videos)
    latest_published = selected_videos.groupBy("filter_id").agg(
        F.max("published_at").alias("latest_published")
    )
    if fits_broadcast(slicers.filters):
        latest_published = broadcast(latest_published)
    trailing_week_stats = (
        join_summary(selected_videos, latest_published, "filter_id")
        .filter(micros_between("published_at", "latest_published") <= MICROS_PER_WEEK)
        .groupBy("filter_id", "latest_published")
        .agg(
            count("*").alias("window_videos"),
            unrounded_mean("vvi").alias("rolling_vvi"),
        )
    )
    return slicers.for_every_filter(trailing_week_stats, zeros=["window_videos"])


def top_channel(totals: VideoTotals) -> DataFrame:
    """Return the channel with the highest mean engagement, ignoring the channel slicer; null if names tie."""
    rate = divide_and_round(col("engagement_rate_sum"), col("engagement_rate_count"), 2)
    channel_rates = with_channel_name(
        totals.by_channel.withColumn("top_rate", rate), totals.slicers.channels
    )
    top_channels = select_best_candidate(
        channel_rates, ["filter_id"], "channel_name", "top_rate"
    )
    result = top_channels.selectExpr(
        "filter_id",
        "channel_name AS top_channel_name",
        "top_rate",
        "tied AS tied_channels",
    )
    return totals.slicers.for_every_filter(result, zeros=["tied_channels"])


def _select_best_option(
    df: DataFrame,
    group_cols: Sequence[str],
    option: Column,
    output_col: str,
    mean_expr: Column,
) -> DataFrame:
    means = df.groupBy(*group_cols, option.alias(output_col)).agg(
        mean_expr.alias("mean_rate")
    )
    return select_best_candidate(means, group_cols, output_col, "mean_rate").select(
        *group_cols, output_col
    )


def get_most_engaging_option(
    videos: DataFrame, group_cols: Sequence[str], option: Column, output_col: str
) -> DataFrame:
    """Return the `option` value with the highest unrounded mean engagement per group, or null on a tie."""
    return _select_best_option(
        videos,
        group_cols,
        option,
        output_col,
        safe_divide(F.sum("engagement_rate"), count("engagement_rate")),
    )


def strategy_recommendation(totals: VideoTotals) -> DataFrame:
    """Build the recommendation text for each filter.

    The best duration bucket ignores the duration slicer. The best day ignores all slicers; sentiment respects them.
    """
    rate = mean_of("engagement_rate")
    unfiltered_totals = totals.by_slot.filter("filter_id IS NULL")
    best_bucket = _select_best_option(
        totals.by_slot, ["filter_id"], col("duration_bucket"), "best_bucket", rate
    )
    best_day = _select_best_option(
        unfiltered_totals, [], day_name(col("day_number")), "best_day", rate
    )
    sentiment = totals.selected.groupBy("filter_id").agg(
        F.round(mean_of("avg_sentiment"), 4).alias("avg_sentiment")
    )
    recommendations = (
        totals.slicers.for_every_filter(best_bucket)
        .join(sentiment, "filter_id", "left")
        .select(
            "filter_id",
            "best_bucket",
            best_day.scalar().alias("best_day"),
            "avg_sentiment",
            audience_tone(col("avg_sentiment")).alias("tone"),
        )
    )
    format_args = (
        "best_bucket",
        "best_day",
        "tone",
        F.round("avg_sentiment", 2).cast("string"),
    )
    recommendation_text = format_string(
        RECOMMENDATION_TEMPLATE, *(coalesce(arg, lit("")) for arg in format_args)
    )
    return recommendations.withColumn("recommendation", recommendation_text)


def sliced_row_counts(tables: Tables, slicers: Slicers) -> DataFrame:
    """Count the rows matching each filter in each of the four tables."""
    channel_count = tables.channels.agg(count("*")).scalar().alias("count")
    unrestricted_counts = slicers.filters.filter(
        is_unrestricted("channel_names")
    ).select("filter_id", channel_count)
    label_counts = count_comments_per_label(tables.comments, tables.videos, slicers)
    counts = {
        "channel_rows": unrestricted_counts.unionByName(
            slicers.named_channels().selectExpr("filter_id", "1 AS count")
        ),
        "video_rows": slicers.select(tables.videos).withColumn("count", lit(1)),
        "comment_rows": label_counts.filter("label_selected").withColumnRenamed(
            "comment_count", "count"
        ),
        "tag_rows": slicers.count_children(
            tables.tags.groupBy("video_id").count(), tables.videos
        ),
    }
    combined_counts = union_all(
        df.selectExpr(
            "filter_id",
            *(
                f"{'count' if output_col == name else 0} AS {output_col}"
                for output_col in counts
            ),
        )
        for name, df in counts.items()
    )
    totals = combined_counts.groupBy("filter_id").agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    return slicers.for_every_filter(totals, zeros=list(counts))
