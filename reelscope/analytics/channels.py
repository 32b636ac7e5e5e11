"""Reports and dashboard measures aggregated by channel."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    grouping_id,
    isnotnull,
    length,
    lit,
    signum,
    sqrt,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from reelscope.analytics import reports
from reelscope.analytics.measures import (
    MEAN_MEASURES,
    core_measures,
    get_most_engaging_option,
)
from reelscope.analytics.visuals import TOP_TAGS
from reelscope.functions.dates import MICROS_PER_WEEK, day_name, day_number, month_start
from reelscope.functions.metrics import audience_tone
from reelscope.functions.numeric import (
    exact_mean,
    from_unscaled,
    ratio_or_zero,
    divide_and_round,
    to_unscaled,
)
from reelscope.operators.joins import filter_to_known_channels
from reelscope.operators.ordered import OrderedGroups
from reelscope.operators.ranking import exact_median, top_n_per_group
from reelscope.schemas import DURATION_BUCKETS, POSITIVE, Tables
from reelscope.sources.scratch import truncate_lineage

# Minimum absolute z-score and minimum number of prior months required to flag a month as anomalous.
ANOMALY_ZSCORE_THRESHOLD = 3
MIN_HISTORY_MONTHS = 3

_COMMENT_COUNTS = ("comment_rows", "labelled_comments", "positive_comments")


def comments_per_video(comments: DataFrame) -> DataFrame:
    """Return `comment_rows`, `labelled_comments` and `positive_comments` for each video with comments."""
    return comments.groupBy("video_id").agg(
        count("*").alias("comment_rows"),
        count("sentiment_label").alias("labelled_comments"),
        count_if(col("sentiment_label") == POSITIVE).alias("positive_comments"),
    )


def with_comment_and_tag_counts(tables: Tables) -> DataFrame:
    """Add the `comments_per_video` counts and `tag_rows` to each video, defaulting to 0."""
    tag_counts = tables.tags.groupBy("video_id").agg(count("*").alias("tag_rows"))
    videos_with_counts = tables.videos.join(
        comments_per_video(tables.comments), "video_id", "left"
    )
    return videos_with_counts.join(tag_counts, "video_id", "left").fillna(
        0, [*_COMMENT_COUNTS, "tag_rows"]
    )


def compute_channel_totals(tables: Tables) -> DataFrame:
    """Return each channel's name, `core_measures`, and comment and tag counts."""
    count_cols = (*_COMMENT_COUNTS, "tag_rows")
    sum_exprs = (F.sum(name).alias(name) for name in count_cols)
    totals = (
        with_comment_and_tag_counts(tables)
        .groupBy("channel_id")
        .agg(*core_measures(), *sum_exprs)
    )
    channel_totals = tables.channels.select("channel_id", "channel_name").join(
        totals, "channel_id", "left"
    )
    return channel_totals.fillna(0, ["total_videos", *count_cols])


def build_channel_scorecard(tables: Tables) -> DataFrame:
    """Return one row per channel with its dashboard measures, top video by engagement and distinct tag count."""
    videos_with_engagement = tables.videos.filter("engagement_rate IS NOT NULL")
    top_videos = top_n_per_group(
        videos_with_engagement,
        ["channel_id"],
        [desc("engagement_rate"), "video_id"],
        1,
        "place",
    )
    video_tags = tables.tags.join(tables.videos, "video_id")
    distinct_tag_counts = video_tags.groupBy("channel_id").agg(
        count_distinct("tag").alias("distinct_tags")
    )
    return (
        compute_channel_totals(tables)
        .join(
            top_videos.selectExpr("channel_id", "video_id AS best_video_id"),
            "channel_id",
            "left",
        )
        .join(distinct_tag_counts, "channel_id", "left")
        .select(
            "channel_id",
            "channel_name",
            "total_videos",
            "total_views",
            "avg_engagement_rate",
            "avg_vvi",
            "avg_sentiment",
            "best_video_id",
            "comment_rows",
            ratio_or_zero(col("positive_comments"), col("labelled_comments")).alias(
                "sentiment_ratio"
            ),
            zeroifnull("distinct_tags").alias("distinct_tags"),
        )
    )


def build_channel_strategy(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Return each channel's best duration bucket, best upload day and audience sentiment."""
    group_cols = ["channel_id"]
    videos_with_duration = videos.filter("duration_bucket IS NOT NULL")
    return (
        channels.select("channel_id", "channel_name")
        .join(
            get_most_engaging_option(
                videos_with_duration, group_cols, col("duration_bucket"), "best_bucket"
            ),
            group_cols,
            "left",
        )
        .join(
            get_most_engaging_option(
                videos, group_cols, day_name(day_number("published_at")), "best_day"
            ),
            group_cols,
            "left",
        )
        .join(
            videos.groupBy(*group_cols).agg(*reports.mean_aggregates("avg_sentiment")),
            group_cols,
            "left",
        )
        .withColumn("tone", audience_tone(col("avg_sentiment")))
    )


def rank_channel_publishing_windows(
    videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Rank upload slots within each channel."""
    return reports.rank_upload_slots(
        filter_to_known_channels(videos, channels), ["channel_id"]
    ).select(
        "channel_id",
        "day_of_week",
        "hour_of_day",
        "videos_uploaded",
        "median_engagement_rate",
        "slot_rank",
        "window_type",
    )


def build_channel_duration_matrix(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute metrics per channel and duration bucket, compared with the bucket's engagement across all channels."""
    channel_bucket_stats = (
        videos.filter(col("duration_bucket").isin(*DURATION_BUCKETS))
        .groupBy("channel_id", "duration_bucket")
        .agg(
            count("*").alias("video_count"),
            *reports.mean_aggregates("avg_views", "avg_engagement_rate"),
            F.sum("engagement_rate").alias("rate_sum"),
            count("engagement_rate").alias("rate_count"),
        )
    )
    channel_bucket_stats = filter_to_known_channels(channel_bucket_stats, channels)
    overall_rate = divide_and_round(
        F.sum("rate_sum").cast("decimal(22,4)"), F.sum("rate_count"), 4
    )
    bucket_rates = channel_bucket_stats.groupBy("duration_bucket").agg(
        overall_rate.alias("bucket_engagement_rate")
    )
    return channel_bucket_stats.join(broadcast(bucket_rates), "duration_bucket").select(
        "channel_id",
        "duration_bucket",
        "video_count",
        "avg_views",
        "avg_engagement_rate",
        "bucket_engagement_rate",
        expr("avg_engagement_rate - bucket_engagement_rate AS rate_vs_bucket"),
        reports.summary_rank("avg_engagement_rate", ["channel_id"]).alias(
            "engagement_rank"
        ),
    )


def compute_channel_lifecycle_mix(
    videos: DataFrame, channels: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Return each channel's video count per lifecycle class and its share of views from evergreen videos."""
    lifecycle_labels = {
        "evergreen_videos": reports.EVERGREEN,
        "viral_videos": reports.VIRAL,
        "decaying_videos": reports.DECAYING,
        "stable_videos": reports.STABLE,
        "recent_videos": reports.RECENT,
    }
    lifecycle = col("content_lifecycle")
    views = col("views").cast("double")
    evergreen_views = zeroifnull(F.sum(when(lifecycle == reports.EVERGREEN, views)))
    return (
        reports.with_lifecycle(videos, channels, as_of)
        .groupBy("channel_id")
        .agg(
            count("*").alias("total_videos"),
            *(
                count_if(lifecycle == label).alias(name)
                for name, label in lifecycle_labels.items()
            ),
            try_divide(evergreen_views, F.sum(views)).alias("evergreen_view_share"),
        )
    )


def get_channel_top_tags(
    tags: DataFrame, videos: DataFrame, channels: DataFrame, limit: int = TOP_TAGS
) -> DataFrame:
    """Return each channel's most frequent tags, with the mean engagement rate of the tagged videos."""
    tag_stats = (
        tags.join(videos, "video_id")
        .groupBy("channel_id", "tag")
        .agg(
            count("*").alias("video_count"),
            *reports.mean_aggregates("avg_engagement_rate"),
        )
    )
    top_tags = top_n_per_group(
        tag_stats, ["channel_id"], [desc("video_count"), "tag"], limit, "tag_rank"
    )
    return filter_to_known_channels(top_tags, channels).select(
        "channel_id", "tag_rank", "tag", "video_count", "avg_engagement_rate"
    )


def compute_channel_velocity_trend(videos: DataFrame) -> DataFrame:
    """For each video, compute its channel's upload count and mean view velocity over the trailing week.

    A sliding window frame would re-aggregate the whole week for every row. Instead, each video is added to a
    running total at its publish time and subtracted one week and one microsecond later.
    """
    events = videos.select(
        "video_id",
        "channel_id",
        "published_at",
        "vvi",
        explode(lit([1, -1])).alias("sign"),
    )
    sign = col("sign")
    event_time = unix_micros("published_at") + when(
        sign < 0, MICROS_PER_WEEK + 1
    ).otherwise(0)
    totals = OrderedGroups(
        events, ["channel_id"], event_time, "video_id"
    ).with_running_totals(
        {
            "window_videos": sign,
            "vvi_count": when(isnotnull("vvi"), sign).otherwise(0),
            "vvi_hundredths": zeroifnull(sign * to_unscaled(col("vvi"), 2)),
        }
    )
    return totals.filter(sign > 0).selectExpr(
        "video_id",
        "channel_id",
        "published_at",
        "window_videos",
        "try_divide(vvi_hundredths, 100 * vvi_count) AS rolling_vvi",
    )


def build_competitor_benchmark(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Rank each channel's mean engagement among peers whose subscriber counts have the same number of digits."""
    size_band = when(
        col("subscribers") > 0, length(col("subscribers").cast("string"))
    ).otherwise(0)
    videos_by_channel = videos.filter("engagement_rate IS NOT NULL").groupBy(
        "channel_id"
    )
    means = videos_by_channel.agg(
        exact_mean("engagement_rate", 4)
        .cast("decimal(10,4)")
        .alias("avg_engagement_rate")
    )
    peers = truncate_lineage(
        channels.select("channel_id", size_band.alias("size_band")).join(
            means, "channel_id"
        )
    )
    ranked = OrderedGroups(
        peers, ["size_band"], -col("avg_engagement_rate"), "channel_id"
    ).with_standing("band")
    # Safe to broadcast: a 64-bit count has at most 19 digits, so there are at most 20 medians.
    medians = broadcast(
        exact_median(peers, ["size_band"], "avg_engagement_rate", 4, "peer_median")
    )
    return ranked.join(medians, "size_band").selectExpr(
        "channel_id",
        "size_band",
        "avg_engagement_rate",
        "band.size AS peer_count",
        "peer_median",
        "band.rank AS peer_rank",
    )


def _zscore_against_earlier_months() -> Column:
    """Return the z-score of `avg_score` against the channel's prior months, rounded to two decimal places.

    Integer sums detect zero variance exactly, and taking the square root last avoids floating-point error
    when the result is exactly halfway between two hundredths.
    """
    history_window = (
        Window.partitionBy("channel_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    score = to_unscaled(col("avg_score"), 4)
    month_count = count(score).over(history_window)
    score_sum = F.sum(score).over(history_window)
    scaled_variance = (
        month_count * F.sum(score * score).over(history_window) - score_sum * score_sum
    )
    scaled_deviation = month_count * score - score_sum
    abs_zscore_hundredths = sqrt(
        F.pow(scaled_deviation * 100, 2)
        * (month_count - 1)
        / (scaled_variance.cast("double") * month_count)
    )
    zscore = from_unscaled(
        signum(scaled_deviation) * floor(abs_zscore_hundredths + 0.5), 2, precision=14
    )
    return when((month_count >= MIN_HISTORY_MONTHS) & (scaled_variance > 0), zscore)


def build_monthly_channel_summary(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate uploads, comments and mean sentiment per channel and month, flagging sentiment anomalies."""
    month = month_start("published_at").alias("month_start")
    comment_stats = (
        comments.filter("published_at IS NOT NULL")
        .groupBy("video_id", month)
        .agg(
            count("*").alias("comments"),
            count("sentiment_compound").alias("scores"),
            F.sum("sentiment_compound").alias("score_sum"),
        )
        .join(videos.select("video_id", "channel_id"), "video_id")
    )
    uploads = videos.select("channel_id", month, lit(1).alias("upload"))
    return (
        comment_stats.unionByName(uploads, allowMissingColumns=True)
        .groupBy("channel_id", "month_start")
        .agg(
            count("upload").alias("uploads"),
            zeroifnull(F.sum("comments")).alias("comment_count"),
            divide_and_round(F.sum("score_sum"), F.sum("scores"), 4).alias("avg_score"),
        )
        .withColumn("score_zscore", _zscore_against_earlier_months())
        .withColumn(
            "is_anomaly",
            (F.abs("score_zscore") >= ANOMALY_ZSCORE_THRESHOLD).eqNullSafe(True),
        )
    )


def measures_cube(videos: DataFrame) -> DataFrame:
    """Build a cube of the main measures over channel, duration bucket and publish month.

    `rolled_up` is the grouping ID bitmask, with bits 4, 2 and 1 set when the respective dimension is rolled up.
    Subtotals use sums and counts pre-aggregated at the finest grain to avoid expanding every video into eight rows.
    """
    dimensions = ["channel_id", "duration_bucket", "month_start"]
    mean_specs = {
        name: MEAN_MEASURES[name]
        for name in ("avg_engagement_rate", "avg_vvi", "avg_sentiment")
    }
    base_aggregates = (
        videos.withColumn("month_start", month_start("published_at"))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("videos"),
            F.sum("views").alias("views"),
            *(
                F.sum(column).alias(f"{column}_sum")
                for column, _ in mean_specs.values()
            ),
            *(
                count(column).alias(f"{column}_count")
                for column, _ in mean_specs.values()
            ),
        )
    )
    cube = base_aggregates.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("videos").alias("total_videos"),
        F.sum("views").alias("total_views"),
        *(
            divide_and_round(
                F.sum(f"{column}_sum"), F.sum(f"{column}_count"), scale
            ).alias(name)
            for name, (column, scale) in mean_specs.items()
        ),
    )
    return cube.select(
        "rolled_up", *dimensions, "total_videos", "total_views", *mean_specs
    )
