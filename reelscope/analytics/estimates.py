"""Sketch-based approximate reports that trade a small, documented error for lower compute cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from reelscope.analytics.reports import rated_videos
from reelscope.analytics.visuals import TOP_TAGS
from reelscope.functions.dates import day_name, month_start, upload_slot
from reelscope.functions.numeric import unrounded_mean
from reelscope.operators.joins import filter_to_known_channels
from reelscope.sources.scratch import truncate_lineage

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many counters, the error in a tag's count is at most about 1/4,000 of the total row count.
MAX_TRACKED_TAGS = 10_000
# 2^13 HyperLogLog registers give a standard error of about 1.2% on a distinct count.
DISTINCT_PRECISION = 13


def approx_publishing_windows(
    videos: DataFrame, channels: DataFrame, min_videos: int = 2
) -> DataFrame:
    """Estimate the median and 90th percentile engagement rate for each upload slot."""
    rate_quantiles = percentile_approx("engagement_rate", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        filter_to_known_channels(videos, channels)
        .withColumns(upload_slot())
        .groupBy(day_name(col("day_number")).alias("day_of_week"), "hour_of_day")
        .agg(
            count("*").alias("videos_uploaded"),
            rate_quantiles[0].alias("median_rate"),
            rate_quantiles[1].alias("p90_rate"),
        )
        .filter(col("videos_uploaded") >= min_videos)
    )


def approx_sentiment_quartiles(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Aggregate performance by approximate sentiment quartile, without sorting. Tied scores share a quartile."""
    scored_videos = rated_videos(videos, channels)
    quantiles = percentile_approx("avg_sentiment", [0.75, 0.5, 0.25], QUANTILE_ACCURACY)
    # Sketch results depend on merge order, so truncate the lineage to give both uses the same cut points.
    cut_points = truncate_lineage(scored_videos.agg(quantiles.alias("cuts")))
    quartile = expr(
        "1 + "
        + " + ".join(f"int(avg_sentiment <= cuts[{index}])" for index in range(3))
    )
    quartile_stats = (
        scored_videos.withColumn("cuts", cut_points.scalar())
        .groupBy(quartile.alias("quartile"))
        .agg(
            count("*").alias("video_count"),
            unrounded_mean("vii").alias("avg_vii"),
            unrounded_mean("engagement_rate").alias("avg_engagement_rate"),
        )
    )
    quartile_cuts = cut_points.filter("cuts IS NOT NULL").withColumn(
        "quartile", explode(lit([1, 2, 3, 4]))
    )
    quartiles = quartile_cuts.selectExpr(
        "quartile", "get(cuts, quartile - 1) AS lower_cut"
    )
    return quartiles.join(quartile_stats, "quartile", "left").fillna(0, ["video_count"])


def approx_top_tags(tags: DataFrame, limit: int = TOP_TAGS) -> DataFrame:
    """Estimate the most frequent tags with a fixed-size frequent-items sketch, avoiding a full shuffle."""
    top_k = tags.agg(
        call_function("approx_top_k", "tag", lit(limit), lit(MAX_TRACKED_TAGS)).alias(
            "top"
        )
    )
    top_tags = truncate_lineage(top_k.select(inline("top").alias("tag", "est_videos")))
    missing_count = limit - top_tags.count()
    if missing_count:
        # The sketch returns every tag above its error bound, so the remaining tags have similarly low counts.
        # Pad alphabetically: each task emits only the rows for its first few tags, which preserves all rows
        # for the tags that sort first globally.
        remaining_tags = tags.select("tag").join(
            broadcast(top_tags), "tag", "left_anti"
        )
        fallback_tags = remaining_tags.withColumn(
            "place", dense_rank().over(Window.orderBy("tag"))
        ).filter(f"place <= {missing_count}")
        top_tags = top_tags.unionByName(
            fallback_tags.groupBy("tag").agg(count("*").alias("est_videos"))
        )
    # An unpartitioned window is safe because at most `limit` rows remain.
    rank = row_number().over(Window.orderBy(desc("est_videos"), "tag"))
    return top_tags.select(rank.alias("tag_rank"), "tag", "est_videos")


def approx_tag_reach(tags: DataFrame, videos: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct channel counts per tag using mergeable HyperLogLog sketches."""
    monthly_sketches = (
        tags.join(videos, "video_id")
        .groupBy("tag", month_start("published_at").alias("month_start"))
        .agg(
            count("*").alias("video_count"),
            hll_sketch_agg(xxhash64("channel_id"), DISTINCT_PRECISION).alias(
                "channels"
            ),
        )
    )
    cumulative_sketch = hll_union_agg("channels").over(
        Window.partitionBy("tag").orderBy("month_start")
    )
    estimates = {
        "est_channels": hll_sketch_estimate("channels"),
        "est_channels_so_far": hll_sketch_estimate(cumulative_sketch),
    }
    return monthly_sketches.withColumns(estimates).drop("channels")
