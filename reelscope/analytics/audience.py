"""Reports on audience sentiment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    expr,
    lit,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from reelscope.analytics.reports import rated_videos
from reelscope.functions.metrics import label_counts
from reelscope.functions.numeric import percentage
from reelscope.operators.joins import with_channel_name
from reelscope.operators.ordered import OrderedGroups
from reelscope.sources.scratch import materialize

CORRELATED_METRICS = ("vii", "engagement_rate", "idr", "views")


def sentiment_distribution(
    comments: DataFrame, weight_col: str | None = None, max_labels: int | None = None
) -> DataFrame:
    """Return the count and percentage of labelled comments per label, in descending order of count.

    If `weight_col` is set, it gives the number of comments each row represents.
    If `max_labels` is set, labels beyond that limit are aggregated into one row with a null label.
    """
    labelled = comments.filter("sentiment_label IS NOT NULL")
    counts = labelled.groupBy("sentiment_label").agg(
        F.sum(weight_col or lit(1)).alias("comment_count")
    )
    total = counts.agg(F.sum("comment_count")).scalar()
    sort_order = (desc("comment_count"), "sentiment_label")
    if max_labels is not None:
        top_labels = counts.orderBy(*sort_order).limit(max_labels)
        remainder = top_labels.agg(F.sum("comment_count").alias("named")).select(
            lit(None), total - zeroifnull("named")
        )
        counts = top_labels.union(remainder).filter("comment_count > 0")
    return counts.withColumn("pct", percentage(col("comment_count"), total, 2)).orderBy(
        *sort_order
    )


def most_positive_videos(
    videos: DataFrame, channels: DataFrame, limit: int = 5
) -> DataFrame:
    scored_videos = with_channel_name(
        videos.filter("avg_sentiment IS NOT NULL"), channels
    )
    top_videos = scored_videos.orderBy(desc("avg_sentiment"), "video_id").limit(limit)
    return top_videos.selectExpr(
        "video_id", "title", "channel_name", "avg_sentiment AS sentiment"
    )


def sentiment_coverage(videos: DataFrame) -> DataFrame:
    """Return one row with the total video count and the count and percentage that have a sentiment score."""
    total_count = count("*")
    scored_count = count("avg_sentiment")
    return videos.agg(
        total_count.alias("total_videos"),
        scored_count.alias("rated_videos"),
        percentage(scored_count, total_count, 2).alias("coverage_pct"),
    )


def summarize_scoring_run(scores: DataFrame) -> DataFrame:
    """Return one row with a scoring run's total and per-label comment counts."""
    return scores.agg(count("*").alias("scored_comments"), *label_counts())


def _safe_corr(left: str, right: str) -> Column:
    """Return a Pearson correlation aggregate that is null if either column is constant, where `corr` would fail."""
    has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return when(
        has_variance,
        try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right)),
    )


def compute_sentiment_correlations(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between video sentiment and each of the `CORRELATED_METRICS`."""
    cast_exprs = (f"double({name})" for name in ("avg_sentiment", *CORRELATED_METRICS))
    scored_videos = rated_videos(videos, channels).selectExpr("video_id", *cast_exprs)
    # Ranking reads the pairs several times, so materialize them to avoid recomputing the channel join.
    pairs = materialize(
        scored_videos.unpivot(
            ["video_id", "avg_sentiment"], None, "metric", "value"
        ).dropna()
    )
    ranked = pairs
    for column in ("avg_sentiment", "value"):
        ranked = OrderedGroups(
            pairs, ["metric"], col(column), "video_id"
        ).with_standing("ties", onto=ranked)
        ranked = ranked.withColumn(
            f"{column}_rank", expr("(ties.rank + ties.last_rank) / 2")
        ).drop("ties")
    correlations = ranked.groupBy("metric").agg(
        count("*").alias("video_count"),
        _safe_corr("avg_sentiment", "value").alias("pearson"),
        _safe_corr("avg_sentiment_rank", "value_rank").alias("spearman"),
    )
    metrics = videos.sparkSession.tvf.explode(lit(list(CORRELATED_METRICS))).toDF(
        "metric"
    )
    return metrics.join(correlations, "metric", "left").fillna(0, ["video_count"])
