"""Operators that update comment sentiment scores and per-video averages."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from reelscope.functions.metrics import sentiment_label
from reelscope.functions.numeric import exact_mean, divide_and_round
from reelscope.functions.text import has_text
from reelscope.operators.extraction import ARRIVAL
from reelscope.operators.ranking import get_latest_rows
from reelscope.operators.scoring import score_texts
from reelscope.schemas import SENTIMENT_LABELS, VIDEOS

SCORE_COLUMNS = ("sentiment_compound", "sentiment_label")


def is_pending() -> Column:
    """Return whether a comment has text but no score yet."""
    return isnull("sentiment_compound") & has_text(col("comment_text"))


def get_pending_comments(comments: DataFrame) -> DataFrame:
    return comments.filter(is_pending())


def score_pending(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the score and label for each pending `comment_id`."""
    return score_texts(
        get_pending_comments(comments).select("comment_id", "comment_text"), lexicon
    )


def get_latest_scores(updates: DataFrame) -> DataFrame:
    """Return each comment's latest score and label, breaking ties by highest score. Supports streaming input."""
    latest = F.max(struct("scored_at", "sentiment_compound")).sentiment_compound
    scores = updates.groupBy("comment_id").agg(latest.alias("sentiment_compound"))
    return scores.withColumn(
        "sentiment_label", sentiment_label(col("sentiment_compound"))
    )


def score_aggregates() -> list[Column]:
    """Return the `scored_comments` and `score_sum` aggregate expressions over comments."""
    return [
        count("sentiment_compound").alias("scored_comments"),
        F.sum("sentiment_compound").alias("score_sum"),
    ]


def mean_score() -> Column:
    """Return the mean score from the `score_aggregates` columns, or null if there are no scores."""
    total = col("score_sum").cast("decimal(20,4)")
    return divide_and_round(total, col("scored_comments"), 4).cast(
        VIDEOS.columns["avg_sentiment"]
    )


def aggregate_scores_by_video(comments: DataFrame) -> DataFrame:
    """Compute `score_aggregates` for each video with at least one scored comment."""
    return (
        comments.filter("sentiment_compound IS NOT NULL")
        .groupBy("video_id")
        .agg(*score_aggregates())
    )


def with_avg_sentiment(videos: DataFrame, totals: DataFrame) -> DataFrame:
    """Refresh `avg_sentiment` from each video's `score_aggregates`. Videos without scores keep their existing value."""
    columns = {
        "avg_sentiment": coalesce(mean_score(), "avg_sentiment"),
        "scored_comments": zeroifnull("scored_comments"),
    }
    return (
        videos.join(totals, "video_id", "left").withColumns(columns).drop("score_sum")
    )


def roll_up_sentiment(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the videos with their `scored_comments` count and mean comment score."""
    return with_avg_sentiment(videos, aggregate_scores_by_video(comments))


def scoring_backlog(comments: DataFrame) -> DataFrame:
    """Return pending comment count, text length and oldest timestamp, plus scored count, per video with a backlog."""
    pending = is_pending()
    backlog = comments.groupBy("video_id").agg(
        count_if(pending).alias("pending_comments"),
        F.sum(when(pending, length("comment_text"))).alias("pending_chars"),
        F.min(when(pending, col("published_at"))).alias("oldest_pending"),
        count("sentiment_compound").alias("scored_comments"),
    )
    return backlog.filter("pending_comments > 0")


def rescore_edits(
    comments: DataFrame, crawled: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return old and new scores for each scored comment whose latest crawled text differs from the stored text."""
    latest = get_latest_rows(crawled, ["comment_id"], ARRIVAL).select(
        "comment_id", "comment_text"
    )
    scored = comments.filter("sentiment_compound IS NOT NULL").selectExpr(
        "comment_id",
        "video_id",
        "coalesce(comment_text, '') AS old_text",
        "sentiment_compound AS old_score",
        "sentiment_label AS old_label",
    )
    edited = (
        scored.join(latest, "comment_id")
        .filter("old_text != comment_text")
        .drop("old_text")
    )
    return score_texts(edited, lexicon).selectExpr(
        "comment_id",
        "video_id",
        "old_score",
        "old_label",
        "sentiment_compound AS new_score",
        "sentiment_label AS new_label",
        "NOT (old_label <=> sentiment_label) AS label_changed",
    )


def compute_scorer_agreement(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the full 3x3 confusion matrix of stored and recomputed labels, with mean score differences."""
    scored = comments.filter(
        isnotnull("sentiment_compound") & has_text(col("comment_text"))
    )
    rescored = score_texts(
        scored.selectExpr("comment_id", "comment_text", "sentiment_compound AS stored"),
        lexicon,
    )
    score_diff = col("sentiment_compound") - col("stored")
    means = (exact_mean(name, 4).alias(f"mean_{name}") for name in ("shift", "gap"))
    pair_stats = (
        rescored.withColumns({"shift": score_diff, "gap": F.abs(score_diff)})
        .groupBy(
            sentiment_label(col("stored")).alias("old_label"),
            col("sentiment_label").alias("new_label"),
        )
        .agg(count("*").alias("comment_count"), *means)
    )
    label_pairs = array(
        *(
            struct(lit(old), lit(new))
            for old, new in product(SENTIMENT_LABELS, repeat=2)
        )
    )
    label_grid = comments.sparkSession.tvf.inline(label_pairs).toDF(
        "old_label", "new_label"
    )
    return label_grid.join(pair_stats, label_grid.columns, "left").fillna(
        0, ["comment_count"]
    )
