"""Per-video KPIs, duration buckets and sentiment labels.

Each KPI is returned in its stored decimal type, and is null if it overflows that type.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, count_if, greatest, lit, when

from reelscope.functions.dates import MICROS_PER_DAY, micros_between
from reelscope.functions.numeric import round_binary
from reelscope.functions.text import nth_label
from reelscope.schemas import (
    DURATION_BUCKETS,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    SENTIMENT_LABELS,
)

# Inclusive lower bounds, in seconds, of the Medium, Long and Extended buckets.
BUCKET_BOUNDARIES = (180, 600, 1200)
# Weight of a comment relative to a like in the virality index.
COMMENT_WEIGHT = 3
# Absolute scores below the first threshold are neutral; mean scores at or above the second are highly positive.
NEUTRAL_THRESHOLD = Decimal("0.05")
HIGHLY_POSITIVE_THRESHOLD = Decimal("0.3")

_KPI_PRECISION = 10


def duration_bucket(seconds: Column) -> Column:
    bucket_index = sum(
        (seconds >= boundary).cast("int") for boundary in BUCKET_BOUNDARIES
    )
    return nth_label(bucket_index + 1, DURATION_BUCKETS)


def days_since_upload(published_at: Column, as_of: Column) -> Column:
    """Return the number of full 24-hour periods between the two timestamps, with a minimum of 1."""
    elapsed_days = call_function(
        "div", micros_between(published_at, as_of), lit(MICROS_PER_DAY)
    )
    return greatest(elapsed_days, lit(1)).cast("int")


def _rate(numerator: Column, denominator: Column) -> Column:
    return round_binary(
        when(denominator > 0, numerator / denominator * 100).otherwise(0.0),
        4,
        _KPI_PRECISION,
    )


def engagement_rate(likes: Column, comments: Column, views: Column) -> Column:
    """Return likes plus comments per 100 views."""
    return _rate(likes.cast("double") + comments, views)


def interaction_depth(comments: Column, likes: Column) -> Column:
    """Return comments per 100 likes (`idr`), a measure of how much engagement comes from discussion."""
    return _rate(comments, likes)


def virality_index(likes: Column, comments: Column, views: Column) -> Column:
    """Return the engagement rate with comments weighted by `COMMENT_WEIGHT` (`vii`)."""
    return _rate(likes + comments.cast("double") * COMMENT_WEIGHT, views)


def view_velocity(views: Column, days: Column) -> Column:
    """Return views per day since upload (`vvi`)."""
    return round_binary(views / days, 2, _KPI_PRECISION)


def sentiment_label(score: Column) -> Column:
    """Classify a score as Positive, Neutral or Negative; null if the score is null."""
    return (
        when(score >= NEUTRAL_THRESHOLD, POSITIVE)
        .when(score <= -NEUTRAL_THRESHOLD, NEGATIVE)
        .when(score.isNotNull(), NEUTRAL)
    )


def audience_tone(mean_score: Column) -> Column:
    """Map a mean sentiment score to the description used in recommendations."""
    return (
        when(mean_score >= HIGHLY_POSITIVE_THRESHOLD, "highly positive")
        .when(mean_score >= NEUTRAL_THRESHOLD, "moderately positive")
        .otherwise("mixed or negative")
    )


def label_counts() -> list[Column]:
    """Return the count aggregates `positive_comments`, `neutral_comments` and `negative_comments`."""
    return [
        count_if(col("sentiment_label") == label).alias(f"{label.lower()}_comments")
        for label in SENTIMENT_LABELS
    ]
