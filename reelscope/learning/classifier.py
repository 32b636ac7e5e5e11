"""Naive Bayes sentiment classifier trained on labelled comments, without a lexicon."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    broadcast,
    col,
    count_if,
    exists,
    exp,
    explode,
    greatest,
    lit,
    log,
    lower,
    pmod,
    struct,
    transform,
    when,
    zeroifnull,
)

from reelscope.functions.text import has_text, nth_label, words
from reelscope.schemas import SENTIMENT_LABELS
from reelscope.sources.scratch import truncate_lineage
from reelscope.sources.tables import repartition_if_configured

# Feature hashing bounds the model size regardless of vocabulary size.
NUM_FEATURES = 2**19
SMOOTHING = 0.5

# A word is hashed as a separate term if any of the three preceding words is an English negation.
_NEGATIONS = ("no", "not", "never", "neither", "nor", "without", "cannot", "dont")
_NEGATION_SUFFIX = "n't"
_NEGATION_WINDOW = 3
# Every comment has this bias feature, so its weights encode the class priors.
_PRIOR_FEATURE_ID = -1
# Weights are fixed-point integers (millionths) so that their sum, unlike a sum of doubles, is order-independent.
_WEIGHT_SCALE = 1_000_000


def _extract_features(comments: DataFrame) -> DataFrame:
    """Return one row per comment and distinct hashed `feature`."""

    def is_negation(word: Column) -> Column:
        return word.isin(*_NEGATIONS) | word.endswith(_NEGATION_SUFFIX)

    def hash_term(word: Column, index: Column) -> Column:
        window_start = greatest(index - _NEGATION_WINDOW, lit(0))
        is_negated = exists(
            F.slice("words", window_start + 1, index - window_start), is_negation
        )
        return pmod(F.hash(word, is_negated), lit(NUM_FEATURES))

    words_df = comments.withColumn("words", words(lower("comment_text")))
    features = array_union(transform("words", hash_term), lit([_PRIOR_FEATURE_ID]))
    return words_df.select(
        "comment_id", "sentiment_label", explode(features).alias("feature")
    )


def train(labelled_df: DataFrame) -> DataFrame:
    """Fit the model, returning one row per observed `feature` with a log-likelihood column named after each label."""
    count_exprs = [
        count_if(col("sentiment_label") == label).alias(label)
        for label in SENTIMENT_LABELS
    ]
    counts_df = truncate_lineage(
        _extract_features(labelled_df).groupBy("feature").agg(*count_exprs)
    )
    smoothed = {label: col(label) + SMOOTHING for label in SENTIMENT_LABELS}
    totals = counts_df.agg(
        struct(*(F.sum(count).alias(label) for label, count in smoothed.items()))
    ).scalar()

    def compute_weight(label: str) -> Column:
        total = when(col("feature") == _PRIOR_FEATURE_ID, 1.0).otherwise(
            col("totals")[label]
        )
        return (
            (log(smoothed[label] / total) * _WEIGHT_SCALE).cast("bigint").alias(label)
        )

    return counts_df.withColumn("totals", totals).select(
        "feature", *map(compute_weight, SENTIMENT_LABELS)
    )


def predict(comments: DataFrame, model: DataFrame) -> DataFrame:
    """Return each comment's `stored_label`, most likely `predicted_label` and its posterior probability."""
    log_scores = array(*(zeroifnull(F.sum(label)) for label in SENTIMENT_LABELS))
    scored_df = (
        _extract_features(comments)
        .join(broadcast(model), "feature", "left")
        .groupBy("comment_id", "sentiment_label")
        .agg(log_scores.alias("evidence"))
    )
    max_score = array_max("evidence")
    sum_exp = sum(
        exp((col("evidence")[index] - max_score) / _WEIGHT_SCALE)
        for index in range(len(SENTIMENT_LABELS))
    )
    return scored_df.select(
        "comment_id",
        col("sentiment_label").alias("stored_label"),
        nth_label(array_position("evidence", max_score), SENTIMENT_LABELS).alias(
            "predicted_label"
        ),
        (1 / sum_exp).alias("confidence"),
    )


def classify_comments(
    comments: DataFrame, train_before: datetime.datetime
) -> DataFrame:
    """Train on labelled comments published before `train_before` and classify all other non-empty comments."""
    non_empty_df = repartition_if_configured(comments, "comment_id").filter(
        has_text(col("comment_text"))
    )
    is_training_row = (col("published_at") < train_before) & col(
        "sentiment_label"
    ).isin(*SENTIMENT_LABELS)
    return predict(
        non_empty_df.filter(~is_training_row.eqNullSafe(True)),
        train(non_empty_df.filter(is_training_row)),
    )
