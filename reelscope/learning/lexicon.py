"""Learn valences for frequent out-of-vocabulary (OOV) words from scored comments.

Inverting the score normalisation and removing punctuation emphasis recovers the sum of weighted word valences.
The residual after subtracting known words is then linear in the OOV valences, each weighted for negation and
contrast. Sentiment-bearing OOV words rarely co-occur in a comment, so independent weighted least squares per word
fits the whole vocabulary in one pass. A word without a significant estimate gets a valence of 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from reelscope.functions.text import has_text
from reelscope.operators.scoring import (
    DEFAULT_RULES,
    tokenize_and_join_lexicon,
    with_word_weights,
    with_text_features,
)

MIN_COMMENTS = 10
MAX_VALENCE = 4.0
# A valence is significant if it has at least this magnitude and is at least this many standard errors from zero.
MIN_VALENCE = 0.5
MIN_STANDARD_ERRORS = 3.0
# Scores above this magnitude are saturated and carry little information about the underlying sum.
_SATURATION = 0.99


def _clip(limit: float, value: Column) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))


def _build_observations(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the regressor (`exposure`), residual (`unexplained`) and weight (`trust`) per scored comment and OOV word."""
    scored_df = comments.filter(
        isnotnull("sentiment_compound") & has_text(col("comment_text"))
    )
    clipped_score = _clip(_SATURATION, col("sentiment_compound").cast("double"))
    features_df = with_text_features(
        scored_df.select("comment_id", "comment_text", clipped_score.alias("score"))
    )
    score = col("score")
    magnitude = F.abs(score) * sqrt(DEFAULT_RULES.squash / (1 - score * score)) - col(
        "emphasis"
    )
    known_valence_sum = zeroifnull(
        F.sum("worth").over(Window.partitionBy("comment_id"))
    )
    regression_columns = {
        "unexplained": signum(score) * greatest(magnitude, lit(0.0))
        - known_valence_sum,
        # Weight by the squared derivative of the normalisation: the score's sensitivity to an error in the sum.
        "trust": F.pow(1 - score * score, 3),
    }
    return (
        with_word_weights(tokenize_and_join_lexicon(features_df, lexicon))
        .withColumns(regression_columns)
        .filter("kind IS NULL AND token IS NOT NULL")
        .groupBy("comment_id", "unexplained", "trust", "token")
        .agg(F.sum("weight").alias("exposure"))
    )


def learn_lexicon(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the `comment_count` and estimated `valence` of each OOV word in at least `MIN_COMMENTS` scored comments."""
    token_stats_df = (
        _build_observations(comments, lexicon)
        .groupBy("token")
        .agg(
            count("*").alias("comment_count"),
            expr("sum(trust * exposure * exposure) AS evidence"),
            expr("sum(trust * exposure * unexplained) AS agreement"),
            expr("sum(trust * unexplained * unexplained) AS variation"),
        )
    )
    estimate = try_divide("agreement", "evidence")
    explained_sum_squares = estimate * col("agreement")
    residual_variance = try_divide(
        col("variation") - explained_sum_squares, col("comment_count") - 1
    )
    is_significant = (F.abs(estimate) >= MIN_VALENCE) & (
        explained_sum_squares >= MIN_STANDARD_ERRORS**2 * residual_variance
    )
    # Exclude the contrast word: it naturally co-occurs with sentiment words and has its own scoring rule.
    is_significant &= col("token") != DEFAULT_RULES.contrast_word
    valence = (
        when(is_significant, _clip(MAX_VALENCE, estimate))
        .otherwise(0.0)
        .cast("decimal(3,1)")
    )
    frequent_tokens_df = token_stats_df.filter(col("comment_count") >= MIN_COMMENTS)
    return frequent_tokens_df.select("token", "comment_count", valence.alias("valence"))
