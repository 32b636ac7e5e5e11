"""Rule-based sentiment scoring as a join of comment tokens with a lexicon table.

The rules follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis of Social
Media Text" (ICWSM 2014): capitalization, degree modifiers, negation, contrast and punctuation. Idioms and
emoticons get no special treatment.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    lag,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    replace,
    rint,
    signum,
    sqrt,
    upper,
    when,
    zeroifnull,
)

from reelscope.functions.metrics import sentiment_label
from reelscope.functions.text import has_text, words
from reelscope.sources.tables import repartition_by_input_size

# Exploding comments into one row per word can expand them to 100 times their size on disk.
STORED_BYTES_PER_TASK = 4 * 2**20

# Word scores are summed in fixed point, so that opposite scores cancel to exactly zero.
_FIXED_POINT_SCALE = 1e12


@dataclass(frozen=True)
class ScoringRules:
    """Weights for the scoring rules. The defaults match the published model."""

    capitals_boost: float = 0.733
    degree_boost: float = 0.293
    # Weights of a booster or dampener one, two and three words back. Negators use the same lookback.
    degree_decay: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation: float = -0.74
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    # Boosts indexed by the number of punctuation marks in the text. Higher counts use the last value.
    exclamation_boosts: tuple[float, ...] = (0.0, 0.292, 0.584, 0.876, 1.168)
    question_boosts: tuple[float, ...] = (0.0, 0.0, 0.36, 0.54, 0.96)
    # Normalization constant: a sum s becomes the score s / sqrt(s * s + squash).
    squash: float = 15.0


DEFAULT_RULES = ScoringRules()


def punctuation_emphasis(text: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Return the boost that exclamation and question marks add to the magnitude of a non-zero score."""

    def get_boost(mark: str, boosts: Sequence[float]) -> Column:
        count = octet_length(text) - octet_length(replace(text, lit(mark)))
        return get(lit(list(boosts)), least(count, lit(len(boosts) - 1)))

    return get_boost("!", rules.exclamation_boosts) + get_boost(
        "?", rules.question_boosts
    )


def _is_first_word() -> Column:
    return zeroifnull("place") == 0


def tokenize_and_join_lexicon(
    comments: DataFrame, lexicon: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode `comment_text` into one row per `word`, with its `place`, lowercase `token`, `valence` and `kind`.

    A comment without words keeps one row. Comments are repartitioned before tokenization, so that later
    per-comment steps need not shuffle the tokens. This requires the lexicon's files to be small enough to
    broadcast; otherwise Spark shuffles the tokens and splits skewed partitions. The number of tasks scales
    with the input size. Comments with the same `partition_cols` values are colocated in one partition.
    If a `whole_text` column is present, only each comment's first row retains its value.
    """
    partitioned = repartition_by_input_size(
        comments, partition_cols or ["comment_id"], STORED_BYTES_PER_TASK
    )
    tokens = partitioned.select(
        "*", posexplode_outer(words(col("comment_text"))).alias("place", "word")
    )
    lexicon_entries = lexicon.selectExpr("token", "double(valence)", "kind")
    if "whole_text" in comments.columns:
        tokens = tokens.withColumn(
            "whole_text", when(_is_first_word(), col("whole_text"))
        )
    return (
        tokens.drop("comment_text")
        .withColumn("token", lower("word"))
        .join(lexicon_entries, "token", "left")
    )


def affects_score(rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Return whether a token has a valence or modifies that of other tokens."""
    return isnotnull("kind") | (col("token") == rules.contrast_word)


def with_word_weights(
    tokens: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each word's negation and contrast `weight` and its score (`worth`), which is null without a valence.

    Distances are computed from `place`, so words that do not affect the score can be filtered out beforehand.
    Pass the same `partition_cols` as to `tokenize_and_join_lexicon` to avoid a shuffle.
    """
    word, position = col("word"), col("place")
    comment_window = Window.partitionBy(*partition_cols, "comment_id").orderBy(position)
    full_window = comment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    contrast_position = F.min(when(col("token") == rules.contrast_word, position)).over(
        full_window
    )
    weight = (
        when(position < contrast_position, rules.before_contrast)
        .when(position > contrast_position, rules.after_contrast)
        .otherwise(1.0)
    )
    has_caps_emphasis = (
        col("has_lower_case") & (word != col("token")) & (word == upper(word))
    )
    total_boost = when(has_caps_emphasis, rules.capitals_boost).otherwise(0.0)
    boosts = lit([rules.degree_boost * decay for decay in rules.degree_decay])
    for offset in range(1, len(rules.degree_decay) + 1):
        boost = get(boosts, position - lag(position, offset).over(comment_window) - 1)
        kind = when(boost.isNotNull(), lag("kind", offset).over(comment_window))
        total_boost += (
            when(kind == "booster", boost)
            .when(kind == "dampener", -boost)
            .otherwise(0.0)
        )
        weight *= when(kind == "negator", rules.negation).otherwise(1.0)

    word_score = (col("valence") + signum("valence") * total_boost) * weight
    return tokens.withColumns({"weight": weight, "worth": word_score})


def with_text_features(
    comments: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add the comment-level scoring features `has_lower_case` and `emphasis` (null without text)."""
    text = col("comment_text")
    emphasis = when(has_text(text), punctuation_emphasis(text, rules))
    return comments.withColumns(
        {"has_lower_case": text.rlike(r"\p{Ll}"), "emphasis": emphasis}
    )


def _get_weighted_words(
    comments: DataFrame,
    lexicon: DataFrame,
    rules: ScoringRules,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each comment's first word and the words that affect its score, with their weights."""
    tokens = tokenize_and_join_lexicon(
        with_text_features(comments, rules), lexicon, partition_cols
    )
    return with_word_weights(
        tokens.filter(affects_score(rules) | _is_first_word()), rules, partition_cols
    )


def _sum_word_scores() -> Column:
    return F.sum(rint(col("worth") * _FIXED_POINT_SCALE))


def _normalize_scores(
    sums: DataFrame, passthrough_cols: Sequence[str], rules: ScoringRules
) -> DataFrame:
    """Select `passthrough_cols` plus a normalized score and label computed from `worths` and `emphasis`."""
    raw_score = zeroifnull("worths") / _FIXED_POINT_SCALE
    total = raw_score + signum(raw_score) * col("emphasis")
    score = (total / sqrt(total * total + rules.squash)).cast("decimal(6,4)")
    scored = sums.select(*passthrough_cols, score.alias("sentiment_compound"))
    return scored.withColumn(
        "sentiment_label", sentiment_label(col("sentiment_compound"))
    )


def score_texts(
    comments: DataFrame, lexicon: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Replace `comment_text` with `sentiment_compound` and `sentiment_label`, both null without text.

    `comment_id` must be unique. All other columns are copied to each comment's first word and to every word
    that affects its score, so pass only the columns needed downstream.
    """
    passthrough_cols = [name for name in comments.columns if name != "comment_text"]
    sums = (
        _get_weighted_words(comments, lexicon, rules)
        .groupBy(*passthrough_cols, "emphasis")
        .agg(_sum_word_scores().alias("worths"))
    )
    return _normalize_scores(sums, passthrough_cols, rules)


def with_scores(
    comments: DataFrame,
    lexicon: DataFrame,
    partition_cols: Sequence[str] = (),
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Score like `score_texts` but keep the text, still in one shuffle. Output is clustered by `partition_cols`."""
    weighted_words = _get_weighted_words(
        comments.withColumn("whole_text", col("comment_text")),
        lexicon,
        rules,
        partition_cols,
    )
    sums = weighted_words.withColumn(
        "worths",
        _sum_word_scores().over(Window.partitionBy(*partition_cols, "comment_id")),
    )
    per_comment = sums.filter(_is_first_word()).withColumnRenamed(
        "whole_text", "comment_text"
    )
    return _normalize_scores(per_comment, comments.columns, rules)
