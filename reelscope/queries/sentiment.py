"""Queries that score comment sentiment and aggregate the scores per video."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.analytics import audience
from reelscope.operators import extraction, sentiment
from reelscope.plans import enrich
from reelscope.queries.support import cast_for_charts, create_scratch_store
from reelscope.schemas import COMMENT_PAGES, LEXICON, SCORE_UPDATES
from reelscope.sources.folder import DataFolder


def unscored_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments that have text but no score, as input for any scorer."""
    return sentiment.get_pending_comments(DataFolder(spark, data_dir).comments).select(
        "comment_id", "comment_text"
    )


def scoring_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of pending comments per video and the timestamp of the oldest."""
    return sentiment.scoring_backlog(DataFolder(spark, data_dir).comments)


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rule-based score and label for every pending comment."""
    data = DataFolder(spark, data_dir)
    scored_df = sentiment.score_pending(data.comments, data.read(LEXICON))
    return cast_for_charts(scored_df.select("comment_id", *sentiment.SCORE_COLUMNS))


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pending comments and return their distribution across the three labels, without storing the scores."""
    data = DataFolder(spark, data_dir)
    return audience.summarize_scoring_run(
        sentiment.score_pending(data.comments, data.read(LEXICON))
    )


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between rule-based and stored scores, as a check before combining them in video means."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(
        sentiment.compute_scorer_agreement(data.comments, data.read(LEXICON))
    )


def enrich_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sentiment job and return each video's updated mean and number of newly scored comments."""
    lexicon_path = DataFolder(spark, data_dir).location(LEXICON)
    return cast_for_charts(
        enrich.enrich(spark, create_scratch_store(spark, data_dir), lexicon_path).detail
    )


def apply_comment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an external scorer's latest scores and return every comment's resulting score and label."""
    updates_path = DataFolder(spark, data_dir).location(SCORE_UPDATES)
    comments_df = enrich.apply_score_updates(
        spark, create_scratch_store(spark, data_dir), updates_path
    ).detail
    return cast_for_charts(
        comments_df.select(
            "comment_id", "video_id", *sentiment.SCORE_COLUMNS, "was_updated"
        )
    )


def video_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each video's stored mean from current comment scores and return it with the scored comment count."""
    videos_df = enrich.refresh_video_means(
        spark, create_scratch_store(spark, data_dir)
    ).detail
    return cast_for_charts(
        videos_df.select("video_id", "scored_comments", "avg_sentiment")
    )


def rescore_edited_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new scores for comments edited after scoring. Loads preserve the old score."""
    data = DataFolder(spark, data_dir)
    crawled_df = extraction.get_valid_rows(
        extraction.read_comments(data.read(COMMENT_PAGES))
    )
    return cast_for_charts(
        sentiment.rescore_edits(data.comments, crawled_df, data.read(LEXICON))
    )
