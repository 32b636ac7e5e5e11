"""Queries that run a stream over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.queries.support import cast_for_charts
from reelscope.sources.scratch import create_scratch_folder
from reelscope.sources.store import Store
from reelscope.streaming import sentiment, summaries, videos
from reelscope.streaming.launch import run_stream
from reelscope.streaming.sinks import read_appended


def _run_stream_to_completion(spark: SparkSession, stream: str, data_dir: str) -> Store:
    return run_stream(spark, stream, data_dir, create_scratch_folder(spark, stream))


def stream_video_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert videos from incoming video pages and return the resulting table."""
    return cast_for_charts(
        videos.CURRENT_VIDEOS.read(
            _run_stream_to_completion(spark, "video_upsert", data_dir)
        ),
        ["comments_count"],
    )


def stream_new_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously unseen (video, tag) pairs from incoming pages."""
    return videos.NEW_TAGS.read(_run_stream_to_completion(spark, "new_tags", data_dir))


def stream_upload_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listed uploads to their detail pages, regardless of arrival order."""
    return read_appended(
        spark,
        videos.UPLOAD_DETAILS,
        _run_stream_to_completion(spark, "upload_details", data_dir).root,
    )


def stream_comment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest text of each comment from incoming comment pages."""
    scored_df = sentiment.SCORED_COMMENTS.read(
        _run_stream_to_completion(spark, "comment_scoring", data_dir)
    )
    return cast_for_charts(scored_df.drop("page_id", "position"))


def stream_video_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's mean sentiment, maintained as scores are added, updated and retracted."""
    means_df = sentiment.VIDEO_MEANS.read(
        _run_stream_to_completion(spark, "video_sentiment", data_dir)
    )
    return cast_for_charts(means_df.drop("score_sum", "stored_mean"))


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming comments into label counts and a mean score per channel and day."""
    daily_df = summaries.DAILY_SENTIMENT.read(
        _run_stream_to_completion(spark, "daily_sentiment", data_dir)
    )
    return cast_for_charts(daily_df.drop("scored_comments", "score_sum"))


def stream_weekly_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean velocity of incoming videos per duration bucket over sliding seven-day windows."""
    return summaries.WEEKLY_VELOCITY.read(
        _run_stream_to_completion(spark, "weekly_velocity", data_dir)
    )


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of successful responses and errors by type from incoming comment pages."""
    return summaries.CRAWL_HEALTH.read(
        _run_stream_to_completion(spark, "crawl_health", data_dir)
    )
