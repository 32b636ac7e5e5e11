"""Queries that parse raw API pages into typed rows and analyze crawl results."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.analytics import crawls
from reelscope.operators import extraction
from reelscope.plans import extract
from reelscope.queries.support import cast_for_charts
from reelscope.schemas import CHANNEL_PAGES, COMMENT_PAGES, UPLOAD_PAGES, VIDEO_PAGES
from reelscope.sources.folder import DataFolder
from reelscope.sources.scratch import create_scratch_folder


def _read_valid_videos(data: DataFolder) -> DataFrame:
    return extraction.get_valid_rows(extraction.read_videos(data.read(VIDEO_PAGES)))


def _read_valid_channels(data: DataFolder) -> DataFrame:
    return extraction.get_valid_rows(extraction.read_channels(data.read(CHANNEL_PAGES)))


def read_channel_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's channels with their counts and upload playlist. Invalid input is quarantined."""
    parsed_df = extraction.read_channels(
        DataFolder(spark, data_dir).read(CHANNEL_PAGES)
    )
    channels_df = extract.quarantine(
        parsed_df, CHANNEL_PAGES, create_scratch_folder(spark, "channel-pages")
    )
    count_columns = ["subscribers", "total_views", "video_count"]
    result_df = channels_df.select(
        "crawl_id",
        "channel_id",
        "channel_name",
        *count_columns,
        "playlist_id",
        "fetched_at"
    )
    return cast_for_charts(result_df, count_columns)


def read_upload_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 uploads per crawl and channel. Malformed pages are quarantined."""
    data = DataFolder(spark, data_dir)
    parsed_df = extraction.read_uploads(data.read(UPLOAD_PAGES))
    uploads_df = extract.quarantine(
        parsed_df, UPLOAD_PAGES, create_scratch_folder(spark, "upload-pages")
    )
    return extraction.join_uploads_to_channels(uploads_df, _read_valid_channels(data))


def read_video_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's videos with title, publish time, raw duration and counts. Invalid input is quarantined."""
    parsed_df = extraction.read_videos(DataFolder(spark, data_dir).read(VIDEO_PAGES))
    videos_df = extract.quarantine(
        parsed_df, VIDEO_PAGES, create_scratch_folder(spark, "video-pages")
    ).selectExpr(
        "crawl_id",
        "video_id",
        "channel_id",
        "title",
        "published_at",
        "duration",
        "views",
        "likes",
        "comments_count",
        "size(tags) AS tag_count",
        "fetched_at",
    )
    return cast_for_charts(videos_df, ["comments_count", "tag_count"])


def read_comment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 200 comments per crawl and video. Invalid input is quarantined."""
    parsed_df = extraction.read_comments(
        DataFolder(spark, data_dir).read(COMMENT_PAGES)
    )
    comments_df = extract.quarantine(
        parsed_df, COMMENT_PAGES, create_scratch_folder(spark, "comment-pages")
    ).selectExpr(
        "crawl_id",
        "video_id",
        "rank AS comment_rank",
        "comment_id",
        "comment_text",
        "comment_likes",
        "published_at",
        "fetched_at",
    )
    return cast_for_charts(comments_df, ["comment_likes"])


def video_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled video's duration in seconds and its duration bucket."""
    videos_df = extraction.with_durations(
        _read_valid_videos(DataFolder(spark, data_dir))
    )
    return videos_df.select(
        "crawl_id", "video_id", "duration_seconds", "duration_bucket"
    )


def video_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled video's age and four KPIs. Rows whose KPIs overflow their column types are quarantined."""
    kpis_df = extraction.with_kpis(
        extraction.read_videos(DataFolder(spark, data_dir).read(VIDEO_PAGES))
    )
    videos_df = extract.quarantine(
        kpis_df.drop("title", "tags"),
        VIDEO_PAGES,
        create_scratch_folder(spark, "video-kpis"),
    )
    return cast_for_charts(
        videos_df.select(
            "crawl_id", "video_id", "days_since", "engagement_rate", "idr", "vii", "vvi"
        )
    )


def normalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled video's tags, lowercased, trimmed and deduplicated."""
    return extraction.video_tags(
        _read_valid_videos(DataFolder(spark, data_dir))
    ).select("crawl_id", "video_id", "tag")


def extract_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job and return each staged video with its comment and tag counts."""
    staged_df = extract.extract(
        spark, data_dir, create_scratch_folder(spark, "staged")
    ).detail
    metric_columns = (
        "duration_bucket",
        "views",
        "engagement_rate",
        "vvi",
        "comment_rows",
        "tag_rows",
    )
    return cast_for_charts(
        staged_df.select(
            "crawl_id",
            "video_id",
            "channel_id",
            "channel_name",
            "title",
            *metric_columns
        )
    )


def validate_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return each crawl's errors by type and whether it can be loaded."""
    return extract.validate(
        spark, data_dir, data_dir, create_scratch_folder(spark, "findings")
    ).detail.drop("page_count")


def comment_crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment fetch status of each listed video, to identify which ones need refetching."""
    data = DataFolder(spark, data_dir)
    uploads_df = extraction.get_valid_rows(
        extraction.read_uploads(data.read(UPLOAD_PAGES))
    )
    channel_uploads_df = extraction.join_uploads_to_channels(
        uploads_df, _read_valid_channels(data)
    )
    return crawls.find_comment_crawl_gaps(channel_uploads_df, data.read(COMMENT_PAGES))


def stale_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored tags that have since been removed from their video. Tag loads are insert-only."""
    data = DataFolder(spark, data_dir)
    return crawls.find_stale_tags(data.tags, _read_valid_videos(data))


def view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the growth in views, likes and comments between consecutive crawls of each video."""
    return crawls.compute_view_growth(_read_valid_videos(DataFolder(spark, data_dir)))
