"""Per-channel reports."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from reelscope.analytics import channels
from reelscope.queries.reports import REPORT_DATE
from reelscope.queries.support import cast_for_charts
from reelscope.sources.folder import DataFolder


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per channel with its video, comment and tag measures."""
    return cast_for_charts(
        channels.build_channel_scorecard(DataFolder(spark, data_dir).tables)
    )


def channel_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's best-performing duration bucket and upload day."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(channels.build_channel_strategy(data.videos, data.channels))


def channel_publishing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each channel's upload slots by median engagement and flag the peak slots."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(
        channels.rank_channel_publishing_windows(data.videos, data.channels)
    )


def channel_duration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's performance per duration bucket with that of all channels in the same bucket."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(
        channels.build_channel_duration_matrix(data.videos, data.channels)
    )


def channel_lifecycle_mix(
    spark: SparkSession, data_dir: str, as_of: datetime.date = REPORT_DATE
) -> DataFrame:
    """Return the distribution of each channel's videos across lifecycle classes."""
    data = DataFolder(spark, data_dir)
    return channels.compute_channel_lifecycle_mix(data.videos, data.channels, as_of)


def channel_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's 15 most frequent tags with their mean engagement."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(
        channels.get_channel_top_tags(data.tags, data.videos, data.channels)
    )


def channel_velocity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's seven-day rolling mean view velocity as of each upload."""
    return channels.compute_channel_velocity_trend(DataFolder(spark, data_dir).videos)


def competitor_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each channel's engagement against channels with a similar subscriber count."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(
        channels.build_competitor_benchmark(data.videos, data.channels)
    )


def monthly_channel_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each channel's uploads, comments and sentiment by month, flagging anomalous months."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(
        channels.build_monthly_channel_summary(data.videos, data.comments)
    )


def measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main measures by channel, duration bucket and month, with all subtotals for dashboard drill-down."""
    return cast_for_charts(channels.measures_cube(DataFolder(spark, data_dir).videos))
