"""Standard report queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from reelscope.analytics import audience, reports
from reelscope.operators.constraints import row_counts
from reelscope.queries.support import cast_for_charts
from reelscope.sources.folder import DataFolder

# Stored velocities are load-time snapshots, so ages are computed as of a fixed date rather than the current date.
REPORT_DATE = datetime.date(2024, 7, 1)


def channel_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank videos within each channel by engagement and velocity, and assign a performance tier."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(reports.channel_benchmark(data.videos, data.channels))


def duration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean performance metrics and ranks for the four duration buckets."""
    return cast_for_charts(
        reports.build_duration_matrix(DataFolder(spark, data_dir).videos)
    )


def sentiment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video performance per exact sentiment quartile, to show how sentiment relates to virality."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(reports.sentiment_quartiles(data.videos, data.channels))


def publishing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 publishing windows (weekday and hour) by median engagement."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(reports.rank_publishing_windows(data.videos, data.channels))


def channel_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's baseline view velocity and its dispersion, used to benchmark its videos."""
    return cast_for_charts(
        reports.compute_channel_baseline(DataFolder(spark, data_dir).videos)
    )


def content_lifecycle(
    spark: SparkSession, data_dir: str, as_of: datetime.date = REPORT_DATE
) -> DataFrame:
    """Assign each video a lifecycle class from its age and its velocity relative to the channel baseline."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(reports.content_lifecycle(data.videos, data.channels, as_of))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sentiment labels across labelled comments."""
    return cast_for_charts(
        audience.sentiment_distribution(DataFolder(spark, data_dir).comments)
    )


def most_positive_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five videos with the highest mean sentiment."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(audience.most_positive_videos(data.videos, data.channels))


def sentiment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of videos covered by the sentiment reports."""
    return cast_for_charts(
        audience.sentiment_coverage(DataFolder(spark, data_dir).videos)
    )


def sentiment_virality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear and rank correlations of sentiment with virality, engagement, discussion depth and views."""
    data = DataFolder(spark, data_dir)
    return audience.compute_sentiment_correlations(data.videos, data.channels)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table."""
    return row_counts(DataFolder(spark, data_dir).tables.by_name())
