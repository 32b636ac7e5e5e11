"""Cheaper, approximate versions of the most expensive reports."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.analytics import estimates
from reelscope.queries.support import cast_for_charts
from reelscope.sources.folder import DataFolder


def approx_publishing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and 90th percentile of engagement per upload slot."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(
        estimates.approx_publishing_windows(data.videos, data.channels)
    )


def approx_sentiment_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return virality and engagement by approximate sentiment quartile."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(
        estimates.approx_sentiment_quartiles(data.videos, data.channels)
    )


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent tags with approximate counts."""
    return estimates.approx_top_tags(DataFolder(spark, data_dir).tags)


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly and cumulative counts of the distinct channels using each tag."""
    data = DataFolder(spark, data_dir)
    return estimates.approx_tag_reach(data.tags, data.videos)
