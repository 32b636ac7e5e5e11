"""Queries for tag performance, co-occurrence, clustering and related videos."""

from pyspark.sql import DataFrame, SparkSession

from reelscope.analytics import related, tags
from reelscope.queries.support import cast_for_charts
from reelscope.sources.folder import DataFolder


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reach, engagement and comment sentiment per tag."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(
        tags.compute_tag_performance(data.tags, data.videos, data.comments)
    )


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-occurring tag pairs with their association strength."""
    return tags.tag_pairs(DataFolder(spark, data_dir).tags)


def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster strongly associated tags into topics and series."""
    return tags.assign_tag_topics(DataFolder(spark, data_dir).tags)


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's PageRank in the tag co-occurrence graph."""
    return tags.compute_tag_pagerank(DataFolder(spark, data_dir).tags)


def related_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five related videos per video, with a tag Jaccard similarity of at least 0.5."""
    return related.find_related_videos(DataFolder(spark, data_dir).tags)
