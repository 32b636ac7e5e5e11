"""Queries that fit machine learning models to the stored tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from reelscope.learning import classifier, clusters, forecast, lexicon, slot_effects
from reelscope.queries.support import cast_for_charts
from reelscope.schemas import LEXICON
from reelscope.sources.folder import DataFolder

# Train/test cutoff: rows published before this time are used for training, and the rest are held out for prediction.
TRAIN_BEFORE = datetime.datetime(2024, 4, 1, tzinfo=datetime.UTC)


def adjusted_slot_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each upload slot's effect on engagement, controlling for channel and duration."""
    return slot_effects.adjusted_slot_effects(DataFolder(spark, data_dir).videos)


def sentiment_classifier(
    spark: SparkSession, data_dir: str, train_before: datetime.datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict labels for newer and unlabelled comments using a classifier trained on older labelled comments."""
    return classifier.classify_comments(
        DataFolder(spark, data_dir).comments, train_before
    )


def learn_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lexicon entries for frequent out-of-vocabulary words, with valence inferred from the stored scores."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(lexicon.learn_lexicon(data.comments, data.read(LEXICON)))


def engagement_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime.datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict engagement for newer videos from their channel, duration, upload slot and tags."""
    data = DataFolder(spark, data_dir)
    return cast_for_charts(
        forecast.engagement_forecast(data.videos, data.tags, train_before)
    )


def content_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each video to one of eight performance clusters."""
    return clusters.content_clusters(DataFolder(spark, data_dir).videos)
