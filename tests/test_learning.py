"""Tests that the models beat their baselines on holdout data without data leakage."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, broadcast, col, spark_partition_id, when

from reelscope.learning.classifier import classify_comments
from reelscope.learning.clusters import FEATURE_COLUMNS, content_clusters
from reelscope.learning.forecast import engagement_forecast
from reelscope.learning.lexicon import learn_lexicon
from reelscope.operators.scoring import tokenize_and_join_lexicon, score_texts
from reelscope.queries import learning
from reelscope.queries.learning import TRAIN_BEFORE
from reelscope.schemas import COMMENTS, LEXICON, SENTIMENT_LABELS, VIDEOS
from reelscope.sources.folder import DataFolder
from reelscope.sources.scratch import materialize
from tests.build import (
    LEXICON_ROWS,
    bag,
    columns,
    comment,
    create_dataframe,
    collect_tuples,
    video,
)


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> DataFolder:
    return DataFolder(spark, sample_dir)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir) -> DataFolder:
    return DataFolder(spark, awkward_dir)


def mask_holdout_columns(df, *column_names):
    is_training = col("published_at") < TRAIN_BEFORE
    return df.withColumns({name: when(is_training, col(name)) for name in column_names})


@pytest.mark.parametrize(
    "name",
    [
        "sentiment_classifier",
        "learn_lexicon",
        "engagement_forecast",
        "content_clusters",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(learning, name)(spark, empty_dir).collect() == []


def test_classifier_beats_majority_class_baseline(spark, sample):
    predictions = collect_tuples(
        learning.sentiment_classifier(spark, sample.path),
        "stored_label",
        "predicted_label",
    )
    labelled = [
        (stored, predicted)
        for stored, predicted in predictions
        if stored in SENTIMENT_LABELS
    ]
    majority_count = max(Counter(stored for stored, _ in labelled).values())
    assert sum(
        stored == predicted for stored, predicted in labelled
    ) > majority_count + 0.3 * len(labelled)


def test_classifier_labels_all_holdout_comments_using_only_text(awkward):
    holdout_texts = {
        comment_id: text
        for comment_id, _, text, _, _, label, published_at in collect_tuples(
            awkward.comments
        )
        if text
        and not (
            label in SENTIMENT_LABELS and published_at and published_at < TRAIN_BEFORE
        )
    }
    output_columns = ("comment_id", "predicted_label", "confidence")
    predictions = bag(
        classify_comments(awkward.comments, TRAIN_BEFORE), *output_columns
    )
    assert [row[0] for row in predictions] == sorted(holdout_texts)
    assert all(
        label in SENTIMENT_LABELS and 1 / 3 <= confidence <= 1
        for _, label, confidence in predictions
    )
    assert len(
        {(holdout_texts[comment_id], *output) for comment_id, *output in predictions}
    ) == len(set(holdout_texts.values()))
    masked_df = mask_holdout_columns(
        awkward.comments, "sentiment_label", "sentiment_compound"
    ).repartition(5)
    assert (
        bag(classify_comments(masked_df, TRAIN_BEFORE), *output_columns) == predictions
    )


def test_classifier_without_training_data_has_chance_level_confidence(spark):
    predictions = classify_comments(
        create_dataframe(spark, COMMENTS, [comment("m", text="?")]), TRAIN_BEFORE
    )
    assert collect_tuples(predictions, "confidence") == [(1 / 3,)]


def test_classifier_does_not_truncate_long_text(spark):
    examples = {"Positive": "great", "Neutral": "monday", "Negative": "not great"}
    rows = [
        comment(label, text=text, label=label, published_at="2024-01-01")
        for label, text in examples.items()
    ]
    rows.append(comment("long", text="filler " * 200_000 + "not great"))
    assert collect_tuples(
        classify_comments(create_dataframe(spark, COMMENTS, rows), TRAIN_BEFORE),
        "predicted_label",
    ) == [("Negative",)]


def test_learned_lexicon_reduces_holdout_error(sample):
    scored = sample.comments.filter(
        "sentiment_compound IS NOT NULL AND comment_text != ''"
    )
    is_training = col("published_at") < TRAIN_BEFORE
    lexicon = sample.read(LEXICON)
    learned = learn_lexicon(scored.filter(is_training), lexicon).selectExpr(
        "token", "valence", "'word' AS kind"
    )
    holdout_df = scored.filter(~is_training).selectExpr(
        "comment_id", "comment_text", "sentiment_compound AS stored"
    )

    def mean_squared_error(lexicon_df) -> float:
        return (
            score_texts(holdout_df, lexicon_df)
            .selectExpr("avg(pow(stored - sentiment_compound, 2))")
            .first()[0]
        )

    assert mean_squared_error(lexicon.union(learned)) < 0.95 * mean_squared_error(
        lexicon
    )


def test_learn_lexicon_recovers_withheld_words(spark):
    lexicon = create_dataframe(spark, LEXICON, LEXICON_ROWS)
    texts = [
        "Great!",
        "not great",
        "good but terrible",
        "terrible terrible",
        "bad video",
        "good video, unrated",
    ] * 10
    comments = columns(
        spark, comment_id=list(range(69)), comment_text=texts + ["rare rare"] * 9
    )
    scored = score_texts(comments, lexicon).join(comments, "comment_id")
    learned = learn_lexicon(
        scored, lexicon.filter("token NOT IN ('great', 'terrible')")
    )
    assert bag(learned) == [
        ("but", 10, 0),
        ("great", 20, 3),
        ("terrible", 20, -3),
        ("video", 20, 0),
    ]


def test_tokens_per_partition_stay_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(
        "reelscope.operators.scoring.STORED_BYTES_PER_TASK", 20_000, raising=False
    )

    def max_tokens_per_partition(comments_per_core: int) -> int:
        ids = spark.range(comments_per_core * spark.sparkContext.defaultParallelism)
        texts = ids.selectExpr(
            "string(id) AS comment_id",
            "'good ' || sha2(string(id), 256) AS comment_text",
        )
        tokens = tokenize_and_join_lexicon(
            materialize(texts),
            broadcast(create_dataframe(spark, LEXICON, LEXICON_ROWS)),
        )
        return max(
            count for _, count in bag(tokens.groupBy(spark_partition_id()).count())
        )

    assert max_tokens_per_partition(2000) < 1.5 * max_tokens_per_partition(500)


def test_forecast_beats_mean_baseline(spark, sample):
    train_mean = float(
        sample.videos.filter(col("published_at") < TRAIN_BEFORE)
        .agg(avg("engagement_rate"))
        .first()[0]
    )
    predictions = learning.engagement_forecast(spark, sample.path).dropna()
    actual, predicted = np.array(
        collect_tuples(predictions, "actual_rate", "predicted_rate")
    ).T
    assert np.abs(actual - predicted).mean() < 0.8 * np.abs(actual - train_mean).mean()


def test_forecast_covers_all_holdout_videos_without_target_leakage(awkward):
    predictions = dict(
        collect_tuples(
            engagement_forecast(awkward.videos, awkward.tags, TRAIN_BEFORE),
            "video_id",
            "predicted_rate",
        )
    )
    assert (
        len(predictions)
        == awkward.videos.filter(col("published_at") >= TRAIN_BEFORE).count()
    )
    assert all(0 <= rate < float("inf") for rate in predictions.values())
    masked_df = mask_holdout_columns(
        awkward.videos,
        "views",
        "likes",
        "engagement_rate",
        "idr",
        "vii",
        "vvi",
        "avg_sentiment",
    )
    masked_forecast = engagement_forecast(masked_df, awkward.tags, TRAIN_BEFORE)
    assert dict(
        collect_tuples(masked_forecast, "video_id", "predicted_rate")
    ) == pytest.approx(predictions, rel=1e-12)


def test_clusters_are_compact_and_non_empty(spark, sample):
    assignments = learning.content_clusters(spark, sample.path).join(
        sample.videos, "video_id"
    )
    rows = np.array(
        collect_tuples(assignments, "cluster_id", "cluster_size", *FEATURE_COLUMNS)
    )
    cluster_ids = rows[:, 0].astype(int)
    log_features = np.log1p(rows[:, 2:])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert len(points) == sample.videos.dropna(subset=list(FEATURE_COLUMNS)).count()
    assert (
        set(cluster_ids) == set(range(8))
        and (np.bincount(cluster_ids)[cluster_ids] == rows[:, 1]).all()
    )
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() > 0.97
    assert ((points - centroids[cluster_ids]) ** 2).sum() < 0.5 * (points**2).sum()


def test_clustering_groups_identical_videos_and_skips_invalid_features(spark):
    features = dict.fromkeys(FEATURE_COLUMNS, 7)
    rows = [
        video("a", **features),
        video("b", **features),
        video("negative", **features | {"idr": -1}),
        video("blank"),
    ]
    assert bag(content_clusters(create_dataframe(spark, VIDEOS, rows))) == [
        ("a", 0, 2),
        ("b", 0, 2),
    ]
