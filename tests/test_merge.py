"""Tests for upserts and constraint checks."""

import pytest
from pyspark.errors import PySparkException

from reelscope.operators import merge
from reelscope.schemas import CHANNELS, COMMENTS, TAGS, VIDEOS
from tests.build import (
    bag,
    channel,
    columns,
    comment,
    create_dataframe,
    tag_rows,
    video,
)


@pytest.fixture
def stored(spark):
    return create_dataframe(
        spark,
        VIDEOS,
        [video("old", views=5, likes=1, avg_sentiment=0.5), video("idle", views=7)],
    )


def test_upsert_overwrites_only_refreshed_columns_even_with_null(spark, stored):
    incoming = create_dataframe(
        spark,
        VIDEOS,
        [video("old", "B", views=3, avg_sentiment=-1), video("new", "B"), video(None)],
    )
    merged = merge.upsert(stored, incoming, VIDEOS)
    assert bag(
        merged,
        "video_id",
        "channel_id",
        "views",
        "likes",
        "avg_sentiment",
        "outcome",
        "changed",
    ) == [
        ("idle", "A", 7, None, None, "kept", None),
        ("new", "B", None, None, None, "inserted", None),
        ("old", "A", 3, None, 0.5, "updated", True),
    ]


def test_missing_columns_use_defaults_and_nan_becomes_null(spark):
    deduplicated = merge.deduplicate_by_key(
        columns(spark, video_id=["new"], vvi=[float("nan")]), VIDEOS
    )
    assert bag(deduplicated, "views", "engagement_rate", "vvi", "avg_sentiment") == [
        (0, 0, None, None)
    ]


def test_upsert_of_empty_or_duplicate_input_is_noop(stored):
    for incoming in (stored.limit(0), stored.union(stored)):
        assert bag(merge.upsert(stored, incoming, VIDEOS), *VIDEOS.columns) == bag(
            stored
        )


def test_upsert_rejects_conflicting_rows_without_recency_columns(spark, stored):
    incoming = create_dataframe(
        spark, VIDEOS, [video("old", views=9, likes=1), video("old", views=8, likes=2)]
    )
    with pytest.raises(
        PySparkException, match="Conflicting rows for one key of videos"
    ):
        merge.upsert(stored, incoming, VIDEOS).count()
    assert ("old", 8) in bag(
        merge.upsert(stored, incoming, VIDEOS, recency=["likes"]), "video_id", "views"
    )
