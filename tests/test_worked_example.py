"""End-to-end tests on ten videos with hand-calculated results, from raw counts to the dashboard recommendation."""

import datetime

import pytest

from reelscope.analytics import audience, measures, reports, visuals
from reelscope.analytics.slicers import Slicers
from reelscope.analytics.totals import VideoTotals
from reelscope.functions.metrics import sentiment_label
from reelscope.operators import extraction, merge, sentiment
from reelscope.schemas import (
    CHANNELS,
    COMMENTS,
    DASHBOARD_FILTERS,
    TAGS,
    VIDEO_PAGES,
    VIDEOS,
    Tables,
)
from reelscope.sources.scratch import materialize
from tests import build
from tests.build import bag, create_dataframe, collect_tuples

AS_OF = "2024-03-31 12:00"
# video_id -> (publish time, duration, views, likes, comment count, sentiment scores of stored comments)
VIDEO_FACTS = {
    "a1": ("2024-01-05T15:10:00Z", "PT25M", 172000, 8600, 860, [0.8, 0.6, 0.0]),
    "a2": ("2024-03-29T15:30:00Z", "PT2M59S", 3000, 240, 30, [0.9, 0.7]),
    "a3": ("2024-02-02T15:00:00Z", "PT3M", 580, 10, 1, [-0.6, -0.05]),
    "a4": ("2024-03-01T16:00:00Z", "PT10M", 20000, 1000, 100, [0.05, 0.0499]),
    "a5": ("2024-03-31T09:00:00Z", "P0D", 0, 0, 0, []),
    "b1": ("2024-02-20T08:00:00Z", "PT9M59S", 107, 5, 2, [0.3]),
    "b2": ("2024-02-13T08:45:00Z", "PT20M", 4700, 0, 47, [-0.0499, -0.05]),
    "b3": ("2024-03-24T09:20:00Z", "PT19M59S", 900, 31, 6, [0.3]),
    "b4": ("2024-03-22T15:30:00Z", "PT45S", 1, 0, 0, []),
    "c1": ("2023-12-31T09:05:00Z", "PT1H2M3S", 9100, 455, 91, [0.5, 0.4, -0.1]),
}


@pytest.fixture(scope="module")
def tables(spark) -> Tables:
    pages, comments = [], []
    for video_id, (
        published_at,
        duration,
        views,
        likes,
        comment_count,
        scores,
    ) in VIDEO_FACTS.items():
        statistics = {
            "viewCount": views,
            "likeCount": likes,
            "commentCount": comment_count,
        }
        item = build.video_item(
            video_id, video_id, published_at, duration=duration, **statistics
        )
        pages.append(
            build.page(len(pages), [item], fetched_at=AS_OF, channel_id=video_id[0])
        )
        comments += [
            build.comment(f"{video_id}{score}", video_id, score=score)
            for score in scores
        ]
    crawled_df = extraction.read_videos_with_metrics(
        create_dataframe(spark, VIDEO_PAGES, pages)
    )
    comments_df = create_dataframe(spark, COMMENTS, comments)
    videos_df = sentiment.roll_up_sentiment(
        merge.deduplicate_by_key(crawled_df, VIDEOS), comments_df
    )
    channel_names = {"a": "Alpha", "b": "Beta", "c": "Gamma", "d": "Delta"}
    return Tables(
        create_dataframe(
            spark, CHANNELS, [build.channel(*pair) for pair in channel_names.items()]
        ),
        materialize(videos_df.select(*VIDEOS.columns)),
        comments_df.withColumn(
            "sentiment_label", sentiment_label(comments_df.sentiment_compound)
        ),
        create_dataframe(spark, TAGS, []),
    )


@pytest.fixture(scope="module")
def slicers(spark, tables) -> Slicers:
    return Slicers(
        create_dataframe(spark, DASHBOARD_FILTERS, [{"filter_id": 1}]), tables.channels
    )


def test_derived_columns(tables):
    derived_columns = (
        "duration_bucket",
        "engagement_rate",
        "idr",
        "vii",
        "vvi",
        "avg_sentiment",
    )
    assert bag(tables.videos, "video_id", *derived_columns) == [
        ("a1", "Extended", 5.5, 10, 6.5, 2023.53, 0.4667),
        ("a2", "Short", 9, 12.5, 11, 3000, 0.8),
        ("a3", "Medium", 1.8966, 10, 2.2414, 10.18, -0.325),
        ("a4", "Long", 5.5, 10, 6.5, 689.66, 0.05),
        ("a5", "Short", 0, 0, 0, 0, None),
        ("b1", "Medium", 6.5421, 40, 10.2804, 2.67, 0.3),
        ("b2", "Extended", 1, 0, 3, 100, -0.05),
        ("b3", "Long", 4.1111, 19.3548, 5.4444, 128.57, 0.3),
        ("b4", "Short", 0, 0, 0, 0.12, None),
        ("c1", "Extended", 6, 20, 8, 100, 0.2667),
    ]


def test_channel_benchmark(tables):
    report_df = reports.channel_benchmark(tables.videos, tables.channels)
    assert collect_tuples(
        report_df, "title", "er_rank", "vvi_rank", "performance_tier"
    ) == [
        ("a2", 1, 1, "Top Performer"),
        ("a1", 2, 2, "Top Performer"),
        ("a4", 2, 3, "Above Average"),
        ("a3", 4, 4, "Below Average"),
        ("a5", 5, 5, "Underperformer"),
        ("b1", 1, 3, "Top Performer"),
        ("b3", 2, 1, "Above Average"),
        ("b2", 3, 2, "Below Average"),
        ("b4", 4, 4, "Underperformer"),
        ("c1", 1, 1, "Top Performer"),
    ]


def test_duration_matrix(tables):
    assert collect_tuples(reports.build_duration_matrix(tables.videos)) == [
        (
            "3. Long     (10-20 min)",
            2,
            10450,
            4.8056,
            14.6774,
            5.9722,
            409.12,
            0.175,
            0.9821,
            1,
            2,
        ),
        (
            "2. Medium   (3-10 min)",
            2,
            344,
            4.2194,
            25,
            6.2609,
            6.43,
            -0.0125,
            3.2849,
            2,
            4,
        ),
        (
            "4. Extended (>20 min)",
            3,
            61933,
            4.1667,
            10,
            5.8333,
            741.18,
            0.2278,
            2.7538,
            3,
            1,
        ),
        (
            "1. Short    (<3 min)",
            3,
            1000,
            3,
            4.1667,
            3.6667,
            1000.04,
            0.8,
            5.1962,
            4,
            3,
        ),
    ]


def test_sentiment_quartiles(tables):
    assert collect_tuples(
        reports.sentiment_quartiles(tables.videos, tables.channels)
    ) == [
        ("Q1 — Most Positive", 2, 0.4667, 0.8, 0.6334, 8.75, 7.25, 87500, 11.25),
        ("Q2 — Positive", 2, 0.3, 0.3, 0.3, 7.8624, 5.3266, 504, 29.6774),
        ("Q3 — Neutral/Mixed", 2, 0.05, 0.2667, 0.1584, 7.25, 5.75, 14550, 15),
        ("Q4 — Most Negative", 2, -0.325, -0.05, -0.1875, 2.6207, 1.4483, 2640, 5),
    ]


def test_publishing_windows(tables):
    assert collect_tuples(
        reports.rank_publishing_windows(tables.videos, tables.channels)
    ) == [
        ("Sunday", 9, "09:00", 3, 4.1111, 3.3704, 3333, 76.19, "Peak Window"),
        ("Tuesday", 8, "08:00", 2, 3.7711, 3.7711, 2404, 51.34, "Standard"),
        ("Friday", 15, "15:00", 4, 3.6983, 4.0992, 43895, 1258.46, "Standard"),
    ]


def test_content_lifecycle(tables):
    report_df = reports.content_lifecycle(
        tables.videos, tables.channels, datetime.date(2024, 3, 31)
    )
    derived_columns = (
        "days_old",
        "channel_avg_vvi",
        "vvi_vs_baseline",
        "vvi_zscore",
        "content_lifecycle",
    )
    assert collect_tuples(report_df, "title", *derived_columns) == [
        ("a1", 86, 1144.67, 878.86, 0.66, "Evergreen"),
        ("b2", 47, 57.84, 42.16, 0.64, "Evergreen"),
        ("c1", 91, 100, 0, 0, "Evergreen"),
        ("a2", 2, 1144.67, 1855.33, 1.4, "Viral Spike"),
        ("b3", 7, 57.84, 70.73, 1.07, "Viral Spike"),
        ("b1", 40, 57.84, -55.17, -0.83, "Decaying"),
        ("b4", 9, 57.84, -57.72, -0.87, "Recent Upload"),
        ("a4", 30, 1144.67, -455.01, -0.34, "Stable"),
        ("a3", 58, 1144.67, -1134.49, -0.86, "Decaying"),
        ("a5", 0, 1144.67, -1144.67, -0.86, "Recent Upload"),
    ]


def test_sentiment_reports(tables):
    distribution_df = audience.sentiment_distribution(tables.comments)
    assert collect_tuples(distribution_df) == [
        ("Positive", 9, 56.25),
        ("Negative", 4, 25),
        ("Neutral", 3, 18.75),
    ]
    most_positive_df = audience.most_positive_videos(tables.videos, tables.channels)
    assert collect_tuples(most_positive_df, "video_id") == [
        ("a2",),
        ("a1",),
        ("b1",),
        ("b3",),
        ("c1",),
    ]
    assert collect_tuples(audience.sentiment_coverage(tables.videos)) == [(10, 8, 80)]


def test_video_measures(tables, slicers):
    overall_df = measures.video_measures(tables.videos, slicers)
    assert collect_tuples(overall_df) == [
        (1, 10, 210388, 3.95, 605.47, 52.97, 12.19, 0.2261, 21038.8)
    ]
    by_channel_df = measures.video_measures(tables.videos, slicers, by=["channel_id"])
    expected = [("a", 5, 1144.67), ("b", 4, 57.84), ("c", 1, 100)]
    assert bag(by_channel_df, "channel_id", "total_videos", "avg_vvi") == expected
    rolling_velocity_df = measures.compute_rolling_view_velocity(tables.videos, slicers)
    assert collect_tuples(rolling_velocity_df, "window_videos", "rolling_vvi") == [
        (3, pytest.approx(1042.8567))
    ]
    assert collect_tuples(
        measures.top_channel(VideoTotals(tables.videos, slicers))
    ) == [(1, "Gamma", 6, 1)]


def test_sentiment_cards(tables, slicers):
    label_counts_df = measures.count_comments_per_label(
        tables.comments, tables.videos, slicers
    )
    expected_recommendation = (
        "Optimal format: Long videos. Best upload day: Friday. "
        "Audience sentiment is moderately positive (score: 0.23)."
    )
    assert collect_tuples(
        visuals.sentiment_cards(VideoTotals(tables.videos, slicers), label_counts_df)
    ) == [(1, "56.3%", "18.8%", "25.0%", 9 / 16, expected_recommendation)]


def test_video_ranking(tables):
    ranking = collect_tuples(
        visuals.build_video_ranking(tables.videos, tables.channels),
        "video_id",
        "above_channel_vvi",
    )
    assert [video_id for video_id, _ in ranking] == [
        "a2",
        "b1",
        "c1",
        "a1",
        "a4",
        "b3",
        "a3",
        "b2",
        "a5",
        "b4",
    ]
    assert {
        video_id for video_id, above_channel_vvi in ranking if above_channel_vvi
    } == {"a1", "a2", "b2", "b3"}
