"""Tests that sketch-based reports stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from reelscope.analytics.estimates import approx_tag_reach, approx_top_tags
from reelscope.queries import estimates
from reelscope.queries.sql import build_sql
from tests.build import bag, collect_tuples
from tests.compare import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_approx_quantile(estimate: float, values: list[float], quantile: float) -> bool:
    """Return whether `estimate` is in `values` and has a rank error of at most 1% for `quantile`."""
    count_below = sum(value < estimate for value in values)
    count_at_or_below = sum(value <= estimate for value in values)
    return (
        estimate in values
        and count_below / len(values) <= quantile + 0.01
        and count_at_or_below / len(values) >= quantile - 0.01
    )


def test_slot_quantiles(spark, data_dir):
    rates_by_slot = defaultdict(list)
    for video in run_sql(build_sql("known_videos"), data_dir).to_pylist():
        rates_by_slot[video["day_of_week"], video["hour_of_day"]].append(
            video["engagement_rate"]
        )
    actual = bag(estimates.approx_publishing_windows(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*slot, len(rates)) for slot, rates in rates_by_slot.items() if len(rates) > 1
    )
    for day, hour, _, median, p90 in actual:
        rates = [float(rate) for rate in rates_by_slot[day, hour] if rate is not None]
        assert is_approx_quantile(median, rates, 0.5) and is_approx_quantile(
            p90, rates, 0.9
        )


def test_sentiment_quartile_aggregates_are_exact_for_estimated_boundaries(
    spark, data_dir
):
    scored_videos = run_sql(
        build_sql("known_videos") + " WHERE avg_sentiment IS NOT NULL", data_dir
    ).to_pylist()
    sentiments = [float(video["avg_sentiment"]) for video in scored_videos]
    actual = bag(estimates.approx_sentiment_quartiles(spark, data_dir))
    assert len(actual) == (4 if scored_videos else 0)
    for (_, lower_bound, count, virality, _), quantile in zip(
        actual, (0.75, 0.5, 0.25, None), strict=False
    ):
        assert (
            is_approx_quantile(lower_bound, sentiments, quantile)
            if quantile
            else lower_bound is None
        )
        quartile_videos = [
            video
            for video in scored_videos
            if lower_bound is None or float(video["avg_sentiment"]) > lower_bound
        ]
        scored_videos = [
            video
            for video in scored_videos
            if lower_bound is not None and float(video["avg_sentiment"]) <= lower_bound
        ]
        values = [
            float(video["vii"]) for video in quartile_videos if video["vii"] is not None
        ]
        assert (count, virality) == (
            len(quartile_videos),
            pytest.approx(sum(values) / len(values)) if values else None,
        )


def assert_top_tags(actual: list[tuple], counts: Counter) -> None:
    total = counts.total()
    assert [rank for rank, _, _ in actual] == list(range(1, min(15, len(counts)) + 1))
    assert actual == sorted(actual, key=lambda row: (-row[2], row[1]))
    assert all(
        tag in counts and abs(estimate - counts[tag]) <= total / 1000
        for _, tag, estimate in actual
    )
    top_counts = [counts.pop(tag) for _, tag, _ in actual]
    assert max(counts.values(), default=0) <= min(top_counts, default=0) + total / 500


def test_top_tags(spark, data_dir):
    counts = Counter(run_sql("FROM video_tags", data_dir)["tag"].to_pylist())
    assert_top_tags(bag(estimates.approx_top_tags(spark, data_dir)), counts)


def test_top_tags_with_single_heavy_hitter(spark):
    tags_df = spark.range(200_000).selectExpr(
        "IF(id % 50 = 0, 'common', string(id)) AS tag"
    )
    assert_top_tags(
        bag(approx_top_tags(tags_df)),
        Counter(tag for (tag,) in collect_tuples(tags_df)),
    )


def test_top_tags_returns_exact_counts_for_uniform_distribution(spark):
    tags_df = spark.range(1_000_000).selectExpr("string(id % 50000) AS tag")
    assert bag(approx_top_tags(tags_df), "est_videos") == [(20,)] * 15


def test_tag_reach(spark, data_dir):
    reference_sql = """
        SELECT DISTINCT tag, month, count(*) OVER in_month AS videos, count(DISTINCT channel_id) OVER in_month AS now,
            count(DISTINCT channel_id) OVER (PARTITION BY tag ORDER BY month) AS so_far
        FROM (SELECT *, date_trunc('month', published_at)::DATE AS month FROM video_tags JOIN videos USING (video_id))
        WINDOW in_month AS (PARTITION BY tag, month)
        ORDER BY ALL"""
    expected = [
        tuple(row.values()) for row in run_sql(reference_sql, data_dir).to_pylist()
    ]
    assert bag(estimates.approx_tag_reach(spark, data_dir)) == [
        (
            *row[:3],
            *(
                pytest.approx(channel_count, rel=0.05, abs=1)
                for channel_count in row[3:]
            ),
        )
        for row in expected
    ]


def test_tag_reach_when_cardinality_exceeds_sketch_size(spark):
    videos_df = spark.range(150_000).selectExpr(
        "id AS video_id",
        "string(id div 2) AS channel_id",
        "timestamp_seconds(id % 3 * 3e6) AS published_at",
    )
    actual = bag(
        approx_tag_reach(
            videos_df.selectExpr("video_id", "'everywhere' AS tag"), videos_df
        )
    )
    assert [row[3] for row in actual] == pytest.approx([50_000] * 3, rel=0.05)
    assert [row[4] for row in actual] == pytest.approx(
        [50_000, 75_000, 75_000], rel=0.05
    )
