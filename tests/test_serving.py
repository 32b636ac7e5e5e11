"""Tests that single lookups match bulk lookups and scan only a small fraction of the serving tables."""

import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelscope.plans import serving
from reelscope.schemas import DASHBOARD_FILTERS
from reelscope.sources.folder import DataFolder
from reelscope.sources.scratch import run_concurrently
from tests.build import bag


def test_single_lookup_matches_bulk_lookup(spark, awkward_dir, tmp_path):
    serving_store = serving.write_serving_tables(
        spark, awkward_dir, tmp_path, shards=3
    ).store
    filters_df = DataFolder(spark, awkward_dir).read(DASHBOARD_FILTERS)
    bulk_rows = bag(serving.lookup_many(serving_store, filters_df))
    filter_rows = filters_df.collect()

    def run_single_lookup(filter_id: int, *slicers) -> list[tuple]:
        return [
            (filter_id, *row) for row in bag(serving.lookup(spark, tmp_path, *slicers))
        ]

    single_results = run_concurrently(
        spark, (partial(run_single_lookup, *row) for row in sorted(filter_rows))
    )
    assert [row for rows in single_results for row in rows] == bulk_rows != []

    all_rows = bag(serving.lookup(spark, tmp_path))
    video_ids = [*sorted({row[1] for row in all_rows})[::7], "unknown"]
    expected = [
        row for row in all_rows if row[1] in video_ids and row[-2] == "Positive"
    ]
    assert (
        bag(
            serving.lookup(
                spark, tmp_path, sentiment_labels=["Positive"], video_ids=video_ids
            )
        )
        == expected
        != []
    )
    assert serving.lookup(spark, tmp_path, video_ids=["unknown"]).isEmpty()


@pytest.fixture(scope="module")
def served_sample(spark, sample_dir, tmp_path_factory) -> Path:
    serving_dir = tmp_path_factory.mktemp("serving")
    serving.write_serving_tables(spark, sample_dir, serving_dir, shards=4)
    return serving_dir


@pytest.mark.parametrize("by", ["channel", "date", "video"])
def test_selective_lookup_scans_small_fraction_of_comments(
    spark, sample_dir, served_sample, work_done, by
):
    data = DataFolder(spark, sample_dir)
    joined_df = (
        data.comments.select("video_id")
        .join(data.videos, "video_id")
        .join(data.channels, "channel_id")
    )
    counts = bag(joined_df.groupBy("channel_name").count(), "count", "channel_name")
    target_row = (
        joined_df.filter(joined_df.channel_name == counts[len(counts) // 2][1])
        .orderBy("video_id")
        .first()
    )
    slicers = {
        "channel": {"channel_names": [target_row.channel_name]},
        "date": {
            "date_from": datetime.date(2023, 5, 1),
            "date_to": datetime.date(2023, 5, 31),
        },
        "video": {"video_ids": [target_row.video_id]},
    }
    result_df = serving.lookup(spark, served_sample, **slicers[by])
    assert (
        0
        < result_df.count()
        <= work_done(result_df.collect)["rows_read"]
        < data.comments.count() / 6
    )


def test_every_file_is_sorted_for_parquet_page_skipping(served_sample):
    part_files = list(
        served_sample.glob("data/*/served_comments/month=*/shard=*-of-4/*.parquet")
    )
    assert len(part_files) > 50
    for part_file in part_files:
        keys = pq.ParquetFile(part_file).read(["channel_id", "video_id", "comment_id"])
        assert keys.equals(
            keys.sort_by([(name, "ascending") for name in keys.column_names])
        )
