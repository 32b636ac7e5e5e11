"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from pathlib import Path

import pytest
from reelscope.schemas import VIDEO_PAGES, VIDEOS
from reelscope.sources.folder import DataFolder
from reelscope.sources.store import Store
from reelscope.streaming.launch import (
    STREAMS,
    MovedInputError,
    run_stream,
    start_stream,
)
from reelscope.streaming.summaries import WEEKLY_VELOCITY
from tests import build
from tests.build import append_file

NUM_DELIVERIES = 4


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the sink write, forcing a batch replay."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


@pytest.fixture(scope="module")
def republished(spark, start_cases, crawls_dir, tmp_path_factory):
    def run_and_republish(stream: str) -> tuple[str, Path]:
        store = DataFolder(spark, crawls_dir).start_store(root / stream / "tables")
        output_dir = root / stream / "output"
        run_stream(spark, stream, store.root, output_dir)
        source_table = STREAMS[stream].streamed[-1]
        return (
            store.publish({source_table.name: store.table(source_table)}).root,
            output_dir,
        )

    root = tmp_path_factory.mktemp("republished")
    return start_cases(
        test_a_stream_refuses_to_count_a_republished_table_again, run_and_republish
    )


@pytest.mark.parametrize("stream", STREAMS)
def test_a_stream_refuses_to_count_a_republished_table_again(
    spark, republished, request, stream
):
    tables_dir, output_dir = republished[request.node.name].result()
    files_before = sorted(output_dir.rglob("*.parquet"))
    with pytest.raises(MovedInputError, match=STREAMS[stream].streamed[-1].name):
        run_stream(spark, stream, tables_dir, output_dir)
    assert sorted(output_dir.rglob("*.parquet")) == files_before


def test_kpi_overflow_rolls_back_earlier_upserts_from_same_crawl(spark, tmp_path):
    def ingest_page(page_id: int, **statistics) -> Store:
        items = [
            build.video_item(video_id, **statistics) for video_id in ("stored", "new")
        ]
        append_file(tmp_path, VIDEO_PAGES, [build.page(page_id, items, channel_id="A")])
        run_stream(spark, "video_upsert", tmp_path, tmp_path / "output")
        return Store.open(spark, tmp_path / "output")

    append_file(tmp_path, VIDEOS, [build.video("stored", views=1)])
    assert build.bag(
        ingest_page(1, viewCount=5).read("videos"), "video_id", "views"
    ) == [("new", 5), ("stored", 5)]
    for _ in range(2):
        store = ingest_page(2, likeCount=1, commentCount=10_000)
    assert build.bag(store.read("videos"), "video_id", "views") == [("stored", 1)]
    assert build.bag(store.read("quarantine"), "position", "reason") == [
        (0, "kpi_overflow"),
        (1, "kpi_overflow"),
    ]


def test_running_stream_writes_only_groups_updated_by_batch(spark, tmp_path):
    append_file(
        tmp_path,
        VIDEOS,
        [
            build.video("a", duration_bucket="Short"),
            build.video("b", duration_bucket="Long"),
        ],
    )
    query = start_stream(
        spark,
        "weekly_velocity",
        tmp_path,
        tmp_path / "output",
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        append_file(tmp_path, VIDEOS, [build.video("late", duration_bucket="Short")])
        query.processAllAvailable()
    finally:
        query.stop()
    store = Store.open(spark, tmp_path / "output")
    assert (
        build.bag(store.table(WEEKLY_VELOCITY.changes), "duration_bucket")
        == [("Short",)] * 7
    )
    assert (
        build.bag(WEEKLY_VELOCITY.read(store), "video_count") == [(1,)] * 7 + [(2,)] * 7
    )
