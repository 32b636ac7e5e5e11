"""Tests that the nightly load, scoring and export read and write files incrementally."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelscope import schemas
from reelscope.operators.rewrite import TableFiles, publish_patches
from reelscope.plans import enrich, export, refresh
from reelscope.schemas import CHANNELS, COMMENTS, LEXICON, TAGS, VIDEOS
from reelscope.sources.files import Location
from reelscope.sources.folder import DataFolder
from reelscope.sources.store import Store
from tests import build, crawls
from tests.build import (
    bag,
    channel,
    comment,
    create_dataframe,
    append_file,
    corrupt_file,
    video,
)
from tests.test_jobs import SimulatedJobFailure, build_later_crawl


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def append_to_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> None:
    for spec in build.ALL_TABLES:
        if spec.name in rows_by_table:
            append_file(folder, spec, rows_by_table[spec.name])


def records(folder: Path, *column_names: str) -> list[tuple]:
    readers = (
        csv.DictReader(part.read_text().splitlines()) for part in folder.glob("*.csv")
    )
    return sorted(
        tuple(record[name] for name in column_names)
        for reader in readers
        for record in reader
    )


def test_refresh_without_new_data_writes_no_files_and_reads_no_pages(spark, tmp_path):
    data_dir = tmp_path / "data"
    tables_dir = tmp_path / "tables"
    export_dir = tmp_path / "csv"
    append_to_tables(
        data_dir,
        {
            **crawls.tables(),
            **build_later_crawl(7, "2024-07-02", views=70),
            "comment_pages": [],
        },
    )
    DataFolder(spark, data_dir).start_store(tables_dir)

    def run_refresh():
        return refresh.full_refresh(
            spark,
            data_dir,
            tables_dir,
            f"{data_dir}/sentiment_lexicon.parquet",
            export_dir,
        )

    run_refresh()
    for file in data_dir.glob("*_pages.parquet/*"):
        corrupt_file(file)
    mtimes_before = get_file_mtimes(tmp_path)
    noop_run = run_refresh()
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert noop_run.reports["sentiment_coverage"][0]["rated_videos"] == 1

    append_to_tables(data_dir, build_later_crawl(8, "2024-07-03", views=80))
    parts_written = {
        row["export_name"]: row["written"]
        for row in run_refresh().reports["exported_parts"]
    }
    assert parts_written["comments"] == parts_written["video_tags"] == 0
    assert records(export_dir / "videos", "video_id", "views") == [("stored", "80")]


def test_scoring_does_not_read_or_rewrite_already_scored_text(spark, tmp_path):
    append_to_tables(
        tmp_path,
        {
            "channels": [channel("A")],
            "video_tags": [],
            LEXICON.name: build.LEXICON_ROWS,
        },
    )
    for video_id in ("calm", "stale", "busy"):
        append_file(tmp_path, VIDEOS, [video(video_id, avg_sentiment=0.5)])
    append_file(
        tmp_path,
        COMMENTS,
        [
            comment("done", "calm", "x", 0.5),
            comment("old", "stale", "x", -1),
            comment("no text"),
        ],
    )
    append_file(
        tmp_path,
        COMMENTS,
        [
            comment("beside", "busy", "x", 0.5, "Positive"),
            comment("waiting", "busy", "good"),
        ],
    )

    def run_scoring() -> Store:
        for scored_file in tmp_path.glob(
            "data/*/video_comments/pending=false/*.parquet"
        ):
            corrupt_file(scored_file, "comment_text")
        return enrich.enrich(
            spark, tmp_path, f"{tmp_path}/sentiment_lexicon.parquet"
        ).store

    first_store = run_scoring()
    assert [Path(path).name for path in first_store.locations(COMMENTS.name)] == [
        "0.parquet",
        "pending=false",
    ]
    assert [Path(path).name for path in first_store.locations(VIDEOS.name)] == [
        "0.parquet",
        "videos",
    ]
    assert bag(first_store.table(VIDEOS), "video_id", "avg_sentiment") == [
        ("busy", 0.4794),
        ("calm", 0.5),
        ("stale", -1),
    ]
    corrupt_file(tmp_path / "video_comments.parquet" / "0.parquet", "comment_text")
    assert run_scoring() == first_store

    new_comments = create_dataframe(
        spark, COMMENTS, [comment("new", "calm", "bad"), comment("empty", "calm", "")]
    )
    loaded_store = publish_patches(
        first_store, [TableFiles(first_store, COMMENTS).append(new_comments)]
    )
    second_store = run_scoring()
    (removed_path,) = set(loaded_store.locations(COMMENTS.name)) - set(
        second_store.locations(COMMENTS.name)
    )
    assert removed_path.endswith("pending=true")
    written_df = spark.read.parquet(second_store.locations(COMMENTS.name)[-1])
    assert bag(written_df, "comment_id", "sentiment_compound") == [("new", -0.4588)]


@pytest.fixture
def exported(spark, tmp_path):
    """Write one video file per channel and return a function that runs the export and returns its part counts."""
    data_dir = tmp_path / "data"
    append_to_tables(
        data_dir,
        {
            "channels": [channel("A"), channel("B")],
            "video_comments": [comment("m")],
            "video_tags": [],
        },
    )
    for channel_id in "ABC":
        append_file(
            data_dir, VIDEOS, [video(f"{channel_id}{i}", channel_id) for i in range(3)]
        )

    def run_export() -> dict[str, tuple[int, int]]:
        parts = export.export(spark, data_dir, tmp_path / "csv").reports[
            "exported_parts"
        ]
        return {
            row["export_name"]: (row["written"], row["replaced"])
            for row in parts
            if row["written"]
        }

    return run_export


def test_export_converts_only_files_with_changed_rows_or_channel_names(
    spark, tmp_path, exported
):
    assert exported() == {
        "channels": (1, 0),
        "videos": (3, 0),
        "comments": (1, 0),
        "video_tags": (1, 0),
    }
    assert [
        part.read_text() for part in (tmp_path / "csv" / TAGS.name).glob("*.csv")
    ] == ["video_id,tag\n"]
    mtimes_before = get_file_mtimes(tmp_path)
    assert exported() == {} and get_file_mtimes(tmp_path) == mtimes_before

    append_file(tmp_path / "data", COMMENTS, [comment("n")])
    channels = create_dataframe(
        spark,
        CHANNELS,
        [channel("A", subscribers=5), channel("B", "Renamed"), channel("C")],
    )
    Store.open(spark, tmp_path / "data").publish({CHANNELS.name: channels.coalesce(1)})
    assert exported() == {"channels": (1, 1), "videos": (2, 2), "comments": (1, 0)}
    assert (
        records(tmp_path / "csv" / "videos", "channel_name")
        == [("A",)] * 3 + [("C",)] * 3 + [("Renamed",)] * 3
    )
    assert records(tmp_path / "csv" / "comments", "comment_id") == [("m",), ("n",)]
    assert len(list((tmp_path / "csv").glob("data/*/replaced/*/*.csv"))) == 3


def test_export_resumes_after_failure_between_file_moves(
    tmp_path, exported, monkeypatch
):
    monkeypatch.setattr("reelscope.sources.csv.ROWS_PER_FILE", 2)
    original_move_to = Location.move_to

    def fail_on_second_part(source: Location, target: Location) -> bool:
        if "00002-of" in str(target):
            raise SimulatedJobFailure
        return original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(Location, "move_to", fail_on_second_part)
        exported()
    videos_dir = tmp_path / "csv" / "videos"
    assert (
        0 < len(records(videos_dir, "video_id")) < 6
        and not (videos_dir / "_SUCCESS").exists()
    )
    assert (
        exported().keys() == {"videos", "comments", "video_tags"}
        and (videos_dir / "_SUCCESS").exists()
    )
    assert records(videos_dir, "video_id") == [
        (f"{channel_id}{i}",) for channel_id in "AB" for i in range(3)
    ]


def test_scoring_shuffles_pending_text_once_and_export_does_not_shuffle_titles(
    spark, tmp_path, work_done
):
    texts = {
        f"id{i}": f"good {build.incompressible_text(i, 1000)}" for i in range(2000)
    }
    data_dir = build.write_data_folder(
        tmp_path / "data",
        channels=[channel("A")],
        videos=[
            video(row_id, title=text, avg_sentiment=0.4588)
            for row_id, text in texts.items()
        ],
        video_comments=[
            comment(row_id, row_id, text) for row_id, text in texts.items()
        ],
        sentiment_lexicon=build.LEXICON_ROWS,
    )
    scoring_metrics = work_done(
        lambda: enrich.enrich(spark, data_dir, f"{data_dir}/sentiment_lexicon.parquet")
    )
    export_metrics = work_done(lambda: export.export(spark, data_dir, tmp_path / "csv"))
    assert (
        scoring_metrics["bytes_shuffled"] < 1.5 * 2000 * 1000
        and export_metrics["bytes_shuffled"] < 2000 * 1000 / 10
    )
    exported_rows = records(
        tmp_path / "csv" / "comments",
        "comment_id",
        "comment_text",
        "sentiment_compound",
    )
    assert exported_rows == sorted(
        (row_id, text, "0.4588") for row_id, text in texts.items()
    )
