"""Tests for the change feed: its contents, the files it reads, and applying it to a replica."""

import pytest

from reelscope.operators.changes import diff_rows
from reelscope.operators.keyset import BLOOM_FILTER_BYTES_KEY, KeySet
from reelscope.operators.merge import Load
from reelscope.operators.rewrite import TableFiles, publish_patches
from reelscope.plans import enrich, feed
from reelscope.schemas import CHANNELS, COMMENTS, TAGS, VIDEOS
from reelscope.sources.store import Store
from tests.build import (
    bag,
    columns,
    comment,
    create_dataframe,
    append_file,
    corrupt_file,
    incompressible_text,
    tag_rows,
    video,
    write_data_folder,
)
from tests.test_jobs import read_store_contents


def test_diff_rows_compares_exact_values_and_ignores_duplicates(spark):
    timestamp_prefix = "2024-01-01 00:00:00.00000"
    unchanged = [comment("same", text="x", published_at=f"{timestamp_prefix}1")]
    old = [
        *unchanged,
        *unchanged,
        comment("gone", text="x"),
        comment("blanked"),
        comment("moved", text="x"),
    ]
    new = [
        *unchanged,
        comment("added", text="x"),
        comment("blanked", text=""),
        comment("moved", label="x"),
    ]
    old, new = (
        rows + [comment("later", published_at=f"{timestamp_prefix}{digit}")]
        for digit, rows in enumerate((old, new))
    )
    changes_df = diff_rows(
        create_dataframe(spark, COMMENTS, old),
        create_dataframe(spark, COMMENTS, new),
        COMMENTS,
    )
    assert bag(
        changes_df, "comment_id", "comment_text", "change_type", "changed_columns"
    ) == [
        ("added", "x", "insert", None),
        ("blanked", "", "update", "comment_text"),
        ("gone", None, "delete", None),
        ("later", None, "update", "published_at"),
        ("moved", None, "update", "comment_text,sentiment_label"),
    ]
    old, new = (
        create_dataframe(spark, TAGS, tag_rows(v=tags))
        for tags in (["a", "a", "b", "b"], ["a", "", ""])
    )
    assert bag(diff_rows(old, new, TAGS)) == [
        ("v", "", "insert", None),
        ("v", "b", "delete", None),
    ]


def test_skips_files_shared_by_both_snapshots(spark, tmp_path):
    for spec, rows in [
        (CHANNELS, []),
        (COMMENTS, []),
        (TAGS, []),
        (VIDEOS, [video("elsewhere")]),
    ]:
        append_file(tmp_path, spec, rows)
    append_file(tmp_path, VIDEOS, [video("edited"), video("copied"), video("deleted")])
    store = Store.open(spark, tmp_path)
    updates = Load.of(
        create_dataframe(spark, VIDEOS, [video("edited", views=1)]), VIDEOS
    )
    deleted_keys = KeySet.of(columns(spark, video_id=["deleted"]))
    publish_patches(store, [TableFiles(store, VIDEOS).upsert(updates, deleted_keys)])
    for file in tmp_path.glob("*.parquet/0.parquet"):
        corrupt_file(file)
    assert bag(
        feed.write_changes(
            spark, tmp_path, tmp_path, tmp_path / "feed", old_version=0
        ).detail
    ) == [
        ("videos", "deleted", "", "delete", None),
        ("videos", "edited", "", "update", "views"),
    ]
    with pytest.raises(FileNotFoundError, match="no version 7"):
        feed.write_changes(spark, tmp_path, tmp_path, tmp_path / "feed", old_version=7)


def test_changed_rows_are_shuffled_once_per_snapshot_and_once_on_apply(
    spark, tmp_path, monkeypatch, work_done
):
    monkeypatch.setattr("reelscope.operators.joins.BROADCAST_BYTES", 0)

    def write_snapshot(likes: int) -> str:
        rows = [
            comment(f"c{i}", text=incompressible_text(i, 1000), comment_likes=likes)
            for i in range(2000)
        ]
        return write_data_folder(tmp_path / str(likes), video_comments=rows)

    old_dir = write_snapshot(1)
    new_dir = write_snapshot(2)
    text_bytes = 2000 * 1000
    assert (
        work_done(
            lambda: feed.write_changes(spark, old_dir, new_dir, tmp_path / "feed")
        )["bytes_shuffled"]
        < 2.5 * text_bytes
    )
    assert (
        work_done(lambda: feed.apply_changes(spark, tmp_path / "feed", old_dir))[
            "bytes_shuffled"
        ]
        < 1.5 * text_bytes
    )
    assert read_store_contents(spark, old_dir) == read_store_contents(spark, new_dir)


@pytest.mark.parametrize("odd", [[], ["v0", None]])
def test_apply_changes_is_correct_and_idempotent_with_saturated_bloom_filter(
    spark, tmp_path, monkeypatch, configure, odd
):
    monkeypatch.setattr("reelscope.operators.joins.BROADCAST_BYTES", 0)
    configure({BLOOM_FILTER_BYTES_KEY: "64"})
    video_ids = [f"v{i}" for i in range(600)]
    old_dir = write_data_folder(
        tmp_path / "old",
        videos=[video(video_id, views=0) for video_id in video_ids + odd],
    )
    new_videos = [
        video(video_id, views=int(video_id in video_ids[:200]))
        for video_id in [*video_ids[:500], *odd, "added"]
    ]
    new_dir = write_data_folder(tmp_path / "new", videos=new_videos)
    feed.write_changes(spark, old_dir, new_dir, tmp_path / "feed")
    first_store, second_store = (
        feed.apply_changes(spark, tmp_path / "feed", old_dir).store for _ in range(2)
    )
    assert (
        read_store_contents(spark, old_dir) == read_store_contents(spark, new_dir)
        and second_store == first_store
    )
