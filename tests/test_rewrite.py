"""Tests that only files with changed rows are rewritten and that the result matches a full rewrite."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from reelscope.operators import merge
from reelscope.operators.keyset import KeySet
from reelscope.operators.merge import Load
from reelscope.operators.rewrite import TableFiles, publish_patches
from reelscope.plans import enrich
from reelscope.schemas import COMMENTS, SCORE_UPDATES, VIDEOS
from reelscope.sources.folder import DataFolder
from reelscope.sources.store import Store
from tests.build import bag, columns, comment, create_dataframe, append_file, video


def list_table_files(store: Store, spec) -> set[str]:
    return TableFiles(store, spec).files_in(store.locations(spec.name))


def list_replaced_files(before: Store, after: Store, spec=COMMENTS) -> list[str]:
    return sorted(
        Path(path).stem
        for path in list_table_files(before, spec) - list_table_files(after, spec)
    )


def upserted(store: Store, spec, rows: list[dict]) -> Store:
    return publish_patches(
        store,
        [
            TableFiles(store, spec).upsert(
                Load.of(create_dataframe(store.spark, spec, rows), spec)
            )
        ],
    )


@pytest.fixture
def hundred_files(spark, tmp_path, configure) -> Store:
    """Return a store of 100 files, where file `n` contains the scored comments `n-0` to `n-4`."""
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"})
    for file_index in range(100):
        append_file(
            tmp_path,
            COMMENTS,
            [
                comment(f"{file_index}-{i}", "v", "old", 0.5, "Positive")
                for i in range(5)
            ],
        )
    return Store.open(spark, tmp_path)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_small_upsert_rewrites_only_changed_files(
    spark, hundred_files, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("reelscope.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    edited = [
        comment(key, "other", "new") for key in ("3-0", "3-1", "40-4", "77-2")
    ] + [comment("78-0", "v", None)]
    unchanged = [comment(key, "v", "old") for key in ("3-2", "55-0", "56-1")]
    rows = [
        *edited,
        *unchanged,
        comment("fresh", "v", "new"),
        comment("blank", "v", ""),
    ]
    after = upserted(hundred_files, COMMENTS, rows)
    assert list_replaced_files(hundred_files, after) == ["3", "40", "77", "78"]
    expected_df = Load.of(create_dataframe(spark, COMMENTS, rows), COMMENTS).merged(
        hundred_files.table(COMMENTS)
    )
    assert bag(after.table(COMMENTS)) == bag(expected_df, *COMMENTS.columns)
    pending_paths = [
        path for path in after.locations(COMMENTS.name) if path.endswith("pending=true")
    ]
    assert bag(spark.read.parquet(*pending_paths), "comment_id") == [("fresh",)]
    assert (
        upserted(after, COMMENTS, rows)
        == upserted(after, COMMENTS, [])
        == after
        == Store.open(spark, after.root)
    )


def test_upsert_colocates_comments_by_video_and_splits_skewed_videos(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40k",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(6000).selectExpr(
        "md5(string(id)) AS comment_id", "IF(id < 3000, -1, id % 50) AS video_id"
    )
    store = Store.open(spark, tmp_path)
    table = TableFiles(
        publish_patches(
            store, [TableFiles(store, COMMENTS).upsert(Load.of(df, COMMENTS))]
        ),
        COMMENTS,
    )
    typical_files, skewed_files = (
        table.holding(KeySet.of(columns(spark, video_id=[video_id])))
        for video_id in ("7", "-1")
    )
    assert len(typical_files) == 1 < len(skewed_files)


def test_score_updates_read_text_only_from_changed_files(
    spark, hundred_files, tmp_path, executed_plans
):
    scores = {
        **{f"9-{i}": -0.5 for i in range(5)},
        "10-0": None,
        "10-1": 0.5,
        "11-0": 0.5,
        "12-3": 0,
        "none": 1,
    }
    rows = [
        {
            "comment_id": key,
            "sentiment_compound": scores[key],
            "scored_at": "2024-07-01",
        }
        for key in scores
    ]
    append_file(tmp_path, SCORE_UPDATES, rows)
    first_run, second_run = (
        enrich.apply_score_updates(spark, tmp_path, f"{tmp_path}/score_updates.parquet")
        for _ in range(2)
    )
    assert (
        list_replaced_files(hundred_files, first_run.store) == ["10", "12", "9"]
        and second_run.store == first_run.store
    )
    scans = [
        line
        for plan in executed_plans()
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    assert ["(3 paths)" in scan for scan in scans if "comment_text" in scan] == [True]
    score_counts = (
        first_run.store.table(COMMENTS)
        .groupBy("sentiment_compound", "sentiment_label")
        .count()
    )
    assert bag(score_counts) == [
        (None, None, 1),
        (-0.5, "Negative", 5),
        (0, "Neutral", 1),
        (0.5, "Positive", 493),
    ]


def test_upsert_without_broadcast_shuffles_little_stored_text(
    spark, tmp_path, configure, monkeypatch, work_done
):
    monkeypatch.setattr("reelscope.operators.joins.BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text_expr = " || ".join(f"sha2(string(id + {part} / 10), 512)" for part in range(4))
    df = spark.range(20_000).selectExpr(
        "string(id) AS comment_id", "'v' AS video_id", f"{text_expr} AS comment_text"
    )
    before = Store.open(spark, tmp_path).publish(
        {COMMENTS.name: merge.deduplicate_by_key(df, COMMENTS)}
    )
    updates_df = spark.range(10_000, 30_000, 100).selectExpr(
        "id AS comment_id", "'w' AS video_id", "'' comment_text"
    )
    incoming = Load.of(updates_df, COMMENTS)
    metrics = work_done(
        lambda: publish_patches(before, [TableFiles(before, COMMENTS).upsert(incoming)])
    )
    assert 0 < metrics["bytes_shuffled"] < 20_000 * 512 / 50
    expected_df = incoming.merged(before.table(COMMENTS))
    assert bag(Store.open(spark, tmp_path).table(COMMENTS)) == bag(
        expected_df, *COMMENTS.columns
    )


def test_upsert_preserves_stored_rows_with_duplicate_keys(spark, tmp_path):
    append_file(
        tmp_path,
        VIDEOS,
        [
            video("twice", "A", views=1),
            video("twice", "B", views=2),
            video("idle"),
            video(None),
        ],
    )
    append_file(tmp_path, VIDEOS, [video("twice", "C", views=2)])
    before = Store.open(spark, tmp_path)
    after = upserted(before, VIDEOS, [video("twice", "D", views=2)])
    assert list_replaced_files(before, after, VIDEOS) == ["0"]
    expected = [
        (None, "A", None),
        ("idle", "A", None),
        *(("twice", channel_id, 2) for channel_id in "ABC"),
    ]
    assert bag(after.table(VIDEOS), "video_id", "channel_id", "views") == expected


def test_partition_values_are_preserved_with_special_characters_in_paths(
    spark, tmp_path
):
    root = tmp_path / "100% é, +x"
    buckets = ["Short", "a b/c", "x,y", None]
    rows = [
        video(f"v{i}", duration_bucket=bucket, views=0)
        for i, bucket in enumerate(buckets * 2)
    ]
    create_dataframe(spark, VIDEOS, rows).coalesce(1).write.partitionBy(
        "duration_bucket"
    ).parquet(f"{root}/videos.parquet")
    for part in root.glob("videos.parquet/*/part-*"):
        part.rename(part.with_name("part [1] {a,b}*.parquet"))
    rows[1]["views"] = 9
    after = upserted(Store.open(spark, root), VIDEOS, [rows[1]])
    assert len(after.locations(VIDEOS.name)) == 4 and bag(after.table(VIDEOS)) == bag(
        create_dataframe(spark, VIDEOS, rows)
    )
    writer = (
        DataFolder(spark, root).stream(VIDEOS).writeStream.trigger(availableNow=True)
    )
    writer.start(
        str(tmp_path / "copy"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert bag(spark.read.parquet(str(tmp_path / "copy"))) == bag(after.table(VIDEOS))


def test_delete_can_remove_all_rows_from_jsonl_table(spark, tmp_path):
    (tmp_path / "video_comments.jsonl").mkdir()
    for file_name in "ab":
        lines = (
            json.dumps(comment(f"{file_name}{i}", f"v{file_name}{i}", score=0.25))
            for i in range(2)
        )
        (tmp_path / "video_comments.jsonl" / file_name).write_text("\n".join(lines))

    def delete_comments(store: Store, *video_ids: str) -> Store:
        keys = KeySet.of(columns(spark, video_id=list(video_ids)))
        return publish_patches(store, [TableFiles(store, COMMENTS).delete(keys)])

    after = delete_comments(before := Store.open(spark, tmp_path), "va0", "unknown")
    assert (
        list_replaced_files(before, after) == ["a"]
        and delete_comments(after, "va0") == after
    )
    assert dict(
        after.table(COMMENTS).select("comment_id", "sentiment_compound").collect()
    ) == dict.fromkeys(["a1", "b0", "b1"], Decimal("0.25"))
    empty_df = delete_comments(after, "va1", "vb0", "vb1").read(COMMENTS.name)
    assert dict(empty_df.dtypes) == COMMENTS.columns and empty_df.isEmpty()
    with pytest.raises(FileNotFoundError, match="not a part of video_comments"):
        TableFiles(after, COMMENTS).without(list_table_files(before, COMMENTS))
