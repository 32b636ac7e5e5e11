"""Tests that a micro-batch's scan and shuffle volumes depend on its keys, not on the size of the lookup tables."""

import pytest
from pyspark.sql import DataFrame

from reelscope.schemas import COMMENT_PAGES, UPLOAD_PAGES, VIDEO_PAGES, TableSpec
from reelscope.sources.store import Store
from reelscope.streaming.launch import start_stream
from reelscope.streaming.lookups import LookupTable, SlotPartitioner, write_slotted
from reelscope.streaming.sinks import KeyedTable, read_appended
from reelscope.streaming.summaries import CRAWL_HEALTH
from reelscope.streaming.videos import UPLOAD_DETAILS
from tests.build import bag, append_file, page

ROW_COUNT = 200_000
KEY = ("name",)
NOTES = KeyedTable(
    TableSpec("notes", {"name": "string", "note": "string"}, key=KEY),
    slots=SlotPartitioner(KEY, 4096),
)


def create_notes_df(
    spark, step: int = 1, note: str = "sha2(string(id), 256)"
) -> DataFrame:
    return spark.range(0, ROW_COUNT, step, 4).selectExpr(
        "'n' || id AS name", f"{note} AS note"
    )


def publish_changes(store: Store, table: KeyedTable, df: DataFrame) -> Store:
    return store.publish(
        dict([table.data_set(store, df, 1)]),
        extend=[table.changes.name],
        write=write_slotted,
    )


@pytest.fixture(scope="module", autouse=True)
def scaled_down():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("reelscope.streaming.lookups.ROWS_PER_GROUP", 256)
        patch.setattr("reelscope.streaming.lookups.ROWS_PER_BUCKET", 60_000)
        yield


@pytest.fixture(scope="module")
def lookup(spark, tmp_path_factory) -> LookupTable:
    return LookupTable(
        "stored_notes",
        create_notes_df(spark),
        "name",
        tmp_path_factory.mktemp("lookup"),
    )


@pytest.fixture(scope="module")
def first_rows(spark, tmp_path_factory) -> Store:
    NOTES.start_from(
        create_notes_df(spark), store_dir := tmp_path_factory.mktemp("notes")
    )
    return Store.open(spark, store_dir)


@pytest.fixture
def store(spark, first_rows, tmp_path) -> Store:
    return Store.open(spark, tmp_path).adopt(first_rows.folders)


@pytest.fixture
def large_batches(monkeypatch, configure) -> None:
    monkeypatch.setattr("reelscope.streaming.lookups.MAX_LISTED_SLOTS", 10)
    monkeypatch.setattr("reelscope.operators.joins.BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_lookup_across_all_buckets_scans_small_fraction_of_rows(
    spark, lookup, work_done
):
    expected_df = create_notes_df(spark, step=5000)
    actual_df = lookup.matching(expected_df.select("name"))
    assert work_done(actual_df.collect)["rows_read"] < ROW_COUNT / 10
    assert bag(actual_df) == bag(expected_df)


def test_null_keys_unknown_keys_and_empty_input_return_no_rows(spark, lookup, store):
    unmatched_df = spark.sql("VALUES ('nobody'), (NULL) AS strangers (name)")
    for keys_df in (unmatched_df, unmatched_df.limit(0)):
        assert (
            bag(lookup.matching(keys_df)) == bag(NOTES.read(store, only=keys_df)) == []
        )


def test_read_by_key_prunes_scan_before_and_after_compaction(spark, store, work_done):
    updated_store = publish_changes(
        store, NOTES, create_notes_df(spark, step=2, note="'new'")
    )
    expected_df = create_notes_df(
        spark, step=10_001, note="IF(id % 2 = 0, 'new', sha2(string(id), 256))"
    )
    for snapshot in (updated_store, NOTES.fold(updated_store)):
        actual_df = NOTES.read(snapshot, only=expected_df.select("name"))
        assert work_done(actual_df.collect)["rows_read"] < ROW_COUNT / 10
        assert bag(actual_df) == bag(expected_df)


@pytest.mark.usefixtures("large_batches")
def test_shuffle_stays_small_when_batch_exceeds_slot_and_broadcast_limits(
    spark, lookup, store, work_done
):
    expected_df = create_notes_df(spark, step=100)
    for actual_df in (
        lookup.matching(expected_df.select("name")),
        NOTES.read(store, only=expected_df.select("name")),
    ):
        assert work_done(actual_df.collect)["bytes_shuffled"] < 64 * ROW_COUNT / 20
        assert bag(actual_df) == bag(expected_df)


@pytest.mark.usefixtures("large_batches")
def test_shuffle_stays_small_when_compacting_many_changes(spark, store, work_done):
    updated_store = publish_changes(
        store,
        NOTES,
        create_notes_df(spark, step=100, note="'new'").selectExpr(
            "*", "name = 'n0' AS deleted"
        ),
    )
    assert (
        work_done(lambda: NOTES.fold(updated_store))["bytes_shuffled"]
        < 64 * ROW_COUNT / 20
    )
    expected_df = create_notes_df(
        spark, note="IF(id % 100 = 0, 'new', sha2(string(id), 256))"
    ).filter("name != 'n0'")
    compacted_df = Store.open(spark, store.root).table(NOTES.spec)
    assert compacted_df.count() == ROW_COUNT - 1
    assert expected_df.exceptAll(compacted_df).isEmpty()


def test_read_by_key_includes_files_without_slots(spark, tmp_path):
    unslotted_store = Store.open(spark, tmp_path).publish(
        {"notes": create_notes_df(spark, step=1000)}
    )
    expected_df = create_notes_df(spark, step=50_000)
    assert bag(NOTES.read(unslotted_store, only=expected_df.select("name"))) == bag(
        expected_df
    )


def test_supports_null_key_compaction_and_partial_key_lookup(spark, tmp_path):
    spec = TableSpec(
        "pairs",
        {"one": "string", "other": "string", "version": "int"},
        key=("one", "other"),
    )
    table = KeyedTable(spec, slots=SlotPartitioner(spec.key))
    table.start_from(
        spark.sql("VALUES ('a', NULL, 1), (NULL, 'a', 1)").toDF(*spec.columns), tmp_path
    )
    updates_df = spark.sql("VALUES ('a', NULL, 2)").toDF(*spec.columns)
    compacted_store = table.fold(
        publish_changes(Store.open(spark, tmp_path), table, updates_df)
    )
    assert bag(table.read(compacted_store), "version", "one", "other") == [
        (1, None, "a"),
        (2, "a", None),
    ]
    assert bag(table.read(compacted_store, only=updates_df.select("one"))) == [
        ("a", None, 2)
    ]


def max_duplicates_reaching_dedup(spark, stream: str, data_dir) -> int:
    """Run a stream and return the most duplicates that a page-level deduplication operator dropped in one batch."""
    query = start_stream(spark, stream, data_dir, data_dir / "output")
    query.awaitTermination()
    dedup_ops = [
        op
        for batch in query.recentProgress
        for op in batch.stateOperators
        if op.operatorName == "dedupe"
    ]
    return max(
        op.customMetrics["numDroppedDuplicateRows"]
        for op in dedup_ops
        if op.numRowsTotal == 1
    )


def test_duplicate_comment_pages_do_not_cause_task_skew(spark, tmp_path):
    for _ in range(4):
        append_file(
            tmp_path, COMMENT_PAGES, [page(1, [], video_id="v", page_no=1)] * 2000
        )
    assert max_duplicates_reaching_dedup(spark, "crawl_health", tmp_path) < 4
    assert bag(
        CRAWL_HEALTH.read(Store.open(spark, tmp_path / "output")),
        "outcome",
        "page_count",
    ) == [("ok", 1)]


def test_duplicate_upload_and_video_pages_do_not_cause_task_skew(spark, tmp_path):
    upload_page = page(
        1,
        [{"contentDetails": {"videoId": video_id}} for video_id in "ab"],
        playlist_id="P",
        page_no=1,
    )
    for _ in range(4):
        append_file(tmp_path, UPLOAD_PAGES, [upload_page] * 2000)
        append_file(
            tmp_path,
            VIDEO_PAGES,
            [page(2, [{"id": video_id} for video_id in "ab"], channel_id="A")] * 2000,
        )
    assert max_duplicates_reaching_dedup(spark, "upload_details", tmp_path) < 4
    matches_df = read_appended(spark, UPLOAD_DETAILS, tmp_path / "output")
    assert bag(matches_df, "video_id", "upload_page_id", "video_page_id") == [
        ("a", 1, 2),
        ("b", 1, 2),
    ]
