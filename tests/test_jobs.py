"""Tests for batch job outputs, failure recovery and idempotency."""

import re

import pytest

from reelscope import schemas
from reelscope.plans import dashboard, enrich, export, maintain, refresh
from reelscope.queries.support import cast_for_charts
from reelscope.sources.folder import DataFolder
from reelscope.sources.store import Store
from tests import build
from tests.build import bag
from tests.compare import assert_matches_definition


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def read_store_contents(spark, root) -> list:
    return [bag(df) for df in Store.open(spark, root).tables()]


def fail_before_publishing(monkeypatch, dataset_name: str) -> None:
    """Make any job fail after writing `dataset_name` but before committing it."""
    original_commit = Store._commit

    def failing_commit(store, folders, last_batch):
        if folders.get(dataset_name) != store.folders.get(dataset_name):
            raise SimulatedJobFailure
        return original_commit(store, folders, last_batch)

    monkeypatch.setattr(Store, "_commit", failing_commit)


@pytest.fixture
def tables_dir(spark, crawls_dir, tmp_path) -> str:
    return DataFolder(spark, crawls_dir).start_store(tmp_path / "tables").root


def build_later_crawl(
    crawl_id: int, fetched_at: str, views: int
) -> dict[str, list[dict]]:
    """Build the pages of a crawl that contains only the video `stored`."""
    playlist_fields = {"playlist_id": "uploads-A", "page_no": 1}
    video_items = [build.video_item("stored", viewCount=views)]
    return {
        "channel_pages": [
            build.page(crawl_id, [build.channel_item("A")], crawl_id, fetched_at)
        ],
        "upload_pages": [
            build.page(
                crawl_id,
                [build.upload_item("stored")],
                crawl_id,
                fetched_at,
                **playlist_fields,
            )
        ],
        "video_pages": [
            build.page(crawl_id, video_items, crawl_id, fetched_at, channel_id="A")
        ],
    }


def test_repair_loses_no_rows_when_interrupted_or_rerun(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = DataFolder(spark, awkward_dir).start_store(tmp_path / "tables")
    distinct_tags = store.table(schemas.TAGS).distinct()
    store.publish({"video_tags": distinct_tags.union(distinct_tags)})
    before = read_store_contents(spark, store.root)
    original_quarantine = maintain._quarantine

    def fail_after_quarantine(*args):
        original_quarantine(*args)
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(maintain, "_quarantine", fail_after_quarantine)
        maintain.repair(spark, store.root, tmp_path / "aside")
    assert read_store_contents(spark, store.root) == before
    first_run, second_run = (
        maintain.repair(spark, store.root, tmp_path / "aside") for _ in range(2)
    )

    assert maintain.audit(spark, store.root).filter("violations > 0").isEmpty()
    tags_report = next(
        row
        for row in first_run.reports["repaired_rows"]
        if row["table_name"] == "video_tags"
    )
    assert tags_report["duplicate_rows"] == tags_report["rows_after"] > 0
    assert all(
        row["rows_before"] == row["rows_after"]
        for row in second_run.reports["repaired_rows"]
    )
    quarantine_store = Store.open(spark, tmp_path / "aside")
    for (spec, repaired_df), original_rows in zip(
        second_run.store.tables().with_specs(), before, strict=True
    ):
        assert bag(repaired_df.union(quarantine_store.table(spec))) == original_rows


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_repair_does_not_shuffle_text_of_valid_rows(
    spark, tmp_path, monkeypatch, work_done, broadcast_bytes
):
    monkeypatch.setattr("reelscope.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    valid = [
        build.comment(f"c{i}", "v", build.incompressible_text(i, 1000))
        for i in range(3000)
    ]
    invalid = [
        valid[0],
        build.comment("c1", "v", "~"),
        build.comment("c2", "gone"),
        build.comment("stray", "gone"),
    ]
    parent_tables = {"channels": [build.channel("A")], "videos": [build.video("v")]}
    root = build.write_data_folder(
        tmp_path / "tables", **parent_tables, video_comments=valid + invalid
    )
    assert (
        work_done(lambda: maintain.repair(spark, root, tmp_path / "aside"))[
            "bytes_shuffled"
        ]
        < 3000 * 1000 / 10
    )
    assert bag(Store.open(spark, root).table(schemas.COMMENTS)) == bag(
        build.create_dataframe(spark, schemas.COMMENTS, valid)
    )
    quarantined = bag(
        Store.open(spark, tmp_path / "aside").read("video_comments"),
        "comment_id",
        "reason",
    )
    assert quarantined == [
        ("c0", "duplicate_key"),
        ("c1", "duplicate_key"),
        ("c2", "orphan"),
        ("stray", "orphan"),
    ]


def test_jobs_limit_scans_of_large_tables(
    spark, crawls_dir, tables_dir, tmp_path, executed_plans
):
    def count_scans(table: str) -> int:
        return sum(
            len(re.findall(rf"FileScan[^\n]*{table}\.parquet", plan))
            for plan in executed_plans()
        )

    dashboard.refresh_dashboard(
        spark, tables_dir, f"{crawls_dir}/dashboard_filters.parquet", tmp_path / "out"
    )
    assert 0 < count_scans("videos") <= 5
    bag(
        enrich.enrich(
            spark, tables_dir, f"{crawls_dir}/sentiment_lexicon.parquet"
        ).detail
    )
    assert 0 < count_scans("video_comments") <= 4


def test_delete_is_idempotent(spark, awkward_dir, tmp_path):
    root = DataFolder(spark, awkward_dir).start_store(tmp_path).root
    runs = [
        maintain.delete(spark, root, f"{awkward_dir}/removal_requests.parquet")
        for _ in range(2)
    ]
    first_counts, second_counts = (
        [row["rows_deleted"] for row in run.reports["deleted_rows"]] for run in runs
    )
    assert all(first_counts) and not any(second_counts)


def test_saved_score_is_not_reused_for_edited_comment(spark, crawls_dir, tables_dir):
    lexicon = build.create_dataframe(spark, schemas.LEXICON, build.LEXICON_ROWS)
    edited = build.create_dataframe(
        spark, schemas.COMMENTS, [build.comment("waiting", "stored", "good")]
    )
    enrich.save_scores(Store.open(spark, tables_dir), lexicon).publish(
        {"video_comments": edited}
    )
    job = enrich.enrich(spark, tables_dir, f"{crawls_dir}/sentiment_lexicon.parquet")
    assert bag(job.detail) == [("stored", 0.4588, 1, 1)]


def test_sentiment_distribution_reports_every_stored_label(
    spark, crawls_dir, tables_dir, caplog
):
    labels = [f"label {i:03}" for i in range(250)]
    comments = [build.comment(label, "stored", "good", 0.5, label) for label in labels]
    Store.open(spark, tables_dir).publish(
        {"video_comments": build.create_dataframe(spark, schemas.COMMENTS, comments)}
    )
    with caplog.at_level("INFO", "reelscope.plans.result"):
        job = enrich.enrich(
            spark, tables_dir, f"{crawls_dir}/sentiment_lexicon.parquet"
        )
    reported = [
        (row["sentiment_label"], row["comment_count"])
        for row in job.reports["sentiment_distribution"]
    ]
    assert reported == [(label, 1) for label in labels]
    assert all(label in caplog.text for label in labels)


def test_labels_over_report_limit_are_aggregated(
    spark, crawls_dir, tables_dir, monkeypatch
):
    monkeypatch.setattr(enrich, "MAX_REPORTED_LABELS", 2)
    comments = [
        build.comment(f"c{i}", "stored", "good", 0.5, label)
        for i, label in enumerate("aaaaabbbcd")
    ]
    Store.open(spark, tables_dir).publish(
        {"video_comments": build.create_dataframe(spark, schemas.COMMENTS, comments)}
    )
    job = enrich.enrich(spark, tables_dir, f"{crawls_dir}/sentiment_lexicon.parquet")
    reported = [tuple(row.values()) for row in job.reports["sentiment_distribution"]]
    assert reported == [("a", 5, 50), ("b", 3, 30), (None, 2, 20)]


def test_import_word_list_adds_only_new_words(spark, tables_dir, tmp_path):
    # Synthetic word list in the published format: word, mean, standard deviation and individual ratings.
    (tmp_path / "words.txt").write_text(
        'Shiny\t1.9\t0.5\t[2, 2]\r\n:"(\t-2\n\nnot\t-1.0\nshiny\t2.1\n'
    )
    before = bag(Store.open(spark, tables_dir).table(schemas.LEXICON))
    after = enrich.import_word_list(
        spark, str(tmp_path / "words.txt"), tables_dir
    ).store.table(schemas.LEXICON)
    assert bag(after) == sorted([*before, (':"(', -2, "word"), ("shiny", 2, "word")])


def test_retried_refresh_matches_uninterrupted_run(
    spark, crawls_dir, tables_dir, tmp_path, monkeypatch
):
    lexicon_path = f"{crawls_dir}/sentiment_lexicon.parquet"
    export_dir = tmp_path / "exports"
    baseline_dir = (
        DataFolder(spark, crawls_dir).start_store(tmp_path / "undisturbed").root
    )
    refresh.full_refresh(
        spark, crawls_dir, baseline_dir, lexicon_path, tmp_path / "elsewhere"
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        fail_before_publishing(patch, enrich.SAVED_SCORES.name)
        refresh.full_refresh(spark, crawls_dir, tables_dir, lexicon_path, export_dir)
    assert Store.open(spark, tables_dir).table(schemas.VIDEOS).count() == 2
    assert Store.open(spark, export_dir).folders == {}

    refresh.full_refresh(spark, crawls_dir, tables_dir, lexicon_path, export_dir)
    assert read_store_contents(spark, tables_dir) == read_store_contents(
        spark, baseline_dir
    )
    assert set(Store.open(spark, export_dir).folders) == {
        "channels",
        "videos",
        "comments",
        "video_tags",
    }


def test_export_overwrites_previous_export(spark, awkward_dir, tables_dir, tmp_path):
    export.export(
        spark,
        DataFolder(spark, awkward_dir).start_store(tmp_path / "earlier").root,
        tmp_path / "csv",
    )
    export.export(spark, tables_dir, tmp_path / "csv")
    assert bag(
        spark.read.csv(str(tmp_path / "csv" / "videos"), header=True), "video_id"
    ) == [("stored",)]
    imported = export.import_export(spark, tmp_path / "csv", tmp_path / "typed").store
    channels, videos, comments, tags = read_store_contents(spark, tables_dir)
    assert [bag(imported.read(spec.name)) for spec in export.EXPORT_SPECS] == [
        channels,
        [(*video, "Alpha") for video in videos],
        comments,
        tags,
    ]


def test_dashboard_output_matches_query_results(spark, awkward_dir, tmp_path):
    root = DataFolder(spark, awkward_dir).start_store(tmp_path / "tables").root
    store = dashboard.refresh_dashboard(
        spark, root, f"{awkward_dir}/dashboard_filters.parquet", tmp_path / "out"
    ).store
    assert len(store.folders) == 8
    for name in store.folders.keys() - {"sentiment_cards"}:
        assert_matches_definition(cast_for_charts(store.read(name)), name, awkward_dir)
