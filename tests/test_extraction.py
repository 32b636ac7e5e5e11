"""Tests for extracting records from raw API pages. The malformed response bodies are synthetic."""

import json

from reelscope.operators import extraction
from reelscope.operators.extraction import get_quarantined_rows, get_valid_rows
from reelscope.queries.catalog import named_queries
from reelscope.schemas import (
    CHANNEL_PAGES,
    COMMENT_PAGES,
    PAGE_TABLES,
    UPLOAD_PAGES,
    VIDEO_PAGES,
)
from reelscope.sources.folder import DataFolder
from tests.awkward import MALFORMED_BODIES
from tests.build import (
    bag,
    channel_item,
    comment_item,
    error,
    create_dataframe,
    page,
    upload_item,
    video_item,
    write_data_folder,
)


def test_unreadable_pages_are_quarantined_once_with_their_body(spark):
    pages = [
        page(i, body, video_id="v", page_no=1)
        for i, body in enumerate(MALFORMED_BODIES)
    ] * 2
    pages.append(
        page(
            99, [comment_item("kept")], fetched_at="2024-06-30", video_id="v", page_no=1
        )
    )
    parsed_df = extraction.read_comments(create_dataframe(spark, COMMENT_PAGES, pages))
    assert bag(
        get_quarantined_rows(parsed_df, COMMENT_PAGES),
        "page_id",
        "source",
        "reason",
        "payload",
    ) == [
        (i, "comment_pages", "unreadable_page", body)
        for i, body in enumerate(MALFORMED_BODIES)
    ]
    assert bag(get_valid_rows(parsed_df), "comment_id") == [("kept",)]


def test_queries_report_body_as_unreadable_unless_single_json_object(spark, tmp_path):
    request_params = {
        "playlist_id": "p",
        "channel_id": "A",
        "video_id": "v",
        "page_no": 1,
    }
    pages = [
        page(i, body, i, **request_params) for i, body in enumerate(MALFORMED_BODIES)
    ]
    raw_tables = {
        spec.name: [{name: row[name] for name in spec.columns} for row in pages]
        for spec in PAGE_TABLES
    }
    data_dir = write_data_folder(tmp_path, **raw_tables)
    queries = named_queries()
    assert bag(
        queries["validate_crawls"](spark, data_dir), "unreadable_pages", "accepted"
    ) == [(4, False)] * len(pages)
    assert bag(
        queries["stream_crawl_health"](spark, data_dir), "outcome", "page_count"
    ) == [("unreadable", len(pages))]


def test_invalid_items_report_first_failed_rule_without_rejecting_page(spark):
    items = [
        channel_item(None, None),
        channel_item("c" * 65),
        channel_item("a", None),
        channel_item("a", "😀" * 256),
        channel_item("a", subscriberCount="1.2M"),
        "not an object",
        channel_item("a", "😀" * 255, viewCount=12),
    ]
    parsed_df = extraction.read_channels(
        create_dataframe(spark, CHANNEL_PAGES, [page(1, items)])
    )
    quarantined = bag(
        get_quarantined_rows(parsed_df, CHANNEL_PAGES), "position", "reason", "payload"
    )
    expected_reasons = [
        "missing_id",
        "long_id",
        "missing_title",
        "long_title",
        "bad_counter",
        "missing_id",
    ]
    assert [reason for _, reason, _ in quarantined] == expected_reasons
    assert json.loads(quarantined[4][2])["statistics"] == {"subscriberCount": "1.2M"}
    assert bag(
        get_valid_rows(parsed_df), "channel_id", "subscribers", "total_views"
    ) == [("a", 0, 12)]


def test_deduplication_keeps_latest_item_by_time_then_page_then_position(spark):
    pages = [
        page(
            9,
            [video_item("v", "earlier time")],
            fetched_at="2024-06-30",
            channel_id="A",
        ),
        page(1, [video_item("v", "earlier page")] * 3, channel_id="A"),
        page(
            2,
            [
                video_item("v", "higher up"),
                video_item("v", "winner"),
                video_item("v", None),
            ],
            channel_id="A",
        ),
        page(3, [video_item("v", "other crawl")], crawl_id=2, channel_id="A"),
    ]
    videos_df = get_valid_rows(
        extraction.read_videos(create_dataframe(spark, VIDEO_PAGES, pages))
    )
    assert bag(videos_df, "crawl_id", "title", "duration", "views", "tags") == [
        (1, "winner", "PT0S", 0, []),
        (2, "other crawl", "PT0S", 0, []),
    ]


def test_ranks_continue_across_empty_missing_and_superseded_pages_up_to_cap(spark):
    playlist_pages = [
        (1, ["superseded"]),
        (1, ["a", None]),
        (2, []),
        (3, []),
        (4, []),
        (5, []),
        (7, ["a"]),
        (8, ["b", "c"]),
    ]
    pages = [
        page(
            i,
            [upload_item(video_id) for video_id in video_ids],
            playlist_id="p",
            page_no=page_no,
        )
        for i, (page_no, video_ids) in enumerate(playlist_pages)
    ]
    uploads_df = get_valid_rows(
        extraction.read_uploads(create_dataframe(spark, UPLOAD_PAGES, pages), cap=4)
    )
    assert bag(uploads_df, "rank", "video_id") == [(1, "a"), (3, "a"), (4, "b")]


def test_api_errors_and_comments_without_id_are_skipped_not_quarantined(spark):
    pages = [
        page(
            1,
            [comment_item(None, published="never"), comment_item("m", None)],
            video_id="v",
            page_no=1,
        ),
        page(2, error(500), video_id="v", page_no=1),
        page(3, error(403, "commentsDisabled"), video_id="v", page_no=2),
    ]
    parsed_df = extraction.read_comments(create_dataframe(spark, COMMENT_PAGES, pages))
    assert bag(
        parsed_df, "rank", "comment_id", "comment_text", "comment_likes", "reason"
    ) == [(2, "m", "", 0, None)]


def test_rows_with_kpi_overflow_are_quarantined(spark):
    items = [
        video_item("fits", likeCount=1, commentCount=9_999),
        video_item("too deep", likeCount=1, commentCount=10_000),
        video_item("too liked", viewCount=1, likeCount=2**63 - 1, commentCount=1),
    ]
    kpis_df = extraction.with_kpis(
        extraction.read_videos(
            create_dataframe(spark, VIDEO_PAGES, [page(1, items, channel_id="A")])
        )
    )
    assert bag(kpis_df, "video_id", "reason") == [
        ("fits", None),
        ("too deep", "kpi_overflow"),
        ("too liked", "kpi_overflow"),
    ]


def test_reads_jsonl_pages_with_nested_or_string_bodies(spark, tmp_path):
    string_body_page = page(
        1, [channel_item("quoted", viewCount=1)], fetched_at="2024-07-01T00:00:00Z"
    )
    nested_body_page = {
        **string_body_page,
        "page_id": 2,
        "body": {"items": [channel_item("nested", "Café", viewCount=2)]},
    }
    null_body_page = {**string_body_page, "page_id": 3, "body": None}
    (tmp_path / "channel_pages.jsonl").write_text(
        "\n".join(map(json.dumps, (string_body_page, nested_body_page, null_body_page)))
    )
    parsed_df = extraction.read_channels(
        DataFolder(spark, tmp_path).read(CHANNEL_PAGES)
    )
    assert bag(parsed_df, "page_id", "channel_name", "total_views", "reason") == [
        (1, "A channel", 1, None),
        (2, "Café", 2, None),
        (3, None, 0, "unreadable_page"),
    ]
