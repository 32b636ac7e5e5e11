"""Tests for named queries on seven synthetic videos, with hand-calculated expected results."""

import math
from datetime import date

import pytest

from reelscope.queries.catalog import named_queries
from tests import build
from tests.build import (
    bag,
    comment,
    comment_item,
    parse_utc_timestamp,
    collect_tuples,
    page,
    video_item,
)

_FIELDS = (
    "duration_bucket",
    "views",
    "engagement_rate",
    "idr",
    "vii",
    "vvi",
    "avg_sentiment",
)
# 2024-01-01 is a Monday. Channel X has no row in the channels table.
VIDEOS = [
    ("a1", "A", "2024-01-01 09:00", "Short", 100, 2, 10, 1, 10, 0.1),
    ("a2", "A", "2024-01-08 09:00", "Short", 300, 4, 10.5, 2, 50, 0.2),
    ("a3", "A", "2024-06-23 23:59:59", "Long", 1000, 9, None, 3, 90, 0.6),
    ("b1", "B", "2024-01-02 00:00", None, 0, 5, None, None, 4, None),
    ("b2", "B", "2024-01-09 00:00:00.000001", "Short", None, 5, None, None, 6, None),
    ("c1", "C", "2024-01-01 09:30", "Medium", 10, 1, None, 2, None, -0.1),
    ("x1", "X", "2024-01-01 10:00", "Extended", 50, 7, None, None, 1, None),
]
FILTERS = [
    {},
    {"channel_names": ["Twin", "Twin", None]},
    {"duration_buckets": ["Short", None], "sentiment_labels": ["Positive", None]},
    {"date_from": "2024-02-01", "date_to": "2024-01-01"},
    {"channel_names": [], "date_from": "2024-01-01", "date_to": "2024-01-01"},
    {"channel_names": ["twin"]},
]
_UNCHANGED_COMMENT = comment_item("m2", "bad", published="2024-01-31T23:59:59Z")
COMMENT_PAGES = [
    (
        "a1",
        1,
        {
            "items": [comment_item("m1", "terrible"), _UNCHANGED_COMMENT],
            "nextPageToken": "more",
        },
    ),
    ("a1", 2, build.error(403, "quotaExceeded")),
    ("a2", 1, build.error(403, "commentsDisabled")),
    ("a3", 1, {"items": [comment_item("m5", "")], "nextPageToken": "more"}),
    ("n1", 1, '{"items": []}, "nextPageToken": "x"'),
    ("n2", 1, {"items": [], "nextPageToken": ""}),
]
TABLES = {
    "channels": [
        build.channel("A", "Twin", subscribers=100),
        build.channel("B", "Twin", subscribers=999),
        build.channel("C", "Solo"),
        build.channel("D", "Empty", subscribers=500),
    ],
    "videos": [
        build.video(*row[:3], **dict(zip(_FIELDS, row[3:], strict=True)))
        for row in VIDEOS
    ],
    "video_comments": [
        comment("m1", "a1", "good", 0.5, "Positive", published_at="2024-01-10"),
        comment(
            "m2",
            "a1",
            "bad",
            -0.5,
            "Negative",
            published_at="2024-01-31 23:59:59",
            comment_likes=0,
        ),
        comment("m3", "a2", "fine", 0.1, "Positive", published_at="2024-02-01"),
        comment("m4", "a2", "okay", 0.2, published_at="2024-03-01"),
        comment("m5", "a3", "great", 0.4, "positive", published_at="2024-06-24"),
        comment("m6", "b1", " 😀"),
        comment("m7", "b1", ""),
        comment("m8", "gone", "bad", label="Neutral", published_at="2024-05-05"),
        comment("m9", "b1", "meh", published_at="2024-01-03"),
    ],
    "video_tags": build.tag_rows(
        a1="xy", a2="xyz", a3=[""], b1="yz", c1="x", gone="xy"
    ),
    "dashboard_filters": [
        {"filter_id": filter_id, **filters}
        for filter_id, filters in enumerate(FILTERS, 1)
    ],
    "sentiment_lexicon": build.LEXICON_ROWS,
    "score_updates": [
        {
            "comment_id": comment_id,
            "sentiment_compound": score,
            "scored_at": f"2024-07-0{day}",
        }
        for comment_id, score, day in [
            ("m1", None, 2),
            ("m1", 0.9, 1),
            ("m6", None, 1),
            ("m6", -0.05, 1),
            ("m0", 1, 1),
        ]
    ],
    "channel_pages": [
        page(
            1,
            [
                build.channel_item("A", "Twin", subscriberCount=100),
                build.channel_item("N"),
            ],
        )
    ],
    "upload_pages": [
        page(
            1,
            [*map(build.upload_item, ["a1", "a2", "a3", "n1", "n2", "n3"])],
            playlist_id="uploads-A",
            page_no=1,
        )
    ],
    "video_pages": [
        page(
            1,
            [video_item("a1", tags=[" X ", "w"], viewCount=160, commentCount=2)],
            2,
            "2024-07-01 12:00",
        ),
        page(
            2,
            [
                video_item("a1", tags=["X", "y"], viewCount=110, likeCount=1),
                video_item("n1"),
            ],
        ),
    ],
    "comment_pages": [
        page(page_id, body, video_id=video_id, page_no=page_no)
        for page_id, (video_id, page_no, body) in enumerate(COMMENT_PAGES)
    ],
}


def expected_hub_pagerank(iterations: int) -> float:
    """Return the PageRank of tag y, which shares three videos with x and two with z.

    As y is their only neighbour, each iteration maps its rank v to 0.05 + 0.85 * (1 - v).
    """
    fixed_point = 0.9 / 1.85
    return fixed_point + (-0.85) ** iterations * (1 / 3 - fixed_point)


_ALL_LABELS = [
    (None, 4, 50),
    ("Negative", 1, 12.5),
    ("Positive", 2, 25),
    ("positive", 1, 12.5),
]


def approx_row(row: tuple) -> tuple:
    return tuple(
        pytest.approx(value, rel=1e-9) if type(value) in (int, float) else value
        for value in row
    )


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    data_dir = build.write_data_folder(tmp_path_factory.mktemp("by-hand"), **TABLES)
    return lambda name: named_queries()[name](spark, data_dir)


def test_duration_views_are_sorted_by_filter_then_duration(query):
    short = ("Short", 1, 3, 200, 3.67)
    medium = ("Medium", 2, 1, 10, 1)
    long = ("Long", 3, 1, 1000, 9)
    extended = ("Extended", 4, 1, 50, 7)
    unknown = (None, 5, 1, 0, 5)
    assert collect_tuples(query("duration_views")) == [
        *((1, *bucket) for bucket in (short, medium, long, extended, unknown)),
        *((2, *bucket) for bucket in (short, long, unknown)),
        (3, *short),
        *((5, *bucket) for bucket in (("Short", 1, 1, 100, 2), medium, extended)),
    ]


def test_upload_heatmap_is_sorted_by_filter_then_weekday(query):
    rows = collect_tuples(query("upload_heatmap"))
    assert [
        (
            *row[:3],
            {hour: rate for hour, rate in enumerate(row[3:]) if rate is not None},
        )
        for row in rows
    ] == [
        *[
            (1, 1, "Monday", {9: 2.33, 10: 7}),
            (1, 2, "Tuesday", {0: 5}),
            (1, 7, "Sunday", {23: 9}),
        ],
        *[
            (2, 1, "Monday", {9: 3}),
            (2, 2, "Tuesday", {0: 5}),
            (2, 7, "Sunday", {23: 9}),
        ],
        *[(3, 1, "Monday", {9: 3}), (3, 2, "Tuesday", {0: 5})],
        (5, 1, "Monday", {9: 1.5, 10: 7}),
    ]


def test_measures_cube_distinguishes_subtotal_from_null_bucket(query):
    assert bag(
        query("measures_cube")
        .filter("rolled_up IN (5, 7)")
        .drop("channel_id", "month_start")
    ) == [
        (5, None, 1, 0, 5, 4, None),
        (5, "Extended", 1, 50, 7, 1, None),
        (5, "Long", 1, 1000, 9, 90, 0.6),
        (5, "Medium", 1, 10, 1, None, -0.1),
        (5, "Short", 3, 400, 3.67, 22, 0.15),
        (7, None, 7, 1460, 4.71, 26.83, 0.2),
    ]


def test_adjusted_slot_effects_control_for_channel(spark, tmp_path):
    uploads = [("A", "2024-01-01", 11), ("A", "2024-01-02", 13), ("B", "2024-01-03", 3)]
    videos = [
        build.video(day, channel_id, day, engagement_rate=rate)
        for channel_id, day, rate in uploads
    ]
    slots_df = named_queries()["adjusted_slot_effects"](
        spark, build.write_data_folder(tmp_path, videos=videos)
    )
    expected = [
        ("Monday", 0, 1, 11, 8),
        ("Tuesday", 0, 1, 13, 10),
        ("Wednesday", 0, 1, 3, 9),
    ]
    assert bag(slots_df) == [approx_row(row) for row in expected]
