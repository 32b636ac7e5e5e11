"""A small synthetic data set dominated by ties, nulls, duplicates, orphaned rows and corrupted pages.

Values are sampled from short lists of edge cases, so they collide far more often than in real data.
"""

import datetime
import itertools
import json
import random

from tests import build

NAMES = ["Alpha", "Alpha", "alpha", " Beta ", 'Gamma, "G"', "*", "n" * 256]
BUCKETS = [
    "Short",
    "Medium",
    "Long",
    "Extended",
    "short",
    "A very long bucket name",
    None,
]
RATES = [0, 1.0001, 1.0002, 2.5, 2.505, 10, 10.0001, 999.9999, None]
SCORES = [-1, -0.05, -0.0499, -0.004, 0, 0.0499, 0.05, 0.3, 1, None, None, None]
LABELS = ["Positive", "Neutral", "Negative", "positive", None]
TAGS = ["", "a", "b", "c", "d", "e", "A", "é", "～", "😀", "t" * 256]
RAW_TAGS = [
    "a",
    " A\t",
    "\xa0B\u3000",
    "ΟΔΟΣ",
    "İ",
    "in ner",
    " ",
    None,
    "😀" * 255,
    "new",
]
WORDS = """
    great GREAT Good bad BAD! (terrible) fine okay meh plain unrated ОТЛИЧНО really slightly not isn't but BUT, a ? !
"""
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    'say "so",\r\n\\n\r',
    "\n",
    " padded\t",
    "#",
    '"',
    "\\",
    "😀",
]
COUNTERS = [None, "0", 1, "8", 40, "107", "007", 3000]
BAD_COUNTERS = [
    "",
    "1.2M",
    "-1",
    "+1",
    " 1",
    "1\n",
    1.5,
    True,
    "٣",
    "9223372036854775808",
]
OVERFLOWING = {"likeCount": 1, "commentCount": 10_000}
TIMES = [
    "2024-05-22T00:00:00Z",
    "2024-06-23T00:00:00.000001Z",
    "2024-06-30T23:59:59.5Z",
    "2024-08-01T00:00:00Z",
]
BAD_TIMES = [
    None,
    "2024-02-30T00:00:00Z",
    "2024-05-01T24:00:00Z",
    "2024-05-01 09:30:00",
    "2024-05-01T09:30:00+00:00",
]
DURATIONS = [
    None,
    "",
    "P",
    "PT",
    "PT179.9S",
    "PT3M",
    "PT0.1H",
    "P1DT",
    "P1W",
    "P1W1D",
    "P1M",
    "pt5s",
    "PT2147483648S",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    "<html>",
    '{"items": [',
    '{"items": []} and more',
    "{'items': []}",
]
# These would parse as valid JSON if interpolated into a larger object.
MALFORMED_BODIES += [
    '{"items": [{"id": "v0"}]}, "nextPageToken": "x"',
    '{"error": {"code": 500}}, "answer": {"items": [{"id": "v0"}]}',
    '{}}, "entries": {"0": {"items": []}',
]
EMPTY_OR_ERROR_RESPONSES = [
    {},
    {"items": None, "error": None},
    {"items": 5},
    {"error": "gone", "items": [{"id": "v0"}]},
    build.error(403, "commentsDisabled"),
    build.error(403, "quotaExceeded"),
    build.error(404, "commentsDisabled"),
    build.error(429),
]
FILTERS = [
    {},
    {"channel_names": [], "duration_buckets": [], "sentiment_labels": []},
    {"channel_names": ["Alpha", "Alpha", None]},
    {"channel_names": [None], "duration_buckets": ["Short"]},
    {"channel_names": ["*", " Beta "], "sentiment_labels": ["positive", None]},
    {"duration_buckets": ["Long", "short", "Long", None], "date_from": "2024-02-01"},
    {"duration_buckets": [None]},
    {
        "date_from": "2024-06-01",
        "date_to": "2024-06-01",
        "sentiment_labels": ["Positive", "Negative"],
    },
    {"date_to": "2024-01-31"},
    {"date_from": "2024-06-01", "date_to": "2024-05-01"},
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.page_ids = itertools.count(1)

    def some_id(self, prefix: str, count: int) -> str:
        """Return a random ID, skewed so that one hot key gets about a third of all rows."""
        return f"{prefix}{self.pick([0, self.random.randrange(count), self.random.randrange(count)])}"

    def moment(self) -> datetime.datetime:
        """Return a timestamp within a microsecond of a weekly grid, to test slot, day and window boundaries."""
        offset = datetime.timedelta(
            weeks=self.random.randrange(-26, 7), days=self.pick([0, 0, 1])
        )
        return (
            build.parse_utc_timestamp("2024-06-01")
            + offset
            + datetime.timedelta(microseconds=self.pick([-1, 0, 0, 1]))
        )

    def text(self) -> str | None:
        words = self.random.choices(WORDS.split(), k=self.random.randrange(1, 9))
        return self.pick(
            [self.pick(TEXTS), " ".join(words), " ".join(words), "\xa0\n".join(words)]
        )

    def stored(self) -> dict[str, list[dict]]:
        pick = self.pick
        channels = [
            build.channel(f"c{index}", name, subscribers=pick([None, 0, -5, 9, 10, 99]))
            for index, name in enumerate(NAMES)
        ]
        videos = [
            build.video(
                f"v{index}",
                self.some_id("c", 9),
                self.moment(),
                title=pick(["😀" * 41, " same ", 'a "b"\n']),
                duration_seconds=pick([None, -1, 0, 60, 900]),
                duration_bucket=pick(BUCKETS),
                views=pick([None, 0, 1, 800, 2**33 + 1]),
                likes=pick([None, 0, 1]),
                comments_count=pick([None, 0, 3]),
                vvi=pick([None, 0, 0.01, 1, 1.5, 3, 1234.56]),
                avg_sentiment=pick(SCORES),
                **{name: pick(RATES) for name in ("engagement_rate", "idr", "vii")},
            )
            for index in range(90)
        ]
        comments = [
            build.comment(
                f"m{index}",
                self.some_id("v", 100),
                self.text(),
                pick(SCORES),
                pick(LABELS),
                comment_likes=pick([None, 0]),
                published_at=pick([None, self.moment(), self.moment(), self.moment()]),
            )
            for index in range(500)
        ]
        tags_by_video = {
            f"v{index}": self.random.sample(TAGS, pick([0, 1, 2, 3, 5]))
            for index in range(100)
        }
        tags = build.tag_rows(**tags_by_video)
        tags += tags[::9]
        empty_channel = build.channel("without-videos")
        return {
            "channels": [*channels, empty_channel],
            "videos": videos,
            "video_comments": comments,
            "video_tags": tags,
        }

    def side_inputs(self) -> dict[str, list[dict]]:
        updates = [
            {
                "comment_id": self.some_id("m", 550),
                "sentiment_compound": self.pick(SCORES),
                "scored_at": self.pick(["2024-07-01", "2024-07-02"]),
            }
            for _ in range(600)
        ]
        targets = [
            ("channel", "c1"),
            ("channel", "c1"),
            ("channel", "c8"),
            ("Channel", "c2"),
            ("video", None),
        ]
        targets += [
            ("video", "v3"),
            ("video", "v95"),
            ("video", "c3"),
            ("comment", "m1"),
        ]
        requests = [
            {
                "request_id": index,
                "target_type": target_type,
                "target_id": target_id,
                "requested_at": "2024-07-01",
            }
            for index, (target_type, target_id) in enumerate(targets)
        ]
        return {
            "score_updates": updates,
            "removal_requests": requests,
            "sentiment_lexicon": build.LEXICON_ROWS,
            "dashboard_filters": [
                {"filter_id": index, **criteria}
                for index, criteria in enumerate(FILTERS, 1)
            ],
        }

    def crawl(self, crawl_id: int, fault_rate: float) -> dict[str, list[dict]]:
        pick = self.pick

        def maybe_invalid(valid_values, invalid_values):
            return pick(
                invalid_values if self.random.random() < fault_rate else valid_values
            )

        def make_counters(*names: str) -> dict:
            return {name: maybe_invalid(COUNTERS, BAD_COUNTERS) for name in names}

        def make_pages(make_item, max_items: int, **request) -> list[dict]:
            """Generate one or two response pages for a request, each of which may be duplicated."""
            pages = []
            for _ in range(pick([1, 1, 2])):
                items = [
                    maybe_invalid([make_item()], [None, 5, {"id": "x", "snippet": []}])
                    for _ in range(max_items)
                ]
                response = {
                    "items": items[pick([0, 0, 1]) :],
                    "nextPageToken": pick([None, "", "next"]),
                }
                body = maybe_invalid(
                    [response] * 6 + [pick(EMPTY_OR_ERROR_RESPONSES)],
                    [*MALFORMED_BODIES, json.dumps(response)[:-1]],
                )
                fetched_at = pick(
                    [
                        "2024-07-01",
                        "2024-07-01",
                        "2024-07-01 01:00",
                        "2024-07-01 01:00:00.000001",
                    ]
                )
                pages += [
                    build.page(
                        next(self.page_ids), body, crawl_id, fetched_at, **request
                    )
                ] * pick([1, 1, 2])
            return pages

        channel_id = self.some_id("c", 10)
        video_ids = [self.some_id("v", 120) for _ in range(4)]

        def channel_item() -> dict:
            title = maybe_invalid(["Alpha", "Renamed", ""], [None, "n" * 256])
            statistics = make_counters("subscriberCount", "viewCount", "videoCount")
            return build.channel_item(
                maybe_invalid([channel_id], [None, "c" * 65]),
                title,
                "list",
                **statistics,
            )

        def video_item() -> dict:
            statistics = maybe_invalid(
                [make_counters("viewCount", "likeCount", "commentCount")], [OVERFLOWING]
            )
            return build.video_item(
                maybe_invalid(video_ids, [None, "v" * 65]),
                maybe_invalid(["A title", ""], [None]),
                maybe_invalid(TIMES, BAD_TIMES),
                pick([None, [maybe_invalid(RAW_TAGS, ["T" * 256]) for _ in range(4)]]),
                pick(DURATIONS),
                **statistics,
            )

        def comment_item() -> dict:
            comment_id = maybe_invalid(
                [self.some_id("m", 600)] * 5 + [None], ["m" * 129]
            )
            likes = maybe_invalid(COUNTERS, [*BAD_COUNTERS, 2**31])
            return build.comment_item(
                comment_id, self.text(), likes, maybe_invalid(TIMES, BAD_TIMES)
            )

        def upload_item() -> dict:
            return build.upload_item(pick([*video_ids, None]))

        large_pages = crawl_id % 10 == 0
        return {
            "channel_pages": make_pages(channel_item, 2),
            "upload_pages": [
                page
                for page_no in (1, 3)
                for page in make_pages(
                    upload_item,
                    60 if large_pages else 3,
                    playlist_id="list",
                    page_no=page_no,
                )
            ],
            "video_pages": make_pages(video_item, 9, channel_id=channel_id),
            "comment_pages": [
                page
                for video_id, page_no in itertools.product(video_ids[:2], (1, 2))
                for page in make_pages(
                    comment_item,
                    110 if large_pages else 3,
                    video_id=video_id,
                    page_no=page_no,
                )
            ],
        }


def tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return the rows of all input tables, keyed by table name. Faults are injected into every other crawl."""
    generator = _EdgeCaseGenerator(seed)
    rows_by_table = {**generator.stored(), **generator.side_inputs()}
    for crawl_id in range(1, 61):
        for name, pages in generator.crawl(
            crawl_id, fault_rate=crawl_id % 2 * 0.15
        ).items():
            rows_by_table.setdefault(name, []).extend(pages)
    for rows in rows_by_table.values():
        generator.random.shuffle(rows)
    return rows_by_table
