"""Table schemas: columns, keys, constraints and the columns updated on upsert."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

DURATION_BUCKETS = ("Short", "Medium", "Long", "Extended")
POSITIVE, NEUTRAL, NEGATIVE = SENTIMENT_LABELS = ("Positive", "Neutral", "Negative")

# Maximum length, in code points, of each string column. Applies to every table that has the column.
MAX_LENGTHS = {
    "channel_id": 64,
    "video_id": 64,
    "comment_id": 128,
    "channel_name": 255,
    "tag": 255,
    "duration_bucket": 16,
    "sentiment_label": 16,
}
ALLOWED_VALUES = {
    "duration_bucket": DURATION_BUCKETS,
    "sentiment_label": SENTIMENT_LABELS,
}


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of a table.

    `parent` is the table referenced by this table's foreign key, which has the same column name in both.
    `refreshed` lists the columns updated on upsert, and `defaults` gives SQL for columns omitted on insert.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parent: "TableSpec | None" = None
    refreshed: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]

    @property
    def values(self) -> dict[str, str]:
        """The non-key columns and their types."""
        return {
            name: dtype for name, dtype in self.columns.items() if name not in self.key
        }

    @property
    def is_set(self) -> bool:
        """Whether every column is part of the primary key."""
        return len(self.key) == len(self.columns)


CHANNELS = TableSpec(
    "channels",
    {
        "channel_id": "string",
        "channel_name": "string",
        "subscribers": "bigint",
        "total_views": "bigint",
        "video_count": "int",
        "updated_at": "timestamp",
    },
    key=("channel_id",),
    required=("channel_id", "channel_name"),
    refreshed=(
        "channel_name",
        "subscribers",
        "total_views",
        "video_count",
        "updated_at",
    ),
    defaults={
        "subscribers": "0",
        "total_views": "0",
        "video_count": "0",
        "updated_at": "CURRENT_TIMESTAMP",
    },
)

_VIDEO_NUMERIC_COLUMNS = (
    "duration_seconds",
    "views",
    "likes",
    "comments_count",
    "engagement_rate",
    "idr",
    "vii",
    "vvi",
)

VIDEOS = TableSpec(
    "videos",
    {
        "video_id": "string",
        "channel_id": "string",
        "title": "string",
        "published_at": "timestamp",
        "duration_seconds": "int",
        "duration_bucket": "string",
        "views": "bigint",
        "likes": "bigint",
        "comments_count": "int",
        "engagement_rate": "decimal(10,4)",
        "idr": "decimal(10,4)",
        "vii": "decimal(10,4)",
        "vvi": "decimal(10,2)",
        "avg_sentiment": "decimal(6,4)",
    },
    key=("video_id",),
    required=("video_id", "channel_id", "title", "published_at"),
    parent=CHANNELS,
    refreshed=("title", "published_at", "duration_bucket", *_VIDEO_NUMERIC_COLUMNS),
    defaults=dict.fromkeys(_VIDEO_NUMERIC_COLUMNS, "0"),
)

COMMENTS = TableSpec(
    "video_comments",
    {
        "comment_id": "string",
        "video_id": "string",
        "comment_text": "string",
        "comment_likes": "int",
        "sentiment_compound": "decimal(6,4)",
        "sentiment_label": "string",
        "published_at": "timestamp",
    },
    key=("comment_id",),
    required=("comment_id", "video_id"),
    parent=VIDEOS,
    refreshed=("comment_text", "comment_likes", "published_at"),
    defaults={"comment_likes": "0"},
)

TAGS = TableSpec(
    "video_tags",
    {"video_id": "string", "tag": "string"},
    key=("video_id", "tag"),
    required=("video_id", "tag"),
    parent=VIDEOS,
)

# Parent tables come before their children, matching the field order of `Tables`.
STORED_TABLES = (CHANNELS, VIDEOS, COMMENTS, TAGS)


class Tables(NamedTuple):
    """One DataFrame for each of the four stored tables, holding either current rows or rows to be loaded."""

    channels: DataFrame
    videos: DataFrame
    comments: DataFrame
    tags: DataFrame

    def with_specs(self) -> list[tuple[TableSpec, DataFrame]]:
        return list(zip(STORED_TABLES, self, strict=True))

    def by_name(self) -> dict[str, DataFrame]:
        return {spec.name: df for spec, df in self.with_specs()}


def _page_table_spec(name: str, **request_columns: str) -> TableSpec:
    """Build the spec for a table of raw API responses: request parameters, fetch time and JSON body."""
    columns = {
        "page_id": "bigint",
        "crawl_id": "bigint",
        **request_columns,
        "fetched_at": "timestamp",
        "body": "string",
    }
    return TableSpec(name, columns)


CHANNEL_PAGES = _page_table_spec("channel_pages")
UPLOAD_PAGES = _page_table_spec("upload_pages", playlist_id="string", page_no="int")
VIDEO_PAGES = _page_table_spec("video_pages", channel_id="string")
COMMENT_PAGES = _page_table_spec("comment_pages", video_id="string", page_no="int")

# Matches the field order of `Pages`.
PAGE_TABLES = (CHANNEL_PAGES, UPLOAD_PAGES, VIDEO_PAGES, COMMENT_PAGES)


class Pages(NamedTuple):
    """One DataFrame for each of the four page types, holding either raw pages or their parsed items."""

    channels: DataFrame
    uploads: DataFrame
    videos: DataFrame
    comments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {spec.name: df for spec, df in zip(PAGE_TABLES, self, strict=True)}


SCORE_UPDATES = TableSpec(
    "score_updates",
    {
        "comment_id": "string",
        "sentiment_compound": "decimal(6,4)",
        "scored_at": "timestamp",
    },
)
REMOVAL_REQUESTS = TableSpec(
    "removal_requests",
    {
        "request_id": "bigint",
        "target_type": "string",
        "target_id": "string",
        "requested_at": "timestamp",
    },
)
LEXICON = TableSpec(
    "sentiment_lexicon",
    {"token": "string", "valence": "decimal(3,1)", "kind": "string"},
)
DASHBOARD_FILTERS = TableSpec(
    "dashboard_filters",
    {
        "filter_id": "bigint",
        "channel_names": "array<string>",
        "duration_buckets": "array<string>",
        "date_from": "date",
        "date_to": "date",
        "sentiment_labels": "array<string>",
    },
)
