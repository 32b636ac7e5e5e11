"""Parse raw API pages into typed, validated rows.

Every reader returns valid and invalid rows together, so the JSON is parsed only once. An invalid row has a
`reason` and the offending JSON as its `payload`; an unreadable page produces one such row. Split them with
`get_valid_rows` and `get_quarantined_rows`. Error responses produce no rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    when,
)

from reelscope.functions import metrics
from reelscope.functions.fields import parse_counter, parse_duration, parse_instant
from reelscope.functions.text import clean_tags
from reelscope.operators.keyset import split_by_key_uniqueness
from reelscope.operators.ranking import get_latest_rows, top_n_per_group
from reelscope.schemas import MAX_LENGTHS, TableSpec
from reelscope.sources.pages import (
    CHANNEL_ITEM,
    COMMENT_ITEM,
    UPLOAD_ITEM,
    VIDEO_ITEM,
    parse_pages,
)

# Ordering columns for deduplication: the item with the highest values is kept.
ARRIVAL_COLUMNS = {"fetched_at": "timestamp", "page_id": "bigint", "position": "int"}
ARRIVAL = tuple(ARRIVAL_COLUMNS)

UNREADABLE_PAGE = "unreadable_page"
KPI_OVERFLOW = "kpi_overflow"
LONG_TAG = "long_tag"

QUARANTINE = TableSpec(
    "quarantine",
    {
        "source": "string",
        "crawl_id": "bigint",
        "page_id": "bigint",
        "position": "int",
        "reason": "string",
        "payload": "string",
    },
    key=("source", "page_id", "position", "reason", "payload"),
)


@dataclass(frozen=True)
class CrawlLimits:
    """Per-crawl limits on videos per channel and comments per video, with an optional channel filter."""

    videos_per_channel: int = 100
    comments_per_video: int = 200
    channel_ids: tuple[str, ...] = ()


DEFAULT_CRAWL_LIMITS = CrawlLimits()


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL").drop("reason", "payload")


def get_quarantined_rows(validated_df: DataFrame, source_spec: TableSpec) -> DataFrame:
    """Return the invalid rows in the quarantine table's schema."""
    invalid_df = validated_df.filter("reason IS NOT NULL").withColumn(
        "source", lit(source_spec.name)
    )
    return invalid_df.select(*QUARANTINE.columns)


def flag_invalid_rows(
    df: DataFrame, rules: Mapping[str, Column], payload_col: Column
) -> DataFrame:
    """Set `reason` to the first violated rule and `payload` to `payload_col` as JSON, preserving existing flags."""
    if "reason" not in df.columns:
        df = df.selectExpr("*", "string(NULL) AS reason", "string(NULL) AS payload")
    reason = coalesce(
        "reason", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    payload = when(isnotnull("reason"), coalesce("payload", to_json(payload_col)))
    return df.withColumn("reason", reason).withColumn("payload", payload)


def _exceeds_max_length(col_name: str) -> Column:
    return length(col_name) > MAX_LENGTHS[col_name]


def _drop_error_responses(parsed_df: DataFrame) -> DataFrame:
    """Drop error responses from parsed pages. An unreadable page gets a single null item as a placeholder."""
    return parsed_df.filter("error IS NULL").selectExpr(
        *(
            name
            for name in parsed_df.columns
            if name not in ("body", "readable", "error", "next_page_token", "items")
        ),
        "IF(readable, items, array(NULL)) AS items",
        f"IF(readable, NULL, '{UNREADABLE_PAGE}') AS reason",
        "IF(readable, NULL, body) AS payload",
    )


def _parse_responses(pages: DataFrame, item_schema: str) -> DataFrame:
    return _drop_error_responses(parse_pages(pages, item_schema))


def _explode_items(responses: DataFrame) -> DataFrame:
    return responses.select("*", posexplode("items").alias("position", "item")).drop(
        "items"
    )


def _limit_listing_items(responses: DataFrame, listing_col: str, cap: int) -> DataFrame:
    """Return the first `cap` items per crawl and paginated listing with `rank`, using each page's latest response."""
    group_cols = ["crawl_id", listing_col, "unreadable_page_id"]
    responses = responses.withColumn(
        "unreadable_page_id", when(isnotnull("reason"), col("page_id"))
    )
    latest_pages = get_latest_rows(
        responses, [*group_cols, "page_no"], ["fetched_at", "page_id"]
    )
    # The first `cap` items are always within the first `cap` non-empty pages, regardless of listing length.
    first_pages = top_n_per_group(
        latest_pages.filter(size("items") > 0),
        group_cols,
        ["page_no"],
        cap,
        "page_rank",
    )
    item_offset = F.sum(size("items")).over(
        Window.partitionBy(*group_cols).orderBy("page_no")
    ) - size("items")
    return (
        _explode_items(first_pages.withColumn("earlier_items", item_offset))
        .withColumn("rank", expr("int(earlier_items + position + 1)"))
        .filter(f"rank <= {cap}")
        .drop("unreadable_page_id", "page_rank", "earlier_items")
    )


def _deduplicate_per_crawl(validated_df: DataFrame, id_col: str) -> DataFrame:
    """Keep the latest valid item per crawl and id, and each invalid item once even if its page was re-ingested."""
    invalid_key_cols = (
        when(isnotnull("reason"), col(name)) for name in ("page_id", "position")
    )
    return get_latest_rows(
        validated_df, ["crawl_id", id_col, *invalid_key_cols], ARRIVAL
    )


def read_channels(channel_pages: DataFrame) -> DataFrame:
    """Return one row per crawl and channel, including the id of its uploads playlist."""
    items = _explode_items(_parse_responses(channel_pages, CHANNEL_ITEM)).withColumns(
        {
            "channel_id": col("item.id"),
            "channel_name": col("item.snippet.title"),
            "subscribers": parse_counter(
                col("item.statistics.subscriberCount"), "bigint"
            ),
            "total_views": parse_counter(col("item.statistics.viewCount"), "bigint"),
            "video_count": parse_counter(col("item.statistics.videoCount"), "int"),
            "playlist_id": col("item.contentDetails.relatedPlaylists.uploads"),
            "updated_at": col("fetched_at"),
        }
    )
    rules = {
        "missing_id": isnull("channel_id"),
        "long_id": _exceeds_max_length("channel_id"),
        "missing_title": isnull("channel_name"),
        "long_title": _exceeds_max_length("channel_name"),
        "bad_counter": isnull("subscribers")
        | isnull("total_views")
        | isnull("video_count"),
    }
    return _deduplicate_per_crawl(
        flag_invalid_rows(items, rules, col("item")).drop("item"), "channel_id"
    )


def read_uploads(
    upload_pages: DataFrame, cap: int = DEFAULT_CRAWL_LIMITS.videos_per_channel
) -> DataFrame:
    """Return each crawled playlist's first `cap` entries. Those without a video count toward `cap` but are dropped."""
    entries = _limit_listing_items(
        _parse_responses(upload_pages, UPLOAD_ITEM), "playlist_id", cap
    )
    uploads = entries.withColumn("video_id", col("item.contentDetails.videoId")).drop(
        "item"
    )
    return uploads.filter("video_id IS NOT NULL OR reason IS NOT NULL")


def join_uploads_to_channels(uploads: DataFrame, channels: DataFrame) -> DataFrame:
    """Join valid playlist entries to the crawled channel that owns the playlist."""
    joined_df = uploads.join(
        channels.select("crawl_id", "playlist_id", "channel_id"),
        ["crawl_id", "playlist_id"],
    )
    return joined_df.selectExpr(
        "crawl_id", "channel_id", "rank AS upload_rank", "video_id"
    )


def extract_video_items(video_pages: DataFrame) -> DataFrame:
    """Extract and validate all video items without deduplicating. Supports streaming DataFrames."""
    items = _explode_items(_parse_responses(video_pages, VIDEO_ITEM)).withColumns(
        {
            "video_id": col("item.id"),
            "title": col("item.snippet.title"),
            "published_at": parse_instant(col("item.snippet.publishedAt")),
            "duration": coalesce("item.contentDetails.duration", lit("PT0S")),
            "views": parse_counter(col("item.statistics.viewCount"), "bigint"),
            "likes": parse_counter(col("item.statistics.likeCount"), "bigint"),
            "comments_count": parse_counter(col("item.statistics.commentCount"), "int"),
            "tags": coalesce("item.snippet.tags", array()),
        }
    )
    rules = {
        "missing_id": isnull("video_id"),
        "long_id": _exceeds_max_length("video_id"),
        "missing_title": isnull("title"),
        "bad_time": isnull("published_at"),
        "bad_counter": isnull("views") | isnull("likes") | isnull("comments_count"),
    }
    return flag_invalid_rows(items, rules, col("item")).drop("item")


def read_videos(video_pages: DataFrame) -> DataFrame:
    """Return one row per crawl and video."""
    return _deduplicate_per_crawl(extract_video_items(video_pages), "video_id")


def with_durations(videos: DataFrame) -> DataFrame:
    """Add `duration_seconds` and `duration_bucket` from the ISO 8601 `duration`."""
    duration_df = videos.withColumn("duration_seconds", parse_duration(col("duration")))
    return duration_df.withColumn(
        "duration_bucket", metrics.duration_bucket(col("duration_seconds"))
    )


def with_kpis(videos: DataFrame) -> DataFrame:
    """Add `days_since` and the four KPIs as of the fetch time, flagging rows whose KPIs overflow."""
    views = col("views")
    likes = col("likes")
    comments = col("comments_count")
    days = metrics.days_since_upload(col("published_at"), col("fetched_at"))
    kpi_df = videos.withColumns(
        {
            "days_since": days,
            "engagement_rate": metrics.engagement_rate(likes, comments, views),
            "idr": metrics.interaction_depth(comments, likes),
            "vii": metrics.virality_index(likes, comments, views),
            "vvi": metrics.view_velocity(views, days),
        }
    )
    has_overflow = (
        isnull("engagement_rate") | isnull("idr") | isnull("vii") | isnull("vvi")
    )
    return flag_invalid_rows(
        kpi_df, {KPI_OVERFLOW: has_overflow}, struct("video_id", views, likes, comments)
    )


def read_videos_with_metrics(video_pages: DataFrame) -> DataFrame:
    """Return one row per crawl and video, with all crawl-derived columns of the videos table."""
    return with_kpis(with_durations(read_videos(video_pages)))


def video_tags(videos: DataFrame) -> DataFrame:
    """Explode each crawled video's cleaned, distinct tags into one row per tag."""
    return videos.select(
        "crawl_id", "video_id", explode(clean_tags(col("tags"))).alias("tag"), *ARRIVAL
    )


def validate_tags(tags: DataFrame) -> DataFrame:
    """Flag tags that are too long to store."""
    return flag_invalid_rows(
        tags, {LONG_TAG: _exceeds_max_length("tag")}, struct("video_id", "tag")
    )


def _validate_comments(items: DataFrame) -> DataFrame:
    """Parse and validate comments. A missing id is not a crawl error, so the comment is dropped, not quarantined."""
    comment = col("item.snippet.topLevelComment.snippet")
    typed_df = items.filter("item.id IS NOT NULL OR reason IS NOT NULL").withColumns(
        {
            "comment_id": col("item.id"),
            "comment_text": coalesce(comment.textOriginal, lit("")),
            "comment_likes": parse_counter(comment.likeCount, "int"),
            "published_at": parse_instant(comment.publishedAt),
        }
    )
    rules = {
        "long_id": _exceeds_max_length("comment_id"),
        "bad_time": isnull("published_at"),
        "bad_counter": isnull("comment_likes"),
    }
    return flag_invalid_rows(typed_df, rules, col("item")).drop("item")


def extract_comment_items(comment_pages: DataFrame) -> DataFrame:
    """Extract and validate all comment items, with no cap. Supports streaming DataFrames."""
    return _validate_comments(
        _explode_items(_parse_responses(comment_pages, COMMENT_ITEM))
    )


def read_comments(
    comment_pages: DataFrame, cap: int = DEFAULT_CRAWL_LIMITS.comments_per_video
) -> DataFrame:
    """Return the first `cap` comments per crawl and video, with their `rank`."""
    return read_parsed_comments(parse_pages(comment_pages, COMMENT_ITEM), cap)


def read_persisted_comments(
    comment_pages: DataFrame, cap: int = DEFAULT_CRAWL_LIMITS.comments_per_video
) -> DataFrame:
    """Like `read_comments`, for file-backed pages. Most listings have one page and are ranked without a shuffle."""
    single_page_df, multi_page_df = split_by_key_uniqueness(
        comment_pages, ["crawl_id", "video_id"]
    )
    ranked_df = _explode_items(
        _parse_responses(single_page_df, COMMENT_ITEM)
    ).withColumn("rank", col("position") + 1)
    return _validate_comments(ranked_df.filter(f"rank <= {cap}")).unionByName(
        read_comments(multi_page_df, cap)
    )


def read_parsed_comments(
    parsed_pages: DataFrame, cap: int = DEFAULT_CRAWL_LIMITS.comments_per_video
) -> DataFrame:
    """Like `read_comments`, for pages that are already parsed."""
    return _validate_comments(
        _limit_listing_items(_drop_error_responses(parsed_pages), "video_id", cap)
    )
