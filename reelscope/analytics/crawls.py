"""Crawl history analyses that the stored tables cannot provide: failed fetches, stale tags and observed growth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    lit,
    try_divide,
    unix_micros,
    when,
)

from reelscope.functions.dates import MICROS_PER_DAY, micros_between
from reelscope.functions.text import clean_tags, has_text
from reelscope.operators.extraction import ARRIVAL, read_parsed_comments, get_valid_rows
from reelscope.operators.joins import join_summary
from reelscope.operators.ordered import OrderedGroups
from reelscope.operators.ranking import get_latest_rows
from reelscope.sources.pages import COMMENT_ITEM, comments_disabled, parse_pages
from reelscope.sources.scratch import truncate_lineage, materialize


def find_comment_crawl_gaps(
    listed_videos: DataFrame, comment_pages: DataFrame
) -> DataFrame:
    """Return the comment fetch outcome and fetched comment count for each video listed in each crawl."""
    fetch_keys = ["crawl_id", "video_id"]
    outcome = (
        when(~col("readable"), "unreadable")
        .when(comments_disabled(), "disabled")
        .when(isnotnull("error"), "failed")
        .when(has_text(col("next_page_token")), "more")
        .otherwise("complete")
    )
    # Materialize so pages are parsed once for both the outcomes and the counts. Neither needs the raw body.
    parsed_pages = materialize(
        parse_pages(comment_pages, COMMENT_ITEM).withColumn("body", lit(""))
    )
    last_pages = get_latest_rows(
        parsed_pages.withColumn("outcome", outcome),
        fetch_keys,
        ["page_no", "fetched_at", "page_id"],
    )
    comments = get_valid_rows(read_parsed_comments(parsed_pages))
    counts = comments.groupBy(*fetch_keys).agg(
        count_distinct("comment_id").alias("comment_rows")
    )
    return (
        listed_videos.select(*fetch_keys)
        .distinct()
        .join(last_pages, fetch_keys, "left")
        .join(counts, fetch_keys, "left")
        .select(*fetch_keys, "outcome", "comment_rows")
        .fillna({"outcome": "missing", "comment_rows": 0})
    )


def find_stale_tags(tags: DataFrame, crawled_videos: DataFrame) -> DataFrame:
    """Return stored tags that are missing from their video's latest crawl."""
    latest_videos = get_latest_rows(crawled_videos, ["video_id"], ARRIVAL)
    current_tags = latest_videos.select(
        "video_id", clean_tags(col("tags")).alias("current"), "fetched_at"
    )
    stale_tags = join_summary(tags, current_tags, "video_id").filter(
        "NOT array_contains(current, tag)"
    )
    return stale_tags.selectExpr(
        "video_id", "tag", "fetched_at AS checked_at"
    ).distinct()


def compute_view_growth(crawled_videos: DataFrame) -> DataFrame:
    """Compute each video's change in views, likes and comments between consecutive crawls."""
    snapshot_cols = ["fetched_at", "views", "likes", "comments_count"]
    snapshots = truncate_lineage(
        crawled_videos.select("video_id", "crawl_id", *snapshot_cols)
    )
    ordered_snapshots = OrderedGroups(
        snapshots, ["video_id"], unix_micros("fetched_at"), "crawl_id"
    )
    deltas = (
        ordered_snapshots.with_previous(snapshot_cols, "previous")
        .filter("previous IS NOT NULL")
        .selectExpr(
            "video_id",
            "crawl_id",
            "fetched_at",
            "previous.fetched_at AS previous_at",
            "views",
            "views - previous.views AS views_gained",
            "likes - previous.likes AS likes_gained",
            "bigint(comments_count - previous.comments_count) AS comments_gained",
        )
    )
    elapsed_days = micros_between("previous_at", "fetched_at") / MICROS_PER_DAY
    return deltas.withColumn("views_per_day", try_divide("views_gained", elapsed_days))
