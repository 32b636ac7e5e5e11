"""Streams that process incoming video and upload pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from reelscope.functions.dates import MICROS_PER_HOUR, hour_start, micros_between
from reelscope.operators import extraction
from reelscope.operators.extraction import ARRIVAL, KPI_OVERFLOW, get_valid_rows
from reelscope.operators.merge import upsert
from reelscope.operators.ranking import get_latest_rows
from reelscope.schemas import TAGS, VIDEO_PAGES, VIDEOS, TableSpec
from reelscope.sources.pages import ID_ONLY_ITEM, UPLOAD_ITEM, parse_pages
from reelscope.sources.scratch import materialize
from reelscope.sources.store import Store
from reelscope.streaming.copies import deduplicate_pages
from reelscope.streaming.lookups import LookupTable, SlotPartitioner
from reelscope.streaming.sinks import (
    QUARANTINED,
    Changes,
    KeyedTable,
    start_append_stream,
    start_upsert_stream,
)

CURRENT_VIDEOS = KeyedTable(VIDEOS)
NEW_TAGS = KeyedTable(
    TableSpec("new_tags", TAGS.columns, key=TAGS.key),
    slots=SlotPartitioner(("video_id",)),
)
UPLOAD_DETAILS = TableSpec(
    "upload_details",
    {
        "video_id": "string",
        "upload_page_id": "bigint",
        "video_page_id": "bigint",
        "crawl_id": "bigint",
        "playlist_id": "string",
        "channel_id": "string",
    },
)

# Salt values per join side. Each (crawl, video, hour) join key is spread over an N x N grid of tasks.
JOIN_GRID_SIZE = 2

# The latest record per crawl and video.
_CRAWLED_VIDEOS = KeyedTable(
    TableSpec(
        "crawled_videos",
        {
            "crawl_id": "bigint",
            **{
                name: VIDEOS.columns[name]
                for name in ("video_id", "channel_id", *VIDEOS.refreshed)
            },
            **extraction.ARRIVAL_COLUMNS,
            "reason": "string",
        },
        key=("crawl_id", "video_id"),
    ),
    recency=ARRIVAL,
    slots=SlotPartitioner(("video_id",)),
)


def start_video_upsert(
    video_pages: DataFrame,
    videos: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert into `CURRENT_VIDEOS`, initialized from the static `videos`, to match a batch load of all pages so far.

    An item whose KPIs overflow also invalidates its crawl's earlier records for that video. The video then falls
    back to another crawl or its stored row, or is deleted, which is why the latest record per crawl is retained.
    """
    CURRENT_VIDEOS.start_from(videos, output_dir)
    video_lookup = LookupTable("stored_videos", videos, "video_id", output_dir)

    def compute_changes(pages: DataFrame, store: Store) -> Changes:
        items = materialize(extraction.read_videos_with_metrics(pages))
        updates = items.filter(f"reason IS NULL OR reason = '{KPI_OVERFLOW}'").select(
            *_CRAWLED_VIDEOS.spec.columns
        )
        affected_ids = updates.select("video_id").distinct()
        crawl_records = _CRAWLED_VIDEOS.read(store, only=affected_ids).unionByName(
            updates
        )
        latest_per_crawl = get_valid_rows(
            get_latest_rows(crawl_records, _CRAWLED_VIDEOS.spec.key, ARRIVAL)
        )
        merged = upsert(
            video_lookup.matching(affected_ids), latest_per_crawl, VIDEOS, ARRIVAL
        )
        return {
            CURRENT_VIDEOS: affected_ids.join(merged, "video_id", "left").withColumn(
                "deleted", isnull("outcome")
            ),
            _CRAWLED_VIDEOS: updates,
            QUARANTINED: extraction.get_quarantined_rows(items, VIDEO_PAGES),
        }

    return start_upsert_stream(video_pages, compute_changes, output_dir, interval)


def start_new_tags(
    video_pages: DataFrame,
    tags: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to `NEW_TAGS` the distinct (video, tag) pairs that are missing from the static `tags`."""
    tag_lookup = LookupTable("stored_tags", tags, "video_id", output_dir)

    def compute_changes(pages: DataFrame, store: Store) -> Changes:
        crawled_tags = extraction.video_tags(
            get_valid_rows(extraction.extract_video_items(pages))
        )
        pairs = materialize(
            get_valid_rows(extraction.validate_tags(crawled_tags))
            .select(*TAGS.key)
            .distinct()
        )
        existing_pairs = tag_lookup.matching(pairs).unionByName(
            NEW_TAGS.read(store, only=pairs)
        )
        return {NEW_TAGS: pairs.join(existing_pairs, pairs.columns, "left_anti")}

    return start_upsert_stream(video_pages, compute_changes, output_dir, interval)


def _extract_video_ids(
    pages: DataFrame, item_schema: str, id_path: str, owner_column: str
) -> DataFrame:
    """Return one row per page and video. Pages are deduplicated before the explode to avoid per-video state."""
    video_ids = array_distinct(array_compact(f"items.{id_path}")).alias("video_id")
    responses = parse_pages(pages, item_schema).filter("error IS NULL")
    unique_pages = deduplicate_pages(
        responses.select("page_id", "crawl_id", owner_column, "fetched_at", video_ids)
    )
    return unique_pages.withColumn("video_id", explode("video_id"))


def _with_grid_salt(
    df: DataFrame, page_id_column: str, salt_column: str, replica_column: str
) -> DataFrame:
    """Salt each row by page ID on one grid axis and replicate it across all salt values on the other."""
    salted = df.withColumn(
        salt_column, pmod(xxhash64(page_id_column), lit(JOIN_GRID_SIZE)).cast("int")
    )
    return salted.withColumn(replica_column, explode(lit(list(range(JOIN_GRID_SIZE)))))


def start_upload_details(
    upload_pages: DataFrame,
    video_pages: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each listed video to its detail pages fetched within the next hour, and append to `UPLOAD_DETAILS`."""
    listings = _extract_video_ids(
        upload_pages, UPLOAD_ITEM, "contentDetails.videoId", "playlist_id"
    ).selectExpr(
        "crawl_id",
        "video_id",
        "page_id AS upload_page_id",
        "playlist_id",
        "fetched_at AS listed_at",
    )
    details = _extract_video_ids(
        video_pages, ID_ONLY_ITEM, "id", "channel_id"
    ).selectExpr(
        "crawl_id",
        "video_id",
        "page_id AS video_page_id",
        "channel_id",
        "fetched_at AS detailed_at",
    )
    # Add the clock hour to the join key to limit fan-out for videos that appear in many pages: each listing is
    # compared only with details from the same hour and the next.
    candidate_hours = array(
        hour_start("listed_at"), hour_start("listed_at") + expr("INTERVAL 1 HOUR")
    )
    listings = listings.withColumn("hour", explode(candidate_hours))
    details = details.withColumn("hour", hour_start("detailed_at"))
    within_one_hour = micros_between("listed_at", "detailed_at").between(
        0, MICROS_PER_HOUR
    )
    listings = _with_grid_salt(listings, "upload_page_id", "grid_row", "grid_column")
    details = _with_grid_salt(details, "video_page_id", "grid_column", "grid_row")
    matches = listings.join(
        details, ["crawl_id", "video_id", "hour", "grid_row", "grid_column"]
    ).filter(within_one_hour)
    return start_append_stream(matches, UPLOAD_DETAILS, output_dir, interval)
