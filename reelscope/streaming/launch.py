"""Launch streams by name against the tables in a data directory."""

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelscope.schemas import (
    COMMENT_PAGES,
    COMMENTS,
    LEXICON,
    SCORE_UPDATES,
    TAGS,
    UPLOAD_PAGES,
    VIDEO_PAGES,
    VIDEOS,
    TableSpec,
)
from reelscope.sources.files import Location
from reelscope.sources.folder import DataFolder
from reelscope.sources.store import Store
from reelscope.streaming import sentiment, summaries, videos
from reelscope.streaming.sinks import QUARANTINED, KeyedTable


class MovedInputError(RuntimeError):
    """A stream was resumed after the location of one of its input tables changed."""


class StreamSpec(NamedTuple):
    """A stream's start function, its streaming and static inputs, and its upsert target, if any."""

    start: Callable[..., StreamingQuery]
    streamed: list[TableSpec]
    static: list[TableSpec]
    upserted: KeyedTable | None = None


STREAMS = {
    "video_upsert": StreamSpec(
        videos.start_video_upsert, [VIDEO_PAGES], [VIDEOS], videos.CURRENT_VIDEOS
    ),
    "new_tags": StreamSpec(
        videos.start_new_tags, [VIDEO_PAGES], [TAGS], videos.NEW_TAGS
    ),
    "upload_details": StreamSpec(
        videos.start_upload_details, [UPLOAD_PAGES, VIDEO_PAGES], []
    ),
    "comment_scoring": StreamSpec(
        sentiment.start_comment_scoring,
        [COMMENT_PAGES],
        [LEXICON],
        sentiment.SCORED_COMMENTS,
    ),
    "video_sentiment": StreamSpec(
        sentiment.start_video_sentiment,
        [SCORE_UPDATES],
        [COMMENTS, VIDEOS],
        sentiment.VIDEO_MEANS,
    ),
    "daily_sentiment": StreamSpec(
        summaries.start_daily_sentiment, [COMMENTS], [VIDEOS], summaries.DAILY_SENTIMENT
    ),
    "weekly_velocity": StreamSpec(
        summaries.start_weekly_velocity, [VIDEOS], [], summaries.WEEKLY_VELOCITY
    ),
    "crawl_health": StreamSpec(
        summaries.start_crawl_health, [COMMENT_PAGES], [], summaries.CRAWL_HEALTH
    ),
}


def _pin_input_locations(
    data_folder: DataFolder, inputs: list[TableSpec], output_dir: str
) -> None:
    """Record a stream's input paths on first start, and raise `MovedInputError` if they differ on resume.

    Republishing a table rewrites all its rows to new files. The checkpoint would treat them as new data,
    and aggregates initialized from a static table would no longer match that table.
    """
    current_paths = {spec.name: data_folder.locations(spec) for spec in inputs}
    inputs_file = Location(data_folder.spark, f"{output_dir}/inputs")
    if not inputs_file.exists():
        temp_file = Location(
            data_folder.spark, f"{output_dir}/{uuid.uuid4().hex}.draft"
        )
        temp_file.create_text(json.dumps(current_paths, indent=2))
        temp_file.move_to(inputs_file)
    for name, paths in json.loads(inputs_file.read_text()).items():
        if paths != current_paths.get(name):
            raise MovedInputError(
                f"The stream in {output_dir} has read {name} from {', '.join(paths)}, which is no longer current. "
                "Start it in a new output folder to rebuild its result."
            )


def start_stream(
    spark: SparkSession,
    stream: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    data_folder = DataFolder(spark, data_dir)
    spec = STREAMS[stream]
    _pin_input_locations(data_folder, spec.streamed + spec.static, output_dir)
    return spec.start(
        *map(data_folder.stream, spec.streamed),
        *map(data_folder.read, spec.static),
        output_dir,
        interval,
    )


def run_stream(
    spark: SparkSession,
    stream: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> Store:
    """Start or resume a stream and block until it catches up or, if `interval` is set, until it is stopped.

    Pending changes are then compacted, leaving a plain table that any Parquet reader can use.
    """
    start_stream(spark, stream, data_dir, output_dir, interval).awaitTermination()
    store = Store.open(spark, output_dir)
    target_table = STREAMS[stream].upserted
    return QUARANTINED.fold(target_table.fold(store)) if target_table else store
