"""Helpers for building small test tables and raw API pages."""

import datetime
import json
import os
import random
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelscope import schemas
from reelscope.schemas import TableSpec

SIDE_INPUTS = (
    schemas.SCORE_UPDATES,
    schemas.REMOVAL_REQUESTS,
    schemas.LEXICON,
    schemas.DASHBOARD_FILTERS,
)
ALL_TABLES = (*schemas.STORED_TABLES, *schemas.PAGE_TABLES, *SIDE_INPUTS)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "decimal(3,1)": pa.decimal128(3, 1),
    "decimal(6,4)": pa.decimal128(6, 4),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(10,4)": pa.decimal128(10, 4),
}


def parse_utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def _coerce_value(value, data_type: str):
    """Convert strings to timestamps or dates, and numbers to decimals, according to the column type."""
    if value is not None and data_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and data_type in ("timestamp", "date"):
        return (
            parse_utc_timestamp(value)
            if data_type == "timestamp"
            else datetime.date.fromisoformat(value)
        )
    return value


def arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of `spec`, filling missing columns with nulls."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in spec.columns.items()
    )
    typed_rows = [
        {name: _coerce_value(value, spec.columns[name]) for name, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def create_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(spec, rows))


def columns(spark: SparkSession, **values: list) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def write_data_folder(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Tables not given in `rows` are empty."""
    folder.mkdir(exist_ok=True)
    for spec in ALL_TABLES:
        pq.write_table(
            arrow_table(spec, rows.get(spec.name, [])), folder / f"{spec.name}.parquet"
        )
    return str(folder)


def append_file(folder: Path, spec: TableSpec, rows: list[dict]) -> None:
    """Append a file to a table atomically, so that a running stream never reads a partial file."""
    table_dir = folder / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(spec, rows), folder / "arriving")
    (folder / "arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def corrupt_file(file: Path, column: str | None = None) -> None:
    """Corrupt a file or one of its columns, preserving its size and mtime, so that any job reading it fails."""
    file_stat = file.stat()
    content = bytearray(file.read_bytes())
    start, size = 0, len(content)
    if column:
        footer = pq.read_metadata(file)
        chunk = footer.row_group(0).column(footer.schema.names.index(column))
        start = chunk.dictionary_page_offset or chunk.data_page_offset
        size = chunk.total_compressed_size
    content[start : start + size] = b"\xff" * size
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def collect_tuples(rows: DataFrame, *names: str) -> list[tuple]:
    """Collect rows as tuples in their existing order, with decimals as floats and timestamps in UTC."""
    table = rows.select(*(names or ["*"])).toArrow()
    values = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in values
    ]


def bag(rows: DataFrame, *names: str) -> list[tuple]:
    """Collect rows like `collect_tuples`, then sort them with nulls first."""
    return sorted(
        collect_tuples(rows, *names),
        key=lambda row: [(value is not None, value) for value in row],
    )


def incompressible_text(seed: int, length: int) -> str:
    """Generate text that a shuffle cannot compress, so that shuffle bytes show how many times it was sent."""
    return random.Random(seed).randbytes(length // 2).hex()


def channel(channel_id: str, name: str | None = None, **fields) -> dict:
    return {"channel_id": channel_id, "channel_name": name or channel_id, **fields}


def video(
    video_id: str, channel_id: str = "A", published_at="2024-01-01", **fields
) -> dict:
    return {
        "video_id": video_id,
        "channel_id": channel_id,
        "title": video_id,
        "published_at": published_at,
        **fields,
    }


def comment(
    comment_id: str,
    video_id: str = "v",
    text: str | None = None,
    score=None,
    label=None,
    **fields,
) -> dict:
    base_fields = {
        "comment_text": text,
        "sentiment_compound": score,
        "sentiment_label": label,
    }
    return {"comment_id": comment_id, "video_id": video_id, **base_fields, **fields}


def tag_rows(**tags_by_video: Iterable[str]) -> list[dict]:
    return [
        {"video_id": video_id, "tag": tag}
        for video_id, tags in tags_by_video.items()
        for tag in tags
    ]


def page(
    page_id: int, body, crawl_id: int = 1, fetched_at="2024-07-01", **request
) -> dict:
    """Build a raw API page row. `body` is a list of items, a full response, or raw text."""
    response = {"items": body} if isinstance(body, list) else body
    text = json.dumps(response) if isinstance(response, dict) else response
    return {
        "page_id": page_id,
        "crawl_id": crawl_id,
        "fetched_at": fetched_at,
        "body": text,
        **request,
    }


def error(code: int, reason: str = "backendError") -> dict:
    return {"error": {"code": code, "errors": [{"reason": reason}]}}


def channel_item(channel_id, title="A channel", playlist_id=None, **statistics) -> dict:
    details = {"relatedPlaylists": {"uploads": playlist_id or f"uploads-{channel_id}"}}
    return {
        "id": channel_id,
        "snippet": {"title": title},
        "statistics": statistics,
        "contentDetails": details,
    }


def upload_item(video_id) -> dict:
    return {"contentDetails": {"videoId": video_id}}


def video_item(
    video_id,
    title="A video",
    published="2024-06-01T00:00:00Z",
    tags=None,
    duration=None,
    **statistics,
):
    snippet = {"title": title, "publishedAt": published, "tags": tags}
    return {
        "id": video_id,
        "snippet": snippet,
        "statistics": statistics,
        "contentDetails": {"duration": duration},
    }


def comment_item(
    comment_id, text="fine", likes=None, published="2024-06-02T00:00:00Z"
) -> dict:
    snippet = {"textOriginal": text, "likeCount": likes, "publishedAt": published}
    return {"id": comment_id, "snippet": {"topLevelComment": {"snippet": snippet}}}


# Synthetic lexicon; the values do not come from any published one.
LEXICON_ROWS = [
    *(
        {"token": token, "valence": valence, "kind": "word"}
        for token, valence in {
            "great": 3.0,
            "good": 2.0,
            "fine": 0.1,
            "okay": 0.2,
            "meh": -0.3,
            "bad": -2.0,
            "terrible": -3.0,
            "plain": 0.0,
            "unrated": None,
            "отлично": 2.5,
        }.items()
    ),
    {"token": "really", "kind": "booster"},
    {"token": "slightly", "kind": "dampener"},
    {"token": "not", "kind": "negator"},
    {"token": "isn't", "kind": "negator"},
]
