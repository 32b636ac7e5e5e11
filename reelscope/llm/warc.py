"""Read and write web pages as Zstandard WARC archives with deduplicated payloads.

    <folder>/archives/*.warc.zst    archive files; see `warc_format`
    <folder>/manifest/              Parquet, one row per archive: file, records, bytes

Tasks stream archives to and from a PyArrow-compatible file system shared by all executors. Each task attempt
writes to unique file names, and Spark commits the manifest rows of only one attempt, so orphaned files from a lost
executor are never read.
"""

import datetime
import hashlib
import io
import string
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelscope.llm.arrays import SLICE_BYTES, SLICE_ROWS, iter_bounded_slices
from reelscope.llm.documents import sanitize_text
from reelscope.llm.warc_format import (
    ArchiveReader,
    Record,
    base32_digest,
    format_record,
    start_archive,
)
from reelscope.llm.workers import resolve_arrow_path, ship_library
from reelscope.operators.joins import join_summary
from reelscope.operators.keyset import KeySet
from reelscope.sources.files import Location
from reelscope.sources.scratch import materialize, scratch_scope

ARCHIVE_BYTES = 10**9
RESPONSE, REVISIT = "response", "revisit"
NO_ORIGINAL = "no_original"

_PLACEHOLDER_URL = "about:blank"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The dictionary is trained on prefixes of an archive's first records. It only affects the compression ratio.
_TRAINING_BYTES, _SAMPLE_BYTES = 2**20, 2**14

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "frame_bytes": pa.int64(),
        "problem": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
# WARC header fields that populate the columns `page_id` through `refers_to_record`.
_OUTPUT_HEADER_FIELDS = (
    "page-id",
    "warc-target-uri",
    "warc-date",
    "warc-type",
    "warc-record-id",
    "warc-refers-to",
)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per page: a response with its `payload`, or a revisit referencing its `original`.

    Duplicates are detected by digest. The only payloads shuffled are the originals (one per duplicate group) and
    any Bloom filter false positives.
    """
    payload = sanitize_text("html").cast("binary").alias("payload")
    rows = pages.select(
        col("page_id").cast("long"), sanitize_text("url").alias("url"), payload
    )
    digests = {"content": unhex(sha2("payload", 256)), "sha1": unhex(sha1("payload"))}
    rows = rows.withColumns({**digests, "payload_bytes": octet_length("payload")})
    eligible = rows.filter(col("payload_bytes") >= min_revisit_bytes).drop("payload")
    indexed = materialize(eligible.withColumn("row", monotonically_increasing_id()))
    original = F.max(struct("page_id", "url", "row")).alias("original")
    duplicates = (
        indexed.groupBy("content")
        .agg(original, count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    originals = materialize(
        duplicates.withColumn(
            "original", col("original").withField("record_id", expr("uuid()"))
        )
    )

    content_keys = KeySet.of(originals, ["content"])
    page = struct("content", "page_id", "url").alias("page")
    page_keys = KeySet.of(
        originals.select("content", "original.*").select(page, "record_id"), ["page"]
    )
    revisit_targets = (
        page_keys.with_values(rows.select("*", page), "inner")
        .drop("page")
        .dropDuplicates(["content"])
    )
    revisits = (
        content_keys.with_values(indexed, "inner")
        .filter("row != original.row")
        .withColumn("payload", lit(b""))
    )
    responses = content_keys.others(rows).unionByName(
        revisit_targets, allowMissingColumns=True
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop(
        "content", "row"
    )


def _encode_header_url(url: str) -> str:
    return quote(url, safe=string.punctuation) or _PLACEHOLDER_URL


def _format_page(page: dict, date: str) -> bytes:
    original = page["original"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<urn:uuid:{page['record_id'] or uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base32_digest(page['sha1'])}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<urn:uuid:{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _encode_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % page["payload_bytes"] + page["payload"]
    )


def _take_until_size(records: Iterator[bytes], remaining_bytes: int) -> list[bytes]:
    buffered = []
    while remaining_bytes > 0 and (record := next(records, None)):
        buffered.append(record)
        remaining_bytes -= len(record)
    return buffered


def _write_archives(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_arrow_path(f"{folder}/archives")
    pages = (
        page
        for batch in batches
        for chunk in iter_bounded_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    records = (_format_page(page, date) for page in pages)
    while training_records := _take_until_size(
        records, min(_TRAINING_BYTES, archive_bytes)
    ):
        filename = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.warc.zst"
        dictionary_frame, compressor = start_archive(
            [record[:_SAMPLE_BYTES] for record in training_records]
        )
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            bytes_written = stream.write(dictionary_frame)
            for record_count, record in enumerate(chain(training_records, records), 1):
                bytes_written += stream.write(compressor.compress(record))
                if bytes_written >= archive_bytes and record_count >= len(
                    training_records
                ):
                    break
        yield pa.record_batch(
            {"file": [filename], "records": [record_count], "bytes": [bytes_written]}
        )


@scratch_scope()
def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime.datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new `folder`. `captured_at` defaults to now.

    The payload is the full HTML in UTF-8, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the largest id becomes the response and the rest become revisits. Null ids sort lowest, ties go to
    the larger URL, and only one of any duplicate rows is the response. URLs are percent-encoded as needed for headers,
    and a missing URL becomes `about:blank`. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    folder = str(Location(spark, str(folder)))
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds archives")
    ship_library(spark)
    date = f"{(captured_at or datetime.datetime.now()).astimezone(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(_write_archives, folder, date, archive_bytes)
    manifest = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write, "file string, records long, bytes long"
    )
    manifest.write.parquet(f"{folder}/manifest")


def _record_to_row(archive: str, record: Record, with_payload: bool) -> tuple:
    """Convert a record to a row. The digest is computed from the payload, or read from the header for a revisit."""
    if record.payload is None:
        algorithm, _, declared_digest = (
            record.fields.get("warc-payload-digest", "").upper().partition(":")
        )
        payload_info = (
            (
                declared_digest
                if algorithm == "SHA1" and len(declared_digest) == 32
                else None
            ),
            None,
        )
    else:
        payload_info = (
            base32_digest(hashlib.sha1(record.payload).digest()),
            len(record.payload),
        )
    frame_info = (archive, record.offset, record.size, record.problem)
    return (
        *frame_info,
        *map(record.fields.get, _OUTPUT_HEADER_FIELDS),
        *payload_info,
        record.payload if with_payload else None,
    )


def _iter_record_rows(ranges: Iterable[dict], with_payloads: bool) -> Iterator[tuple]:
    for archive, archive_ranges in groupby(ranges, itemgetter("archive")):
        fs, path = resolve_arrow_path(archive)
        with io.BufferedReader(fs.open_input_file(path), SLICE_BYTES // 4) as file:
            reader = ArchiveReader(file)
            for record in chain.from_iterable(
                reader.records(span["start"], span["stop"]) for span in archive_ranges
            ):
                yield _record_to_row(archive, record, with_payloads)


def _read_ranges(
    with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in _iter_record_rows(
        (span for batch in batches for span in batch.to_pylist()), with_payloads
    ):
        rows.append(row)
        buffered_bytes += len(row[-1] or b"")
        if buffered_bytes >= SLICE_BYTES or len(rows) >= SLICE_ROWS:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=_RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=_RECORD_SCHEMA)


def _read_records(ranges: DataFrame, with_payloads: bool) -> DataFrame:
    ship_library(ranges.sparkSession)
    records = ranges.mapInArrow(
        partial(_read_ranges, with_payloads), from_arrow_schema(_RECORD_SCHEMA)
    )
    casts = {
        "page_id": col("page_id").try_cast("long"),
        "captured_at": col("captured_at").try_cast("timestamp"),
    }
    return records.withColumns(casts)


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the archives listed in a folder's manifest, or all of its `*.warc.zst` files if there is no manifest.

    Each archive is streamed by one task. Rows hold the record's location (`archive`, `offset`, `frame_bytes`), main
    header fields, and payload length, base32 SHA-1 and bytes. Checksums, headers, lengths and digests are all
    validated. An invalid record produces a row with only its location and a `problem`, and reading continues.
    """
    folder = str(Location(spark, str(folder)))
    if Location(spark, f"{folder}/manifest").exists():
        archive_path = concat(lit(f"{folder}/archives/"), "file").alias("path")
        files = spark.read.parquet(f"{folder}/manifest").select(
            archive_path, col("bytes").alias("length")
        )
    else:
        files = spark.read.load(
            folder, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
        )
    ranges = files.selectExpr("path AS archive", "0L AS start", "length AS stop")
    return _read_records(
        ranges.repartitionByRange(max(ranges.count(), 1), "archive"), with_payloads
    )


def fetch_records(locations: DataFrame) -> DataFrame:
    """Fetch records with payloads by `archive` and `offset` from a previous read, without decoding other records."""
    ranges = locations.selectExpr("archive", "offset AS start", "offset + 1 AS stop")
    return _read_records(
        ranges.repartitionByRange("archive", "start").sortWithinPartitions(
            "archive", "start"
        ),
        True,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits in materialized `records` to their responses for the payload length and page id (`refers_to`).

    Revisits with a missing response or a digest mismatch get the problem `no_original`. Other rows pass through.
    """
    revisits, non_revisits = (
        records.filter(col("record_type").eqNullSafe(REVISIT) == flag)
        for flag in (True, False)
    )
    response_metadata = F.max(
        struct("page_id", "payload_bytes", "payload_digest")
    ).alias("response")
    responses = non_revisits.groupBy(col("record_id").alias("refers_to_record")).agg(
        response_metadata
    )
    response_digest = col("response.payload_digest")
    matched_response = when(
        coalesce("payload_digest", response_digest) == response_digest, col("response")
    )
    resolved = join_summary(
        revisits, responses, "refers_to_record", "left"
    ).withColumns(
        {
            "problem": when(matched_response.isNull(), NO_ORIGINAL),
            "payload_digest": coalesce("payload_digest", response_digest),
            "payload_bytes": matched_response["payload_bytes"],
            "refers_to": matched_response["page_id"],
        }
    )
    return non_revisits.unionByName(resolved.drop("response"), allowMissingColumns=True)
