"""Tests for WARC round trips, independent decoding and corruption handling. All pages are synthetic."""

import base64
import datetime
import hashlib
import io
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql.functions import lit

from reelscope.llm import queries, warc, warc_format
from reelscope.llm.warc_format import ArchiveReader, format_record, start_archive
from reelscope.sources.scratch import materialize
from tests.build import bag
from tests.llm import corpus

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
WARC_LIKE_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
EDGE_CASE_PAGES = [
    *(
        (i, f"http://example.com/{i}", text)
        for i, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ),
    *((i, None, "<p>one of many copies</p>") for i in range(200, 240)),
    *[(100, "http://example.com/twice", "the very same row")] * 2,
    (101, "http://example.com/é x\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (None, "", "x"),
    (None, None, "without an id"),
    (-(2**63), "http://example.com/low", "at either end"),
    (2**63 - 1, "http://example.com/high", "at either end"),
]
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "problem",
)


def create_pages_df(spark, rows):
    row_dicts = [dict(zip(PAGE_SCHEMA.names, row, strict=True)) for row in rows]
    pages_df = spark.createDataFrame(pa.Table.from_pylist(row_dicts, PAGE_SCHEMA))
    conflicting_columns = dict.fromkeys(
        ("payload", "content", "original", "row", "record_id", "sha1"), lit(0.5)
    )
    return corpus.with_conflicting_columns(pages_df.repartition(3)).withColumns(
        conflicting_columns
    )


def expected_summary(rows, min_revisit_bytes: int = 0) -> list[tuple]:
    page_id_by_payload, summary = {}, []
    for page_id, _, html in reversed(corpus.ordered(rows)):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", page_id_by_payload[payload])
            if payload in page_id_by_payload
            else ("response", None)
        )
        summary.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
                None,
            )
        )
        if len(payload) >= min_revisit_bytes:
            page_id_by_payload.setdefault(payload, page_id)
    return corpus.ordered(summary)


@pytest.mark.parametrize(
    ("min_revisit_bytes", "broadcast_bytes"), [(0, 2**20), (17, 0)]
)
def test_edge_case_pages_round_trip(
    spark, tmp_path, monkeypatch, min_revisit_bytes, broadcast_bytes
):
    monkeypatch.setattr("reelscope.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    output_dir = tmp_path / "a crawl"
    captured_at = datetime.datetime(2024, 7, 1, 9, 30, tzinfo=datetime.UTC)
    warc.write_warc(
        create_pages_df(spark, EDGE_CASE_PAGES),
        output_dir,
        min_revisit_bytes,
        captured_at,
        archive_bytes=3000,
    )
    (output_dir / "archives" / "left-by-a-lost-task.warc.zst").write_bytes(
        b"half an archive"
    )
    records_df = materialize(warc.read_warc(spark, output_dir))
    assert bag(warc.resolve_revisits(records_df), *SUMMARY_COLUMNS) == expected_summary(
        EDGE_CASE_PAGES, min_revisit_bytes
    )
    assert set(bag(records_df, "payload")) == {
        (None,),
        *(((html or "").encode(),) for _, _, html in EDGE_CASE_PAGES),
    }
    assert set(bag(records_df, "captured_at")) == {(captured_at,)}
    assert len(set(bag(records_df, "record_id"))) == len(EDGE_CASE_PAGES)
    urls = dict(bag(records_df, "page_id", "url"))
    assert (urls[101], urls[200]) == (
        "http://example.com/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
        "about:blank",
    )
    subset_df = records_df.filter("page_id IN (4, 9, 16, 201)")
    assert bag(warc.fetch_records(subset_df)) == bag(subset_df)
    orphans_df = warc.resolve_revisits(records_df.filter("page_id BETWEEN 200 AND 238"))
    assert set(bag(orphans_df, "problem", "refers_to")) == {(warc.NO_ORIGINAL, None)}


def test_empty_input_writes_no_records_and_overwrite_is_rejected(spark, tmp_path):
    warc.write_warc(create_pages_df(spark, []), tmp_path)
    assert warc.resolve_revisits(warc.read_warc(spark, tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_warc(create_pages_df(spark, []), tmp_path)


def test_archived_pages_query_returns_all_sample_pages(spark, sample_dir):
    pages = pq.read_table(
        f"{sample_dir}/pages.parquet", columns=PAGE_SCHEMA.names
    ).to_pylist()
    assert bag(queries.archived_pages(spark, sample_dir)) == expected_summary(
        tuple(page.values()) for page in pages
    )


def build_warc_record(record_id: int, **changed: str | None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:example:{record_id}>",
        "WARC-Date": "2024-07-01T00:00:00Z",
        "WARC-Target-URI": "http://example.com/",
    }
    return format_record(
        fields | changed, corpus.generate_text(random.Random(record_id), 3).encode()
    )


def build_archive_frames(records: list[bytes]) -> list[bytes]:
    dictionary_frame, compressor = start_archive(records)
    return [dictionary_frame, *map(compressor.compress, records)]


def read_record_outcomes(*frames: bytes) -> list[str]:
    reader = ArchiveReader(io.BytesIO(b"".join(frames)))
    return [
        record.problem or record.fields["warc-record-id"].strip("<>").split(":")[-1]
        for record in reader.records()
    ]


def test_zstandard_decodes_archive_only_with_embedded_dictionary():
    records = [build_warc_record(i) for i in range(20)]
    content = b"".join(build_archive_frames(records))
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    remaining, decoded = content[8 + size :], []
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(remaining)
    while remaining:
        frame_params = zstandard.get_frame_parameters(remaining)
        decoder = zstandard.ZstdDecompressor(dictionary).decompressobj()
        decoded.append(decoder.decompress(remaining))
        assert (frame_params.dict_id, frame_params.content_size) == (
            dictionary.dict_id(),
            len(decoded[-1]),
        )
        assert frame_params.has_checksum
        remaining = decoder.unused_data
    assert decoded == records


@pytest.mark.parametrize(
    ("spoilt", "problem"),
    [
        (
            build_warc_record(1).replace(b"WARC/1.1", b"WARC/9.9"),
            warc_format.BAD_HEADER,
        ),
        (build_warc_record(1, **{"WARC-Date": "yesterday"}), warc_format.BAD_HEADER),
        (build_warc_record(1, **{"WARC-Target-URI": None}), warc_format.BAD_HEADER),
        (build_warc_record(1, **{"WARC-Type": "revisit"}), warc_format.BAD_HEADER),
        (build_warc_record(1, **{"content-length": "1"}), warc_format.BAD_HEADER),
        (
            build_warc_record(1).replace(b"WARC-Date: ", b"WARC-Date "),
            warc_format.BAD_HEADER,
        ),
        (
            build_warc_record(1).replace(b"Content-Length: ", b"Content-Length: 1"),
            warc_format.BAD_LENGTH,
        ),
        (build_warc_record(1)[:-2], warc_format.BAD_LENGTH),
        (build_warc_record(1) + build_warc_record(3), warc_format.BAD_LENGTH),
        (build_warc_record(1)[:-5] + b"!\r\n\r\n", warc_format.BAD_DIGEST),
        (
            build_warc_record(1, **{"WARC-Payload-Digest": "sha256:" + "0" * 64}),
            warc_format.BAD_DIGEST,
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_record_is_reported_without_affecting_adjacent_records(spoilt, problem):
    assert read_record_outcomes(
        *build_archive_frames([build_warc_record(0), spoilt, build_warc_record(2)])
    ) == ["0", problem, "2"]


def test_corrupt_byte_affects_at_most_its_own_frame():
    dictionary_frame, first, middle, last = build_archive_frames(
        [build_warc_record(i) for i in range(3)]
    )
    for offset in range(len(middle)):
        for bit_mask in (0x01, 0x80, 0xFF):
            corrupted = (
                middle[:offset]
                + bytes([middle[offset] ^ bit_mask])
                + middle[offset + 1 :]
            )
            assert read_record_outcomes(dictionary_frame, first, corrupted, last) in (
                ["0", warc_format.BAD_FRAME, "2"],
                ["0", "1", "2"],
            )
    for length in range(1, len(last)):
        assert read_record_outcomes(dictionary_frame, first, last[:length]) == [
            "0",
            warc_format.CUT_OFF,
        ]
    assert read_record_outcomes(
        dictionary_frame[:-1] + bytes([dictionary_frame[-1] ^ 1]), first
    ) == [warc_format.BAD_DICTIONARY]
    assert (
        read_record_outcomes(first) == [warc_format.BAD_FRAME]
        and read_record_outcomes() == read_record_outcomes(dictionary_frame) == []
    )


def test_manifest_detects_truncation_at_frame_boundary(spark, tmp_path):
    warc.write_warc(create_pages_df(spark, EDGE_CASE_PAGES[4:9]).coalesce(1), tmp_path)
    (archive_path,) = (tmp_path / "archives").iterdir()
    archive_path.write_bytes(
        archive_path.read_bytes()[
            : max(bag(warc.read_warc(spark, tmp_path), "offset"))[0]
        ]
    )
    assert bag(warc.read_warc(spark, tmp_path), "problem") == [(None,)] * 4 + [
        (warc_format.CUT_OFF,)
    ]


def test_reads_third_party_archives_without_manifest(spark, tmp_path):
    folded_header_record = (
        build_warc_record(1)
        .replace(b"WARC/1.1", b"WARC/1.0")
        .replace(b"WARC-Type: resource", b"warc-type:\r\n\tresource")
    )
    dictionary = zstandard.train_dictionary(
        1024, [build_warc_record(i) for i in range(50)]
    )
    uncompressed_dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"any"
    unsized_frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(folded_header_record)
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "a.warc.zst").write_bytes(
        uncompressed_dictionary_frame
        + extension_frame
        + unsized_frame
        + extension_frame
    )
    (tmp_path / "b 2.warc.zst").write_bytes(zstandard.compress(build_warc_record(2)))
    (tmp_path / "notes.txt").write_text("not an archive")
    assert bag(warc.read_warc(spark, tmp_path), "record_id", "problem", "payload") == [
        (f"<urn:example:{i}>", None, corpus.generate_text(random.Random(i), 3).encode())
        for i in (1, 2)
    ]
