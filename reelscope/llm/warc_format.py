"""The `.warc.zst` binary format: a dictionary in a leading skippable frame, then one frame per WARC record.

See the IIPC's "WARC Format 1.1" and "Zstandard Compression for WARC Files 1.0", and RFC 8878 for the frame format.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Error codes for unreadable sections of an archive.
BAD_DICTIONARY = "bad_dictionary"
BAD_FRAME = "bad_frame"
CUT_OFF = "cut_off"
BAD_HEADER = "bad_header"
BAD_LENGTH = "bad_length"
BAD_DIGEST = "bad_digest"

DICTIONARY_BYTES = 2**15
# Spark's maximum value size. A frame that declares a larger size is reported instead of decoded.
MAX_RECORD_BYTES = 2**31 - 1

_SKIPPABLE_FRAME_HEADER = struct.Struct("<II")
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_RUN_LENGTH_BLOCK = 1
_SEARCH_BYTES = 2**16

_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_FIELD_PATTERN = re.compile(r"([!#-'*+\-.0-9A-Z^-z|~]+):([^\r\n]*)")
# Header fields required in every record, with their formats, followed by those required per record type.
_REQUIRED_FIELD_PATTERNS = {
    "warc-record-id": re.compile(r"<\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "warc-type": re.compile(r"\S+"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_REQUIRED_FIELDS_BY_TYPE = {
    **dict.fromkeys(
        ("response", "request", "resource", "conversion"), ("warc-target-uri",)
    ),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class ArchiveError(ValueError):
    """Raised for an invalid frame or record. The message is the error code."""


class Record(NamedTuple):
    """The record at `offset`: header fields keyed by lowercase name and a payload, or an error code in `problem`."""

    offset: int
    size: int
    fields: Mapping[str, str]
    payload: bytes | None
    problem: str | None


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest. Fields set to None are omitted."""
    digest = base32_digest(hashlib.sha1(block).digest())
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**fields, **computed_fields}.items()
        if value is not None
    )
    return b"".join(
        [
            "\r\n".join([_VERSIONS[-1], *lines]).encode(),
            _HEADER_TERMINATOR,
            block,
            _HEADER_TERMINATOR,
        ]
    )


def start_archive(samples: Sequence[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on `samples` and return the leading dictionary frame and a compressor that uses it."""
    training_samples = list(samples) * -(-16 // len(samples))
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, training_samples, k=256, d=8, steps=1, split_point=1.0
    )
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return (
        _SKIPPABLE_FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(content)) + content,
        compressor,
    )


def _verify_digest(digest_header: str | None, content: bytes) -> None:
    """Verify `content` against a base32 or hex digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        if expected != actual.hex() and expected.rstrip("=") != base32_digest(
            actual
        ).lower().rstrip("="):
            raise ArchiveError(BAD_DIGEST)


def _parse_fields(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    matches = [_FIELD_PATTERN.fullmatch(line) for line in lines]
    if version not in _VERSIONS or not all(matches):
        raise ArchiveError(BAD_HEADER)
    names = [match[1].lower() for match in matches]
    fields = {
        name: match[2].strip() for name, match in zip(names, matches, strict=True)
    }
    is_valid = all(
        names.count(name) == 1 and pattern.fullmatch(fields[name])
        for name, pattern in _REQUIRED_FIELD_PATTERNS.items()
    )
    if not is_valid or not all(
        map(fields.get, _REQUIRED_FIELDS_BY_TYPE.get(fields["warc-type"], ()))
    ):
        raise ArchiveError(BAD_HEADER)
    return fields


def parse_record(content: bytes) -> tuple[dict[str, str], bytes | None]:
    """Validate exactly one record and return its header fields and payload. The payload is None for a revisit."""
    header, _, body = content.partition(_HEADER_TERMINATOR)
    fields = _parse_fields(header)
    length = int(fields["content-length"])
    if body[length:] != _HEADER_TERMINATOR:
        raise ArchiveError(BAD_LENGTH)
    block = body[:length]
    _verify_digest(fields.get("warc-block-digest"), block)
    if fields["warc-type"] == "revisit":
        return fields, None
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    if "warc-truncated" not in fields:
        _verify_digest(fields.get("warc-payload-digest"), payload)
    return fields, payload


class ArchiveReader:
    """Streams a seekable archive, keeping only its dictionary and the current record in memory."""

    def __init__(self, file: BinaryIO):
        self._file, self._size = file, file.seek(0, 2)
        self._decoder = zstandard.ZstdDecompressor()
        self._has_bad_dictionary = False
        file.seek(0)
        if file.read(4) == _DICTIONARY_MAGIC.to_bytes(4, "little"):
            try:
                self._load_dictionary()
            except (ArchiveError, zstandard.ZstdError):
                self._has_bad_dictionary = True

    def records(self, start: int = 0, stop: int | None = None) -> Iterator[Record]:
        """Yield records whose frames start in the byte range, resuming at the next frame after corrupt data."""
        if self._has_bad_dictionary:
            yield Record(0, self._size, {}, None, BAD_DICTIONARY)
            return
        while start < (self._size if stop is None else stop):
            record = self._record_at(start)
            if record.fields or record.problem:
                yield record
            if record.problem == CUT_OFF:
                return
            start += record.size

    def _load_dictionary(self) -> None:
        content = self._exactly(int.from_bytes(self._exactly(4), "little"))
        if content.startswith(zstandard.FRAME_HEADER):
            self._file.seek(_SKIPPABLE_FRAME_HEADER.size)
            content = self._decode_frame()
        self._decoder = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
        )

    def _record_at(self, offset: int) -> Record:
        """Read the record at `offset`. A skippable frame produces a record with no fields and no problem."""
        self._file.seek(min(offset, self._size))
        try:
            magic, length = _SKIPPABLE_FRAME_HEADER.unpack(
                self._exactly(_SKIPPABLE_FRAME_HEADER.size)
            )
            if (
                magic in _SKIPPABLE_MAGICS
                and offset + _SKIPPABLE_FRAME_HEADER.size + length <= self._size
            ):
                return Record(
                    offset, _SKIPPABLE_FRAME_HEADER.size + length, {}, None, None
                )
            self._file.seek(offset)
            content = self._decode_frame()
        except (ArchiveError, zstandard.ZstdError) as error:
            next_offset = self._next_frame(offset + 1)
            problem = (
                CUT_OFF
                if str(error) == CUT_OFF and next_offset >= self._size
                else BAD_FRAME
            )
            return Record(offset, next_offset - offset, {}, None, problem)
        size = self._file.tell() - offset
        try:
            return Record(offset, size, *parse_record(content), None)
        except ArchiveError as error:
            return Record(offset, size, {}, None, str(error))

    def _decode_frame(self) -> bytes:
        """Decompress the current frame, scanning block headers for its end as the compressed size is not stored."""
        frame = bytearray(self._exactly(len(zstandard.FRAME_HEADER) + 1))
        if not frame.startswith(zstandard.FRAME_HEADER):
            raise ArchiveError(BAD_FRAME)
        frame += self._exactly(zstandard.frame_header_size(frame) - len(frame))
        frame_params = zstandard.get_frame_parameters(frame)
        max_output_size = 0
        is_last = False
        while not is_last:
            frame += self._exactly(3)
            block_header = int.from_bytes(frame[-3:], "little")
            is_last = block_header & 1
            max_output_size = max_output_size + zstandard.BLOCKSIZE_MAX
            frame += self._exactly(
                1 if block_header >> 1 & 3 == _RUN_LENGTH_BLOCK else block_header >> 3
            )
        frame += self._exactly(4 * frame_params.has_checksum)
        max_output_size = min(max_output_size, MAX_RECORD_BYTES)
        if max_output_size < frame_params.content_size != zstandard.CONTENTSIZE_UNKNOWN:
            raise ArchiveError(BAD_FRAME)
        return self._decoder.decompress(frame, max_output_size)

    def _next_frame(self, offset: int) -> int:
        for start in range(offset, self._size, _SEARCH_BYTES):
            self._file.seek(start)
            index = self._file.read(
                _SEARCH_BYTES + len(zstandard.FRAME_HEADER) - 1
            ).find(zstandard.FRAME_HEADER)
            if index >= 0:
                return start + index
        return max(self._size, offset)

    def _exactly(self, size: int) -> bytes:
        if self._file.tell() + size > self._size:
            raise ArchiveError(CUT_OFF)
        return self._file.read(size)
