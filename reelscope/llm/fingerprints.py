"""Document fingerprints for recovering paragraph-level differences between two versions.

A fingerprint is a fixed-size invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011). Each distinct
paragraph's digest is added to one cell in each of three rows. Subtracting two tables cancels all shared
paragraphs, regardless of document length. A pure cell (one holding a single digest) can be decoded, and peeling
that digest exposes more pure cells. If the difference is too large, wider tables are built from the texts.

A paragraph is a non-blank line stripped of surrounding ASCII whitespace; its digest is XXH3-64 as a signed
integer. Paragraph order and duplicates are ignored, and null text is treated as empty. The DataFrame functions
work row by row on whole texts, preserve duplicate rows and empty inputs, and overwrite `output_col` if it exists.
"""

import base64

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from reelscope.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_python_values,
)
from reelscope.llm.documents import sanitize_text
from reelscope.llm.workers import ship_library

ROWS, WIDTH = 3, 8
_SIGNS = (np.uint64(1), np.uint64(2**64 - 1))
_DIGESTS_TYPE = pa.list_(pa.int64())
_CHANGES_TYPE = pa.struct(
    [
        ("removed", _DIGESTS_TYPE),
        ("added", _DIGESTS_TYPE),
        ("likeness", pa.float64()),
        ("width", pa.int32()),
    ]
)

# Parallel arrays for a batch of texts: each paragraph's text index and its digest.
Paragraphs = tuple[np.ndarray, np.ndarray]


def _hash_paragraphs(texts: pa.Array) -> Paragraphs:
    digests_by_text = [
        np.fromiter(
            set(
                map(
                    xxhash.xxh3_64_intdigest,
                    filter(None, map(bytes.strip, text.split(b"\n"))),
                )
            ),
            np.uint64,
        )
        for text in (value.as_py() for value in texts.cast(pa.large_binary()))
    ]
    return offsets_to_parent_indices(
        lengths_to_offsets(list(map(len, digests_by_text)))
    ), np.concatenate([np.empty(0, np.uint64), *digests_by_text])


def _pack_checksum_and_count(digests: np.ndarray) -> np.ndarray:
    """Pack each digest's checksum into the high 32 bits and a count of one into the low 32 bits."""
    return (mix64(digests) << 32) | 1


def _hash_to_column(digests: np.ndarray, row: int, width: int) -> np.ndarray:
    return (mix64(mix64(digests) + row) % width).astype(np.int64)


def _update_tables(tables: np.ndarray, paragraphs: Paragraphs, sign: np.uint64) -> None:
    """Add or subtract paragraphs in `tables[text, row, column]`. Cells sum digests and packed checksums and counts."""
    text_indices, digests = paragraphs
    deltas = np.column_stack([digests, _pack_checksum_and_count(digests)]) * sign
    for row in range(ROWS):
        np.add.at(
            tables[:, row],
            (text_indices, _hash_to_column(digests, row, tables.shape[2])),
            deltas,
        )


def _build_sketches(
    paragraphs: Paragraphs, text_mask: np.ndarray, width: int
) -> np.ndarray:
    """Build an IBLT for each text selected by `text_mask`."""
    text_indices, digests = paragraphs
    tables = np.zeros((text_mask.sum(), ROWS, width, 2), "<u8")
    paragraph_mask = text_mask[text_indices]
    _update_tables(
        tables,
        (
            (np.cumsum(text_mask) - 1)[text_indices[paragraph_mask]],
            digests[paragraph_mask],
        ),
        _SIGNS[0],
    )
    return tables


class _DiffAccumulator:
    """Accumulates paragraph diffs for a batch of document pairs across decoding attempts."""

    def __init__(self, num_pairs: int):
        self.unsolved = np.ones(num_pairs, bool)
        self._widths = np.zeros(num_pairs, np.int32)
        self._found = tuple(
            [(np.empty(0, np.int64), np.empty(0, np.uint64))] for _ in _SIGNS
        )

    def peel(self, tables: np.ndarray) -> None:
        """Decode the unsolved pairs' difference tables by peeling. A pair is solved once its table is empty."""
        pair_indices = np.flatnonzero(self.unsolved)
        width = tables.shape[2]
        peeled = []
        for _ in range(ROWS * width):
            prev_count = len(peeled)
            for row, side in np.ndindex(ROWS, 2):
                cells = tables[:, row] * _SIGNS[side]
                table_indices, columns = np.nonzero(
                    cells[..., 1] == _pack_checksum_and_count(cells[..., 0])
                )
                digests = cells[table_indices, columns, 0]
                if (is_pure := _hash_to_column(digests, row, width) == columns).any():
                    _update_tables(
                        tables,
                        (table_indices[is_pure], digests[is_pure]),
                        _SIGNS[1 - side],
                    )
                    peeled.append((side, table_indices[is_pure], digests[is_pure]))
            if len(peeled) == prev_count:
                break
        solved = ~tables.any(axis=(1, 2, 3))
        for side, table_indices, digests in peeled:
            self._found[side].append(
                (
                    pair_indices[table_indices[solved[table_indices]]],
                    digests[solved[table_indices]],
                )
            )
        self.unsolved[pair_indices[solved]], self._widths[pair_indices[solved]] = (
            False,
            width,
        )

    def _digest_lists(self, side: int) -> pa.Array:
        pair_indices, digests = map(
            np.concatenate, zip(*self._found[side], strict=True)
        )
        signed_digests = digests.view(np.int64)
        counts = np.bincount(pair_indices, minlength=len(self.unsolved))
        return to_list_array(
            signed_digests[np.lexsort([signed_digests, pair_indices])],
            lengths_to_offsets(counts),
        )

    def changes(self, old_counts: np.ndarray) -> pa.Array:
        removed = self._digest_lists(0)
        added = self._digest_lists(1)
        intersection_size = old_counts - removed.value_lengths().to_numpy()
        union_size = old_counts + added.value_lengths().to_numpy()
        jaccard = np.where(
            union_size > 0, intersection_size / np.maximum(union_size, 1), 1.0
        )
        columns = [removed, added, pa.array(jaccard), pa.array(self._widths)]
        return pa.StructArray.from_arrays(
            columns, fields=list(_CHANGES_TYPE), mask=pa.array(self.unsolved)
        )


def fingerprint_texts(texts: pa.Array, width: int = WIDTH) -> pa.Array:
    tables = _build_sketches(_hash_paragraphs(texts), np.ones(len(texts), bool), width)
    return pa.array(
        [base64.b64encode(table.tobytes()) for table in tables], pa.string()
    )


def _parse_fingerprints(fingerprints: pa.Array, width: int) -> np.ndarray:
    empty_fingerprint = fingerprint_texts(pa.array([""]), width)[0].as_py()
    raw_bytes = b"".join(
        map(
            base64.b64decode,
            to_python_values(fingerprints.fill_null(empty_fingerprint)),
        )
    )
    return np.frombuffer(raw_bytes, "<u8").reshape(len(fingerprints), ROWS, width, 2)


def diff_fingerprints(old: pa.Array, new: pa.Array, width: int = WIDTH) -> pa.Array:
    old_tables = _parse_fingerprints(old, width)
    accumulator = _DiffAccumulator(len(old))
    accumulator.peel(old_tables - _parse_fingerprints(new, width))
    return accumulator.changes(
        (old_tables[:, 0, :, 1] & (2**32 - 1)).sum(axis=1).astype(np.int64)
    )


def diff_texts(old: pa.Array, new: pa.Array, width: int = WIDTH) -> pa.Array:
    old_paragraphs = _hash_paragraphs(old)
    new_paragraphs = _hash_paragraphs(new)
    accumulator = _DiffAccumulator(len(old))
    while accumulator.unsolved.any():
        accumulator.peel(
            _build_sketches(old_paragraphs, accumulator.unsolved, width)
            - _build_sketches(new_paragraphs, accumulator.unsolved, width)
        )
        width *= 2
    return accumulator.changes(np.bincount(old_paragraphs[0], minlength=len(old)))


def with_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    width: int = WIDTH,
) -> DataFrame:
    """Add a base64-encoded fingerprint of `text_col`, consisting of `ROWS * width` 16-byte cells."""
    ship_library(df.sparkSession)

    @arrow_udf("string")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return fingerprint_texts(texts, width)

    return df.withColumn(output_col, compute_fingerprints(sanitize_text(text_col)))


def compare_fingerprints(
    df: DataFrame,
    old_col: str,
    new_col: str,
    output_col: str = "changes",
    width: int = WIDTH,
) -> DataFrame:
    """Add the same diff struct as `compare_versions`, using only two columns of stored fingerprints.

    The struct is null if the diff is too large to decode at this width. A null fingerprint represents empty text.
    """
    ship_library(df.sparkSession)

    @arrow_udf(from_arrow_type(_CHANGES_TYPE))
    def compute_changes(old: pa.Array, new: pa.Array) -> pa.Array:
        return diff_fingerprints(old, new, width)

    return df.withColumn(output_col, compute_changes(old_col, new_col))


def compare_versions(
    df: DataFrame,
    old_col: str,
    new_col: str,
    output_col: str = "changes",
    width: int = WIDTH,
) -> DataFrame:
    """Add a paragraph diff of two text columns, doubling the fingerprint width until decoding succeeds.

    The struct contains the sorted digests of `removed` and `added` paragraphs, the `width` that succeeded, and
    `likeness`: the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """
    ship_library(df.sparkSession)

    @arrow_udf(from_arrow_type(_CHANGES_TYPE))
    def compute_changes(old: pa.Array, new: pa.Array) -> pa.Array:
        return diff_texts(old, new, width)

    return df.withColumn(
        output_col, compute_changes(sanitize_text(old_col), sanitize_text(new_col))
    )
