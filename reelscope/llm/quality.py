"""Text quality classifier that scores full-text statistics with an interpretable additive model.

The same features are used for every language, and scores depend only on the text.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from reelscope.llm.arrays import (
    SLICE_BYTES,
    flatten_bytes,
    hash_spans,
    is_ascii_space,
    to_list_array,
    mix64,
    offsets_to_parent_indices,
    find_run_offsets,
    split_spans,
)
from reelscope.llm.boosting import AdditiveModel, Booster
from reelscope.llm.documents import sanitize_text
from reelscope.llm.workers import with_computed_columns

MAX_TRAINING_ROWS = 50_000

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
FEATURES = (
    *(f"share_of_{name}" for name in _BYTE_CLASSES),
    "words",
    "mean_word_bytes",
    "share_of_short_words",
    "share_of_long_words",
    "share_of_repeated_words",
    "share_of_commonest_word",
    "share_of_repeated_triples",
    "mean_line_bytes",
    "share_of_finished_lines",
    "share_of_repeated_lines",
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20
_SPANS_AT_ONCE = 2**18
_LINE_ENDINGS = list(b".!?\"'")


def _ratio_per_text(totals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Divide each text's total by its item count, giving 0 for texts with no items."""
    return totals / np.maximum(np.diff(offsets), 1)


def _mean_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _ratio_per_text(np.diff(np.append(0, np.cumsum(values))[offsets]), offsets)


def _hash_spans_chunked(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Run `hash_spans` in chunks to limit memory use, since its temporary arrays are many times the input size."""
    hashes = np.empty(len(starts), np.uint64)
    for start_index in range(0, len(starts), _SPANS_AT_ONCE):
        chunk = slice(start_index, start_index + _SPANS_AT_ONCE)
        span_starts = starts[chunk]
        span_lengths = lengths[chunk]
        hashes[chunk] = hash_spans(
            data[span_starts[0] : span_starts[-1] + span_lengths[-1]],
            span_starts - span_starts[0],
            span_lengths,
        )
    return hashes


def _count_repetitions(
    hashes: np.ndarray, text_indices: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate count (excluding first occurrences) and the count of its most frequent item."""
    index_bits = texts.bit_length()
    run_offsets = find_run_offsets(
        np.sort(
            (text_indices.astype(np.uint64) << (64 - index_bits))
            | (hashes >> index_bits)
        )
    )
    counts = np.diff(run_offsets)
    run_text_indices = text_indices[run_offsets[:-1]]
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, run_text_indices, counts)
    return np.bincount(run_text_indices, counts - 1, texts), max_counts


def _byte_features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    num_texts = len(offsets) - 1
    counts = np.zeros((num_texts, 256), np.int64)
    for start in range(0, len(data), SLICE_BYTES):
        chunk = data[start : start + SLICE_BYTES]
        bin_indices = np.repeat(
            256 * np.arange(num_texts), np.diff(np.clip(offsets - start, 0, len(chunk)))
        )
        bin_indices += chunk
        counts += np.bincount(bin_indices, minlength=counts.size).reshape(counts.shape)
    return [
        _ratio_per_text(counts[:, list(members)].sum(axis=1), offsets)
        for members in _BYTE_CLASSES.values()
    ]


def _extract_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the word hashes, their per-text offsets and the word length features."""
    starts, lengths, word_offsets = split_spans(is_ascii_space(data), offsets)
    length_features = [
        _mean_per_text(values, word_offsets)
        for values in (
            lengths,
            lengths <= _SHORT_WORD_BYTES,
            lengths >= _LONG_WORD_BYTES,
        )
    ]
    return _hash_spans_chunked(data, starts, lengths), word_offsets, length_features


def _word_features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    (word_hashes, word_offsets, length_features), num_texts = (
        _extract_words(data, offsets),
        len(offsets) - 1,
    )
    text_indices = offsets_to_parent_indices(word_offsets).astype(
        np.min_scalar_type(num_texts)
    )
    duplicate_words, top_word_counts = _count_repetitions(
        word_hashes, text_indices, num_texts
    )
    within_text = text_indices[:-2] == text_indices[2:]
    trigram_hashes = mix64(
        word_hashes[:-2] * 5 + word_hashes[1:-1] * 3 + word_hashes[2:]
    )[within_text]
    duplicate_trigrams, _ = _count_repetitions(
        trigram_hashes, text_indices[2:][within_text], num_texts
    )
    return [
        np.diff(word_offsets),
        *length_features,
        *(
            _ratio_per_text(counts, word_offsets)
            for counts in (duplicate_words, top_word_counts, duplicate_trigrams)
        ),
    ]


def _line_features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    starts, lengths, line_offsets = split_spans(
        (data == 0x0A) | (data == 0x0D), offsets
    )
    duplicate_lines, _ = _count_repetitions(
        _hash_spans_chunked(data, starts, lengths),
        offsets_to_parent_indices(line_offsets),
        len(offsets) - 1,
    )
    ends_with_punctuation = np.isin(data[starts + lengths - 1], _LINE_ENDINGS)
    return [
        _mean_per_text(lengths, line_offsets),
        _mean_per_text(ends_with_punctuation, line_offsets),
        _ratio_per_text(duplicate_lines, line_offsets),
    ]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in `FEATURES`."""
    data, offsets = flatten_bytes(texts)
    extractors = (_byte_features, _word_features, _line_features)
    return np.column_stack(
        [feature for extractor in extractors for feature in extractor(data, offsets)]
    )


def _compute_feature_arrays(texts: pa.Array) -> list[pa.Array]:
    return [
        to_list_array(
            extract_text_features(texts).ravel(),
            len(FEATURES) * np.arange(len(texts) + 1),
        )
    ]


def _predict_scores(model: AdditiveModel, texts: pa.Array) -> list[np.ndarray]:
    return [model.predict(extract_text_features(texts))]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    booster: Booster = Booster(),
) -> AdditiveModel:
    """Fit a model to `labels` (`doc_id`, `quality` of 0 or 1) on at most `max_rows` labelled documents sampled by hash.

    `max_rows` also bounds the single broadcast and the rows collected to the driver. Null labels and IDs are ignored.
    Multiple labels for one ID are averaged, and documents are deduplicated by ID. If there are no labels, every
    text scores 0.5.
    """
    labels_by_doc = labels.filter(col("quality").isNotNull()).groupBy("doc_id")
    labels_by_doc = labels_by_doc.agg(avg(col("quality").cast("int")).alias("label"))
    sample = (
        labels_by_doc.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    featurized = with_computed_columns(
        texts,
        sanitize_text(),
        _compute_feature_arrays,
        pa.schema([("features", pa.list_(pa.float64()))]),
    )
    training_data = (
        featurized.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return booster.fit(features, training_data["label"].to_numpy())


def with_quality_score(
    docs: DataFrame, model: AdditiveModel, name: str = "score"
) -> DataFrame:
    """Add or replace column `name` with the predicted probability that each full text is of good quality.

    Rows are scored independently without a shuffle, so duplicate rows are preserved and empty input produces empty
    output. Null text is scored as an empty string, whose features are all 0.
    """
    return with_computed_columns(
        docs,
        sanitize_text(),
        partial(_predict_scores, model),
        pa.schema([(name, pa.float64())]),
    )
