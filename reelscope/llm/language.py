"""Language identification using unigram models over a fixed vocabulary, marginalised over all segmentations.

Each language assigns a probability to every piece in a shared public vocabulary. The likelihood of a text is the
sum, over all segmentations, of the product of the piece probabilities (Kudo, "Subword Regularization", 2018).
Texts are lowercased first, and segments of only ASCII digits and punctuation do not contribute to any score.

Fitting counts the segments of all labelled text in one pass, then runs expectation maximisation (EM) on the distinct
segments. Only a language-by-piece table, whose size is checked, is collected to the driver.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from reelscope.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    iter_bounded_slices,
    flatten_bytes,
)
from reelscope.llm.documents import make_temp_column_name, sanitize_text
from reelscope.llm.lattice import LATTICE_BYTES, Lattice, LongSegment, PieceTrie
from reelscope.llm.piece_cache import ProcessLocalCacheMixin, PieceCache
from reelscope.llm.workers import ship_library, with_computed_columns
from reelscope.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512
# Weight of the background distribution mixed into each language, so that no piece has zero probability.
_SMOOTHING = 0.01
_COUNT_BATCH_BYTES = 16 * 2**20
_MAX_BATCH_CELLS = 8 * 2**20
_LETTER_PATTERN = r"\p{L}"
_LETTER_BYTE_MASK = np.array(
    [chr(value).isalpha() or value >= 0x80 for value in range(256)]
)


def _may_contain_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.logical_or.reduceat(_LETTER_BYTE_MASK.take(data), offsets[:-1])


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )


class LanguageModel(ProcessLocalCacheMixin):
    """Per-language unigram models. `log_probabilities` has one row per language and one column per piece in `trie`."""

    def __init__(
        self, trie: PieceTrie, languages: Sequence[str], log_probabilities: np.ndarray
    ):
        self.trie = trie
        self.languages = list(languages)
        self.log_probabilities = log_probabilities.astype(np.float32)

    def _segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        return data, self.trie.segment_cuts(data, offsets), offsets

    def _forward(self, segments: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(segments)
        if len(data) > LATTICE_BYTES:
            scores = LongSegment(self.trie, data, LATTICE_BYTES).log_likelihoods(
                self.log_probabilities
            )
        else:
            lattice = Lattice(self.trie, data, offsets)
            scores = lattice.log_likelihoods(
                self.log_probabilities.take(lattice.pieces, axis=1)
            )
        return (scores * _may_contain_letter(data, offsets)).T.ravel()

    def _score_segments(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = [
            self._forward(segments[part])
            for part in iter_bounded_slices(segments, LATTICE_BYTES, len(segments))
        ]
        return np.concatenate(scores, dtype=np.float32), np.arange(
            len(segments) + 1
        ) * len(self.languages)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._score_segments, np.float32)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language."""
        data, boundaries, offsets = self._segments(texts)
        segment_scores = self._cache.expand(data, boundaries)[0].reshape(
            -1, len(self.languages)
        )
        scores = np.zeros((len(texts), len(self.languages)))
        nonempty = np.flatnonzero(np.diff(offsets))
        scores[nonempty] = np.add.reduceat(
            segment_scores,
            np.searchsorted(boundaries, offsets[nonempty]),
            dtype=np.float64,
        )
        return scores

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its posterior probability under a uniform prior."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        scores = self.log_likelihoods(texts)
        has_letter = _has_letter(texts)
        confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        predictions = pa.array(self.languages).take(scores.argmax(axis=1))
        return (
            pc.if_else(has_letter, predictions, UNDETERMINED),
            confidence * has_letter,
        )

    def count_segments(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Count segment occurrences per language in a batch of (`language`, `text`) rows."""
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in (
                texts[part]
                for part in iter_bounded_slices(texts, _COUNT_BATCH_BYTES, len(texts))
            ):
                segments = [
                    to_binary_array(*self._segments(chunk[part])[:2])
                    for part in iter_bounded_slices(chunk)
                ]
                distinct_segments, counts = pc.value_counts(
                    pa.chunked_array(segments)
                ).flatten()
                columns = [
                    pa.repeat(language, len(counts)),
                    distinct_segments.cast(pa.binary()),
                    counts,
                ]
                yield pa.record_batch(columns, names=["language", "segment", "uses"])

    def expected_uses(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run the E-step on segment counts, yielding the expected count of each (language, piece) `cell`."""
        expected_counts = np.zeros(self.log_probabilities.size)
        for batch in batches:
            for rows in (
                batch[part]
                for part in iter_bounded_slices(
                    batch["segment"], LATTICE_BYTES, len(batch)
                )
            ):
                self._add_uses(rows, expected_counts)
        nonzero_cells = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "uses": expected_counts[nonzero_cells]}
        )

    def _add_uses(self, rows: pa.RecordBatch, totals: np.ndarray) -> None:
        """Add expected counts to `totals` in place. A slice too long for one lattice must hold a single segment."""
        (data, offsets), languages = (
            flatten_bytes(rows["segment"]),
            rows["language"].to_numpy(),
        )
        counts = rows["uses"].to_numpy() * _may_contain_letter(data, offsets)
        vocab_size = self.log_probabilities.shape[1]
        if len(data) > LATTICE_BYTES:
            segment = LongSegment(self.trie, data, LATTICE_BYTES)
            for pieces, posteriors in segment.posteriors(
                self.log_probabilities[languages[0]]
            ):
                np.add.at(totals, languages * vocab_size + pieces, counts * posteriors)
        else:
            lattice = Lattice(self.trie, data, offsets)
            cells = languages[lattice.segments] * vocab_size + lattice.pieces
            np.add.at(
                totals,
                cells,
                counts[lattice.segments]
                * lattice.posteriors(self.log_probabilities.take(cells)),
            )


def _count_segments(labelled: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = labelled.sparkSession.sparkContext.broadcast(model)
    indexed = labelled.select(
        (array_position(lit(model.languages), col("lang")) - 1).alias("language"),
        "text",
    )
    counts = indexed.mapInArrow(
        lambda batches: (
            result
            for batch in batches
            for result in broadcast_model.value.count_segments(batch)
        ),
        "language long, segment binary, uses long",
    )
    return counts.groupBy("language", "segment").agg(F.sum("uses").alias("uses"))


def _run_em_step(model: LanguageModel, segments: DataFrame) -> LanguageModel:
    """Run one EM iteration and return the updated model."""
    broadcast_model = segments.sparkSession.sparkContext.broadcast(model)
    partial_sums = segments.mapInArrow(
        lambda batches: broadcast_model.value.expected_uses(batches),
        "cell long, uses double",
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    expected_counts = np.full(model.log_probabilities.shape, 1e-12)
    expected_counts.put(sums["cell"].to_numpy(), sums["uses"].to_numpy())
    observed = expected_counts / expected_counts.sum(axis=1, keepdims=True)
    background = (observed.mean(axis=0) + 1 / expected_counts.shape[1]) / 2
    return LanguageModel(
        model.trie,
        model.languages,
        np.log((1 - _SMOOTHING) * observed + _SMOOTHING * background),
    )


def fit_languages(
    docs: DataFrame, pieces: Sequence[bytes], steps: int = 2
) -> LanguageModel:
    """Fit a model on the full `text` of every row that has a `lang` and a letter. Rows are not deduplicated.

    `pieces` is the vocabulary, which is extended with all single bytes. If no rows qualify, the model has no
    languages. To bound the model's size, more than `MAX_LANGUAGES` distinct labels raise a `ValueError`.
    """
    pieces = list(
        dict.fromkeys(
            [*filter(None, pieces), *(bytes([value]) for value in range(256))]
        )
    )
    labelled = docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
    labelled = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    model = LanguageModel(
        PieceTrie(pieces),
        languages,
        np.full((len(languages), len(pieces)), -np.log(len(pieces))),
    )
    if languages:
        ship_library(docs.sparkSession)
        with scratch_scope():
            segments = materialize(_count_segments(labelled, model))
            for _ in range(steps):
                model = _run_em_step(model, segments)
    return model


def with_language(
    docs: DataFrame, model: LanguageModel, names: Sequence[str] = ("lang_pred", "score")
) -> DataFrame:
    """Add each full text's predicted language and its probability, replacing any existing columns in `names`.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model has no
    languages. Ties go to the first language in code point order. Rows are scored independently without a
    shuffle, so duplicates are preserved and empty input gives an empty result.
    """
    schema = pa.schema(zip(names, (pa.string(), pa.float64()), strict=True))
    slice_bytes = min(SLICE_BYTES, _MAX_BATCH_CELLS // max(len(model.languages), 1))
    return with_computed_columns(
        docs, sanitize_text(), model.predict, schema, slice_bytes
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language has a probability of at least `min_score`. Columns are unchanged.

    The probability is normalised over the model's languages, so noise or an unseen language can pass if it
    resembles one of them more than the rest; use a quality filter to drop such text. If the model has no
    languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(_LETTER_PATTERN))
    language_col = make_temp_column_name()
    score_col = make_temp_column_name()
    is_identified = (col(language_col) != UNDETERMINED) & (col(score_col) >= min_score)
    return (
        with_language(docs, model, (language_col, score_col))
        .filter(is_identified)
        .drop(language_col, score_col)
    )
