"""Tests for segmentation likelihoods against brute force, and for language identification on held-out text."""

import itertools
import math
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelscope.llm import language, queries
from reelscope.llm.arrays import flatten_bytes
from reelscope.llm.lattice import Lattice, PieceTrie
from reelscope.llm.queries import MULTILINGUAL_RANKS
from reelscope.llm.vocabularies import read_ranks, resolve_vocabulary_path
from tests.build import bag, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
    generate_text,
    table,
)

PIECES = [bytes([value]) for value in range(256)] + [
    b"ab",
    b"aa",
    b"ba",
    b" a",
    b" aba",
    b"abab",
]
TEXTS = [
    b"".join(text)
    for length in range(1, 7)
    for text in itertools.product([b"a", b"b", b" a"], repeat=length)
]
PROBABILITIES = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2)


def enumerate_segmentations(text: bytes) -> Iterator[list[int]]:
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        if text[:length] in PIECES:
            yield from (
                [PIECES.index(text[:length]), *rest]
                for rest in enumerate_segmentations(text[length:])
            )


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 8, lang), lang)
        for doc_id, lang in enumerate(["en", "en", "en", "de", "fr"] * 10)
    ]
    return language.fit_languages(
        create_documents_df(spark, rows),
        list(read_ranks(resolve_vocabulary_path(MULTILINGUAL_RANKS))),
    )


def test_likelihood_equals_sum_over_all_segmentations():
    texts = TEXTS[::7]
    log_likelihoods = language.LanguageModel(
        PieceTrie(PIECES), "xy", np.log(PROBABILITIES)
    ).log_likelihoods
    expected = [
        [
            sum(
                math.prod(row[piece_ids]) for piece_ids in enumerate_segmentations(text)
            )
            for row in PROBABILITIES
        ]
        for text in texts
    ]
    assert log_likelihoods(pa.array(texts, pa.string())) == pytest.approx(
        np.log(expected), abs=1e-4
    )


def test_posteriors_sum_to_expected_piece_counts():
    texts = TEXTS[::11]
    expected = np.zeros(len(PIECES))
    for text in texts:
        segmentations = [
            (piece_ids, math.prod(PROBABILITIES[0][piece_ids]))
            for piece_ids in enumerate_segmentations(text)
        ]
        for piece_ids, weight in segmentations:
            np.add.at(expected, piece_ids, weight / sum(w for _, w in segmentations))
    lattice = Lattice(PieceTrie(PIECES), *flatten_bytes(pa.array(texts)))
    posteriors = lattice.posteriors(np.log(PROBABILITIES[0])[lattice.pieces])
    assert np.bincount(lattice.pieces, posteriors, len(PIECES)) == pytest.approx(
        expected
    )


def reference_prefix_log_sums(
    text: bytes, log_probabilities: dict[bytes, float]
) -> list[float]:
    """Return the log-likelihood of each prefix of the text, marginalized over all segmentations."""
    log_sums = [0.0]
    for end in range(1, len(text) + 1):
        edges = (
            (start, log_probabilities.get(text[start:end], -math.inf))
            for start in range(max(end - 40, 0), end)
        )
        log_sums.append(
            np.logaddexp.reduce([log_sums[start] + weight for start, weight in edges])
        )
    return log_sums


def reference_piece_posteriors(
    text: bytes, log_probabilities: dict[bytes, float]
) -> Iterator[tuple[bytes, float]]:
    spans = [
        (start, end)
        for end in range(len(text) + 1)
        for start in range(max(end - 40, 0), end)
    ]
    spans = [
        (start, end, text[start:end])
        for start, end in spans
        if text[start:end] in log_probabilities
    ]
    forward = reference_prefix_log_sums(text, log_probabilities)
    backward = reference_prefix_log_sums(
        text[::-1], {piece[::-1]: log_probabilities[piece] for *_, piece in spans}
    )[::-1]
    for start, end, piece in spans:
        yield piece, math.exp(
            forward[start] + log_probabilities[piece] + backward[end] - forward[-1]
        )


@pytest.mark.parametrize("lattice_bytes", [3, 700, 2**17])
def test_long_segment_without_safe_split_point_matches_reference(
    monkeypatch, lattice_bytes
):
    monkeypatch.setattr(language, "LATTICE_BYTES", lattice_bytes)
    text = b"".join(random.Random(3).choices([b"a", b"ab"], k=2000))
    language_model = language.LanguageModel(
        PieceTrie(PIECES), "xy", np.log(PROBABILITIES)
    )
    log_probs_by_lang = [
        dict(zip(PIECES, row.tolist(), strict=True))
        for row in language_model.log_probabilities
    ]
    (actual,) = language_model.log_likelihoods(pa.array([text], pa.string()))
    assert actual == pytest.approx(
        [
            reference_prefix_log_sums(text, log_probs)[-1]
            for log_probs in log_probs_by_lang
        ],
        abs=0.002,
    )

    expected = np.zeros(2 * len(PIECES))
    for piece, posterior in reference_piece_posteriors(text, log_probs_by_lang[1]):
        expected[len(PIECES) + PIECES.index(piece)] += 3 * posterior
    (counts,) = language_model.expected_uses(
        [pa.record_batch({"language": [1], "segment": [text], "uses": [3]})]
    )
    assert np.bincount(counts["cell"], counts["uses"], len(expected)) == pytest.approx(
        expected
    )


def test_query_matches_reference_fit_without_held_out_labels(spark, tmp_path):
    rng, langs = random.Random(4), ["de", "en", "fr"]
    rows = [
        (doc_id, " ".join(generate_words(rng, 1 + doc_id % 2, lang)), lang)
        for doc_id, lang in enumerate(langs * 9)
    ]
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 3 != 1]
    relabelled = [row if row in train_rows else (*row[:2], "wrong") for row in rows]
    pq.write_table(table(relabelled), tmp_path / "documents.parquet")

    piece_ids = {
        piece: i
        for i, piece in enumerate(
            filter(None, read_ranks(resolve_vocabulary_path(MULTILINGUAL_RANKS)))
        )
    }
    log_probs_by_lang = [dict.fromkeys(piece_ids, -math.log(len(piece_ids)))] * 3
    for _ in range(2):
        counts = np.full((3, len(piece_ids)), 1e-12)
        for _, text, lang in train_rows:
            for piece, posterior in reference_piece_posteriors(
                text.encode(), log_probs_by_lang[langs.index(lang)]
            ):
                counts[langs.index(lang), piece_ids[piece]] += posterior
        observed = counts / counts.sum(axis=1, keepdims=True)
        smoothed = 0.99 * observed + 0.005 * (
            observed.mean(axis=0) + 1 / len(piece_ids)
        )
        log_probs_by_lang = [
            dict(zip(piece_ids, row, strict=True)) for row in np.log(smoothed).tolist()
        ]
    likelihoods = np.exp(
        [
            [
                reference_prefix_log_sums(text.encode(), log_probs)[-1]
                for log_probs in log_probs_by_lang
            ]
            for _, text, _ in rows
        ]
    )
    predictions, scores = zip(
        *(row[2:] for row in bag(queries.language_predictions(spark, str(tmp_path)))),
        strict=True
    )
    assert list(predictions) == [langs[best] for best in likelihoods.argmax(axis=1)]
    assert scores == pytest.approx(
        likelihoods.max(axis=1) / likelihoods.sum(axis=1), abs=1e-4
    )


def test_ties_resolve_to_first_language():
    tied_model = language.LanguageModel(
        PieceTrie(PIECES), ["one", "two"], np.log(PROBABILITIES[[0, 0]])
    )
    predictions, scores = tied_model.predict(pa.array(["ab", "12"]))
    assert (predictions.to_pylist(), scores.tolist()) == (["one", "und"], [0.5, 0.0])


def test_identifies_unseen_texts_regardless_of_case_and_symbols(spark, model):
    rng = random.Random(2)
    transforms = [str, str.upper, lambda text: text.replace(" ", "### 123 | ")]
    rows = [
        (0, transform(generate_text(rng, 3, lang)), lang)
        for transform in transforms
        for lang in ("en", "de", "fr")
        for _ in range(9)
    ]
    actual = collect_tuples(
        language.with_language(create_documents_df(spark, rows), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert all(lang == predicted and score > 0.9 for lang, predicted, score in actual)


def test_fits_edge_case_rows_and_only_texts_without_letters_are_undetermined(odd_docs):
    fitted_model = language.fit_languages(odd_docs, PIECES)
    assert fitted_model.languages == ["de", "en", "fr"]
    actual = collect_tuples(
        language.with_language(odd_docs, fitted_model), "text", "lang_pred", "score"
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    for text, predicted, score in actual:
        if any(map(str.isalpha, text or "")):
            assert predicted in fitted_model.languages and 1 / 3 <= score <= 1
        else:
            assert (predicted, score) == ("und", 0)


def test_filter_preserves_schema_and_does_not_require_labels(odd_docs, model):
    filtered_docs = language.filter_by_language_score(
        odd_docs.filter("doc_id IN (0, 1, 10, 16, 100)"), model
    )
    assert filtered_docs.dtypes == odd_docs.dtypes
    assert bag(filtered_docs, "doc_id") == [(16,), (100,), (100,)]


def test_untrained_model_predicts_undetermined(spark, no_docs, model):
    untrained_model = language.fit_languages(no_docs, PIECES)
    assert bag(
        language.with_language(
            create_documents_df(spark, [(1, "text")]), untrained_model
        ),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert bag(
        language.filter_by_language_score(
            create_documents_df(spark, enumerate(["text", "1", None])), untrained_model
        ),
        "doc_id",
    ) == [(0,)]
    assert bag(language.with_language(no_docs, model)) == []


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(ValueError, match="different values"):
        language.fit_languages(
            spark.range(1000).selectExpr("'text' AS text", "string(id) AS lang"), PIECES
        )


def test_query_accuracy_on_held_out_documents(spark, sample_dir, sample_rows):
    pairs = zip(
        bag(queries.language_predictions(spark, sample_dir)), sample_rows, strict=True
    )
    is_correct = [
        predicted == row["lang"]
        for (_, held_out, predicted, _), row in pairs
        if held_out
    ]
    assert len(is_correct) > len(sample_rows) / 4 and np.mean(is_correct) > 0.98
