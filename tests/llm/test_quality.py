"""Tests for the additive model, text feature extraction and classifier accuracy on held-out labels."""

import itertools
import math
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelscope.llm import quality, queries
from reelscope.llm.boosting import Booster
from tests.build import bag, columns, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text, table

# Synthetic corruptions that turn prose into low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda _: "buy " * 70,
]


def generate_labelled_rows(seed: int, count: int) -> tuple[list[tuple], list[int]]:
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.7) for _ in range(count)]
    texts = [
        (str if label else rng.choice(TEXT_CORRUPTIONS))(
            generate_text(rng, rng.randint(3, 12))
        )
        for label in labels
    ]
    return list(enumerate(texts)), labels


def test_main_effects_fit_interval_but_xor_requires_interaction():
    train, test = np.random.default_rng(0).random((2, 4000, 4))

    def accuracy(booster: Booster, label_fn) -> float:
        return np.mean(
            (booster.fit(train, label_fn(train).astype(float)).predict(test) > 0.5)
            == label_fn(test)
        )

    def exclusive_or(rows: np.ndarray) -> np.ndarray:
        return (rows[:, 1] > 0.5) != (rows[:, 3] > 0.5)

    assert (
        accuracy(Booster(interactions=0), lambda rows: abs(rows[:, 2] - 0.5) < 0.2)
        > 0.97
    )
    assert accuracy(Booster(interactions=0), exclusive_or) < 0.6
    assert accuracy(Booster(interactions=1), exclusive_or) > 0.95


def reference_boosting(
    bins: list[list[int]], labels: list[float], booster: Booster
) -> list[float]:
    """Return fitted probabilities from boosted trees grown by exhaustive split search in pure Python."""
    rows = list(range(len(labels)))
    log_odds = [
        math.log((sum(labels) + 0.5) / (len(labels) - sum(labels) + 0.5))
    ] * len(labels)

    def compute_leaf_stats(leaf: list[int]) -> tuple[float, float]:
        probabilities = [1 / (1 + math.exp(-log_odds[row])) for row in leaf]
        return (
            sum(labels[row] for row in leaf) - sum(probabilities),
            sum(p * (1 - p) for p in probabilities) + 1,
        )

    def score_leaves(leaves: list[list[int]]) -> float:
        return sum(
            residual**2 / hessian
            for residual, hessian in map(compute_leaf_stats, leaves)
        )

    def enumerate_splits(
        leaf: list[int], feature: int, step: int
    ) -> list[list[list[int]]]:
        thresholds = sorted({bins[feature][row] // step for row in leaf}) or [0]
        return [
            [
                [
                    row
                    for row in leaf
                    if (bins[feature][row] // step > threshold) == is_right
                ]
                for is_right in (0, 1)
            ]
            for threshold in thresholds
        ]

    def grow_main_effect_tree(
        leaf: list[int], feature: int, depth: int
    ) -> list[list[int]]:
        best_split = max(enumerate_splits(leaf, feature, 1), key=score_leaves)
        if (
            depth == 0
            or score_leaves(best_split) - score_leaves([leaf]) <= booster.min_gain
        ):
            return [leaf]
        return [
            child_leaf
            for child in best_split
            for child_leaf in grow_main_effect_tree(child, feature, depth - 1)
        ]

    def grow_interaction_tree(pair: tuple[int, int]) -> list[list[int]]:
        trees = (
            [
                child_leaf
                for child in children
                for child_leaf in max(
                    enumerate_splits(child, second, 4), key=score_leaves
                )
            ]
            for first, second in (pair, pair[::-1])
            for children in enumerate_splits(rows, first, 4)
        )
        return max(trees, key=score_leaves)

    def update_log_odds(leaves: list[list[int]]) -> None:
        for leaf, (residual, hessian) in [
            (leaf, compute_leaf_stats(leaf)) for leaf in leaves
        ]:
            for row in leaf:
                log_odds[row] += booster.learning_rate * residual / hessian

    for _, feature in itertools.product(range(booster.cycles), range(len(bins))):
        update_log_odds(grow_main_effect_tree(rows, feature, booster.depth))
    best_pair = max(
        itertools.combinations(range(len(bins)), 2),
        key=lambda pair: score_leaves(grow_interaction_tree(pair)),
    )
    for _ in range(booster.cycles):
        if (
            score_leaves(leaves := grow_interaction_tree(best_pair))
            - score_leaves([rows])
            > 3 * booster.min_gain
        ):
            update_log_odds(leaves)
    return [1 / (1 + math.exp(-logit)) for logit in log_odds]


def test_booster_matches_reference_implementation():
    features = np.random.default_rng(5).random((200, 3))
    labels = (
        (features[:, 0] > 0.8) | ((features[:, 1] > 0.5) != (features[:, 2] > 0.5))
    ).astype(float)
    booster = Booster(cycles=3, learning_rate=0.5, min_gain=2, interactions=1)
    model = booster.fit(features, labels)
    bins = [
        [sum(edges < value) for value in column]
        for edges, column in zip(model.edges, features.T, strict=True)
    ]
    assert model.tables[1, 2].any() and model.tables[0,].std() > 0
    assert model.predict(features) == pytest.approx(
        reference_boosting(bins, labels.tolist(), booster)
    )


def test_booster_does_not_overfit_noise():
    rng = np.random.default_rng(1)
    model = Booster().fit(rng.random((2000, 5)), (rng.random(2000) < 0.9).astype(float))
    assert np.mean(abs(model.predict(rng.random((2000, 5))) - 0.9)) < 0.03


def test_features_match_hand_computed_values():
    _, actual, _ = quality.extract_text_features(
        pa.array(["go go", "Go go go go go!\nend 42.\nend 42.", "go"])
    )
    char_class_counts = {
        "lower_case": 15,
        "upper_case": 1,
        "digits": 4,
        "white_space": 8,
        "full_stops": 2,
        "exclamations": 1,
    }
    assert {
        name: value
        for name, value in zip(quality.FEATURES, actual, strict=True)
        if value
    } == {
        **{f"share_of_{name}": count / 31 for name, count in char_class_counts.items()},
        "words": 9,
        "mean_word_bytes": 23 / 9,
        "share_of_short_words": 1,
        "share_of_repeated_words": 4 / 9,
        "share_of_commonest_word": 3 / 9,
        "mean_line_bytes": 29 / 3,
        "share_of_finished_lines": 1,
        "share_of_repeated_lines": 1 / 3,
    }
    assert not quality.extract_text_features(pa.array([""])).any()


def test_features_are_independent_of_slice_and_batch_size(monkeypatch):
    texts = pa.array(
        [
            "",
            *(text for _, text in generate_labelled_rows(3, 300)[0]),
            "",
            "x" * 500,
            "one\r\ntwo.\none",
        ]
    )
    expected = quality.extract_text_features(texts)
    monkeypatch.setattr(quality, "SLICE_BYTES", 97)
    monkeypatch.setattr(quality, "_SPANS_AT_ONCE", 13)
    assert np.array_equal(quality.extract_text_features(texts), expected)
    assert np.array_equal(
        np.vstack(
            [quality.extract_text_features(texts[i : i + 1]) for i in range(len(texts))]
        ),
        expected,
    )


def test_long_text_peak_memory_is_below_eight_times_input_size():
    passage = generate_text(random.Random(0), 2000)
    texts = pa.array([passage * (20_000_000 // len(passage))])
    tracemalloc.start()
    try:
        quality.extract_text_features(texts)
        assert tracemalloc.get_traced_memory()[1] < 8 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_detects_low_quality_text_with_capped_sample_and_noisy_labels(spark):
    rows, labels = generate_labelled_rows(1, 400)
    labels_df = columns(
        spark,
        doc_id=[*range(400), 0, None, 1, 999],
        quality=[*labels, 1 - labels[0], 1, None, 0],
    )
    model = quality.fit_quality_model(
        create_documents_df(spark, rows + rows[:50]), labels_df, max_rows=200
    )
    test_rows, test_labels = generate_labelled_rows(2, 200)
    scores = bag(
        quality.with_quality_score(create_documents_df(spark, test_rows), model),
        "doc_id",
        "score",
    )
    assert [int(score >= 0.7) for _, score in scores] == test_labels


def test_fits_and_scores_all_edge_case_rows(odd_docs):
    model = quality.fit_quality_model(
        odd_docs, odd_docs.selectExpr("doc_id", "int(length(text) > 20) AS quality")
    )
    scores = collect_tuples(
        quality.with_quality_score(odd_docs, model), "text", "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]


def test_untrained_model_scores_one_half(spark, no_docs):
    model = quality.fit_quality_model(
        no_docs, no_docs.selectExpr("doc_id", "1 AS quality")
    )
    assert bag(
        quality.with_quality_score(create_documents_df(spark, [(1, "text")]), model),
        "score",
    ) == [(0.5,)]
    assert bag(quality.with_quality_score(no_docs, model)) == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, labels = generate_labelled_rows(3, 120)
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, _ in rows]
    results = []
    for name, input_labels in (
        ("true", labels),
        ("flipped", np.bitwise_xor(labels, held_out)),
    ):
        (tmp_path / name).mkdir()
        pq.write_table(table(rows), tmp_path / name / "documents.parquet")
        pq.write_table(
            pa.table({"doc_id": range(120), "quality": input_labels}),
            tmp_path / name / "labels.parquet",
        )
        results.append(bag(queries.quality_scores(spark, str(tmp_path / name))))
    assert results[0] == results[1] and [row[1] for row in results[0]] == held_out


def test_query_accuracy_on_held_out_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_df = queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id")
    predicted, true_labels = np.array(
        collect_tuples(scored_df.filter("held_out"), "predicted", "quality")
    ).T
    assert np.mean(predicted == true_labels) > max(0.93, np.mean(true_labels))
