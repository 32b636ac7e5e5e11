"""Tests for source mixing: target sizes, sampling rates and resampling."""

import re
from collections import Counter

import pytest

from reelscope.llm import mixing, queries
from tests.build import bag, columns, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, ordered, split_words


def expected_targets(sizes: dict) -> dict:
    """Allocate targets with weights 5, 2 and 1, capping each at 3x its source size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped_targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [name for name in targets if targets[name] > 3 * sizes[name]]
        ):
            return targets | capped_targets
        for name in over_cap:
            capped_targets[name] = 3 * sizes[name]
            del weights[name]


def compute_repetition_rates(docs):
    sources = mixing.compute_source_sizes(mixing.with_sizes(docs))
    return mixing.compute_sampling_rates(
        mixing.with_round_robin_weights(sources, (5, 2, 1))
    )


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    sources = columns(
        spark, source=[None, "😀", "～", "a", "B"], source_size=[560, 0, 350, 80, 10]
    )
    rates = mixing.compute_sampling_rates(
        mixing.with_round_robin_weights(sources, (5, 2, 1))
    )
    assert bag(rates, "source", "weight", "target", "rate") == [
        (None, 2, pytest.approx(730 * 2 / 3), pytest.approx(730 * 2 / 3 / 560)),
        ("B", 5, 30, 3),
        ("a", 2, 240, 3),
        ("～", 1, pytest.approx(730 / 3), pytest.approx(730 / 3 / 350)),
        ("😀", 5, 0, 0),
    ]


def test_applies_named_weights_and_caps_rates_at_max_repeats(spark):
    sources = columns(spark, source=["a", "b", None], source_size=[10] * 3)
    sources = mixing.with_named_weights(sources, {"a": 1, None: 3})
    assert bag(
        mixing.compute_sampling_rates(sources, share=0.4), "source", "target"
    ) == [(None, 9), ("a", 3), ("b", 0)]
    assert bag(
        mixing.compute_sampling_rates(sources, 9, max_repeats=2), "source", "rate"
    ) == [(None, 2), ("a", 2), ("b", 0)]


def test_copy_counts_use_seeded_stochastic_rounding(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "array('thinned', 'repeated', 'unlisted')[id % 3] AS source"
    )
    rates = columns(
        spark,
        source=["thinned", "repeated"],
        source_size=[1, 1],
        target=[0.3, 2.6],
        rate=[0.3, 2.6],
    )
    resampled = bag(mixing.resample_documents(docs, rates))
    copy_histogram = Counter(
        (source, count) for (_, source), count in Counter(resampled).items()
    )
    assert copy_histogram == pytest.approx(
        {("thinned", 1): 3000, ("repeated", 2): 4000, ("repeated", 3): 6000}, abs=200
    )
    assert (
        bag(mixing.resample_documents(docs.repartition(5), rates))
        == resampled
        != bag(mixing.resample_documents(docs, rates, seed=1))
    )


def test_edge_case_rows_use_full_word_counts_and_preserve_schema(odd_docs):
    sizes = Counter()
    for _, text, _, source in EDGE_CASE_ROWS:
        sizes[source] += len(split_words(text))
    rates = compute_repetition_rates(odd_docs)
    assert dict(collect_tuples(rates, "source", "target")) == pytest.approx(
        expected_targets(sizes)
    )
    copy_counts = collect_tuples(
        mixing.with_copy_counts(odd_docs, rates), "doc_id", "text", "quota.copies"
    )
    resampled = mixing.resample_documents(odd_docs, rates)
    assert (
        len(copy_counts) == len(EDGE_CASE_ROWS) and resampled.dtypes == odd_docs.dtypes
    )
    assert bag(resampled, "doc_id", "text") == ordered(
        row[:2] for row in copy_counts for _ in range(row[2])
    )
    assert not re.search(
        "Python|Pandas|Arrow", resampled._jdf.queryExecution().executedPlan().toString()
    )


def test_input_without_rows_or_words_returns_empty_mix(no_docs, odd_docs):
    for docs in (no_docs, odd_docs.filter("doc_id BETWEEN 0 AND 3")):
        assert mixing.resample_documents(docs, compute_repetition_rates(docs)).isEmpty()


def test_query_meets_targets_within_sampling_error(spark, sample_dir, sample_rows):
    sizes = Counter()
    sampled_sizes = Counter()
    variances = Counter()
    actual = bag(
        queries.source_mix(spark, sample_dir),
        "doc_id",
        "size",
        "taken",
        "source",
        "source_size",
        "target",
    )
    for (_, size, sampled_size, *_), row in zip(actual, sample_rows, strict=True):
        assert size == len(split_words(row["text"])) and sampled_size in (
            0,
            size,
            2 * size,
            3 * size,
        )
        for totals, amount in (
            (sizes, size),
            (sampled_sizes, sampled_size),
            (variances, size**2 / 4),
        ):
            totals[row["source"]] += amount
    for source, source_size, target in {row[3:] for row in actual}:
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(expected_targets(sizes)[source]),
        )
        assert abs(sampled_sizes[source] - target) < 4 * variances[source] ** 0.5
