"""Tests that refined blocking keys for templated texts keep all near-duplicate links and prune most candidate pairs."""

import itertools
import random

import numpy as np
import pytest

from reelscope.llm import crowds, jaccard
from tests.build import bag
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_words
from tests.llm.test_jaccard import COLUMNS, brute_force_components, shingles


def generate_templated_pages(
    count: int, lengths: list[int], seed: int = 0, omitted: float = 0
) -> list[str]:
    """Generate pages with one passage per length, each in one of two variants or dropped with probability `omitted`."""
    rng = random.Random(seed)
    slots = [
        [" ".join(generate_words(rng, length)) for _ in range(2)] for length in lengths
    ]
    return [
        " ".join(rng.choice(slot) for slot in slots if rng.random() >= omitted)
        for _ in range(count)
    ]


@pytest.fixture
def meetings(monkeypatch) -> list[int]:
    """Record the number of candidate pairs sharing a key before and after `split_crowds`, if a split occurs."""
    pair_counts = []

    def split_crowds_spy(members_df, *args):
        refined_df = crowds.split_crowds(members_df, *args)
        for df in (members_df, refined_df) if refined_df is not None else ():
            pair_counts.append(
                df.groupBy("key")
                .count()
                .selectExpr("sum(count * (count - 1) DIV 2)")
                .first()[0]
            )
        return refined_df

    monkeypatch.setattr(jaccard, "split_crowds", split_crowds_spy)
    return pair_counts


@pytest.mark.parametrize(("parts", "bits"), [(1, 1), (4, 1), (2, 2), (1, 4), (3, 3)])
@pytest.mark.parametrize("seed", range(3))
def test_subsets_within_distance_threshold_share_a_key(parts, bits, seed):
    weights = np.array([1, 2, 2, 2, 3, 4, 7, 40])
    passages = np.stack(
        [np.arange(8), weights, np.random.default_rng(seed).integers(100, size=8)]
    )
    subsets = [passages[:, (mask >> np.arange(8)) % 2 == 1] for mask in range(256)]
    keys = [
        set(crowds.generate_covering_keys(subset, 2, parts, bits).tolist())
        for subset in subsets
    ]
    distances = [(subset[1] // 2).sum() for subset in subsets]
    pairs = itertools.combinations(range(256), 2)
    assert all(
        keys[left] & keys[right]
        for left, right in pairs
        if distances[left ^ right] < parts * bits
    )
    assert {len(key_set) for key_set in keys} == {parts * (2**bits - 1)} and keys[
        0
    ] != keys[255]


def test_mixed_size_templates_and_edge_cases_match_brute_force(
    spark, configure, monkeypatch, meetings
):
    monkeypatch.setattr("reelscope.operators.joins.BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = generate_templated_pages(
        250, [3, 30, 8, 12, 5, 20, 9, 9, 14, 6, 11, 7], 1, omitted=0.15
    ) + generate_templated_pages(200, [10] * 14, 2)
    signed_texts = [
        f"{text} signed by number{index}" for index, text in enumerate(texts[::5])
    ]
    rows = [*enumerate(texts + signed_texts + texts[:9], 1000), *EDGE_CASE_ROWS]
    assert bag(
        jaccard.find_near_duplicate_groups(
            create_documents_df(spark, rows), tile_side=16
        ),
        *COLUMNS,
    ) == brute_force_components(rows)
    assert meetings[1] < meetings[0]


def test_prunes_most_candidate_pairs_without_losing_links(spark, meetings):
    texts = generate_templated_pages(2000, [12] * 24)
    shingle_sets = [shingles(text, 5) for text in texts]
    vocabulary = list(set().union(*shingle_sets))
    incidence = np.array(
        [
            [shingle in shingle_set for shingle in vocabulary]
            for shingle_set in shingle_sets
        ],
        np.float32,
    )
    overlaps = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    expected = (4 * overlaps >= 3 * (sizes[:, None] + sizes - overlaps)).sum(axis=1) - 1

    members_df, _ = jaccard.find_near_duplicate_links(
        create_documents_df(spark, enumerate(texts))
    )
    assert expected.any() and bag(members_df, "doc_id", "n_links") == list(
        enumerate(expected.tolist())
    )
    assert meetings[1] < meetings[0] / 10
