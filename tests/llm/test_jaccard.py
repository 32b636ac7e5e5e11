"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import defaultdict

import pytest

from reelscope.llm import definitions, jaccard, queries
from tests.build import bag
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    generate_words,
    ordered,
    split_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_components(
    rows: list[tuple], width: int = 5, percent: int = 75
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text, *_ in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            for i in (merged := groups[left] | groups[right]):
                groups[i] = merged
    component_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return ordered(
        (rows[i][0], len(shingle_sets[i]), component_ids[i], len(groups[i]))
        for i in range(len(rows))
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate chains and clusters of edited, truncated and extended copies.

    Many pairs are near the similarity threshold, and some clusters share a common passage.
    """
    rng, texts = random.Random(seed), []
    passage = generate_words(rng, 30)
    for size in (3, 6, 9, 14, 25, 40, 40, 80, 150, 400):
        cluster = [generate_words(rng, size) + rng.choice([[], passage])]
        for _ in range(45):
            words = list(rng.choice([cluster[0], cluster[-1], rng.choice(cluster)]))
            for _ in range(rng.randrange(2 + size // 40)):
                start = rng.randrange(len(words) + 1)
                words[start : start + rng.randrange(4)] = generate_words(
                    rng, rng.randrange(3)
                )
            cluster.append(words[rng.randrange(1 + size // 8) :])
        texts += map(" ".join, cluster)
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize(
    ("width", "percent", "tile_side"),
    [(5, 75, 512), (5, 75, 3), (2, 50, 7), (1, 100, 512)],
)
def test_components_match_brute_force_near_threshold(
    spark, configure, width, percent, tile_side
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = generate_near_duplicates(tile_side + width)
    actual = jaccard.find_near_duplicate_groups(
        create_documents_df(spark, rows), width, percent / 100, tile_side
    )
    assert bag(actual, *COLUMNS) == brute_force_components(rows, width, percent)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(n_shingles: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = [
        (5, make_text(16, "a")),
        (7, make_text(12, "A")),
        (3, make_text(9, "a")),
        (8, make_text(400, "b")),
        (9, make_text(299, "b")),
    ]
    assert bag(
        jaccard.find_near_duplicate_groups(create_documents_df(spark, rows)),
        *COLUMNS,
        "kept",
    ) == [
        (3, 9, 3, 3, True),
        (5, 16, 3, 3, False),
        (7, 12, 3, 3, False),
        (8, 400, 8, 1, True),
        (9, 299, 9, 1, True),
    ]


def test_edge_case_rows_match_brute_force(odd_docs):
    actual = jaccard.find_near_duplicate_groups(odd_docs)
    expected = brute_force_components(EDGE_CASE_ROWS)
    assert bag(actual, *COLUMNS) == expected
    assert actual.filter("kept").count() == round(
        sum(1 / size for *_, size in expected)
    )


@pytest.mark.parametrize(("width", "percent", "tile_side"), [(5, 75, 512), (2, 50, 7)])
def test_every_link_is_returned_and_counted(spark, width, percent, tile_side):
    rows = [
        (1000 + doc_id, text) for doc_id, text in generate_near_duplicates(width)
    ] + EDGE_CASE_ROWS
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text, *_ in rows]
    expected_links, link_counts = [], [0] * len(rows)
    for (i, (left_id, left)), (_, (right_id, right)) in itertools.permutations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            expected_links.append((left_id, right_id))
            link_counts[i] += 1

    members, pairs = jaccard.find_near_duplicate_links(
        create_documents_df(spark, rows), width, percent / 100, tile_side
    )
    assert bag(members, "doc_id", "n_links") == ordered(
        (row[0], n) for row, n in zip(rows, link_counts, strict=True)
    )
    ids_by_set = defaultdict(list)
    for set_id, doc_id in bag(members.filter("set_id IS NOT NULL"), "set_id", "doc_id"):
        ids_by_set[set_id].append(doc_id)
    intra_set_links = [
        link
        for doc_ids in ids_by_set.values()
        for link in itertools.permutations(doc_ids, 2)
    ]
    cross_set_links = [
        link
        for low, high in bag(pairs)
        for link in itertools.product(ids_by_set[low], ids_by_set[high])
    ]
    assert ordered(
        [*intra_set_links, *cross_set_links, *(link[::-1] for link in cross_set_links)]
    ) == ordered(expected_links)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_candidates = jaccard._TileJoin._candidates

    def candidates_spy(join, members):
        candidate_counts.append(original_candidates(join, members).count())
        return original_candidates(join, members)

    monkeypatch.setattr(jaccard._TileJoin, "_candidates", candidates_spy)
    passage = " ".join(generate_words(random.Random(1), 40))
    docs = spark.range(0, 12_000, 1, 2).selectExpr(
        "id AS doc_id", f"'{passage} ' || greatest(id, 4000) AS text"
    )
    assert bag(
        jaccard.find_near_duplicate_groups(docs).groupBy("component_id").count()
    ) == [(0, 12_000)]
    assert sum(candidate_counts) < 12_000


def test_empty_input_returns_no_rows(no_docs):
    assert bag(jaccard.find_near_duplicate_groups(no_docs)) == []
    assert [*map(bag, jaccard.find_near_duplicate_links(no_docs))] == [[], []]
    with pytest.raises(ValueError, match="threshold"):
        jaccard.find_near_duplicate_groups(no_docs, threshold=0)


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.jaccard_components(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(definitions.JACCARD_COMPONENTS_SQL, sample_dir))
