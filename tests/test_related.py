"""Tests for finding related videos when many share a small tag vocabulary, as within a single channel."""

import heapq
import random

import pytest

from reelscope.analytics import related
from reelscope.schemas import TAGS
from tests.build import bag, create_dataframe, tag_rows


def generate_tag_sets(
    video_count: int, vocabulary_size: int, min_tags: int, max_tags: int
) -> dict[str, set[str]]:
    rng = random.Random(video_count)
    tags = [f"t{i}" for i in range(vocabulary_size)]
    return {
        f"v{i}": set(rng.sample(tags, rng.randint(min_tags, max_tags)))
        for i in range(video_count)
    }


def brute_force_related_videos(tag_sets: dict[str, set[str]]) -> list[tuple]:
    rows = []
    for video_id, video_tags in tag_sets.items():
        neighbours = (
            (-len(video_tags & tags) / len(video_tags | tags), other_id)
            for other_id, tags in tag_sets.items()
            if other_id != video_id
        )
        top_matches = [
            (other_id, -neg_jaccard)
            for neg_jaccard, other_id in heapq.nsmallest(5, neighbours)
            if neg_jaccard <= -0.5
        ]
        rows += [
            (video_id, rank, other_id, len(video_tags & tag_sets[other_id]), score)
            for rank, (other_id, score) in enumerate(top_matches, 1)
        ]
    return sorted(rows)


@pytest.fixture
def candidates(monkeypatch) -> list[int]:
    """Record the number of candidate pairs in each step, including duplicates."""
    counts, original_verify = [], related._verify

    def count_and_verify(pairs, tag_sets):
        counts.append(pairs.count())
        return original_verify(pairs, tag_sets)

    monkeypatch.setattr(related, "_verify", count_and_verify)
    return counts


def test_mixed_size_tag_sets_match_brute_force_across_steps(spark, candidates):
    tag_sets = generate_tag_sets(500, 18, 3, 13)
    assert bag(
        related.find_related_videos(create_dataframe(spark, TAGS, tag_rows(**tag_sets)))
    ) == brute_force_related_videos(tag_sets)
    assert len(candidates) > 3 and all(candidates[1:])


def test_candidate_count_grows_subquadratically(spark, candidates):
    totals = []
    for video_count in (2000, 8000):
        candidates.clear()
        assert (
            related.find_related_videos(
                create_dataframe(
                    spark, TAGS, tag_rows(**generate_tag_sets(video_count, 24, 14, 18))
                )
            ).count()
            == 5 * video_count
        )
        totals.append(sum(candidates))
    assert totals[1] < 8 * totals[0]


def test_large_tag_sets_with_low_overlap_avoid_all_pairs_verification(
    spark, candidates
):
    tag_sets = generate_tag_sets(600, 400, 40, 49)
    tag_sets["twin"] = tag_sets["v0"] | {"own"}
    assert (
        bag(
            related.find_related_videos(
                create_dataframe(spark, TAGS, tag_rows(**tag_sets))
            )
        )
        == brute_force_related_videos(tag_sets)
        != []
    )
    assert sum(candidates) < 300 * len(tag_sets)
