"""Tests for each sentiment scoring rule, using synthetic comments."""

import math

import pytest

from reelscope.operators.scoring import ScoringRules, score_texts
from reelscope.operators.sentiment import get_pending_comments
from reelscope.schemas import COMMENTS, LEXICON
from tests.build import LEXICON_ROWS, bag, columns, comment, create_dataframe

# Expected valence sum for each text, before normalization.
EXPECTED_VALENCE_SUMS = {
    "watched on monday!!": 0,
    " ": 0,
    "great": 3,
    "(Great), отлично": 3 + 2.5,
    "this is GREAT": 3.733,
    "THIS IS GREAT": 3,
    "really bad": -2.293,
    "really slightly so good": 2 + 0.293 * 0.9 - 0.293 * 0.95,
    "really so so so good": 2,
    "really a ? I good": 2.293,
    "slightly fine": 0.1 - 0.293,
    "really plain unrated!": 0,
    "not good": 2 * -0.74,
    "isn't so not good": 2 * 0.74 * 0.74,
    "not good good good good": 3 * 2 * -0.74 + 2,
    "good idea BUT, terrible audio but great": 2 * 0.5 - 3 * 1.5 + 3 * 1.5,
    "bad!!!!!!": -2 - 4 * 0.292,
    "good?": 2,
    "good? right??": 2 + 3 * 0.18,
    "good!????": 2 + 0.292 + 0.96,
    "fine okay meh!!!": 0,
    "good " * 2000 + "terrible " * 1333: 1,
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return create_dataframe(spark, LEXICON, LEXICON_ROWS)


def compute_scores(spark, lexicon, texts, **rule_overrides) -> list[tuple]:
    comments_df = columns(
        spark, comment_id=list(range(len(texts))), comment_text=list(texts)
    )
    return [
        row[1:]
        for row in bag(
            score_texts(comments_df, lexicon, ScoringRules(**rule_overrides))
        )
    ]


def test_scores_match_normalized_valence_sums(spark, lexicon):
    actual = {
        text: score
        for text, (score, _) in zip(
            EXPECTED_VALENCE_SUMS,
            compute_scores(spark, lexicon, EXPECTED_VALENCE_SUMS),
            strict=True,
        )
    }
    assert actual == {
        text: round(total / math.sqrt(total * total + 15), 4)
        for text, total in EXPECTED_VALENCE_SUMS.items()
    }


def test_only_non_empty_text_is_scored_and_labeled(spark, lexicon):
    assert compute_scores(spark, lexicon, [None, "", "fine", "okay", "meh"]) == [
        (None, None),
        (None, None),
        (0.0258, "Neutral"),
        (0.0516, "Positive"),
        (-0.0772, "Negative"),
    ]


def test_scoring_weights_are_configurable(spark, lexicon):
    assert compute_scores(
        spark, lexicon, ["not great"], negation=-1.0, squash=16.0
    ) == [(-0.6, "Negative")]


def test_whitespace_text_is_pending_but_empty_text_is_not(spark):
    rows = [
        comment("null"),
        comment("empty", text=""),
        comment("blank", text=" "),
        comment("done", text="x", score=0),
    ]
    assert bag(
        get_pending_comments(create_dataframe(spark, COMMENTS, rows)), "comment_id"
    ) == [("blank",)]
