"""Normalise the case, punctuation and layout of license text, and compute exact word-level diffs."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

_WORD_PATTERN = re.compile(
    r"\d+(?:\.\d+)*|[^\W\d_]+(n['’]t)\b|[^\W\d_]+?(?=v\d)|[^\W\d_]+", re.IGNORECASE
)
_CLAUSE_END_PATTERN = re.compile(r"[,;:.()–—]|\s-+\s")
# Synonyms and stop words for license notices.
_SYNONYMS = {
    "licence": "license",
    "noderivs": "noderivatives",
    "cannot": "not",
    **dict.fromkeys(
        ("licenced", "released", "distributed", "published", "available", "provided"),
        "licensed",
    ),
}
_STOP_WORDS = frozenset("a an the terms of version v either gnu licensed".split())
# Negation cues, the length of their scope in words, and conjunctions that end the scope.
_DENIALS = frozenset("no not never neither nor".split())
_DENIAL_REACH = 3
_CLAUSE_CONJUNCTIONS = frozenset("and but except unless".split())
# A line following one of these words continues the sentence, so it is not a heading.
_CONTINUATION_WORDS = _STOP_WORDS | frozenset(
    "and as by from in like or than to under with".split()
)
# Words that identify a license or one of its conditions.
_DISTINGUISHING_WORDS = frozenset(
    """no not never neither non except only under conditions mit isc zlib unlicense bsd apache artistic mozilla mpl
    eclipse epl gpl lgpl agpl gfdl general lesser library affero documentation cc by nc sa nd attribution commercial
    noncommercial sharealike noderivatives share derivative""".split()
)


class Word(NamedTuple):
    """A normalised word with its character span, whether it is negated, and whether it could start a heading."""

    text: str
    start: int
    end: int
    is_denied: bool
    opens_line: bool


def tokenize_words(text: str) -> Iterator[Word]:
    """Yield normalised words, skipping stop words. A newline ends a clause unless the next word starts in lowercase."""
    negation_window = 0
    starts_line = True
    previous_word = ""
    previous_end = 0
    for match in _WORD_PATTERN.finditer(text):
        gap = text[previous_end : match.start()]
        word = "not" if match[1] else match[0].lower().removesuffix(".0")
        word = _SYNONYMS.get(word, word)
        has_newline = "\n" in gap
        if _CLAUSE_END_PATTERN.search(gap.partition("\n")[0]) or (
            has_newline and not match[0][0].islower()
        ):
            negation_window = 0
        starts_line = starts_line or (
            has_newline and (previous_word not in _CONTINUATION_WORDS or "." in gap)
        )
        if word not in _STOP_WORDS:
            yield Word(word, *match.span(), negation_window > 0, starts_line)
            negation_window = (
                _DENIAL_REACH
                if word in _DENIALS
                else 0 if word in _CLAUSE_CONJUNCTIONS else negation_window - 1
            )
            starts_line = False
        previous_word, previous_end = word, match.end()


def is_decisive(word: str) -> bool:
    """Check whether adding or removing a word could change the license: a name, version, condition or negation."""
    return word in _DISTINGUISHING_WORDS or word[0].isdigit()


def _is_anchored(pairs: Sequence[tuple[int, int]], gap_penalty: float) -> bool:
    """Check that an alignment does not span other text, such as the next notice, just for its first or last words."""
    scores = [
        num_matches - gap_penalty * (pos - pairs[0][1] - num_matches)
        for num_matches, (_, pos) in enumerate(pairs)
    ]
    return min(scores) >= -1 and max(scores) <= scores[-1] + 1


class Alignment(NamedTuple):
    """An alignment of a template to word positions `first` through `last` of a text block."""

    first: int
    last: int
    similarity: float
    missing: list[str]
    added: list[str]


class Wording:
    """A normalised word sequence, stored as `content` for compression and `words` for comparison."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        self.content = f" {' '.join(words)} ".encode()
        self.places = defaultdict(list)
        for pos, word in enumerate(self.words):
            self.places[word].append(pos)
        self.decisive = frozenset(filter(is_decisive, self.places))

    def could_lie_in(self, block: "Wording", min_similarity: float) -> bool:
        """Check whether `block` has all of this template's decisive words and enough of the rest, in any order."""
        if not self.words or not self.decisive <= block.decisive:
            return False
        return (
            sum(word in block.places for word in self.words) / len(self.words)
            >= min_similarity
        )

    def alignments(self, block: "Wording", min_similarity: float) -> list[Alignment]:
        """Return this template's best alignment for each end position in `block`, by descending similarity.

        Similarity is matched words / (template words + inserted words). An alignment must reach `min_similarity`
        without deleting or inserting a decisive word. Scoring 1 per match and `-min_similarity` per insertion turns
        this into a fixed score threshold, so dynamic programming finds all such alignments.
        """
        min_score = min_similarity * len(self.words) - 1e-9
        decisive_positions = (
            pos if word in block.decisive else -1
            for pos, word in enumerate(block.words)
        )
        previous_decisive = list(accumulate(decisive_positions, max, initial=-1))
        # Maps the last matched block position to the best score so far and its (template, block) position pairs.
        paths = {None: (0.0, ())}
        for i, word in enumerate(self.words):
            next_paths = {} if word in self.decisive else dict(paths)
            for pos in block.places.get(word, ()):
                for last, (score, pairs) in paths.items():
                    if last is None or previous_decisive[pos] <= last < pos:
                        score += (
                            1 if last is None else 1 - min_similarity * (pos - last - 1)
                        )
                        if pos not in next_paths or score > next_paths[pos][0]:
                            next_paths[pos] = (score, (*pairs, (i, pos)))
            paths = {
                last: path
                for last, path in next_paths.items()
                if path[0] + len(self.words) - i - 1 >= min_score
            }
        anchored = (
            dict(pairs)
            for _, pairs in paths.values()
            if pairs and _is_anchored(pairs, min_similarity)
        )
        alignments = (
            self._differences(template_to_block, block)
            for template_to_block in anchored
        )
        return sorted(
            alignments, key=lambda alignment: (-alignment.similarity, alignment.first)
        )

    def _differences(
        self, template_to_block: dict[int, int], block: "Wording"
    ) -> Alignment:
        matched_positions = set(template_to_block.values())
        first = min(matched_positions)
        last = max(matched_positions)
        missing = [
            word for i, word in enumerate(self.words) if i not in template_to_block
        ]
        added = [
            block.words[pos]
            for pos in range(first, last)
            if pos not in matched_positions
        ]
        return Alignment(
            first,
            last,
            len(matched_positions) / (len(self.words) + len(added)),
            missing,
            added,
        )
