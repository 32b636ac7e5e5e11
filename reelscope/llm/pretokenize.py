r"""Pre-tokenization for byte-level BPE, using vectorized array operations instead of a regular expression.

Text is split at the match boundaries of the standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point has a character class, and each class defines a transition function of a small finite automaton.
Function composition is associative, so a prefix scan of logarithmic depth gives the state after every code
point. Whether a match starts at a code point is then determined by its state and those of its two neighbours.
"""

import string
import sys
from collections.abc import Iterator
from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelscope.llm.arrays import SLICE_BYTES, to_binary_array

# The characters with the Unicode property White_Space.
WHITE_SPACE = string.whitespace + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# The letters that occur in contractions have their own classes: s, t, m and d; r and v; e; l.
CharClass = IntEnum(
    "Kind", "SYMBOL LETTER NUMBER SPACE OTHER_SPACE APOSTROPHE STMD RV E L", start=0
)
# QUOTE is an apostrophe that may begin a contraction; QUOTE_RV and QUOTE_L have also consumed the next letter.
State = IntEnum(
    "State",
    "EDGE SYMBOLS LETTERS NUMBERS SPACE OTHER_SPACE QUOTE QUOTE_RV QUOTE_L CONTRACTION",
    start=0,
)

_CONTRACTION_TRANSITIONS = {
    (State.QUOTE, CharClass.STMD): State.CONTRACTION,
    (State.QUOTE, CharClass.RV): State.QUOTE_RV,
    (State.QUOTE, CharClass.L): State.QUOTE_L,
    (State.QUOTE_RV, CharClass.E): State.CONTRACTION,
    (State.QUOTE_L, CharClass.L): State.CONTRACTION,
}
_DEFAULT_TRANSITIONS = {
    CharClass.SYMBOL: State.SYMBOLS,
    CharClass.NUMBER: State.NUMBERS,
    CharClass.SPACE: State.SPACE,
    CharClass.OTHER_SPACE: State.OTHER_SPACE,
}
# Maps each state to the preceding states whose match it continues.
_CONTINUATION_STATES = {
    State.SYMBOLS: (State.SYMBOLS, State.SPACE, State.QUOTE),
    State.LETTERS: (State.LETTERS, State.SPACE, State.QUOTE_RV, State.QUOTE_L),
    State.NUMBERS: (State.NUMBERS, State.SPACE),
    State.CONTRACTION: (State.QUOTE, State.QUOTE_RV, State.QUOTE_L),
}
_WHITESPACE_STATES = (State.SPACE, State.OTHER_SPACE)
# A state depends on at most the last four code points, so this is enough context to determine a match boundary.
_CONTEXT_BYTES = 32


def _next_state(state: State, char_class: CharClass) -> State:
    if char_class == CharClass.APOSTROPHE:
        return (
            State.SYMBOLS
            if state in _CONTINUATION_STATES[State.SYMBOLS]
            else State.QUOTE
        )
    return _CONTRACTION_TRANSITIONS.get(
        (state, char_class), _DEFAULT_TRANSITIONS.get(char_class, State.LETTERS)
    )


def _is_match_start(prev_state: State, state: State, next_state: State) -> bool:
    if state in _WHITESPACE_STATES:
        # The last character of a whitespace run starts a new match if it is followed by non-whitespace.
        return prev_state not in _WHITESPACE_STATES or next_state not in (
            *_WHITESPACE_STATES,
            State.EDGE,
        )
    if state in (State.QUOTE_RV, State.QUOTE_L):
        return next_state != State.CONTRACTION
    return prev_state not in _CONTINUATION_STATES.get(state, ())


def _code_point_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the code points in UTF-8 text."""
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


def all_code_points() -> str:
    """Return all code points in order, with each surrogate replaced by U+FFFD."""
    return (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )


def _build_char_class_table() -> np.ndarray:
    data = np.frombuffer(all_code_points().encode(), np.uint8)
    characters = to_binary_array(data, _code_point_offsets(data)).cast(
        pa.large_string()
    )
    char_classes = np.full(len(characters), CharClass.SYMBOL, np.uint8)
    char_classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = (
        CharClass.LETTER
    )
    char_classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = (
        CharClass.NUMBER
    )
    overrides = {
        WHITE_SPACE: CharClass.OTHER_SPACE,
        " ": CharClass.SPACE,
        "'": CharClass.APOSTROPHE,
        "stmd": CharClass.STMD,
        "rv": CharClass.RV,
        "e": CharClass.E,
        "l": CharClass.L,
    }
    for members, char_class in overrides.items():
        char_classes[list(map(ord, members))] = char_class
    return char_classes


class _Automaton:
    """Assigns an ID to every reachable transition function so that composing two is a single table lookup.

    The transition function for a single code point uses its character class as its ID.
    """

    def __init__(self) -> None:
        base_functions = [
            tuple(_next_state(state, char_class) for state in State)
            for char_class in CharClass
        ]
        base_functions.append((State.EDGE,) * len(State))
        self.restart = len(CharClass)
        functions = list(base_functions)
        for first in functions:
            compositions = {
                tuple(second[state] for state in first) for second in base_functions
            }
            functions.extend(sorted(compositions.difference(functions)))
        self._count = len(functions)
        pairs = product(functions, repeat=2)
        self._composed = np.array(
            [functions.index(tuple(b[state] for state in a)) for a, b in pairs],
            np.uint8,
        )
        self.final_state = np.array(
            [function[State.EDGE] for function in functions], np.uint16
        )
        self.starts_match = np.array(
            [_is_match_start(*states) for states in product(State, repeat=3)]
        )
        self.kinds = _build_char_class_table()

    def compose(self, first: np.ndarray | int, second: np.ndarray) -> np.ndarray:
        return self._composed.take(np.uint16(self._count) * first + second)

    def scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill the even indices."""
        prefixes = transitions.copy()
        if len(transitions) > 1:
            prefixes[1::2] = self.scan(
                self.compose(transitions[:-1:2], transitions[1::2])
            )
            prefixes[2::2] = self.compose(prefixes[1:-1:2], transitions[2::2])
        return prefixes


_get_automaton = cache(_Automaton)


def find_match_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the pattern's matches in `data`, which holds UTF-8 texts delimited by `offsets`."""
    automaton = _get_automaton()
    char_offsets = _code_point_offsets(data)
    text_boundaries = np.unique(np.searchsorted(char_offsets, offsets))
    first_indices = text_boundaries[:-1]
    last_indices = text_boundaries[1:] - 1
    transitions = automaton.kinds.take(
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    )
    transitions[first_indices] = automaton.compose(
        automaton.restart, transitions[first_indices]
    )
    states = automaton.final_state.take(automaton.scan(transitions))
    prev_states = np.roll(states, 1)
    next_states = np.roll(states, -1)
    prev_states[first_indices] = next_states[last_indices] = State.EDGE
    is_start = automaton.starts_match.take(
        (prev_states * len(State) + states) * len(State) + next_states
    )
    return char_offsets.take(np.flatnonzero(np.append(is_start, True)))


def _align_to_code_point(data: np.ndarray, offset: int) -> int:
    offset = min(max(offset, 0), len(data))
    while offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset


def iter_match_offsets(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int = SLICE_BYTES
) -> Iterator[np.ndarray]:
    """Yield `find_match_offsets` results one window at a time, to support texts of any length.

    Each batch starts with the last offset of the previous batch.
    """
    last_offset = 0
    for start in range(0, len(data), window_bytes):
        stop = start + window_bytes
        low = _align_to_code_point(data, start - _CONTEXT_BYTES)
        high = _align_to_code_point(data, stop + _CONTEXT_BYTES)
        match_offsets = low + find_match_offsets(
            data[low:high], offsets.clip(low, high) - low
        )
        if len(
            match_offsets := match_offsets[
                slice(*np.searchsorted(match_offsets, [start, stop], "right"))
            ]
        ):
            yield np.append(last_offset, match_offsets)
            last_offset = match_offsets[-1]
