"""License notice detection using conditional compression.

Every sentence containing a license cue (keyword) is a candidate block; long blocks are scanned in overlapping
windows. Each block is compressed once without a dictionary and once with each template as a raw Zstandard
dictionary, and the templates are ranked by bytes saved. They are then aligned with the block word by word in rank
order, and the first match is accepted. A match allows only minor differences, none of which could change the
license. The matched words are removed and the process repeats on the remaining spans.

Many licenses extend another license by one clause, so a text often matches several templates. The ranking selects
the one that covers the most text.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import chain, islice, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from reelscope.llm import spdx
from reelscope.llm.documents import sanitize_text
from reelscope.llm.license_templates import (
    CONTAINED_IN,
    GNU_LICENSES,
    NoticeForm,
    Template,
    build_standard_templates,
)
from reelscope.llm.piece_cache import ProcessLocalCacheMixin
from reelscope.llm.wording import Word, Wording, tokenize_words
from reelscope.llm.workers import with_computed_columns

# Keyword prefilter: every standard template contains at least one of these fragments.
CUE_PATTERN = (
    r"licen[cs]|permission|redistribut|unencumbered|reserved|contributors|creative\s+commons|affirmer|artistic"
    r"|\bcc[\s-]+by|\bcc0|\bapache\b|\b[al]?gpl|\bgfdl|\b[em]pl\b"
)
_SENTENCE_END = re.compile(r"(?<!\bv)[.!?](?=\s++[^a-z])|\n[ \t\r]*\n|\Z")
# In a heading, only a date or a parenthetical may follow a license name. Elsewhere, the name must end its clause.
_NAME_SUFFIX = (
    r"(?:[ \t]+(?:universal|international|unported|generic|public|licen[cs]e))*"
)
_HEADING_END = re.compile(
    _NAME_SUFFIX + r"[^\w\n]*?(?:\n|\Z|\(|\b(?:\d+ )?[a-z]+ \d{4}\b)", re.IGNORECASE
)
_NAME_END = re.compile(
    _NAME_SUFFIX + r"(?:[^\w\n]*?(?:\n|\Z|[,;()])|\s+(?:or|and)\b)", re.IGNORECASE
)
_VERSION_RANGE = re.compile(
    r"(?:\W+of\W+the\W+licen[cs]e)?(?:\W+(only)\b|\+|\W+or\W+(?:at\W+your\W+option\W+)?(?:any\W+)?(?:later|newer)\b)",
    re.IGNORECASE,
)
_TAG_COLON = re.compile(r"[ \t]*:")
# Text between two notices that is ignored when looking for a conjunction.
_FILLER_PATTERN = r"(?:\([^()]*\)|\W|\b(?:an?|the|gnu|licen[cs]ed?|released|international|at|your|option|choice)\b)*+"
_CONJUNCTION_PATTERN = re.compile(
    rf"{_FILLER_PATTERN}(?:and/)?(or|and)\b{_FILLER_PATTERN}", re.IGNORECASE
)
_REMEMBERED_BLOCKS = 4096
_LONGEST_REMEMBERED = 2048

_STRING_LIST_TYPE = pa.list_(pa.string())
_NOTICE_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("saved_bytes", pa.int64()),
        ("similarity", pa.float64()),
        ("missing", _STRING_LIST_TYPE),
        ("added", _STRING_LIST_TYPE),
        ("is_alternative", pa.bool_()),
    ]
)
_OUTPUT_SCHEMA = pa.schema(
    [
        ("licenses", _STRING_LIST_TYPE),
        ("notices", pa.list_(_NOTICE_TYPE)),
        ("expression", pa.string()),
    ]
)


class _Match(NamedTuple):
    """A template match. A negated match (`is_denied`) consumes its words but is not reported as a notice."""

    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]
    is_denied: bool


def _create_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    # Use small tables and short matches because blocks and dictionaries are about one sentence long.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTOPT,
        window_log=22,
        hash_log=10,
        chain_log=10,
        search_log=4,
        min_match=3,
    )
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=raw_dict)


def _find_conjunction(text: str, previous: _Match | None, start: int) -> str | None:
    """Return `or` or `and` if it is the only non-filler text between the previous match and `start`."""
    match = previous and _CONJUNCTION_PATTERN.fullmatch(text, previous.end, start)
    return match and match[1].lower()


def build_spdx_expression(notices: Sequence[dict]) -> str | None:
    """Combine alternative notices with OR and the resulting terms with AND, omitting licenses subsumed by another."""
    or_groups = []
    for notice in notices:
        if not notice["is_alternative"]:
            or_groups.append([])
        or_groups[-1].append(notice["license"])
    terms = {spdx.join_expressions("OR", group) for group in or_groups}
    return (
        spdx.join_expressions(
            "AND",
            (term for term in terms if terms.isdisjoint(CONTAINED_IN.get(term, ()))),
        )
        or None
    )


class LicenseScanner(ProcessLocalCacheMixin):
    """Scans texts for `templates`, each of which must contain a case-insensitive match for the `cues` regex."""

    def __init__(
        self,
        templates: Sequence[Template] | None = None,
        cues: str = CUE_PATTERN,
        min_similarity: float = 0.8,
    ):
        templates = build_standard_templates() if templates is None else templates
        self._cues = re.compile(cues, re.IGNORECASE)
        self._min_similarity = min_similarity
        if unreachable := [
            template.license
            for template in templates
            if not self._cues.search(template.wording)
        ]:
            raise ValueError(f"No cue occurs in the templates of {unreachable}")
        self._templates = [
            (
                template,
                Wording([word.text for word in tokenize_words(template.wording)]),
            )
            for template in templates
        ]
        # Break ties in bytes saved by preferring the shorter template, which has less unmatched text.
        self._templates.sort(key=lambda pair: len(pair[1].content))
        self._spellings = {
            template.license.lower(): template.license for template in templates
        }
        # Maximum match length in words: beyond this, even the longest template would fall below `min_similarity`.
        self._reach = math.ceil(
            max((len(wording.words) for _, wording in self._templates), default=1)
            / min_similarity
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            _create_compressor(),
            *(_create_compressor(wording.content) for _, wording in self._templates),
        ]

    @cached_property
    def _remembered_notices(self) -> Callable[[str], list[dict]]:
        return lru_cache(_REMEMBERED_BLOCKS)(self._block_notices)

    def _savings(self, block: Wording) -> list[int]:
        baseline_size, *conditional_sizes = (
            len(compressor.compress(block.content)) for compressor in self._compressors
        )
        return [baseline_size - size for size in conditional_sizes]

    def _in_place(
        self, text: str, template: Template, words: list[Word], previous: _Match | None
    ) -> tuple[str, int, bool] | None:
        """Return (license, end offset, is_denied), or None if the context of `words` is invalid for the notice form."""
        name = template.license
        end = words[-1].end
        is_denied = words[0].is_denied
        if template.form is NoticeForm.TAG:
            colon = _TAG_COLON.match(text, end)
            name, end = (
                spdx.parse_expression(text, colon.end(), self._spellings)
                if colon
                else ("", end)
            )
            return (name, end, False) if name else None
        if name in GNU_LICENSES and (version_range := _VERSION_RANGE.match(text, end)):
            name = f"{name}-{'only' if version_range[1] else 'or-later'}"
            end = version_range.end()
        if template.form is NoticeForm.NAME and _find_conjunction(
            text, previous, words[0].start
        ):
            return (
                (name, end, previous.is_denied) if _NAME_END.match(text, end) else None
            )
        if template.form is NoticeForm.NAME and not (
            words[0].opens_line and _HEADING_END.match(text, end)
        ):
            return None
        return (
            None
            if template.form is NoticeForm.CLAUSE and not _NAME_END.match(text, end)
            else (name, end, is_denied)
        )

    def _winners(
        self, text: str, words: list[Word], previous: _Match | None
    ) -> list[_Match]:
        """Return the non-overlapping matches of the highest-ranked template found in `words`, in text order."""
        block = Wording([word.text for word in words])
        is_candidate = [
            wording.could_lie_in(block, self._min_similarity)
            for _, wording in self._templates
        ]
        savings = self._savings(block) if any(is_candidate) else []
        for index in sorted(range(len(savings)), key=lambda index: -savings[index]):
            (template, wording), matches = self._templates[index], []
            alignments = (
                wording.alignments(block, self._min_similarity)
                if is_candidate[index]
                else []
            )
            for first, last, *differences in alignments:
                if resolved := self._in_place(
                    text, template, words[first : last + 1], previous
                ):
                    (name, end, is_denied), start = resolved, words[first].start
                    if all(
                        end <= other.start or other.end <= start for other in matches
                    ):
                        matches.append(
                            _Match(
                                name,
                                start,
                                end,
                                savings[index],
                                *differences,
                                is_denied,
                            )
                        )
            if matches:
                return sorted(matches, key=lambda match: match.start)
        return []

    def _explain(
        self, text: str, words: list[Word], previous: _Match | None
    ) -> Iterator[_Match]:
        """Yield all matches in `words` in text order, recursively re-ranking templates for each unmatched span."""
        if best_matches := self._winners(text, words, previous):
            for match in best_matches:
                yield from self._explain(
                    text, [word for word in words if word.end <= match.start], previous
                )
                yield match
                words, previous = [
                    word for word in words if word.start >= match.end
                ], match
            yield from self._explain(text, words, previous)

    def _matches(self, text: str) -> Iterator[_Match]:
        """Yield all matches in a block using a sliding window.

        Each window emits the matches that start in its first half, which are guaranteed to fit within it.
        """
        word_iter, window, previous, last_end = tokenize_words(text), [], None, 0
        while window := window + list(islice(word_iter, 2 * self._reach - len(window))):
            midpoint = (
                window[self._reach].start
                if len(window) == 2 * self._reach
                else len(text)
            )
            for match in self._explain(text, window, previous):
                # An SPDX tag consumes its whole expression, so skip any other matches inside it.
                if last_end <= match.start < midpoint:
                    previous, last_end = match, match.end
                    yield match
            window = [word for word in window if word.start >= max(midpoint, last_end)]

    def _block_notices(self, text: str) -> list[dict]:
        notices, previous = [], None
        for match in (match for match in self._matches(text) if not match.is_denied):
            is_alternative = _find_conjunction(text, previous, match.start) == "or"
            notices.append(
                dict(
                    zip(_NOTICE_TYPE.names, (*match[:-1], is_alternative), strict=True)
                )
            )
            previous = match
        return notices

    def notices(self, text: str) -> list[dict]:
        results = []
        sentence_ends = (match.end() for match in _SENTENCE_END.finditer(text))
        for start, end in pairwise(chain([0], sentence_ends)):
            if self._cues.search(text, start, end):
                scan_block = (
                    self._remembered_notices
                    if end - start <= _LONGEST_REMEMBERED
                    else self._block_notices
                )
                for notice in scan_block(text[start:end]):
                    results.append(
                        {
                            **notice,
                            "start": start + notice["start"],
                            "end": start + notice["end"],
                        }
                    )
        return results

    def scan(self, texts: pa.Array) -> tuple[list, list, list]:
        cue_mask = pc.match_substring_regex(
            texts, self._cues.pattern, ignore_case=True
        ).to_pylist()
        notices = [
            self.notices(texts[row].as_py()) if has_cue else []
            for row, has_cue in enumerate(cue_mask)
        ]
        expressions = [
            build_spdx_expression(row_notices) if row_notices else None
            for row_notices in notices
        ]
        return (
            [
                sorted(spdx.extract_license_ids(expr)) if expr else []
                for expr in expressions
            ],
            notices,
            expressions,
        )


def with_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Scan each full text and add or replace the SPDX `expression`, sorted `licenses` and `notices` columns.

    Each notice contains the `license`, its `start` and `end` offsets in code points, the `saved_bytes` used for
    ranking, its `similarity` to the template, the `missing` and `added` words, and whether it `is_alternative` to
    the previous notice. Null or empty text yields no notices and a null expression. When templates tie on bytes
    saved, the shorter is tried first. Rows are scanned independently without a shuffle, so duplicate rows are
    preserved and empty input produces empty output.
    """
    return with_computed_columns(
        docs, sanitize_text(), (scanner or LicenseScanner()).scan, _OUTPUT_SCHEMA
    )
