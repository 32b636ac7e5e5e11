"""Text normalisation and tokenisation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    transform,
)

# All Unicode whitespace characters; the ideographic space, U+3000, has the highest code point.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

_WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
_WORD_EDGE_PATTERN = rf"[^{_WHITESPACE_CLASS}\p{{Punct}}]"
_WORD_PATTERN = rf"{_WORD_EDGE_PATTERN}[^{_WHITESPACE_CLASS}]*{_WORD_EDGE_PATTERN}"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. The built-in `trim` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Check that the text is neither null nor empty. Whitespace-only text passes."""
    return text.isNotNull() & (text != "")


def words(text: Column) -> Column:
    """Split on whitespace, strip surrounding ASCII punctuation and keep tokens of at least two characters."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def clean_tags(tags: Column) -> Column:
    """Lowercase, strip and deduplicate tags, dropping nulls. A whitespace-only tag becomes an empty string."""
    return array_distinct(transform(array_compact(tags), lambda tag: strip(lower(tag))))


def nth_label(position: Column, labels: Sequence[str]) -> Column:
    """Return the label at the given 1-based position."""
    return get(lit(list(labels)), (position - 1).cast("int"))


def label_number(label: Column, labels: Sequence[str]) -> Column:
    """Return the 1-based position of `label` in `labels`, or `len(labels) + 1` if it is unknown or null."""
    position = nullif(array_position(lit(list(labels)), label), lit(0))
    return coalesce(position, lit(len(labels) + 1)).cast("int")
