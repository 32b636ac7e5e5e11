"""Parse SPDX license expressions from tags, and combine a document's notices into one expression."""

import re
from collections.abc import Iterable, Mapping

_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)
_OPERATORS = ("AND", "OR", "WITH")


def parse_expression(
    text: str, start: int, canonical_ids: Mapping[str, str]
) -> tuple[str, int]:
    """Return the longest complete expression on the line from `start` (empty if there is none) and its end offset.

    Operators are uppercased. Identifiers are looked up in lowercase in `canonical_ids`; unknown ones stay as written.
    """
    tokens = []
    depth = 0
    expects_operand = True
    last_complete = (0, start)
    while match := _TOKEN_PATTERN.match(text, start):
        token, start = match[1], match.end()
        is_operator = token.upper() in _OPERATORS
        depth += (token == "(") - (token == ")")
        if expects_operand == (is_operator or token == ")") or depth < 0:
            break
        tokens.append(
            token.upper() if is_operator else canonical_ids.get(token.lower(), token)
        )
        expects_operand = is_operator or token == "("
        if depth == 0 and not expects_operand:
            last_complete = (len(tokens), start)
    return (
        " ".join(tokens[: last_complete[0]]).replace("( ", "(").replace(" )", ")"),
        last_complete[1],
    )


def extract_license_ids(expression: str) -> set[str]:
    """Return the license ids in an expression, excluding WITH exceptions."""
    return set(
        re.findall(r"[^ ()]+", re.sub(r" WITH [^ ()]+", "", expression))
    ).difference(_OPERATORS)


def join_expressions(operator: str, expressions: Iterable[str]) -> str:
    """Join distinct expressions in sorted order. OR has lower precedence, so it is parenthesised within an AND."""
    operands = sorted(set(expressions))
    needs_parens = operator == "AND" and len(operands) > 1
    return f" {operator} ".join(
        f"({operand})" if needs_parens and " OR " in operand else operand
        for operand in operands
    )
