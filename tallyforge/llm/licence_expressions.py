"""SPDX licence expressions, such as "MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)"."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

UNKNOWN_FAMILY = "unknown"

# How much each licence family restricts reuse, from 0 (unrestricted) to 1 (fully restricted).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "zlib": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.9,
    "proprietary": 1.0,
    UNKNOWN_FAMILY: 1.0,
}

# An exception makes a licence more permissive, so its restriction score is scaled by this factor.
_EXCEPTION_FACTOR = 0.75
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
# Matches SPDX exception ids, e.g. Classpath-exception-2.0, Linux-syscall-note and AdditionRef-Own.
_EXCEPTION_NAME_PATTERN = re.compile(
    rb"(?i)[ \t]+(?:[a-z0-9.:-]*-(?:exception|note)|additionref)\b"
)


class Terms(NamedTuple):
    """An expression's licence families and the restriction score of its most permissive option."""

    families: frozenset[str]
    restriction: float

    @classmethod
    def of(cls, identifier: str) -> "Terms":
        """Return the terms for a lower-case identifier, using the longest matching family prefix."""
        padded = identifier.rstrip(".+") + "-"
        candidates = (
            name for name in RESTRICTION_SCORES if padded.startswith(f"{name}-")
        )
        family = max(candidates, key=len, default=UNKNOWN_FAMILY)
        return cls(frozenset([family]), RESTRICTION_SCORES[family])


# Placeholder for the right operand of "with", which is not a licence itself.
EXCEPTION_TERMS = Terms(frozenset(), 0.0)


def evaluate_expression(text: bytes) -> Terms:
    """Evaluate the expression at the start of `text`, reading no further than the first line."""
    return evaluate_tokens(_tokenize(text))


def evaluate_tokens(tokens: Iterable[Terms | str]) -> Terms:
    """Evaluate a sequence of licences, operators and parentheses with the shunting-yard algorithm.

    WITH binds tighter than AND, and AND tighter than OR. Parsing stops at the first unexpected
    token. An incomplete expression evaluates to unknown terms.
    """
    operands: list[Terms] = []
    operators: list[str] = []

    def apply_operators(min_precedence: int) -> None:
        while operators and _PRECEDENCE.get(operators[-1], 0) >= min_precedence:
            right, left = operands.pop(), operands.pop()
            operands.append(_combine_terms(operators.pop(), left, right))

    expects_operand = True
    for token in tokens:
        if expects_operand and token == "(":
            operators.append(token)
        elif expects_operand and isinstance(token, Terms):
            operands.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            apply_operators(_PRECEDENCE[token])
            operators.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and "(" in operators:
            apply_operators(1)
            operators.pop()
        else:
            break
    if expects_operand or "(" in operators:
        return Terms.of(UNKNOWN_FAMILY)
    apply_operators(1)
    return operands[0]


def _tokenize(text: bytes) -> Iterator[Terms | str]:
    """Yield tokens, stopping at a "with" that names no exception (e.g. "with no warranty")."""
    offset = 0
    while match := _TOKEN_PATTERN.match(text, offset):
        token = match[1].decode().lower()
        offset = match.end()
        if token == "with" and not _EXCEPTION_NAME_PATTERN.match(text, offset):
            return
        yield token if token in ("(", ")", *_PRECEDENCE) else Terms.of(token)


def _combine_terms(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":
        factor = 1 if UNKNOWN_FAMILY in left.families else _EXCEPTION_FACTOR
        return Terms(left.families, left.restriction * factor)
    combine = min if operator == "or" else max
    return Terms(
        left.families | right.families, combine(left.restriction, right.restriction)
    )
