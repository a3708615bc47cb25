"""Detect licence notices and SPDX tags in a single Aho-Corasick pass over each text.

Phrases match whole words, ignoring case and any ASCII punctuation or whitespace between them, so
notices are found across line breaks and comment markers. Notices joined by a conjunction, as in
"the Apache License, Version 2.0, or the MIT License", are evaluated as one expression.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, flatten, sort_array

from tallyforge.llm.licence_expressions import (
    EXCEPTION_TERMS,
    RESTRICTION_SCORES,
    UNKNOWN_FAMILY,
    Terms,
    evaluate_expression,
    evaluate_tokens,
)
from tallyforge.llm.workers import WORD_NORMALIZE_TABLE, map_texts

SPDX_TAG = "spdx license identifier"
RIGHTS_RESERVED_PHRASE = "all rights reserved"

# Maps common notice phrases to their licence family.
LICENCE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "isc license": "isc",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "released into the public domain": "public-domain",
    RIGHTS_RESERVED_PHRASE: "proprietary",
}

# Text allowed between two notices in one expression: "and" or "or", with optional filler words.
_FILLER_PATTERN = (
    rb"(?:(?:at|your|option|under|the|terms|of|licen[cs]e|version|v?[0-9]+) )*+"
)
_CONJUNCTION_PATTERN = re.compile(_FILLER_PATTERN + rb"(and|or) " + _FILLER_PATTERN)
# Matches common exception clauses written in prose after a notice.
_EXCEPTION_CLAUSE_PATTERN = re.compile(
    _FILLER_PATTERN
    + rb"(?:or (?:any )?later (?:version )?)?with (?:the |an? )?(?:gnu )?"
    rb"(?:autoconf|bison|classpath|font|gcc runtime library|libtool|linking|llvm|openssl) "
    rb"exceptions? "
)

_NOTICE_SCHEMA = (
    "struct<word: long, phrase: string, families: array<string>, restriction: double>"
)


def scan_licences(
    docs: DataFrame, phrases: Mapping[str, str] = LICENCE_PHRASES
) -> DataFrame:
    """Return `doc_id`, `n_words`, `notices`, `families` and `restriction` for each document.

    Each notice has the zero-based `word` offset of its `phrase`, and its own families and
    restriction. All expressions in a document apply, so the strictest sets its restriction, which
    is 0 if there are none (e.g. empty or null text). "All rights reserved" also appears in many open
    licences, so it applies only when there is no other kind of notice. Families without a listed
    score are treated as the strictest. Rows are scanned independently, regardless of their id.
    """
    schema_ddl = f"n_words long, notices array<{_NOTICE_SCHEMA}>, restriction double"
    families = sort_array(array_distinct(flatten("notices.families")))
    return map_texts(docs, _LicenceScanner(phrases).scan, schema_ddl).select(
        "doc_id", "n_words", "notices", families.alias("families"), "restriction"
    )


class _PhraseMatch(NamedTuple):
    """A matched phrase and its word offsets, from `start` (inclusive) to `stop` (exclusive)."""

    start: int
    stop: int
    phrase: str


class _LicenceScanner:
    def __init__(self, phrases: Mapping[str, str]):
        self._families = dict(phrases)
        self._automaton = ahocorasick.Automaton()
        for phrase in (SPDX_TAG, *phrases):
            words = phrase.encode().translate(WORD_NORMALIZE_TABLE).split()
            self._automaton.add_word(_join_padded(words), (phrase, len(words)))
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple], float]:
        normalized = text.translate(WORD_NORMALIZE_TABLE)
        words = normalized.split()
        matches = sorted(self._matches(words))
        prose_matches = [match for match in matches if match.phrase != SPDX_TAG]
        spdx_terms = _parse_spdx_tags(
            text, normalized, [match for match in matches if match.phrase == SPDX_TAG]
        )
        notices = spdx_terms | {match: self._terms(match) for match in prose_matches}

        grants = [
            match for match in prose_matches if match.phrase != RIGHTS_RESERVED_PHRASE
        ]
        applicable = [
            *spdx_terms.values(),
            *map(evaluate_tokens, self._expressions(words, grants)),
        ]
        restriction = max(
            (terms.restriction for terms in applicable or notices.values()), default=0.0
        )
        rows = (
            (match.start, match.phrase, sorted(terms.families), terms.restriction)
            for match, terms in notices.items()
        )
        return len(words), sorted(rows), restriction

    def _matches(self, words: list[bytes]) -> Iterator[_PhraseMatch]:
        padded_text = _join_padded(words)
        word_offset = 0
        prev_end = 0
        for end, (phrase, length) in self._automaton.iter(padded_text):
            word_offset += padded_text.count(" ", prev_end, end)
            prev_end = end
            yield _PhraseMatch(word_offset - length, word_offset, phrase)

    def _terms(self, match: _PhraseMatch) -> Terms:
        family = self._families[match.phrase]
        return Terms(
            frozenset([family]),
            RESTRICTION_SCORES.get(family, RESTRICTION_SCORES[UNKNOWN_FAMILY]),
        )

    def _expressions(
        self, words: list[bytes], grants: list[_PhraseMatch]
    ) -> list[list[Terms | str]]:
        """Group sorted notices into token lists, keeping the longest match at each start offset."""
        longest = list({match.start: match for match in grants}.values())
        expressions, is_continuation = [], False
        for match, stop in zip(
            longest, [*(next_match.start for next_match in longest[1:]), len(words)]
        ):
            if not is_continuation:
                expressions.append([])
            expressions[-1].append(self._terms(match))
            trailing_text = b" ".join([*words[match.stop : stop], b""])
            if exception_match := _EXCEPTION_CLAUSE_PATTERN.match(trailing_text):
                expressions[-1] += "with", EXCEPTION_TERMS
            conjunction = _CONJUNCTION_PATTERN.fullmatch(
                trailing_text, exception_match.end() if exception_match else 0
            )
            if is_continuation := bool(conjunction and stop < len(words)):
                expressions[-1].append(conjunction[1].decode())
        return expressions


def _parse_spdx_tags(
    text: bytes, normalized: bytes, tags: list[_PhraseMatch]
) -> dict[_PhraseMatch, Terms]:
    """Evaluate each tag's expression, up to the next tag. Skip mentions that lack the colon."""
    ends = _find_word_ends(normalized) if tags else []
    starts = [ends[tag.start] - SPDX_TAG.index(" ") for tag in tags]
    segments = {
        tag: text[ends[tag.stop - 1] : stop]
        for tag, stop in zip(tags, [*starts[1:], None])
    }
    return {
        tag: evaluate_expression(segment[1:])
        for tag, segment in segments.items()
        if segment.startswith(b":")
    }


def _join_padded(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _find_word_ends(normalized: bytes) -> list[int]:
    is_space = np.frombuffer(normalized + b" ", np.uint8) == ord(" ")
    return (np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1).tolist()
