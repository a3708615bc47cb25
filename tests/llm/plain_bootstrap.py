"""Pure-Python reference implementation of bootstrapped PII detection, without early pruning."""

from collections import Counter, defaultdict
from typing import NamedTuple

import regex

from tallyforge.llm.mentions import (
    GENERIC_IDENTIFIER_FORMAT,
    SEED_FORMATS,
    TOKEN_PATTERN,
)
from tallyforge.llm.personal_data import PII_KINDS

SURE, DOUBT = 0.6, 2


def reversed_digits(value: str) -> list[int]:
    return [int(digit) for digit in regex.findall("[0-9]", value)][::-1]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed_digits(value))
    )
    return 12 <= len(reversed_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(float, value.split("."))) <= 255),
    (r"[0-9]([ -]?[0-9])+", is_card),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(reversed_digits(value)) <= 15),
]


class Mention(NamedTuple):
    start: int
    kind: str | None
    end: int
    value: str
    patterns: list[str]


def reference_spans(text: str | None) -> list[tuple[int, str, int]]:
    """Return the spans that match the four standard PII formats."""
    return [
        mention[:3]
        for mention in find_mentions(text or "")
        if mention.kind in PII_KINDS[:4]
    ]


def place(kind: str | None, match: regex.Match, left: int, right: int) -> Mention:
    """Build a Mention from a match, with context patterns from the text in [`left`, `right`)."""
    value, text = match[0], match.string
    slot = (
        "<address>"
        if "@" in value
        else "<code>" if regex.search(r"\pL", value) else "<number>"
    )
    contexts = text[left : match.start()], text[match.end() : right]
    before, after = (regex.sub(r"[ \t-\r]+", " ", context) for context in contexts)
    cue_regexes = r"\PL{0,4}+\pL++", r"\PL{0,4}+\pL++\PL{1,3}+\pL++"
    cues = filter(
        None, (regex.match(cue_regex, before[::-1]) for cue_regex in cue_regexes)
    )
    patterns = [cue[0][::-1].lower() + slot for cue in cues]
    if cue := regex.match(cue_regexes[0], after):
        patterns.append(slot + cue[0].lower())
    return Mention(match.start(), kind, match.end(), value, patterns)


def find_mentions(text: str) -> list[Mention]:
    rules = [
        *REFERENCE_PII_RULES,
        (SEED_FORMATS[-1].pattern, bool),
        (GENERIC_IDENTIFIER_FORMAT.pattern, bool),
    ]
    mentions, search_text = [], text if regex.search("[0-9@]|AKIA", text) else ""
    for kind, (pattern, is_valid) in zip([*PII_KINDS[:-1], None], rules):
        matches = list(regex.finditer(pattern, search_text, regex.ASCII))
        left_bounds, right_bounds = [0, *(m.end() for m in matches)], [
            *(m.start() for m in matches),
            len(text),
        ]
        candidates = [
            place(kind, *args)
            for args in zip(matches, left_bounds, right_bounds[1:])
            if is_valid(args[0][0])
        ]
        disjoint = [
            c
            for c in candidates
            if all(m.end <= c.start or c.end <= m.start for m in mentions)
        ]
        mentions += candidates if kind else disjoint
    return sorted(mentions, key=lambda m: m.start)


def learn_trusted_patterns(mentions: list[Mention]) -> dict[tuple, float]:
    value_counts = Counter(m.value for m in mentions)
    pair_counts = Counter(
        (pattern, m.value) for m in mentions for pattern in m.patterns
    )
    distinct_counts = Counter(pattern for pattern, _ in pair_counts)
    seeds = {(m.value, m.kind): 1.0 for m in mentions if m.kind}
    value_scores, prev_trusted = seeds, {}
    while True:
        support = defaultdict(float)
        for pattern, value in pair_counts:
            for kind in PII_KINDS:
                support[pattern, kind] += value_scores.get((value, kind), 0) / (
                    distinct_counts[pattern] + DOUBT
                )
        trusted = {
            key: confidence
            for key, confidence in support.items()
            if round(confidence, 9) >= SURE
        }
        gain = sum(trusted.values()) - sum(prev_trusted.values())
        if len(trusted) == len(prev_trusted) and gain <= 0.02 * len(trusted):
            return trusted
        value_scores = defaultdict(float, seeds)
        prev_trusted = trusted
        for (pattern, value), count in pair_counts.items():
            for kind in PII_KINDS:
                implied_score = (
                    trusted.get((pattern, kind), 0) * count / value_counts[value]
                )
                value_scores[value, kind] = max(
                    value_scores[value, kind], implied_score
                )


def find_all_spans(rows: list[tuple]) -> list[list[tuple]]:
    """Return each row's PII spans. Assumes a token's context words lie within 200 characters."""
    mentions = {row: find_mentions(row[1] or "") for row in rows}
    all_mentions = [m for row_mentions in mentions.values() for m in row_mentions]
    trusted = learn_trusted_patterns(all_mentions)
    tokens = {}
    known_tokens = {
        token for m in all_mentions for token in regex.findall(TOKEN_PATTERN, m.value)
    }
    for row in rows:
        new_matches = (
            m
            for m in regex.finditer(TOKEN_PATTERN, row[1] or "")
            if m[0] not in known_tokens
        )
        tokens[row] = [
            place(None, m, max(m.start() - 200, 0), m.end() + 200) for m in new_matches
        ]
    token_counts = Counter(token.value for row in rows for token in tokens[row])
    counts_by_pattern = defaultdict(Counter)
    for token in (token for row in rows for token in tokens[row]):
        for pattern in token.patterns:
            counts_by_pattern[pattern][token.value] += 1

    accepted = {(None, m.value) for m in all_mentions if m.kind}
    for (pattern, _), confidence in trusted.items():
        known_values, new_counts = [
            m.value for m in all_mentions if pattern in m.patterns
        ], counts_by_pattern[pattern]
        n_distinct = len(set(known_values)) + DOUBT
        n_total = len(known_values) + DOUBT
        confidence *= min(
            n_distinct / (n_distinct + len(new_counts)),
            n_total / (n_total + new_counts.total()),
        )
        accepted |= {(pattern, value) for value in known_values}
        accepted |= {
            (pattern, v)
            for v, n in new_counts.items()
            if round(confidence * n / token_counts[v], 8) >= SURE
        }

    def get_row_spans(row: tuple) -> list[tuple]:
        starts, ends = (
            {getattr(m, attr) for m in mentions[row]} for attr in ("start", "end")
        )
        extra_tokens = [
            t for t in tokens[row] if t.start not in starts and t.end not in ends
        ]
        spans = (
            (m.start, m.kind or "identifier", m.end)
            for m in mentions[row] + extra_tokens
            if m.kind
            or any((pattern, m.value) in accepted for pattern in [None, *m.patterns])
        )
        return sorted(spans, key=lambda span: (span[0], PII_KINDS.index(span[1])))

    return list(map(get_row_spans, rows))
