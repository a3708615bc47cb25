"""Detect PII mentions: validated matches of known formats, and generic identifier candidates.

Quantifiers are possessive and matches only begin at the start of a run, so that every pattern takes
linear time and constant stack space on texts of any length.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_union,
    col,
    collect_set,
    concat,
    desc,
    explode,
    flatten,
    forall,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyforge.llm.corpus import document_key, let, select_texts
from tallyforge.operators.joins import lookup_join, bloom_prefilter
from tallyforge.sources.workspace import materialize

_MENTION_COLUMNS = ["doc", "kind", "value", "start", "end", "before", "after"]
# Context on one side, read away from the mention: up to two words and their leading separators.
_CONTEXT_PATTERN = r"\A(?:\P{L}{0,4}+\p{L}++){0,2}"
# The only prefilter term that is a regex rather than a literal.
_DIGIT_PATTERN = "[0-9]"
_WORD_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}_]"
# Words of any length and script, joined by punctuation. Finds the same tokens in reversed text.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_@]++(?:[./+%!#$&*?^~-]++[\p{L}\p{M}\p{N}_@]++)*+"


class MentionFormat(NamedTuple):
    """A regex `pattern`, a validator, and cheap prefilter `clues`, one of which is in any match."""

    kind: str | None
    clues: list[str]
    pattern: str | Column
    valid: Callable[[Column], Column] = lambda _: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


SEED_FORMATS = (
    MentionFormat(
        "email",
        ["@"],
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    MentionFormat(
        "ip",
        [_DIGIT_PATTERN],
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
    ),
    MentionFormat(
        "card", [_DIGIT_PATTERN], r"[0-9](?:[\x20-]?[0-9])++", _is_card_number
    ),
    MentionFormat("phone", ["+"], r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
    # Published access key formats, and values with a digit that are assigned to a credential name.
    MentionFormat(
        "secret",
        [_DIGIT_PATTERN, "AKIA", "_"],
        r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36})\b"
        r"|\b(?=\w{8})(?<=(?i:password|secret|token|api_key)\"? ?[=:] ?[\"']?)[A-Za-z]*+[0-9]\w*+",
    ),
)
# Tokens of six or more characters that mix letters with a digit or an @, and six or more digits in
# groups.
GENERIC_IDENTIFIER_FORMAT = MentionFormat(
    None,
    [_DIGIT_PATTERN, "@"],
    r"(?<![\w@./-])(?:(?=[A-Za-z_./-]*+[0-9@])(?=[0-9./-]*+[A-Za-z_@])[\w@](?:[./-]?+[\w@]){5,}+"
    r"|\(?(?=(?:[0-9][\x20()./-]{0,2}+){6})[0-9]++(?:[\x20()./-]{1,2}+[0-9]++(?![\w@]))*+)",
)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each mention's `doc`, `kind`, `value`, `start`, `end`, and `before`/`after` context.

    Each format is matched independently, leftmost first and without overlap; invalid matches are
    dropped. Generic candidates have a null kind and are dropped if they overlap a known-format
    mention. Offsets are end-exclusive and count code points. Context is normalised by
    `orient_context`.
    """
    formats = (*SEED_FORMATS, GENERIC_IDENTIFIER_FORMAT)
    matches = concat(*(_matches(col("text"), fmt) for fmt in formats))
    mentions = _add_match_offsets(select_keyed_texts(docs), matches, "kind")

    running_window = Window.partitionBy("doc").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_kind = col("kind").isNotNull()
    last_end = F.max(when(has_kind, col("end"))).over(
        running_window.orderBy("start", has_kind.desc())
    )
    next_start = F.min(when(has_kind, col("start"))).over(
        running_window.orderBy(desc("start"))
    )
    overlaps = (last_end > col("start")) | (next_start < col("end"))
    return (
        mentions.withColumn("listed", has_kind | ~overlaps.eqNullSafe(True))
        .filter("listed")
        .select(_MENTION_COLUMNS)
    )


def find_value_mentions(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Return whole-word matches of each given `value`, with the same schema as `find_mentions`.

    A value may have any format. Only texts that contain its longest word are searched for it.
    """

    def extract_words(column: str) -> Column:
        return array_union(
            regexp_extract_all(column, lit(f"{_WORD_CHAR_PATTERN}++"), 0), empty_word
        )

    def match_value(value: Column) -> Column:
        escaped = regexp_replace(value, r"\p{Punct}", r"\\$0")
        pattern = concat(
            lit(f"(?<!{_WORD_CHAR_PATTERN})"), escaped, lit(f"(?!{_WORD_CHAR_PATTERN})")
        )
        return _matches(col("text"), MentionFormat(None, [""], pattern))

    empty_word = array(lit(""))
    texts = select_keyed_texts(docs)
    by_length = transform(
        extract_words("value"), lambda word: struct(length(word), word.alias("word"))
    )
    search_terms = values.filter("value != ''").select(
        "value", array_max(by_length).word.alias("word")
    )
    doc_words = texts.select("doc", explode(extract_words("text")).alias("word"))
    candidates = lookup_join(doc_words, search_terms, ["word"])
    doc_values = materialize(
        candidates.groupBy("doc").agg(collect_set("value").alias("values"))
    )
    matches = flatten(transform("values", match_value))
    return _add_match_offsets(
        lookup_join(texts, doc_values, ["doc"]), matches, "value"
    ).select(_MENTION_COLUMNS)


def locate_tokens(docs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return `doc`, `start` and `end` for the TOKEN_PATTERN matches keyed by `doc` and `turn`."""
    doc_keys = tokens.select("doc").distinct()
    texts = lookup_join(
        bloom_prefilter(select_keyed_texts(docs), doc_keys, ["doc"]), doc_keys, ["doc"]
    )
    offsets = _add_match_offsets(
        texts, _matches(col("text"), MentionFormat(None, [""], TOKEN_PATTERN)), "kind"
    )
    return offsets.join(tokens, ["doc", "turn"], "semi").select("doc", "start", "end")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each `text` with the `doc` key that joins it to its mentions."""
    return select_texts(docs).select(document_key().alias("doc"), "text")


def orient_context(text: Column | str, side: str) -> Column:
    """Collapse whitespace and, if `side` is "before", reverse the text to start at the mention."""
    normalised = regexp_replace(text, r"\s{2,}|[\t-\r]", " ")
    return reverse(normalised) if side == "before" else normalised


def _add_match_offsets(
    texts: DataFrame, matches: Column, pattern_key: str
) -> DataFrame:
    """Return valid matches with `start` and `end`. Column `pattern_key` identifies the pattern."""
    match_window = Window.partitionBy("doc", pattern_key).orderBy("turn")
    running_window = match_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        texts.select("doc", inline(matches))
        .distinct()
        .repartition("doc")
        .withColumn("end", F.sum("advance").over(running_window))
        .withColumn("start", col("end") - length("value"))
        .filter("valid")
    )


def _matches_prefilter(text: Column, terms: Iterable[str]) -> Column:
    """Check for any prefilter term. A literal search is many times faster than a regex scan."""
    conditions = (
        text.rlike(term) if term == _DIGIT_PATTERN else text.contains(term)
        for term in terms
    )
    return reduce(or_, conditions)


def _matches(text: Column, fmt: MentionFormat) -> Column:
    """Return a format's matches, each with its index (`turn`) and end offset delta (`advance`)."""

    def build_matches(values: Column, gaps: Column) -> Column:
        def validate_match(value: Column, index: Column) -> Column:
            return let(
                fmt.valid(value), lambda is_valid: build_struct(value, index, is_valid)
            )

        def build_struct(value: Column, index: Column, is_valid: Column) -> Column:
            context = (
                when(
                    is_valid,
                    regexp_extract(orient_context(gap, side), _CONTEXT_PATTERN, 0),
                ).alias(side)
                for side, gap in (("before", gaps[index]), ("after", gaps[index + 1]))
            )
            return struct(
                lit(fmt.kind).cast("string").alias("kind"),
                index.alias("turn"),
                value.alias("value"),
                is_valid.alias("valid"),
                (length(gaps[index]) + length(value)).alias("advance"),
                *context,
            )

        return transform(values, validate_match)

    def annotate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, fmt.pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    prefiltered_text = when(_matches_prefilter(text, fmt.clues), text).otherwise("")
    return let(
        regexp_extract_all(prefiltered_text, lit(fmt.pattern), 0), annotate_matches
    )
