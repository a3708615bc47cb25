"""Heuristic text quality filters, run as a cascade whose order is optimised for each corpus.

Everything here is a Spark expression. Words are delimited by ASCII whitespace. A null or empty
text has no words, so it is rejected as too short.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from tallyforge.llm.cascade import (
    RuleEstimate,
    Metrics,
    FilterRule,
    optimize_rule_order,
    first_rejecting_rule,
    profile_rules,
)
from tallyforge.llm.corpus import WORD_PATTERN, let, select_texts, text_or_empty

log = logging.getLogger(__name__)

SAMPLE_ROWS = 1000
WINDOW_WORDS = 3

TOO_SHORT_RULE = FilterRule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE_RULE = FilterRule(
    "repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
)
QUALITY_RULES = (
    TOO_SHORT_RULE,
    REPETITIVE_RULE,
    FilterRule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    # Always allow two duplicate lines: a valid short page may repeat its header as a footer.
    FilterRule(
        "repeated_lines",
        lambda m: m["n_dup_lines"] > greatest(0.3 * m["n_lines"], lit(2)),
    ),
    FilterRule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 12 * m["n_words"]),
    ),
    FilterRule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    FilterRule("few_letters", lambda m: 2 * m["n_non_letters"] > m["word_chars"]),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[FilterRule] = QUALITY_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile each rule on about `sample_rows` documents and return the cheapest order.

    The sample only affects rule order; every document is still evaluated on its own full text.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    trials = _with_metrics(lambda metrics: profile_rules(rules, metrics))
    sample = docs.select("text").sample(fraction, seed=0).select(trials.alias("trials"))
    plan = optimize_rule_order(rules, sample)
    for rule, nanoseconds, rejection_rate in plan:
        log.info(
            "%s takes %.0f ns and rejects %.3f", rule.name, nanoseconds, rejection_rate
        )
    return plan


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[FilterRule] = QUALITY_RULES,
    report: Sequence[str] = ("n_words",),
) -> DataFrame:
    """Return each document's `doc_id`, the metrics named in `report`, `kept` and `rejected_by`.

    If several rules reject a document, `rejected_by` names the first in this run's rule order.
    Every row is evaluated independently, regardless of its id.
    """
    ordered_rules = [estimate.rule for estimate in plan_cascade(docs, rules)]

    def evaluate_rules(metrics: Metrics) -> Column:
        def build_result(reported: Column) -> Column:
            precomputed = {name: reported[name] for name in report}
            rejected_by = first_rejecting_rule(
                ordered_rules, {**metrics, **precomputed}
            )
            return struct(reported.alias("measures"), rejected_by.alias("rejected_by"))

        return let(
            struct(*(metrics[name].alias(name) for name in report)), build_result
        )

    results = select_texts(docs).select(
        "doc_id", inline(array(_with_metrics(evaluate_rules)))
    )
    passed = col("rejected_by").isNull()
    return results.select("doc_id", "measures.*", passed.alias("kept"), "rejected_by")


def filter_by_quality(
    docs: DataFrame, rules: Sequence[FilterRule] = QUALITY_RULES
) -> DataFrame:
    """Return the documents that pass every rule, without a shuffle."""
    ordered_rules = [estimate.rule for estimate in plan_cascade(docs, rules)]
    return docs.filter(
        _with_metrics(
            lambda metrics: first_rejecting_rule(ordered_rules, metrics)
        ).isNull()
    )


def _with_metrics(build_expr: Callable[[Metrics], Column]) -> Column:
    """Split the text into words once; each metric is computed only where `build_expr` uses it."""
    text = text_or_empty()
    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return let(
        words, lambda bound_words: build_expr(_compute_metrics(text, bound_words))
    )


def _compute_metrics(text: Column, words: Column) -> Metrics:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_ngram_words(words),
    }
    return {name: value.cast("long") for name, value in metrics.items()}


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting integers is far cheaper than sorting strings, so n-grams are first sorted by a key with
    their hash in the high 32 bits and their position in the low 32 bits. Only n-grams that share a
    hash are compared word by word.
    """

    def encode_key(_: Column, start: Column) -> Column:
        ngram = (words[start + offset] for offset in range(WINDOW_WORDS))
        return shiftleft(F.hash(*ngram).cast("long"), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            F.slice(words, start + 1, WINDOW_WORDS).alias("window"),
            array(*(start + offset for offset in range(WINDOW_WORDS))).alias(
                "positions"
            ),
        )

    starts = F.slice(words, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))
    candidates = _filter_duplicate_keys(
        transform(starts, encode_key), lambda key: shiftright(key, 32)
    )
    repeated = _filter_duplicate_keys(
        transform(candidates, decode_key), lambda ngram: ngram["window"]
    )
    return size(array_distinct(flatten(repeated["positions"])))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. Items must sort primarily by that key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)
