import re
from collections import Counter

import regex
from pyspark.sql.functions import col, raise_error

from tallyforge.llm import quality
from tallyforge.llm.cascade import FilterRule, optimize_rule_order, first_rejecting_rule
from tallyforge.llm.queries import quality_verdicts
from tests.llm.samples import EDGE_CASE_ROWS, make_docs_df, generate_prose, words_of
from tests.support import assert_same_rows


def reference_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def is_prose(text: str | None) -> bool:
    word_count, char_count, symbol_count, repeated_lines, _, base_failed = (
        reference_metrics(text)
    )
    return not base_failed and (
        symbol_count <= word_count / 10
        and repeated_lines
        <= max(0.3 * sum(map(bool, map(words_of, text.split("\n")))), 2)
        and 2 <= char_count / word_count <= 12
        and len(regex.findall(r"\p{Lu}", text)) <= char_count / 2
        and len(regex.findall(r"[\pL\pM]", text)) >= char_count / 2
    )


def test_metrics_match_reference(spark, corpus, documents):
    verdicts = quality_verdicts(spark, corpus.dir).collect()
    expected = [
        (doc_id, *reference_metrics(text), is_prose(text)) for doc_id, text in documents
    ]
    assert_same_rows(verdicts, expected)
    assert not any(row.kept for row in verdicts if row.base_failed)


def test_verdicts_match_labels_for_longer_documents(spark, large):
    verdicts = quality_verdicts(spark, large.dir).where("NOT base_failed").toPandas()
    pass_rates = (
        verdicts.merge(large.frame("FROM labels")).groupby("quality").kept.mean()
    )
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.01


def test_each_rule_rejects_text_that_violates_it(spark):
    # Deliberately degraded texts, keyed by the rule expected to reject them.
    text = generate_prose(100, seed=0)
    text_by_rule = {
        None: text,
        "too_short": generate_prose(49, seed=0),
        "repetitive": " ".join(text.split()[:30] * 2),
        "symbols": text + " ###########",
        "repeated_lines": "\n".join(f"menu\n{line}" for line in text.splitlines()),
        "word_length": re.sub(r"\w+", r"\g<0>\g<0>\g<0>", text),
        "shouting": text.upper(),
        "few_letters": re.sub("[aeino]", "7", text),
    }
    verdicts = quality.evaluate_quality(
        make_docs_df(spark, enumerate(text_by_rule.values()))
    )
    assert_same_rows(verdicts.select("doc_id", "rejected_by"), enumerate(text_by_rule))


def test_filter_preserves_full_rows_regardless_of_rule_order(spark):
    docs = make_docs_df(spark, EDGE_CASE_ROWS)
    expected = [row for row in docs.collect() if not reference_metrics(row.text)[-1]]
    assert_same_rows(
        quality.filter_by_quality(docs, quality.QUALITY_RULES[::-1]), expected
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    # Each rule has a synthetic cost and a predicate selecting which of 100 rows it rejects.
    trials = {"dear": (100, "id < 90"), "echo": (3, "id < 40"), "cheap": (2, "id < 40")}
    trials |= {"other": (3, "id >= 95"), "idle": (1, "false")}
    exprs = (
        f"struct(0 began, {predicate} rejects, {cost} ended)"
        for cost, predicate in trials.values()
    )
    sample = spark.range(100).selectExpr(f"array({', '.join(exprs)}) AS trials")
    order = optimize_rule_order([FilterRule(name, None) for name in trials], sample)
    assert [step.rule.name for step in order] == [
        "cheap",
        "other",
        "dear",
        "idle",
        "echo",
    ]
    assert order[1][1:] == (3, 5 / 60)


def test_cascade_short_circuits_on_first_rejection(spark):
    raising_rule = FilterRule(
        "second", lambda _: raise_error("reached").cast("boolean")
    )
    rules = [FilterRule("first", lambda metrics: metrics["id"] >= 0), raising_rule]
    verdicts = spark.range(2).select(first_rejecting_rule(rules, {"id": col("id")}))
    assert_same_rows(verdicts, [("first",)] * 2)


def test_measured_costs_distinguish_cheap_from_expensive_rules(spark):
    docs = make_docs_df(
        spark, [(seed, generate_prose(5000, seed)) for seed in range(20)]
    )
    costs = {step.rule.name: step.nanoseconds for step in quality.plan_cascade(docs)}
    assert costs["too_short"] < costs["repetitive"]
