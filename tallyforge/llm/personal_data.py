"""Detect and redact PII by bootstrapping context patterns from known values.

Seeds are e-mail and IP addresses, card and phone numbers and credentials in standard formats, plus
any identifiers the caller supplies. A pattern combines a mention's context words with its character
type. Confidence is propagated over the pattern-value co-occurrence graph, and trusted patterns then
detect identifiers in formats that no rule covers. Patterns are learnt from seeds and generic
identifier candidates, then applied to every token regardless of its format.
Everything here is a DataFrame operation.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tallyforge.functions.statistics import sum_or_zero
from tallyforge.llm.corpus import document_key, apply_text_edits, let
from tallyforge.llm.mentions import (
    SEED_FORMATS,
    TOKEN_PATTERN,
    find_mentions,
    find_value_mentions,
    select_keyed_texts,
    locate_tokens,
    orient_context,
)
from tallyforge.operators.joins import lookup_join, bloom_prefilter
from tallyforge.sources.workspace import (
    materialize,
    materialize_compact,
    materialize_step,
)

DISCOVERED_KIND = "identifier"
PII_KINDS = [*(fmt.kind for fmt in SEED_FORMATS), DISCOVERED_KIND]

# Context used to build patterns: one word before a mention, two words before it, and one word
# after it, each with the punctuation in between. Cues are matched moving away from the mention.
_CONTEXT_CUES = (
    ("before", r"\P{L}{0,4}+\p{L}++"),
    ("before", r"\P{L}{0,4}+\p{L}++\P{L}{1,3}+\p{L}++"),
    ("after", r"\P{L}{0,4}+\p{L}++"),
)
# Confidences have converged when an iteration raises them by no more than this on average.
_CONVERGENCE_TOLERANCE = 0.02
# Documents are hashed into buckets, which are scanned in batches between these bounds. Each batch
# prunes overly common patterns before the next, which grows the scanned data sixteenfold.
_BATCH_BOUNDS = (0, 1, 16, 256)


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern confidence settings, and optional extra `seeds` with columns `kind` and `value`.

    A pattern's confidence is the mean confidence that its distinct values are of one kind, smoothed
    with a pseudocount of `doubt` negatives. By default three seeds just meet the threshold.
    """

    min_confidence: float = 0.6
    doubt: float = 2.0
    seeds: DataFrame | None = None


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each document's `doc_id` and PII `spans`. An empty or null text has no spans.

    A span has a `kind`, and a `start` and `end` in code points. Spans are sorted by start, then in
    PII_KINDS order; spans of different kinds may overlap. Duplicate rows each get their spans.
    """
    doc_keys = docs.select(document_key().alias("doc"))
    doc_spans = lookup_join(
        doc_keys, materialize_step(_find_pii_spans, docs, bootstrap), ["doc"], "left"
    )
    return doc_spans.select("doc.doc_id", coalesce("edits", array()).alias("spans"))


def redact_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, e.g. "[EMAIL]". Null texts stay null.

    Overlapping spans are merged and take the kind of the first.
    """
    return apply_text_edits(
        docs, materialize_step(_find_pii_spans, docs, bootstrap), _redact_spans
    )


def learn_trusted_patterns(
    mentions: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Iteratively learn patterns from the seeds, returning `pattern`, `kind` and `confidence`.

    Seeds have confidence 1. Any other value gets the confidence of its best pattern, times the
    fraction of its mentions that this pattern covers. Confidences never decrease, so they converge;
    iteration stops when no pattern is added and the gain is within tolerance. Duplicates add no
    support. A pattern's `size` and `uses` count its distinct values and its mentions, each plus
    the `doubt` pseudocount.
    """
    occurrences = mentions.select(
        "value", explode(_mention_patterns()).alias("pattern")
    )
    value_counts = mentions.groupBy("value").agg(count("*").alias("total"))
    graph = materialize_compact(occurrences.groupBy("pattern", "value").count())
    pattern_stats = graph.groupBy("pattern").agg(
        count("*").alias("most_support"),
        (count("*") + bootstrap.doubt).alias("size"),
        (F.sum("count") + bootstrap.doubt).alias("uses"),
    )
    # Prune early: most patterns have too few values to be trusted even if all had confidence 1.
    max_confidence = expr("round(most_support / size, 9)")
    candidates = materialize_compact(
        pattern_stats.filter(max_confidence >= bootstrap.min_confidence)
    )
    edge_counts = lookup_join(
        bloom_prefilter(graph, candidates, ["pattern"]), value_counts, ["value"]
    )
    edges = materialize_compact(
        edge_counts.selectExpr("pattern", "value", "count / total AS share")
    )
    seed_scores = seeds.select("value", "kind", lit(1.0).alias("confidence"))

    value_scores = seed_scores
    prev_count = 0
    prev_total = 0.0
    while True:
        support = lookup_join(edges, value_scores, ["value"]).groupBy("pattern", "kind")
        trusted = materialize_compact(
            support.agg(F.sum("confidence").alias("support"))
            .join(candidates, "pattern")
            .selectExpr(
                "pattern",
                "kind",
                "round(support / size, 9) AS confidence",
                "size",
                "uses",
            )
            .filter(col("confidence") >= bootstrap.min_confidence)
        )
        pattern_count, total = trusted.agg(
            count("*"), sum_or_zero("confidence")
        ).first()
        if (
            pattern_count == prev_count
            and total - prev_total <= _CONVERGENCE_TOLERANCE * pattern_count
        ):
            return trusted
        trusted_edges = lookup_join(edges, trusted, ["pattern"])
        all_scores = seed_scores.union(
            trusted_edges.selectExpr("value", "kind", "confidence * share")
        )
        best_scores = all_scores.groupBy("value", "kind").agg(
            F.max("confidence").alias("confidence")
        )
        value_scores = materialize_compact(best_scores)
        prev_count = pattern_count
        prev_total = total


def _mention_patterns() -> Column:
    """Return a mention's context patterns, such as "call <number>"."""
    cues = (regexp_extract(side, rf"\A{cue}", 0) for side, cue in _CONTEXT_CUES)
    return _build_context_patterns(_slot(), cues)


def _slot() -> Column:
    value = col("value")
    return (
        when(value.contains("@"), "<address>")
        .when(value.rlike(r"\p{L}"), "<code>")
        .otherwise("<number>")
    )


def _build_context_patterns(slot: Column, cues: Iterable[Column]) -> Column:
    """Build patterns by combining a slot with the context matched by each of _CONTEXT_CUES."""
    patterns = (
        (
            concat(slot, lower(cue))
            if side == "after"
            else concat(lower(reverse(cue)), slot)
        )
        for (side, _), cue in zip(_CONTEXT_CUES, cues)
    )
    return array_remove(array(*patterns), slot)


def _extract_token_patterns(docs: DataFrame) -> DataFrame:
    """Return one row per token and context `pattern`, with its `doc`, `turn` and `value`."""

    def extract_contexts(side: str, cue: str) -> Column:
        contexts = regexp_extract_all(side, lit(f"{TOKEN_PATTERN}(?=((?:{cue})?))"), 1)
        return reverse(contexts) if side == "before" else contexts

    cues = {
        f"cue{index}": extract_contexts(*cue) for index, cue in enumerate(_CONTEXT_CUES)
    }
    tokens = arrays_zip(
        _extract_tokens("text").alias("value"),
        *(cues[name].alias(name) for name in cues),
    )
    patterns = _build_context_patterns(col("slot"), map(col, cues))
    return (
        select_keyed_texts(docs)
        .withColumns({side: orient_context("text", side) for side, _ in _CONTEXT_CUES})
        .select("doc", posexplode(tokens).alias("turn", "token"))
        .select("doc", "turn", "token.*")
        .withColumn("slot", _slot())
        .select("doc", "turn", "value", explode(patterns).alias("pattern"))
    )


def _extract_tokens(text: str) -> Column:
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def _find_slot_fillers(
    docs: DataFrame, mentions: DataFrame, trusted: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return `doc`, `start` and `end` for tokens outside any mention that match a trusted pattern.

    A pattern must still meet the threshold with all such fillers counted. Patterns such as
    "the <code>" are reliable only for generic identifier candidates, and a small sample is enough
    to prune them: more fillers could only lower their confidence further. Like any value, a filler
    then gets its pattern's confidence times the fraction of its occurrences that match the pattern,
    so common words are never flagged.
    """
    known_tokens = materialize_compact(
        mentions.select(_explode_tokens("value")).distinct()
    )

    def count_new_fillers(tokens: DataFrame) -> DataFrame:
        return (
            tokens.groupBy("pattern", "value")
            .count()
            .join(known_tokens, "value", "anti")
        )

    bucket = pmod(xxhash64(document_key()), _BATCH_BOUNDS[-1])
    candidates, matches = trusted, None
    for start, end in pairwise(_BATCH_BOUNDS):
        batch = _extract_token_patterns(docs.filter(bucket.between(start, end - 1)))
        accumulated = batch if matches is None else batch.union(matches)
        matches = materialize(bloom_prefilter(accumulated, candidates, ["pattern"]))
        filler_counts = materialize_compact(count_new_fillers(matches))
        candidates = _still_sure(candidates, filler_counts, bootstrap)
    pattern_scores = candidates.select("pattern", "remaining")
    fillers = materialize_compact(
        lookup_join(filler_counts, pattern_scores, ["pattern"])
    )

    occurrences = bloom_prefilter(
        select_keyed_texts(docs).select(_explode_tokens("text")), fillers, ["value"]
    )
    filler_stats = fillers.join(
        occurrences.groupBy("value").agg(count("*").alias("total")), "value"
    )
    confidence = expr("round(remaining * count / total, 8)")
    accepted = materialize_compact(
        filler_stats.filter(confidence >= bootstrap.min_confidence)
    )
    tokens = lookup_join(matches, accepted, ["pattern", "value"]).select("doc", "turn")
    return (
        locate_tokens(docs, materialize_compact(tokens))
        .join(mentions, ["doc", "start"], "anti")
        .join(mentions, ["doc", "end"], "anti")
    )


def _explode_tokens(text: str) -> Column:
    return explode(_extract_tokens(text)).alias("value")


def _still_sure(
    trusted: DataFrame, tallies: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Keep patterns with enough confidence `remaining` after discounting for new values and uses."""
    filler_stats = tallies.groupBy("pattern").agg(
        count("*").alias("new_values"), F.sum("count").alias("new_uses")
    )
    discount = "least(1, size / (size + new_values), uses / (uses + new_uses))"
    rescored = trusted.join(filler_stats, "pattern", "left").withColumn(
        "remaining", expr(f"round(confidence * {discount}, 8)")
    )
    retained = rescored.filter(col("remaining") >= bootstrap.min_confidence)
    return materialize_compact(retained.drop("new_values", "new_uses"))


def _find_pii_spans(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Collect seed mentions and trusted pattern matches as `edits` for each `doc` that has any."""
    span_key = ["doc", "start", "end"]
    mentions = materialize(find_mentions(docs))
    recognised = mentions.filter("kind IS NOT NULL")
    seeds = recognised.select("kind", "value")
    if bootstrap.seeds is not None:
        extra_seeds = bootstrap.seeds.select(
            "kind", col("value").cast("string")
        ).dropna()
        extra_mentions = find_value_mentions(docs, extra_seeds).join(
            mentions, span_key, "anti"
        )
        mentions = materialize(mentions.unionByName(extra_mentions))
        seeds = seeds.union(extra_seeds)
    seeds = materialize_compact(seeds.distinct())
    trusted = learn_trusted_patterns(mentions, seeds, bootstrap)

    candidates = mentions.filter("kind IS NULL")
    by_value = lookup_join(candidates, seeds.select("value"), ["value"])
    candidate_patterns = candidates.select(
        *span_key, explode(_mention_patterns()).alias("pattern")
    )
    by_pattern = lookup_join(candidate_patterns, trusted.select("pattern"), ["pattern"])
    by_slot = _find_slot_fillers(docs, mentions, trusted, bootstrap)
    discovered = (
        by_value.select(span_key)
        .union(by_pattern.select(span_key))
        .union(by_slot.select(span_key))
    )

    kind_order = array_position(lit(PII_KINDS), col("kind")).alias("order")
    sorted_spans = sort_array(collect_set(struct("start", kind_order, "kind", "end")))
    edits = transform(sorted_spans, lambda span: span.dropFields("order"))
    return (
        recognised.select(*span_key, "kind")
        .union(discovered.withColumn("kind", lit(DISCOVERED_KIND)))
        .groupBy("doc")
        .agg(edits.alias("edits"))
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders.

    With starts and ends sorted independently, the text to keep runs from one end to the next start.
    """

    def rebuild_text(characters: Column, ends: Column) -> Column:
        def build_segment(index: Column) -> Column:
            span = get(spans, index)
            gap_start = coalesce(get(ends, index - 1), lit(0))
            length = coalesce(span["start"], size(characters)) - gap_start
            gap = F.slice(characters, (gap_start + 1).cast("int"), length.cast("int"))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(length >= 0, concat_ws("", gap, placeholder))

        return array_join(transform(sequence(lit(0), size(spans)), build_segment), "")

    # Unlike a substring, a slice of a character array does not rescan the text from the start.
    return let(
        split(text, ""),
        lambda characters: let(
            sort_array(spans["end"]), lambda ends: rebuild_text(characters, ends)
        ),
    )
