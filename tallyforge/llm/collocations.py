"""Collocation extraction: find phrases whose parts co-occur far more often than by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    map_values,
    sequence,
    size,
    split,
    struct,
    zeroifnull,
)

from tallyforge.llm.corpus import text_or_empty
from tallyforge.llm.stripes import count_stripes, extract_frequent_phrases
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import with_rank
from tallyforge.operators.sizing import spread
from tallyforge.sources.workspace import materialize_compact

UNDETERMINED_LANGUAGE = "und"
MIN_COUNT = 100
MAX_WORDS = 5
# Scores are fixed-point integers, in thousandths.
_SCORE_SCALE = 1000


def find_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    subsumed_percent: int = 100,
) -> DataFrame:
    """Return, per `lang`, each `phrase` of 2 to `max_words` words with `count` >= `min_count`.

    A-Z are lowercased, and phrases do not cross punctuation or line breaks. Overlapping occurrences
    and duplicate rows are all counted. A missing `lang` defaults to "und". A phrase is dropped if a
    longer qualifying phrase accounts for at least `subsumed_percent` of its occurrences. See
    `score_phrases` for the other columns.
    """
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    texts = docs.select(
        coalesce(lang, lit(UNDETERMINED_LANGUAGE)).cast("binary").alias("lang"),
        text_or_empty().cast("binary").alias("text"),
    )
    return score_phrases(
        count_stripes(spread(texts), min_count, max_words), subsumed_percent
    )


def score_phrases(stripes: DataFrame, subsumed_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases in merged stripes that are not subsumed by a longer phrase.

    For a split into two parts with `left_count` and `right_count` occurrences out of `lang_words`
    total words, `score` is floor(1000 * count * lang_words / (left_count * right_count)). The
    lowest-scoring split is used, with ties going to the earliest. The arithmetic is exact.
    """
    max_extension_count = F.max(array_max(map_values("next"))).alias("longer")
    merged = stripes.groupBy("lang", "prefix").agg(
        F.sum("total").alias("total"), max_extension_count
    )
    prefixes = materialize_compact(merged)
    totals = prefixes.select("lang", "prefix", "total")

    # Extending a phrase never raises its count, so only one-word extensions need checking.
    phrases = extract_frequent_phrases(stripes).filter(col("phrase").contains(" "))
    n_words = size(split("phrase", " "))
    right_extensions = prefixes.selectExpr("lang", "prefix AS phrase", "longer")
    left_extensions = phrases.select("lang", _words(1 - n_words), "count")
    extensions = right_extensions.union(left_extensions).groupBy("lang", "phrase")
    candidates = phrases.join(
        extensions.agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left"
    )
    is_subsumed = 100 * zeroifnull("longer") >= subsumed_percent * col("count")
    candidates = materialize_compact(candidates.filter(~is_subsumed))

    split_pos = col("cut")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    for name, part in ("left_count", _words(split_pos)), (
        "right_count",
        _words(split_pos - n_words),
    ):
        counts = totals.withColumnRenamed("total", name)
        joined = lookup_join(
            splits.withColumn("prefix", part), counts, ["lang", "prefix"]
        )
        splits = materialize_compact(joined)
    lang_totals = materialize_compact(
        totals.filter("prefix = ''").selectExpr("lang", "total lang_words")
    )
    score = expr(
        f"(count::decimal(19) * lang_words * {_SCORE_SCALE}) div (left_count::decimal(19) * right_count)"
    )
    min_score_split = F.min(
        struct(score.alias("score"), "cut", "left_count", "right_count")
    )
    return materialize_compact(
        lookup_join(splits, lang_totals, ["lang"])
        .groupBy("lang", "phrase", "count", "lang_words")
        .agg(min_score_split.alias("weakest"))
        .select("lang", "phrase", "count", "lang_words", "weakest.*")
    )


def get_top_collocations(collocations: DataFrame, per_language: int) -> DataFrame:
    """Return the top phrases per language with their `rank`, by score, count, then byte order."""
    order = desc("score"), desc("count"), "phrase"
    return with_rank(collocations, order, "rank", by=["lang"]).filter(
        col("rank") <= per_language
    )


def _words(count: Column) -> Column:
    """Return `count` words from the start of the phrase, or from the end if `count` is negative."""
    return call_function("substring_index", col("phrase"), lit(" "), count)
