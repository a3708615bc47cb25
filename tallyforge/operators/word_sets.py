"""Match names by token set similarity, ignoring word order, case and punctuation.

Names are scored by Jaccard similarity and paired by prefix filtering. With tokens in a global
order, rarest first, two names can meet the threshold only if each has enough tokens left from the
first shared one. So only prefix tokens are joined, and frequent ones such as "of" generate no
candidates (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sort_array,
    when,
)

from tallyforge.operators.joins import lookup_join, with_group_aggregates
from tallyforge.sources.workspace import materialize

DEFAULT_MIN_SIMILARITY = Fraction(1, 2)


def to_token_set(text: Column | str) -> Column:
    """Split text into a sorted array of distinct, lowercase alphanumeric tokens."""
    tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]++"), 0)
    return sort_array(array_distinct(tokens))


def resolve_names(
    entries: DataFrame, lookup: DataFrame, threshold: Fraction = DEFAULT_MIN_SIMILARITY
) -> DataFrame:
    """Match each row's `entry` against `lookup`, a two-column table of name and code.

    Adds the `similarity` of the best matches, if it is at least `threshold`, and their sorted,
    distinct `candidate_codes`. The `status` is 'matched' for exactly one code (returned as `code`),
    'ambiguous' for several and 'unmatched' for none.
    """
    name, code = map(col, lookup.columns)
    reference = lookup.dropna().select(
        to_token_set(name).alias("right"), code.alias("code")
    )
    reference = materialize(reference.distinct())
    queries = materialize(entries.withColumn("_words", to_token_set("entry")))
    pairs = materialize(
        set_similarity_join(
            queries.select("_words"), reference.select("right"), threshold
        )
    )
    with_best_score = with_group_aggregates(
        pairs, ["left"], F.max("similarity").alias("best")
    )
    best_matches = materialize(
        lookup_join(with_best_score.filter("similarity = best"), reference, ["right"])
        .groupBy(col("left").alias("_words"), "similarity")
        .agg(sort_array(collect_set("code")).alias("candidate_codes"))
    )

    codes = coalesce("candidate_codes", array())
    status = when(F.size(codes) == 1, "matched").when(F.size(codes) > 1, "ambiguous")
    return lookup_join(queries, best_matches, ["_words"], "left").select(
        *entries.columns,
        "similarity",
        codes.alias("candidate_codes"),
        status.otherwise("unmatched").alias("status"),
        when(F.size(codes) == 1, codes[0]).alias("code"),
    )


def set_similarity_join(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all `left` and `right` set pairs with a Jaccard `similarity` of at least `threshold`.

    Each input must have a single column. Sets are deduplicated, and empty or null sets never match.
    """
    sets = assign_set_ids(left, right)
    pairs = materialize(generate_candidate_pairs(sets, threshold))
    for side in ("left", "right"):
        side_sets = sets.selectExpr(f"id AS {side}_id", f"words AS {side}")
        pairs = lookup_join(pairs, side_sets, [f"{side}_id"])
    overlap = F.size(array_intersect("left", "right"))
    union_size = F.size("left") + F.size("right") - overlap
    matches = pairs.filter(_meets_similarity_threshold(overlap, union_size, threshold))
    return matches.select("left", "right", (overlap / union_size).alias("similarity"))


def assign_set_ids(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each side's distinct non-empty sets as `words`, with an `id` and an `is_left` flag."""
    combined = left.select("*", lit(True)).union(right.select("*", lit(False)))
    distinct_sets = (
        combined.toDF("words", "is_left").filter("size(words) > 0").distinct()
    )
    return materialize(distinct_sets.withColumn("id", monotonically_increasing_id()))


def generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `left_id` and `right_id` of set pairs that pass the size and prefix filters.

    Whether two sets can still meet the threshold from a given token depends only on their sizes and
    remaining token counts. Those combinations are filtered first, so pruned pairs are never built.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The least similarity must be above 0 and at most 1, not {threshold}"
        )
    is_left = col("is_left")
    size = col("size")
    remaining = col("rest")
    sized = sets.withColumn("size", F.size("words"))
    tokens = sized.select("id", is_left, size, explode("words").alias("word"))
    pair_count = count_if(is_left).cast("double") * count_if(~is_left)
    shared_tokens = tokens.groupBy("word").agg(pair_count.alias("meetings"))
    shared_tokens = materialize(shared_tokens.filter("meetings > 0"))
    most_frequent_first = Window.partitionBy("id").orderBy(desc("meetings"), "word")
    prefixes = materialize(
        lookup_join(tokens, shared_tokens, ["word"])
        .withColumn("rest", row_number().over(most_frequent_first))
        .filter(_meets_similarity_threshold(remaining, size, threshold))
    )

    join_keys = ["word", "right_size", "right_rest"]
    right_prefixes = (
        prefixes.filter(~is_left)
        .select("id", "word", size, remaining)
        .toDF("right_id", *join_keys)
    )
    max_overlap = least(remaining, "right_rest")
    right_keys = materialize(right_prefixes.select(join_keys).distinct())
    candidates = lookup_join(prefixes.filter(is_left), right_keys, ["word"])
    candidates = candidates.filter(
        _meets_similarity_threshold(
            max_overlap, size + col("right_size") - max_overlap, threshold
        )
    )
    return (
        lookup_join(candidates, right_prefixes, join_keys)
        .selectExpr("id AS left_id", "right_id")
        .distinct()
    )


def _meets_similarity_threshold(
    overlap: Column, union_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap.cast("long") * threshold.denominator
        >= union_size.cast("long") * threshold.numerator
    )
