"""Fuzzy matching and clustering of spellings without an all-pairs comparison.

A vocabulary has one row per `spelling` with its `frequency`. Spellings are compared only if they
share a blocking signature. The signatures guarantee that no pair within the edit limit is missed.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    sequence,
    struct,
    unhex,
    when,
    zeroifnull,
)

from tallyforge.functions.edits import (
    LONG_WORD_LENGTH,
    edit_distance,
    edit_signatures,
    delete_char_at,
)
from tallyforge.operators.components import connected_components
from tallyforge.operators.joins import (
    null_safe_group_join,
    lookup_join,
    with_group_aggregates,
)
from tallyforge.operators.linkage import BLOCK_PAIRS, complete_linkage
from tallyforge.operators.sizing import spread
from tallyforge.sources.workspace import materialize


class MatchThreshold(NamedTuple):
    """Edit distance limits for treating two spellings as the same word.

    The distance must be at most `max_edits` and at most `share` of the longer spelling's length.
    The relative limit is needed because short words are always only a few edits apart.
    """

    max_edits: int
    share: Fraction

    def allowance(self, length: Column) -> Column:
        """Return the maximum edit distance allowed, given the length of the longer spelling."""
        relative_limit = floor(
            length * self.share.numerator / self.share.denominator
        ).cast("int")
        return least(relative_limit, lit(self.max_edits))

    def holds(self, left_col: str, right_col: str) -> Column:
        """Return whether the spellings in two columns match within this threshold."""
        a, b = col(left_col), col(right_col)
        allowed_edits = self.allowance(greatest(F.length(a), F.length(b)))
        return (a == b) | edit_distance(a, b, self.max_edits).between(0, allowed_edits)


def build_vocabulary(df: DataFrame, spelling: Column) -> DataFrame:
    """Return the distinct non-empty values of an expression with their frequencies."""
    words = df.select(spelling.alias("spelling")).filter(col("spelling") != "")
    return materialize(words.groupBy("spelling").agg(count("*").alias("frequency")))


def find_similar_pairs(vocab: DataFrame, threshold: MatchThreshold) -> DataFrame:
    """Return all pairs within `max_edits`, each in code point order; `is_close` flags matches."""
    blocked = with_blocking_signatures(vocab, threshold._replace(share=Fraction(1)))
    candidates = lookup_join(
        blocked.selectExpr("signature", "word AS shorter"),
        blocked.filter("as_longer").selectExpr("signature", "word AS longer"),
        ["signature"],
    )
    shorter = col("shorter.spelling")
    longer = col("longer.spelling")
    same_length = F.length(shorter) == F.length(longer)
    is_ordered = (F.length(shorter) < F.length(longer)) | (
        same_length & (shorter < longer)
    )
    pairs = candidates.filter(is_ordered).selectExpr(
        "if(shorter.spelling < longer.spelling, shorter, longer) AS a",
        "if(shorter.spelling < longer.spelling, longer, shorter) AS b",
    )

    distance = edit_distance(col("a.spelling"), col("b.spelling"), threshold.max_edits)
    return (
        pairs.distinct()
        .filter(distance >= 0)
        .select(
            col("a.spelling").alias("spelling_a"),
            col("b.spelling").alias("spelling_b"),
            distance.alias("edit_distance"),
            (-col("a.rarity")).alias("frequency_a"),
            (-col("b.rarity")).alias("frequency_b"),
            threshold.holds("a.spelling", "b.spelling").alias("is_close"),
        )
    )


def build_fuzzy_match_edges(vocab: DataFrame, threshold: MatchThreshold) -> DataFrame:
    """Build edges for `cluster_spellings` that connect all matching spellings."""
    return _find_fuzzy_matches(vocab, threshold).selectExpr(
        "word.spelling", "partner.spelling AS hub"
    )


def suggest_corrections(vocab: DataFrame, threshold: MatchThreshold) -> DataFrame:
    """Add each spelling's most frequent match, possibly itself, as `correction`.

    Only direct matches are used, because transitive matches can drift to a different word.
    """
    best_matches = (
        _find_fuzzy_matches(vocab, threshold)
        .groupBy("word")
        .agg(F.min("partner").alias("partner"))
    )
    return best_matches.selectExpr(
        "word.spelling",
        "-word.rarity AS frequency",
        "partner.spelling AS correction",
        "-partner.rarity AS correction_frequency",
    )


def _find_fuzzy_matches(vocab: DataFrame, threshold: MatchThreshold) -> DataFrame:
    """Pair each `word` with its most frequent `partner` and enough others to connect all matches.

    Misspellings cluster around frequent words, so each word is first compared only with the most
    frequent word in each of its signature blocks. Words that match it are connected through it.
    Only the remaining words are compared with the rest of the block.
    """
    blocked = with_blocking_signatures(vocab, threshold).drop("as_longer")
    is_match = threshold.holds("word.spelling", "partner.spelling")
    most_frequent_pairs = with_group_aggregates(
        blocked, ["signature"], F.min("word").alias("partner")
    )
    fallback_pairs = lookup_join(
        most_frequent_pairs.filter(~is_match).drop("partner"),
        blocked.withColumnRenamed("word", "partner"),
        ["signature"],
    )
    return (
        most_frequent_pairs.unionByName(fallback_pairs)
        .filter(is_match)
        .drop("signature")
    )


def with_blocking_signatures(vocab: DataFrame, threshold: MatchThreshold) -> DataFrame:
    """Explode each `word` into one row per blocking `signature` it could share with a match."""
    allowed_edits = threshold.allowance(F.length("spelling"))
    signatures = inline(
        edit_signatures(col("spelling"), threshold.max_edits, allowed_edits)
    )
    return materialize(
        spread(vocab, "spelling").select(_frequency_sort_key(), signatures)
    )


def build_single_edit_edges(vocab: DataFrame) -> DataFrame:
    """Build edges for `cluster_spellings` that connect all spellings one edit apart."""
    length = F.length("spelling")
    edges = _build_deletion_edges(vocab.filter(length <= LONG_WORD_LENGTH))
    long_words = vocab.filter(length >= LONG_WORD_LENGTH)
    if long_words.isEmpty():
        return edges
    return edges.unionByName(
        build_fuzzy_match_edges(
            long_words, MatchThreshold(max_edits=1, share=Fraction(1))
        )
    )


def _build_deletion_edges(vocab: DataFrame) -> DataFrame:
    """Build at most one edge per character of each spelling, however similar the spellings are.

    Each spelling is blocked on itself and on each of its single-character deletions. Spellings in
    a block are within one edit of the block key, and of each other if the same position was deleted.
    One edge from each to a hub connects them without enumerating all pairs. A block holds at most
    one spelling per position and alphabet character. Only integers and 128-bit hashes are shuffled
    per character; the spellings are joined back onto the remaining edges.
    """
    indexed = spread(vocab, "spelling").withColumn(
        "word", monotonically_increasing_id()
    )
    indexed = materialize(indexed.select("word", "spelling"))
    spelling = col("spelling")
    delete_pos = col("gap")
    variant = when(delete_pos == 0, spelling).otherwise(
        delete_char_at(spelling, delete_pos)
    )
    exploded = indexed.withColumn("gap", explode(sequence(lit(0), F.length(spelling))))
    blocked = exploded.select("word", delete_pos, unhex(md5(variant)).alias("file"))

    block_window = Window.partitionBy("file").orderBy(delete_pos)
    whole_word_hub = first(when(delete_pos == 0, col("word"))).over(block_window)
    same_pos_hub = F.min("word").over(
        block_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    edges = blocked.select(
        "word", coalesce(whole_word_hub, same_pos_hub).alias("hub")
    ).filter("word != hub")
    spelling_edges = edges.join(indexed, "word").join(
        indexed.toDF("hub", "hub_spelling"), "hub"
    )
    return spelling_edges.selectExpr("spelling", "hub_spelling AS hub")


def cluster_spellings(vocab: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `canonical` spelling and `group_size` of each spelling's connected component.

    The canonical spelling is the most frequent in the component, with ties broken by code point.
    """
    roots = connected_components(edges).withColumnRenamed("node", "spelling")
    members = roots.unionByName(
        roots.select(col("root").alias("spelling"), "root").distinct()
    )
    clusters = with_group_aggregates(
        materialize(vocab.join(members, "spelling")),
        ["root"],
        F.min(_frequency_sort_key())["spelling"].alias("canonical"),
        count("*").alias("group_size"),
    )
    return vocab.join(clusters.drop("frequency"), "spelling", "left").select(
        "spelling",
        "frequency",
        coalesce("canonical", "spelling").alias("canonical"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def cluster_by_complete_linkage(
    vocab: DataFrame, max_edits: int, block_pairs: int = BLOCK_PAIRS
) -> DataFrame:
    """Cluster the vocabulary so that every pair in a cluster is at most `max_edits` apart.

    The closest clusters merge first; see `complete_linkage`. Adds the `canonical` spelling and
    `group_size` as `cluster_spellings` does, plus the cluster's `diameter`.
    """
    pairs = find_similar_pairs(vocab, MatchThreshold(max_edits, share=Fraction(1)))
    pairs = pairs.select("spelling_a", "spelling_b", "edit_distance")
    members = complete_linkage(pairs, block_pairs)
    clustered = vocab.join(
        members.withColumnRenamed("node", "spelling"), "spelling", "left"
    )
    return with_group_aggregates(
        materialize(clustered.withColumn("root", coalesce("root", "spelling"))),
        ["root"],
        F.min(_frequency_sort_key())["spelling"].alias("canonical"),
        count("*").alias("group_size"),
        zeroifnull(F.max("height")).alias("diameter"),
    ).drop("root", "height")


def with_diameter(clusters: DataFrame) -> DataFrame:
    """Add each cluster's maximum pairwise edit distance, which reveals drift from chained matches.

    Distances from the member farthest from the canonical spelling give a lower bound. By the
    triangle inequality, a pair can exceed that bound only if its two distances from the canonical
    spelling sum to more than the bound, so only those pairs are compared.
    """
    spelling = col("spelling")
    radius = col("radius")
    bound = col("bound")
    members = materialize(
        clusters.withColumn("radius", edit_distance(spelling, col("canonical")))
    )
    farthest_member = max_by(spelling, struct(radius, spelling)).alias("outermost")
    lower_bounds = materialize(
        with_group_aggregates(members, ["canonical"], farthest_member)
        .groupBy("canonical")
        .agg(F.max(edit_distance(spelling, col("outermost"))).alias("bound"))
    )

    candidate_radius = explode(sequence(bound - radius + 1, radius)).alias("radius")
    outer_members = (
        lookup_join(members, lower_bounds, ["canonical"])
        .filter(2 * radius > bound)
        .select("canonical", spelling.alias("outer"), candidate_radius)
    )
    distances = lookup_join(outer_members, members, ["canonical", "radius"]).select(
        "canonical", edit_distance(col("outer"), spelling).alias("bound")
    )
    diameters = (
        lower_bounds.unionByName(distances)
        .groupBy("canonical")
        .agg(F.max(bound).alias("diameter"))
    )
    return null_safe_group_join(members, diameters, ["canonical"]).select(
        *clusters.columns, "diameter"
    )


def _frequency_sort_key() -> Column:
    """Build a `word` struct that sorts spellings by descending frequency, then by code point."""
    return struct((-col("frequency")).alias("rarity"), "spelling").alias("word")
