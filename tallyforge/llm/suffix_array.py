"""Generalized suffix array, built by prefix doubling, for finding repeats across sequences.

Level k ranks suffixes by their first 2**k symbols, using a pair of ranks from the previous level.
Suffixes whose order is resolved are discarded (Dementiev et al., "Better External Memory Suffix
Array Construction", 2008), so the work scales with repeat length rather than sequence length.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tallyforge.operators.joins import lookup_join
from tallyforge.sources.workspace import materialize_compact, release


@dataclass(frozen=True)
class SuffixArray:
    """One materialized DataFrame per level, with `sequence`, `position`, `rank` and `tied`.

    Ranks follow suffix order but are not consecutive. Suffixes tied at one rank of level k form an
    LCP interval: a contiguous range of the array with a common prefix of 2**k symbols.
    """

    levels: list[DataFrame]

    @classmethod
    def of(cls, symbols: DataFrame) -> "SuffixArray":
        """Build the array from (sequence, position, symbol) rows; a position gap ends a suffix."""
        suffixes = symbols.selectExpr(
            "sequence", "position", "symbol AS key", "true AS complete"
        )
        levels: list[DataFrame] = []
        while not levels or not levels[-1].filter("tied").isEmpty():
            levels.append(_rank_and_double_prefixes(suffixes, 1 << len(levels)))
            suffixes = (
                levels[-1]
                .filter("needed")
                .select("sequence", "position", "key", "complete")
            )
        return cls(levels)

    def in_order(self) -> DataFrame:
        """Return all (`sequence`, `position`) pairs in suffix order, breaking ties by location."""
        level_dfs = (
            level.withColumn("level", lit(k)) for k, level in enumerate(self.levels)
        )
        ranks = sort_array(collect_list(struct("level", "rank")))
        return (
            reduce(DataFrame.union, (level.drop("key") for level in level_dfs))
            .groupBy("sequence", "position")
            .agg(F.slice(ranks, 1, (count_if("tied") + 1).cast("int")).alias("ranks"))
            .orderBy("ranks", "sequence", "position")
            .drop("ranks")
        )

    def later_copies(self) -> DataFrame:
        """Find the maximal runs of symbols that also start at an earlier location.

        Returns each run's start (`place`), `length` and first occurrence (`source`). Locations are
        (sequence, position) structs. Runs may overlap, but none is contained in another.
        """
        empty_df = self.levels[0].limit(0)
        matches = empty_df.select(
            _place(), lit(0).alias("length"), _place().alias("source")
        )
        for k in reversed(range(len(self.levels) - 1)):
            matches = _extend_matches(matches, self.levels[k].filter("tied"), 1 << k)

        end = col("place.position") + col("length")
        prev_end = lag(end).over(
            Window.partitionBy("place.sequence").orderBy("place.position")
        )
        flagged_df = matches.withColumn("maximal", ~end.eqNullSafe(prev_end))
        return flagged_df.filter("maximal").drop("maximal")


def _place() -> Column:
    return struct("sequence", "position").alias("place")


def _rank_and_double_prefixes(suffixes: DataFrame, span: int) -> DataFrame:
    """Rank suffixes by a `key` covering `span` symbols, and build keys covering twice as many.

    A key is `complete` if all its symbols exist and may repeat. Only distinct keys are sorted.
    """
    key_counts = suffixes.groupBy("key").count().orderBy("key")
    ranks = materialize_compact(
        key_counts.withColumn("rank", monotonically_increasing_id())
    )
    ranked_df = lookup_join(suffixes, ranks, ["key"]).selectExpr(
        "sequence", "position", "rank", "complete AND count > 1 AS tied"
    )

    window = Window.partitionBy("sequence").orderBy("position")
    lead_window = window.rangeBetween(span, span)
    lag_window = window.rangeBetween(-span, -span)
    is_tied, false_lit = col("tied"), lit(False)
    level = materialize_compact(
        ranked_df.select(
            "*",
            struct(
                "rank", when(is_tied, F.max("rank").over(lead_window)).alias("next")
            ).alias("key"),
            (is_tied & coalesce(F.max(is_tied).over(lead_window), false_lit)).alias(
                "complete"
            ),
            # Keep a resolved suffix as long as a tied suffix may still need its rank.
            (is_tied | coalesce(F.max(is_tied).over(lag_window), false_lit)).alias(
                "needed"
            ),
        )
    )
    release(ranks)
    return level


def _extend_matches(
    matches: DataFrame, tied_suffixes: DataFrame, span: int
) -> DataFrame:
    """Extend each match with an earlier suffix by `span` symbols where possible.

    Applied from the top level down, this finds each suffix's longest match length one bit at a
    time. Suffixes with the same source and length share an LCP interval with that source. The rank
    of their next `span` symbols splits it into child intervals, in each of which every suffix
    except the earliest has a longer match.
    """
    sources = matches.select(
        col("source").alias("place"), "length", "source"
    ).distinct()
    members = matches.union(sources).select(
        "*", "place.sequence", (col("place.position") + col("length")).alias("position")
    )
    existing_candidates = members.join(tied_suffixes, ["sequence", "position"], "left")
    new_candidates = tied_suffixes.select(_place(), lit(0).alias("length"), "rank")
    candidates = materialize_compact(
        existing_candidates.unionByName(
            new_candidates, allowMissingColumns=True
        ).select("place", struct("length", "source", "rank").alias("interval"))
    )
    earliest_df = materialize_compact(
        candidates.groupBy("interval").agg(F.min("place").alias("earliest"))
    )

    can_extend = col("interval.rank").isNotNull() & (col("earliest") < col("place"))
    length = col("interval.length") + when(can_extend, span).otherwise(0)
    source = when(can_extend, col("earliest")).otherwise(col("interval.source"))
    return (
        lookup_join(candidates, earliest_df, ["interval"])
        .filter(source < col("place"))
        .groupBy("place")
        .agg(
            F.max(struct(length.alias("length"), source.alias("source"))).alias("match")
        )
        .select("place", "match.*")
    )
