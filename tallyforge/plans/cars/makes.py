"""Fuzzy matching and correction of misspelt car makes."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from tallyforge.functions.text import first_word, replace_exact_values
from tallyforge.operators import spelling
from tallyforge.sources.tables import read_table

# Approved exact-match corrections, including an abbreviation that edit distance cannot detect.
CORRECTIONS = {
    "torvela": "torvella",
    "qindaro": "quindaro",
    "mesbrook": "mezbrook",
    "wr": "wolkenritt",
    "wokenritt": "wolkenritt",
}

# Makes within edit distance 3 are candidate pairs. A pair is a match if the distance is at most
# 2/5 of the longer name's length.
MAKE_MATCH_THRESHOLD = spelling.MatchThreshold(max_edits=3, share=Fraction(2, 5))


def extract_raw_make() -> Column:
    """Extract the uncorrected make: the first word of `car_name`, lowercased."""
    return first_word(lower("car_name"))


def apply_make_corrections(make: Column) -> Column:
    """Apply the approved corrections to a make column."""
    return replace_exact_values(make, CORRECTIONS)


def build_make_vocabulary(cars: DataFrame) -> DataFrame:
    """Count the distinct cars for each uncorrected make."""
    makes = cars.select("car_id", extract_raw_make().alias("make")).distinct()
    return spelling.build_vocabulary(makes, col("make"))


def car_make_spelling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all make pairs within edit distance 3, with their frequencies, for manual review."""
    pairs = spelling.find_similar_pairs(
        build_make_vocabulary(read_table(spark, data_dir, "cars")), MAKE_MATCH_THRESHOLD
    )
    return pairs.toDF(
        "make_a", "make_b", "edit_distance", "cars_a", "cars_b", "is_close"
    )


def car_make_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each make with its cluster's most frequent spelling, size and diameter."""
    makes = build_make_vocabulary(read_table(spark, data_dir, "cars"))
    edges = spelling.build_fuzzy_match_edges(makes, MAKE_MATCH_THRESHOLD)
    clusters = spelling.with_diameter(spelling.cluster_spellings(makes, edges))
    return clusters.toDF(
        "make", "car_count", "canonical_make", "group_spellings", "group_diameter"
    )


def car_make_complete_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each make to the most frequent spelling in its complete-linkage cluster (max 3 edits)."""
    makes = build_make_vocabulary(read_table(spark, data_dir, "cars"))
    clusters = spelling.cluster_by_complete_linkage(
        makes, MAKE_MATCH_THRESHOLD.max_edits
    )
    return clusters.toDF(
        "make", "car_count", "canonical_make", "group_spellings", "group_diameter"
    )
