"""Fuzzy matching for company names and keys that differ by a typo or a word."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower, trim

from tallyforge.operators.spelling import (
    build_single_edit_edges,
    cluster_spellings,
    build_vocabulary,
)
from tallyforge.operators.word_sets import resolve_names
from tallyforge.plans.investments.master import JOIN_KEY, read_companies, read_funding


def company_name_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names linked by single edits and map each to its cluster's most frequent spelling."""
    vocabulary = build_vocabulary(
        read_companies(spark, data_dir), trim(lower("company_name"))
    )
    clusters = cluster_spellings(vocabulary, build_single_edit_edges(vocabulary))
    return clusters.toDF(
        "spelling", "company_count", "canonical_name", "group_spellings"
    )


def unknown_company_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest company permalinks by token similarity for each unmatched funding key.

    Rounds with unmatched keys are excluded from all country and sector analyses. A similarity of 1
    indicates that the key differs only in whitespace or punctuation.
    """
    companies = read_companies(spark, data_dir)
    key_counts = (
        read_funding(spark, data_dir).dropna(subset=JOIN_KEY).groupBy(JOIN_KEY).count()
    )
    unmatched_keys = key_counts.join(companies, JOIN_KEY, "anti").toDF(
        "entry", "mentions"
    )
    resolved = resolve_names(unmatched_keys, companies.select(JOIN_KEY, "permalink"))
    return resolved.toDF(
        JOIN_KEY, "rounds", "similarity", "candidates", "status", "permalink"
    )
