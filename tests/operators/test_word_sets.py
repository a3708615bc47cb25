import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import format_string

from tallyforge.operators import word_sets
from tallyforge.sources.tables import small_table
from tests.support import assert_same_rows


def test_resolves_name_variants_and_flags_ambiguous_or_unmatched_names(spark):
    names = [
        ("Republic of Korea", "KOR"),
        ("Democratic People's Republic of Korea", "PRK"),
    ]
    names += [
        ("Guinea-Bissau", "GNB"),
        ("Equatorial Guinea", "GNQ"),
        ("Côte d'Ivoire", "CIV"),
    ]
    names += [
        ("REPUBLIC OF KOREA ", "KOR"),
        ("Atlantis", None),
        (None, "XXX"),
        ("--", "YYY"),
    ]
    expected = [
        ("Korea, Republic of", 1.0, ["KOR"], "matched", "KOR"),
        ("CÔTE D’IVOIRE (The)", 0.75, ["CIV"], "matched", "CIV"),
        *[("Guinea", 0.5, ["GNB", "GNQ"], "ambiguous", None)] * 2,
        *(
            (name, None, [], "unmatched", None)
            for name in ("Atlantis", "Isle of Man", "--", None)
        ),
    ]
    entries = small_table(spark, [row[:1] for row in expected], "entry string")
    lookup = small_table(spark, names, "name string, code string")
    assert_same_rows(word_sets.resolve_names(entries, lookup), expected)


@pytest.mark.parametrize("least", [Fraction(1, 3), Fraction(3, 4)])
def test_set_similarity_join_matches_brute_force(spark, as_on_a_cluster, least):
    rng = random.Random(2)
    letters = "abcdefghijklmnop"
    weights = range(1, 17)
    sizes = rng.choices(range(10), k=400)
    sets = [frozenset(rng.choices(letters, weights, k=size)) for size in sizes]
    left, right = sets[:200], sets[200:]
    expected = [
        (sorted(a), sorted(b), len(a & b) / len(a | b))
        for a in set(left)
        for b in set(right)
        if a and len(a & b) >= least * len(a | b)
    ]
    input_dfs = (
        small_table(spark, zip(map(sorted, side)), "w array<string>")
        for side in (left, right)
    )
    assert_same_rows(word_sets.set_similarity_join(*input_dfs, least), expected)
    assert len(expected) > 30


def test_token_shared_by_all_names_adds_no_candidate_pairs(spark):
    names = spark.range(20_000).select(
        word_sets.to_token_set(format_string("Firm%d Ltd", "id"))
    )
    sets = word_sets.assign_set_ids(names, names)
    assert (
        word_sets.generate_candidate_pairs(
            sets, word_sets.DEFAULT_MIN_SIMILARITY
        ).count()
        == 20_000
    )
