import random
from fractions import Fraction
from itertools import combinations, pairwise, product
from string import ascii_lowercase

import pytest

from tallyforge.functions.edits import diagonal_edit_distance
from tallyforge.operators import spelling
from tallyforge.operators.components import connected_components
from tallyforge.sources.tables import small_table
from tests import brute_force
from tests.brute_force import edit_distance
from tests.support import assert_same_rows, settings


@pytest.fixture(scope="module")
def frequencies() -> dict[str, int]:
    """Synthetic misspelling counts across word lengths, including where the signature scheme changes."""
    rng = random.Random(5)
    letters = "abcdé😀"
    words = set()
    for length in (1, 3, 5, 8, 13, 15, 16, 17, 18, 20, 60):
        word = original = "".join(rng.choices(letters, k=length))
        for _ in range(14):
            word = rng.choice([word, word, original])
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", "", *letters])
                + word[pos + rng.randint(0, 1) :]
            )
            words.add(word)
    return {word: rng.randint(1, 3) for word in sorted(words - {""})}


@pytest.fixture
def words(spark, frequencies):
    return small_table(spark, frequencies.items(), "spelling string, frequency bigint")


@pytest.mark.parametrize("max_edits", [1, 3])
def test_finds_all_pairs_within_max_edits(words, frequencies, max_edits):
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(frequencies, 2))
    pairs = spelling.find_similar_pairs(
        words, spelling.MatchThreshold(max_edits, Fraction(2, 5))
    )
    assert_same_rows(
        pairs.select("spelling_a", "spelling_b", "edit_distance"),
        [pair for pair in distances if pair[2] <= max_edits],
    )


def test_clusters_and_diameters_match_brute_force(words, frequencies, as_on_a_cluster):
    clusters = spelling.with_diameter(
        spelling.cluster_spellings(words, spelling.build_single_edit_edges(words))
    )
    expected = brute_force.spelling_groups(
        frequencies, lambda a, b: edit_distance(a, b) == 1
    )
    assert_same_rows(clusters, expected)


def test_clusters_very_long_spellings(spark):
    text = "".join(random.Random(2).choices(ascii_lowercase, k=200_000))
    prefixes = [text[:length] for length in range(498, 503)]
    spellings = [*prefixes, text, text[:700] + text[701:], text + "zz"]
    words = small_table(
        spark, [(s, 1) for s in spellings], "spelling string, frequency bigint"
    )
    clusters = spelling.cluster_spellings(
        words, spelling.build_single_edit_edges(words)
    )
    sizes = dict(clusters.selectExpr("length(spelling)", "group_size").collect())
    assert sizes == dict.fromkeys(range(498, 503), 5) | {
        199_999: 2,
        200_000: 2,
        200_002: 1,
    }


def test_computes_diameter_for_very_long_spellings_with_scattered_edits(spark):
    text = "".join(random.Random(3).choices(ascii_lowercase, k=100_000))
    spellings = [text, f"1{text[:50_000]}2{text[50_001:]}3", text[::-1] + "4"]
    words = small_table(
        spark, [(s, 1) for s in spellings], "spelling string, frequency bigint"
    )
    edges = spelling.build_fuzzy_match_edges(
        words, spelling.MatchThreshold(3, Fraction(2, 5))
    )
    clusters = spelling.with_diameter(spelling.cluster_spellings(words, edges))
    assert_same_rows(
        clusters.selectExpr("length(spelling)", "group_size", "diameter"),
        [(100_000, 2, 3), (100_001, 1, 0), (100_002, 2, 3)],
    )


@pytest.mark.parametrize("limit", [1, 3])
def test_diagonal_edit_distance_is_exact_within_limit_and_null_above(spark, limit):
    words = [
        "".join(letters) for size in range(6) for letters in product("a😀", repeat=size)
    ]
    pairs = small_table(spark, product(words, words), "a string, b string")
    distances = ((a, b, edit_distance(a, b)) for a, b in product(words, words))
    actual = pairs.withColumn(
        "edits", diagonal_edit_distance(pairs.a, pairs.b, limit)
    ).dropna()
    assert_same_rows(actual, [pair for pair in distances if pair[2] <= limit])


def test_blocking_limits_candidate_pairs_for_short_words(spark):
    rng = random.Random(1)
    word_counts = {
        "".join(rng.choices(ascii_lowercase, k=4 + n % 3)): 1 for n in range(20_000)
    }
    words = small_table(spark, word_counts.items(), "spelling string, frequency bigint")
    signatures = spelling.with_blocking_signatures(
        words, spelling.MatchThreshold(3, Fraction(2, 5))
    )
    [candidate_count] = (
        signatures.groupBy("signature").count().selectExpr("sum(count * count)").first()
    )
    assert candidate_count < 1_500_000


def test_matching_most_frequent_first_preserves_clusters_and_corrections(
    words, frequencies
):
    threshold = spelling.MatchThreshold(3, Fraction(2, 5))
    matches = {
        a: [
            b
            for b in frequencies
            if edit_distance(a, b) <= min(3, 2 * max(len(a), len(b)) / 5)
        ]
        for a in frequencies
    }
    clusters = spelling.cluster_spellings(
        words, spelling.build_fuzzy_match_edges(words, threshold)
    )
    expected = brute_force.spelling_groups(frequencies, lambda a, b: b in matches[a])
    assert_same_rows(clusters, [row[:4] for row in expected])

    corrections = spelling.suggest_corrections(words, threshold).select(
        "spelling", "correction"
    )
    assert_same_rows(
        corrections, [(a, max(matches[a], key=frequencies.get)) for a in frequencies]
    )


def test_edge_count_is_linear_for_many_misspellings_of_one_word(spark):
    typos = {
        "torvella"[:i] + c + "torvella"[i + 1 :]: 1
        for i in range(8)
        for c in ascii_lowercase
    }
    word_counts = typos | {"torvella": 1000}
    words = small_table(spark, word_counts.items(), "spelling string, frequency bigint")
    edges = spelling.build_fuzzy_match_edges(
        words, spelling.MatchThreshold(3, Fraction(2, 5))
    ).distinct()
    assert len(word_counts) <= edges.count() < 10 * len(word_counts)


@pytest.mark.parametrize("links_per_batch", ["3", "10000"])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, links_per_batch
):
    chain = random.Random(6).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(200, 500)),
        (7, 7),
        (600, 600),
    ]
    components = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        assert_same_rows(
            connected_components(small_table(spark, edges, "a int, b int")), expected
        )
