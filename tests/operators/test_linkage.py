import random
from itertools import combinations

import pytest

from tallyforge.operators import linkage
from tallyforge.operators.spelling import cluster_by_complete_linkage
from tallyforge.sources.tables import small_table
from tests import brute_force
from tests.support import assert_same_rows


def create_vocabulary_df(spark, frequencies: dict[str, int]):
    return small_table(spark, frequencies.items(), "spelling string, frequency bigint")


@pytest.mark.parametrize(
    "block_pairs, passes", [(linkage.BLOCK_PAIRS, [0]), (40, range(2, 9))]
)
def test_clusters_match_brute_force_complete_linkage(
    spark, monkeypatch, block_pairs, passes
):
    # Generate random words from a small alphabet so that nearly every merge is a tie.
    rng = random.Random(1)
    calls = []
    original_contracted = linkage._contracted
    words = ("".join(rng.choices("abｚ😀", k=rng.randint(3, 7))) for _ in range(130))
    frequencies = {word: rng.randint(1, 3) for word in words}
    frequencies |= {"lonely": 1, "uvwxy": 2, "uvwxq": 2}
    monkeypatch.setattr(
        linkage,
        "_contracted",
        lambda *args: calls.append(1) or original_contracted(*args),
    )
    clusters_df = cluster_by_complete_linkage(
        create_vocabulary_df(spark, frequencies), 3, block_pairs
    )
    assert_same_rows(clusters_df, brute_force.complete_linkage_groups(frequencies, 3))
    assert len(calls) in passes


def test_complete_linkage_splits_typo_chain_at_max_edit_distance(spark):
    chain = ["b" * num_edits + "a" * (12 - num_edits) for num_edits in range(12)]
    clusters_df = cluster_by_complete_linkage(
        create_vocabulary_df(spark, dict.fromkeys(chain, 1)), 3
    )
    cluster_stats_df = clusters_df.select(
        "canonical", "group_size", "diameter"
    ).distinct()
    assert_same_rows(
        cluster_stats_df, [(chain[0], 4, 3), (chain[4], 4, 3), (chain[8], 4, 3)]
    )


def test_block_merges_are_a_subset_of_global_merges():
    for seed in range(500):
        rng = random.Random(seed)
        edges = [
            (rng.randint(1, 3), *endpoints) for endpoints in combinations(range(12), 2)
        ]
        edges, block = rng.sample(edges, 55), set(rng.sample(range(12), 9))
        external_edges = sorted(
            (edge for edge in edges if not block >= set(edge[1:])), reverse=True
        )
        internal_edges = [edge for edge in edges if edge not in external_edges]
        merges = linkage._iter_safe_merges(
            internal_edges, {node: edge for edge in external_edges for node in edge[1:]}
        )
        assert set(merges) <= set(linkage._iter_safe_merges(edges, {}))
