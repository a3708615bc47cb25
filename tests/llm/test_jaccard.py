import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyforge.llm.divide_skip import InvertedIndex
from tallyforge.llm.jaccard import (
    SimilarityConfig,
    find_similar_groups,
    find_similar_pairs,
)
from tallyforge.llm.queries import jaccard_groups
from tests.llm.samples import make_docs_df, generate_prose, words_of
from tests.support import assert_same_rows


def get_shingles(text: str | None, width: int) -> frozenset:
    words = words_of(text, lower=True)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def all_links(sets: list[frozenset], min_percent: int) -> list[tuple[int, int, int]]:
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, overlap)
        for a, b, overlap in pairs
        if overlap and 100 * overlap >= min_percent * len(sets[a] | sets[b])
    ]


def min_id(ids) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def reference_groups(
    rows: list[tuple], config: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    sets = [get_shingles(text, config.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b, _ in all_links(sets, config.percent):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    ids = {
        group: [row[0] for row, label in zip(rows, labels) if label == group]
        for group in labels
    }
    return [
        (doc_id, len(shingles), min_id(ids[label]), len(ids[label]))
        for (doc_id, _), shingles, label in zip(rows, sets, labels)
    ]


def generate_near_duplicates(count: int, seed: int) -> list[tuple[int, str]]:
    """Generate synthetic texts by replacing, deleting or inserting a few words in earlier ones."""
    rng = random.Random(seed)
    texts = [generate_prose(90, seed + n).split() for n in range(3)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 3)] = rng.choices("abc", k=rng.randint(0, 2))
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


@given(
    st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=25),
    st.integers(1, 12),
    st.randoms(use_true_random=False),
)
def test_search_returns_exactly_the_candidates_meeting_min_overlap(
    sets, min_overlap, rng
):
    index = InvertedIndex([np.array(list(elements)) for elements in sets])
    thresholds = np.array([min_overlap + rng.randint(0, 2) for _ in sets])
    for query, elements in enumerate(sets):
        candidate_mask = bytearray(
            i != query and rng.random() < 0.8 for i in range(len(sets))
        )
        overlaps = enumerate(len(elements & other) for other in sets)
        expected = [
            (i, n) for i, n in overlaps if candidate_mask[i] and n >= thresholds[i]
        ]
        assert list(index.search(query, thresholds, candidate_mask)) == expected


def test_corpus_groups_match_all_pairs_reference(spark, corpus, documents):
    expected = reference_groups(documents)
    assert_same_rows(jaccard_groups(spark, corpus.dir), expected)
    assert sum(size > 1 for *_, size in expected) > 10


def test_large_groups_stay_connected_when_split_into_blocks(spark, as_on_a_cluster):
    rows = generate_near_duplicates(300, seed=1)
    config = SimilarityConfig(block_shingles=1500)
    # Boundary cases: exactly 80% similarity, one shingle below it, and texts shorter than a shingle.
    words = generate_prose(104, seed=9).split()
    rows += [(1000 + n, " ".join(words[:length])) for n, length in enumerate([104, 84])]
    rows += [
        (1002, " ".join(words[21:])),
        (1003, "A b"),
        (1004, " a\tB "),
        (1005, "a b c"),
    ]
    expected = reference_groups(rows, config)
    assert_same_rows(find_similar_groups(make_docs_df(spark, rows), config), expected)
    assert [row[2] for row in expected[-6:]] == [1000, 1000, 1002, 1003, 1003, 1005]
    group_sizes = Counter(row[2] for row in expected)
    assert max(group_sizes.values()) > 30 and len(group_sizes) > 30


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    rows = [*generate_near_duplicates(120, seed=2), (500, None), (501, " ")]
    config = SimilarityConfig(shingle_words=3, percent=65, block_shingles=3000)
    sets = [get_shingles(text, 3) for _, text in rows]
    canonical_ids = {
        shingles: row[0]
        for row, shingles in sorted(zip(rows, sets), reverse=True)
        if shingles
    }
    distinct_sets = sorted(canonical_ids, key=canonical_ids.get)
    pairs_df, members_df = find_similar_pairs(make_docs_df(spark, rows), config)
    edges = [
        (distinct_sets[a], distinct_sets[b], overlap)
        for a, b, overlap in all_links(distinct_sets, 65)
    ]
    assert_same_rows(
        pairs_df,
        [(canonical_ids[a], canonical_ids[b], n, n / len(a | b)) for a, b, n in edges],
    )
    assert_same_rows(
        members_df,
        [(row[0], canonical_ids.get(shingles)) for row, shingles in zip(rows, sets)],
    )
    assert len(edges) > 500


def test_rejects_out_of_range_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
