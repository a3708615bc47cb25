import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyforge.llm.gray_index import GrayIndex, gray_rank
from tallyforge.llm.queries import simhash_groups
from tallyforge.llm.simhash import drop_near_duplicates, find_hamming_links
from tallyforge.sources.tables import small_table
from tests import brute_force
from tests.llm.samples import make_docs_df, generate_prose, words_of
from tests.support import assert_same_rows, settings


def reference_fingerprint(text: str | None) -> int:
    words = words_of(text, lower=True)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near_pairs(codes, max_bits: int = 4) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(codes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_bits
    ]


@pytest.fixture(scope="module")
def crowd() -> np.ndarray:
    """Return random fingerprints plus a dense cluster that varies in a third of the bits."""
    rng = random.Random(7)
    codes = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(600):
        flipped_bits = rng.sample(range(0, 64, 3), rng.randint(1, 7))
        codes.append(rng.choice(codes[199:]) ^ sum(1 << bit for bit in flipped_bits))
    return np.unique(np.array(codes, np.uint64))


def test_simhash_groups_match_brute_force(spark, corpus, documents):
    codes = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    distinct_codes = {code for _, code in codes}
    groups = brute_force.components(distinct_codes, near_pairs(distinct_codes))
    expected = []
    for doc_id, code in codes:
        ids = [
            other_id
            for other_id, other_code in codes
            if other_code in groups[code] and other_id is not None
        ]
        expected.append((doc_id, f"{code:016x}", min(ids, default=None)))
    assert_same_rows(simhash_groups(spark, corpus.dir), expected)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("max_bits", [0, 2, 5])
def test_gray_index_finds_every_near_pair_once(crowd, max_bits):
    codes = crowd[np.argsort(gray_rank(crowd))]
    batches = GrayIndex(codes).near_pairs(np.zeros(len(codes), int), max_bits)
    actual = [
        pair for i, j in batches for pair in zip(codes[j].tolist(), codes[i].tolist())
    ]
    assert sorted(actual) == sorted(near_pairs(codes.tolist(), max_bits))


def test_splitting_oversized_buckets_preserves_connected_components(
    spark, crowd, as_on_a_cluster
):
    codes = crowd.view(np.int64).tolist()
    df = small_table(spark, zip(codes), "fingerprint long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        links = find_hamming_links(df, max_bits=3, bucket_size=8).collect()
    expected = brute_force.components(codes, near_pairs(codes, 3))
    assert brute_force.components(codes, links) == expected


def test_dedup_keeps_one_full_row_per_group_with_one_shuffle(
    spark, as_on_a_cluster, capsys
):
    text = generate_prose(4000, seed=1)
    other_text = generate_prose(100, seed=2)
    rows = [
        (3, text),
        (2, text.upper() + " more"),
        (None, text),
        (5, other_text),
        (5, other_text),
    ]
    rows += [(8, " "), (7, None), (None, "alone"), (5, "the same id")]
    docs = make_docs_df(spark, rows)
    input_rows = docs.collect()
    deduplicated_df = drop_near_duplicates(docs)
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert_same_rows(deduplicated_df, [input_rows[i] for i in (1, 3, 6, 7, 8)])
