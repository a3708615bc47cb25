import numpy as np

from tallyforge.llm.ball_tree import HIGHEST_SCORE, LOWEST_SCORE, BallTree
from tallyforge.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tallyforge.llm.search import quantise, top_inner_products
from tallyforge.sources.tables import small_table
from tests.support import assert_same_rows


def test_nearest_embeddings_match_reference_sql(spark, corpus):
    assert (
        corpus.check(nearest_embeddings(spark, corpus.dir), NEAREST_EMBEDDINGS_SQL) > 0
    )


def test_sharded_search_with_ties_matches_brute_force(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, size=(1500, 3))
    df = small_table(
        spark, enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    expected = []
    for query_id in range(0, 1500, 50):
        scores = vectors @ vectors[query_id]
        top_ids = [int(i) for i in np.argsort(-scores, kind="stable") if i != query_id][
            :7
        ]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        ]
    actual = top_inner_products(df.filter("vec_id % 50 = 0"), df, 7, 150, block_rows=15)
    assert_same_rows(actual, expected)


def test_edge_case_vectors_have_defined_scores(spark):
    rows = [(1, [3.0, 1.0]), (1, [3.0, 1.0]), (2, [2.0]), (3, []), (4, [2.0**60, 1.0])]
    rows += [(5, [3e38]), (6, [-0.5, -0.5, 9.0]), (None, [1.0]), (7, [1.0, None])]
    vectors = quantise(
        small_table(spark, rows, "vec_id int, embedding array<float>"), scale=1
    )
    actual = top_inner_products(
        vectors.filter("vec_id = 1"), vectors, k=10, shard_rows=2
    )
    expected = [
        (1, 5, HIGHEST_SCORE),
        (2, 4, 3 * 2**60 + 1),
        (3, 2, 6),
        (4, 3, 0),
        (5, 6, -4),
    ]
    assert sorted(actual.drop("query_id").collect()) == sorted(2 * expected)


def test_search_includes_all_rows_with_duplicate_ids(spark, as_on_a_cluster):
    vectors = np.random.default_rng(3).integers(-9, 10, size=(120, 4)).tolist()
    rows = [(i % 40, vector) for i, vector in enumerate(vectors)]
    rows += [(7, [5, 5, 5, 5])] * 60
    expected = []
    for query_id, vector in (row for row in rows if row[0] % 10 == 0):
        top_k = sorted(
            (-np.dot(vector, other), i) for i, other in rows if i != query_id
        )[:5]
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_k, start=1)
        ]
    df = small_table(spark, rows, "vec_id long, vector array<long>")
    actual = top_inner_products(df.filter("vec_id % 10 = 0"), df, 5, 30, block_rows=6)
    assert_same_rows(actual, expected)


def test_ball_tree_prunes_by_bounds_and_shared_score_threshold():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-1000, 1000, size=(32, 8))
    vectors = centroids.repeat(200, axis=0) + rng.integers(-20, 20, size=(6400, 8))
    tree = BallTree(np.arange(6400), vectors)
    query_ids = np.arange(-32, 0)
    hits = tree.search(query_ids, centroids, np.full(32, LOWEST_SCORE), k=5)
    top_scores = np.sort(centroids @ vectors.T)[:, :-6:-1]
    assert (
        hits.scores.reshape(32, 5) == top_scores
    ).all() and hits.products < 0.4 * 32 * 6400

    pruned_hits = tree.search(query_ids, centroids, 2 * top_scores[:, 0], k=5)
    assert not len(pruned_hits.scores) and pruned_hits.products < hits.products / 4
