"""Exact top-k inner product search over sharded vectors.

Each task searches one shard's ball tree for one block of queries, both of bounded size. Shards are
processed in waves of increasing size. After each wave, every query's current kth best score is
passed to all tasks of the next wave as a threshold for pruning their trees and results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tallyforge.llm.ball_tree import LOWEST_SCORE, BallTree
from tallyforge.llm.workers import arrow_schema
from tallyforge.operators.ordering import top_rows_per_group
from tallyforge.sources.workspace import materialize, release

SHARD_ROWS = 8192
BLOCK_ROWS = 8192

_WAVE_GROWTH_FACTOR = 8
_HITS_SCHEMA = "row long, query_id long, vec_id long, score long"


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise each `embedding` to floor(scale * x) so that inner products are exact.

    Returns `vec_id` and `vector`. Rows with a null id or embedding, or with a null or non-finite
    component, are dropped.
    """
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return embeddings.filter(is_finite & col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"),
        transform(values, lambda x: floor(x * scale)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must come from `quantise`. A query never matches its own id, and gets fewer than `k`
    rows only if there are too few candidates. Ties go to the smaller id. Rows with duplicate ids
    are all kept: each candidate may fill a rank, and each query gets its own ranking. Shorter
    vectors are zero-padded, and scores are clamped to the 64-bit range.
    """
    queries = _numbered(queries)
    candidates = _numbered(candidates)
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    shards_df = candidates.withColumn(
        "shard", pmod(xxhash64("row"), num_shards).cast("int")
    )
    blocks_df = queries.withColumn(
        "block", pmod(xxhash64("row"), num_blocks).cast("int")
    )

    no_threshold = lit(None).cast("long")
    top_k = _select_top_k(
        _search(
            blocks_df.withColumn("floor", no_threshold),
            shards_df,
            range(1),
            num_blocks,
            k,
        ),
        k,
    )
    next_shard = 1
    while next_shard < num_shards:
        wave = range(next_shard, min(num_shards, next_shard * _WAVE_GROWTH_FACTOR))
        thresholds = top_k.filter(col("rank") == k).selectExpr("row", "score AS floor")
        hits = _search(
            blocks_df.join(thresholds, "row", "left"), shards_df, wave, num_blocks, k
        )
        previous_top_k = top_k
        top_k = _select_top_k(hits.unionByName(top_k.drop("rank")), k)
        release(previous_top_k)
        next_shard = wave.stop
    release(queries, candidates)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _numbered(vectors: DataFrame) -> DataFrame:
    """Materialize vectors with a unique `row` id so that duplicates do not cause partition skew."""
    row_id = monotonically_increasing_id().alias("row")
    return materialize(vectors.select(row_id, "vec_id", "vector"))


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    order_by = [desc("score"), "vec_id"]
    return materialize(top_rows_per_group(hits, ["row"], order_by, k, "rank"))


def _search(
    queries: DataFrame, candidates: DataFrame, wave: range, num_blocks: int, k: int
) -> DataFrame:
    """Search every shard in `wave` for every query block and return the hits."""
    schema = arrow_schema(_HITS_SCHEMA)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return schema.empty_table()
        matrix = _to_matrix(
            pa.concat_arrays(block["vector"].chunks + shard["vector"].chunks)
        )
        tree = BallTree(shard["vec_id"].to_numpy(), matrix[block.num_rows :])
        thresholds = block["floor"].fill_null(LOWEST_SCORE).to_numpy()
        hits = tree.search(
            block["vec_id"].to_numpy(), matrix[: block.num_rows], thresholds, k
        )
        query_keys = block.select(["row", "vec_id"]).take(hits.queries)
        return pa.table(
            [*query_keys.columns, hits.vector_ids, hits.scores], schema=schema
        )

    shard_ids = explode(sequence(lit(wave[0]), lit(wave[-1])))
    block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    replicated_queries = queries.withColumn("shard", shard_ids)
    wave_candidates = candidates.filter(col("shard").between(wave[0], wave[-1]))
    candidate_groups = wave_candidates.withColumn("block", block_ids).groupBy(
        "shard", "block"
    )
    return (
        replicated_queries.groupBy("shard", "block")
        .cogroup(candidate_groups)
        .applyInArrow(search_shard, _HITS_SCHEMA)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
