"""Complete-linkage clustering cut at a given height, using only the pairs within that distance.

The distance between two clusters is that of their farthest members, so they can merge only if all
pairs between them are present. Merging never reduces the distance to a third cluster. Reciprocal
nearest neighbours therefore merge regardless of other merges, and merging them in parallel gives
the same result as merging the closest pair sequentially (Bruynooghe, 1978).

Tasks process blocks with a bounded number of pairs. A connected component that fits in a block is
clustered in one pass. Larger components are contracted iteratively, using blocks of clusters that
share a nearest neighbour.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallyforge.operators.components import connected_components
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import top_rows_per_group
from tallyforge.sources.workspace import (
    materialize,
    materialize_compact,
    materialize_step,
    release,
)

BLOCK_PAIRS = 1 << 18

# Pairs merge in this order. A cluster is identified by its smallest node, and `a` < `b`.
_PAIR_SORT_COLUMNS = ("distance", "a", "b")


def complete_linkage(pairs: DataFrame, max_block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """Cluster (smaller node, larger node, distance) rows and return each `node` with its `root`.

    The root is the cluster's smallest node and has no row of its own. Each node carries the
    `height` of one merge, so the maximum height is the cluster's diameter. Distance ties are broken
    in favour of smaller roots. `max_block_pairs` does not affect the result.
    """
    pairs = materialize(pairs.toDF("a", "b", "distance"))
    components = connected_components(pairs.select("a", "b")).toDF("b", "block")
    pairs = materialize_compact(lookup_join(pairs, components, ["b"]))
    assignments = None
    while True:
        block_sizes = pairs.groupBy("block").count()
        oversized_blocks = materialize_compact(
            block_sizes.where(col("count") > max_block_pairs)
        )
        if oversized_blocks.isEmpty():
            return _reassign_roots(assignments, materialize(_merges(pairs)))
        tagged_pairs = lookup_join(pairs, oversized_blocks, ["block"], "left")
        small_block_pairs = tagged_pairs.where("count IS NULL").drop("count")
        large_block_pairs = materialize_compact(
            tagged_pairs.where("count IS NOT NULL").drop("count")
        )
        sub_block_pairs = materialize_step(
            _build_pair_blocks,
            large_block_pairs,
            max(math.isqrt(2 * max_block_pairs), 2),
        )
        merges = materialize(
            _merges(
                small_block_pairs.unionByName(sub_block_pairs, allowMissingColumns=True)
            )
        )
        assignments = _reassign_roots(assignments, merges)
        previous_pairs = pairs
        pairs = materialize_step(_contracted, large_block_pairs, merges)
        release(previous_pairs, large_block_pairs, sub_block_pairs)


def _reassign_roots(assignments: DataFrame | None, merges: DataFrame) -> DataFrame:
    """Update existing assignments to their new roots and append the new merges."""
    if assignments is None:
        return merges
    joined_df = lookup_join(
        assignments, merges.selectExpr("node root", "root new_root"), ["root"], "left"
    )
    reassigned_df = joined_df.selectExpr(
        "node", "coalesce(new_root, root) AS root", "height"
    )
    return materialize_compact(reassigned_df.union(merges))


def _join_node_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Left join each node attribute x onto both endpoints of every pair, as x_a and x_b."""
    for endpoint in "ab":
        attributes_df = nodes.toDF(
            endpoint, *(f"{name}_{endpoint}" for name in nodes.columns[1:])
        )
        pairs = lookup_join(pairs, attributes_df, [endpoint], "left")
    return pairs


def _find_nearest_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.select(
        explode(array("a", "b")).alias("node"),
        struct(*_PAIR_SORT_COLUMNS).alias("pair"),
    )
    return endpoints.groupBy("node").agg(F.min("pair").alias("nearest"))


def _build_pair_blocks(pairs: DataFrame, most_groups: int) -> DataFrame:
    """Return the pairs within each block, with each endpoint's nearest out-of-block pair."""
    node_hubs = _find_nearest_pairs(pairs).withColumn("hub", col("nearest.a"))
    block_members = top_rows_per_group(
        node_hubs, ["hub"], ["nearest", "node"], most_groups, "place"
    )
    tagged_pairs = materialize(
        _join_node_attributes(
            pairs, materialize_compact(block_members.select("node", "hub"))
        )
    )
    is_same_block = coalesce(col("hub_a") == col("hub_b"), lit(False))
    blocks = tagged_pairs.where(is_same_block).select(
        *_PAIR_SORT_COLUMNS, col("hub_a").alias("block")
    )
    return _join_node_attributes(
        blocks,
        materialize_compact(_find_nearest_pairs(tagged_pairs.where(~is_same_block))),
    )


def _contracted(pairs: DataFrame, merges: DataFrame) -> DataFrame:
    """Contract merged nodes into their roots, keeping only fully connected pairs of clusters."""
    cluster_sizes = materialize_compact(
        merges.groupBy("root").agg((count("*") + 1).alias("parts"))
    )
    a = coalesce("root_a", "a")
    b = coalesce("root_b", "b")
    cluster_pairs = (
        _join_node_attributes(pairs, merges.select("node", "root"))
        .where(a != b)
        .groupBy(least(a, b).alias("a"), greatest(a, b).alias("b"), "block")
        .agg(F.max("distance").alias("distance"), count("*").alias("found"))
    )
    pairs_with_sizes = _join_node_attributes(
        materialize(cluster_pairs), cluster_sizes
    ).fillna(1, ["parts_a", "parts_b"])
    return pairs_with_sizes.where("found = parts_a * parts_b").select(pairs.columns)


def _merges(blocks: DataFrame) -> DataFrame:
    schema = blocks.selectExpr(
        "b AS node", "a AS root", "distance AS height"
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def cluster_block(block: pa.Table) -> pa.Table:
        nearest_external_pairs = {
            node: tuple(pair.values())
            for endpoint in "ab"
            if f"nearest_{endpoint}" in block.column_names
            for node, pair in zip(
                block[endpoint].to_pylist(), block[f"nearest_{endpoint}"].to_pylist()
            )
            if pair
        }
        pairs = list(zip(*block.select(_PAIR_SORT_COLUMNS).to_pydict().values()))
        roots = {}
        rows = []
        for height, parent, node in reversed(
            list(_iter_safe_merges(pairs, nearest_external_pairs))
        ):
            roots[node] = roots.get(parent, parent)
            rows.append({"node": node, "root": roots[node], "height": height})
        return pa.Table.from_pylist(rows, arrow_schema)

    return blocks.groupBy("block").applyInArrow(cluster_block, schema)


def _iter_safe_merges(heap: list[tuple], unresolved_pairs: dict) -> Iterator[tuple]:
    """Yield pairs to merge, closest first, deferring clusters with a closer unresolved pair."""
    heapify(heap)
    adjacency = defaultdict(dict)
    for distance, a, b in heap:
        adjacency[a][b] = adjacency[b][a] = distance
    while heap:
        distance, a, b = pair = heappop(heap)
        if adjacency[a].get(b) != distance:
            continue
        nearest_pairs = [
            min(unresolved_pairs.get(endpoint, pair), pair) for endpoint in (a, b)
        ]
        if min(nearest_pairs) < pair:
            unresolved_pairs[a], unresolved_pairs[b] = nearest_pairs
            continue
        yield pair
        b_distances = adjacency.pop(b)
        for neighbour in b_distances:
            del adjacency[neighbour][b]
        for neighbour, a_distance in list(adjacency[a].items()):
            if neighbour not in b_distances:
                del adjacency[a][neighbour], adjacency[neighbour][a]
            elif b_distances[neighbour] > a_distance:
                adjacency[a][neighbour] = adjacency[neighbour][a] = b_distances[
                    neighbour
                ]
                heappush(heap, (b_distances[neighbour], *sorted((a, neighbour))))
