"""Connected components by alternating large-star and small-star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and a chain of length n takes about log n iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tallyforge.operators.joins import lookup_join
from tallyforge.sources.workspace import materialize_compact, release


def connected_components(df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Node IDs may be numbers or strings. Roots do not get a row of their own.
    """
    # Sort so that a retried task forms the same batches and therefore produces the same edges.
    edges_df = _links(df, *map(col, df.columns)).sortWithinPartitions("root", "node")
    edges_df = materialize_compact(
        edges_df.mapInArrow(_contract_edges_per_batch, edges_df.schema).distinct()
    )
    node = col("node")
    root = col("root")
    min_neighbour = col("least")
    while True:
        symmetric_df = edges_df.unionByName(
            edges_df.select(root.alias("node"), node.alias("root"))
        )
        neighbours_df = symmetric_df.groupBy("node").agg(
            F.min("root").alias("least"), count("*").alias("degree")
        )
        # In a star forest, a node with a smaller neighbour has no other neighbours.
        unconverged_df = neighbours_df.filter(
            (min_neighbour < node) & (col("degree") > 1)
        )
        if unconverged_df.isEmpty():
            return edges_df

        # Large-star: reconnect each unconverged node's larger neighbours to its smallest one.
        new_roots_df = materialize_compact(
            unconverged_df.select(node.alias("root"), min_neighbour)
        )
        with_new_roots_df = lookup_join(edges_df, new_roots_df, ["root"], "left")
        large_star_df = materialize_compact(
            _links(with_new_roots_df, node, coalesce(min_neighbour, root))
        )
        release(edges_df, new_roots_df)

        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours_df = large_star_df.groupBy("node").agg(
            F.min("root").alias("least")
        )
        with_min_df = lookup_join(large_star_df, min_neighbours_df, ["node"])
        source_node = when(root == min_neighbour, node).otherwise(root)
        edges_df = materialize_compact(_links(with_min_df, source_node, min_neighbour))
        release(large_star_df)


def _links(df: DataFrame, a: Column, b: Column) -> DataFrame:
    """Return distinct edges between `a` and `b`, directed larger to smaller, without self-loops."""
    edges_df = df.filter(a != b).select(
        greatest(a, b).alias("node"), least(a, b).alias("root")
    )
    return edges_df.distinct()


def _contract_edges_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract the components within each batch to cut the edge count of dense clusters early."""
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns)
        nodes = endpoints.unique().sort()
        edge_idx = pc.index_in(endpoints, value_set=nodes).to_numpy().reshape(2, -1)
        roots = np.arange(len(nodes))
        while (roots[edge_idx[0]] != roots[edge_idx[1]]).any():
            np.minimum.at(
                roots, roots[edge_idx].max(axis=0), roots[edge_idx].min(axis=0)
            )
            roots = roots[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(non_roots), nodes.take(roots[non_roots])], batch.schema
        )
