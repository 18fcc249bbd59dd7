"""Connected components in a logarithmic number of iterations, regardless of graph diameter.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Before each iteration, every task applies path compression to its
local edges, which resolves most small components without further shuffles. The edges of a
high-degree node are aggregated and joined, never collected into a list.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, posexplode, when

from erario.operators.balance import join_summary
from erario.sources.scratch import materialize

# Arrow batches per path compression chunk; about a million edges.
_BATCHES_PER_CHUNK = 100


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each chunk's edges so that every node points directly to the smallest node in its local component."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        while not np.array_equal(*(root_pairs := roots[indices.reshape(2, -1)])):
            np.minimum.at(roots, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while not np.array_equal(roots[roots], roots):
                roots = roots[roots]
        is_child = nodes[roots] != nodes
        yield pa.record_batch(
            [nodes[is_child], nodes[roots][is_child]], names=["node", "root"]
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = join_summary(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = join_summary(edges, min_neighbours, ["node"])
    return joined.select(node.alias("node"), col("smallest").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: each child has exactly one root and is not itself a root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        bool_or(col("side") == 0).alias("has_root"), count("*").alias("uses")
    )
    return degrees.filter(col("has_root") & (col("uses") > 1)).isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows, where ``root`` is the smallest node in the connected component.

    ``edges`` must have two non-null integer columns. Roots and nodes with only self-loops are omitted.
    """
    current_edges = edges.toDF("node", "root").filter(col("node") != col("root"))
    while True:
        current_edges = materialize(
            current_edges.mapInArrow(_compress_paths, current_edges.schema)
        )
        if _has_converged(current_edges):
            return current_edges
        current_edges = _small_star(_large_star(current_edges))
