"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from shoptrail.llm.batches import ColumnBatch, map_batches
from shoptrail.operators.combining import skew_safe_join
from shoptrail.session import materialize

LINKS_PER_TASK = 2_000_000

_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to its ``root``, the smallest node in its component.

    Each iteration contracts the edges of each partition into stars, then repoints every edge to its root's root.
    These are the small-star and large-star steps of Kiveris et al. (2014), which converge in a few iterations.
    Edges are partitioned by their larger endpoint, so a huge component never has to fit in one partition.
    """
    endpoints = [col(name) for name in edges.columns]
    edges = edges.filter(endpoints[0] != endpoints[1]).select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = materialize(edges)
    n_partitions = max(-(-edges.count() // LINKS_PER_TASK), 1)
    while True:
        stars = materialize(
            map_batches(
                edges.repartition(n_partitions, "node"), _contract_edges, _EDGE_SCHEMA
            )
        )
        conflicts = materialize(_find_conflicting_leaves(stars))
        if not conflicts.count():
            return stars.unionByName(
                stars.select(col("root").alias("node"), "root").distinct()
            )
        joined = skew_safe_join(stars, conflicts, "root", spread_by="node", how="left")
        edges = joined.select("node", coalesce("above", "root").alias("root"))


def _find_conflicting_leaves(stars: DataFrame) -> DataFrame:
    """Return each leaf that also belongs to another star as ``root``, with its smallest parent as ``above``."""
    endpoints = stars.selectExpr("stack(2, node, root, root, NULL) AS (root, above)")
    node_stats = endpoints.groupBy("root").agg(
        F.min("above").alias("above"), count("*").alias("links")
    )
    return node_stats.filter("above IS NOT NULL AND links > 1").drop("links")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, edges = np.unique(np.hstack(edges), return_inverse=True)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
    is_leaf = parent != np.arange(len(nodes))
    yield {"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]}
