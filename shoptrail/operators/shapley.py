"""Exact per-buyer SHAP values for a random forest's cluster probabilities.

A split on a feature outside the coalition averages its branches by their training weights
(Lundberg, Erion and Lee, 2018). The forest's thresholds divide the feature space into a
finite grid, and all buyers in a grid cell have the same SHAP values. Values are therefore
computed once per distinct cell and joined back to the buyers, so the cost of the
expensive step is bounded by the number of cells rather than the number of buyers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    lit,
    posexplode,
    size,
)

from shoptrail.functions.literals import array_literal
from shoptrail.functions.matrices import from_matrix, iter_slices, to_matrix
from shoptrail.operators.combining import skew_safe_join
from shoptrail.operators.forest import Forest, TreeNode
from shoptrail.operators.scaling import FEATURES
from shoptrail.session import materialize

_CELL_BATCH_SIZE = 64

# Building a tree's lookup table costs as much as explaining a thousand cells, so amortize it over many Arrow batches.
_BATCHES_PER_TABLE = 32


class TreeLeaves(NamedTuple):
    """Leaf data for a single tree, as arrays with one row per leaf.

    Attributes:
        first, last: Per feature, the inclusive range of bin indices that reaches the leaf.
        share: Per feature, the fraction of training weight that its splits route to the leaf.
        value: Per class, the leaf's contribution to the forest's probability.
    """

    first: np.ndarray
    last: np.ndarray
    share: np.ndarray
    value: np.ndarray


class ForestExplainer:
    """Computes SHAP values for a forest's buyers, once per distinct grid cell."""

    def __init__(self, forest: Forest) -> None:
        nodes = forest.nodes()
        grid = [
            sorted({node.threshold for node in nodes if node.feature == axis})
            for axis in range(len(FEATURES))
        ]
        nodes_by_tree: dict[int, dict[int, TreeNode]] = defaultdict(dict)
        for node in nodes:
            nodes_by_tree[node.tree][node.id] = node
        trees = [
            _extract_leaves(nodes_by_tree[tree_id], grid, len(nodes_by_tree))
            for tree_id in sorted(nodes_by_tree)
        ]
        base_values = sum(
            (tree.share.prod(axis=1) @ tree.value for tree in trees),
            np.zeros(len(forest.clusters)),
        )
        self._forest = forest
        self._base_values = array_literal(base_values.tolist(), "double")
        self._cell = array(
            *(_bin_index(axis, thresholds) for axis, thresholds in enumerate(grid))
        ).alias("cell")

        def explain_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_TABLE)):
                cells = to_matrix(batch["cell"])
                values = sum(_tree_shap_values(tree, cells) for tree in trees)
                yield batch.append_column(
                    "shap", from_matrix(values.reshape(len(cells), -1))
                )

        # The cell data is small but CPU-intensive to process, so repartition explicitly to use all cores.
        num_cores = forest.buyers.sparkSession.sparkContext.defaultParallelism
        cells = forest.buyers.groupBy(self._cell).count().repartition(num_cores)
        self._cells = materialize(
            cells.mapInArrow(
                explain_cells, "cell array<int>, count long, shap array<double>"
            )
        )

    def values(self) -> DataFrame:
        """Return one row per buyer, cluster and feature. base_value plus the six SHAP values equals probability."""
        feature_values = array(*(col(name).cast("double") for name in FEATURES))
        exploded = self._buyers().select(
            "user_id",
            "probabilities",
            feature_values.alias("values"),
            posexplode("shap").alias("place", "shap"),
        )
        return exploded.select(
            "user_id",
            *_cluster_and_feature(self._forest),
            col("values")[_feature_index()].alias("feature_value"),
            "shap",
            self._base_values[_class_index()].alias("base_value"),
            col("probabilities")[_class_index()].alias("probability"),
        )

    def for_own_cluster(self) -> DataFrame:
        """Return buyers with the probability, base_value and six SHAP values (shap) for their assigned cluster."""
        class_idx = (
            array_position(
                array_literal(self._forest.clusters, "int"), col("cluster_no")
            ).cast("int")
            - 1
        )
        explanation_cols = {
            "probability": col("probabilities")[class_idx],
            "base_value": self._base_values[class_idx],
            "shap": F.slice("shap", class_idx * len(FEATURES) + 1, len(FEATURES)),
        }
        return self._buyers().withColumns(explanation_cols).drop("probabilities")

    def importance(self) -> DataFrame:
        """Return the mean absolute SHAP value over all buyers, per cluster and feature."""
        importance = (
            self._cells.select("count", posexplode("shap").alias("place", "shap"))
            .groupBy("place")
            .agg(
                (F.sum(F.abs("shap") * col("count")) / F.sum("count")).alias(
                    "mean_abs_shap"
                )
            )
            .select(*_cluster_and_feature(self._forest), "mean_abs_shap")
        )
        clusters = self._forest.buyers.groupBy("cluster_no").agg(
            F.min("cluster_label").alias("cluster_label"), count("*").alias("customers")
        )
        return importance.join(clusters, "cluster_no").select(
            "cluster_no", "feature", "cluster_label", "customers", "mean_abs_shap"
        )

    def _buyers(self) -> DataFrame:
        """Return the scored buyers with a flattened ``shap`` array, ordered by class and then feature."""
        binned = self._forest.scored().select("*", self._cell)
        return skew_safe_join(
            binned, self._cells.drop("count"), "cell", spread_by="user_id"
        ).drop("cell")


def shap_values(forest: Forest) -> DataFrame:
    """See ``ForestExplainer.values``."""
    return ForestExplainer(forest).values()


def feature_importance(forest: Forest) -> DataFrame:
    """See ``ForestExplainer.importance``."""
    return ForestExplainer(forest).importance()


def _bin_index(axis: int, thresholds: Sequence[float]) -> Column:
    value = col("point")[axis]
    return size(
        F.filter(
            array_literal(thresholds, "double"), lambda threshold: threshold < value
        )
    )


def _extract_leaves(
    nodes: Mapping[int, TreeNode], grid: Sequence[list[float]], num_trees: int
) -> TreeLeaves:
    leaves = []

    def traverse(
        node: TreeNode, first: list[int], last: list[int], share: list[float]
    ) -> None:
        node_weight = sum(node.class_weights)
        if node.left < 0:
            leaves.append(
                (
                    first,
                    last,
                    share,
                    [
                        weight / (node_weight * num_trees)
                        for weight in node.class_weights
                    ],
                )
            )
            return
        axis = node.feature
        split = grid[node.feature].index(node.threshold)
        for child, low, high in (
            (nodes[node.left], first[axis], split),
            (nodes[node.right], split + 1, last[axis]),
        ):
            fraction = share[axis] * sum(child.class_weights) / node_weight
            traverse(
                child,
                _replace_at(first, axis, low),
                _replace_at(last, axis, high),
                _replace_at(share, axis, fraction),
            )

    traverse(
        nodes[0],
        [0] * len(grid),
        [len(thresholds) for thresholds in grid],
        [1.0] * len(grid),
    )
    return TreeLeaves(*map(np.array, zip(*leaves)))


def _replace_at(values: list, index: int, value: float) -> list:
    return [*values[:index], value, *values[index + 1 :]]


def _tree_shap_values(tree: TreeLeaves, cells: np.ndarray) -> np.ndarray:
    """Compute one tree's SHAP values, indexed by cell, class and feature.

    A leaf's contribution depends only on which of the cell's features fall within the
    leaf's ranges. That bitmask indexes a lookup table built once per tree.
    """
    lookup = _build_shap_lookup(tree.share)
    num_leaves, num_masks, num_features = lookup.shape
    bins = np.arange(cells.max() + 1)[:, None]
    feature_bits = [
        ((tree.first[:, axis] <= bins) & (bins <= tree.last[:, axis])).astype(np.uint8)
        << axis
        for axis in range(num_features)
    ]
    values = np.empty((len(cells), tree.value.shape[1], num_features))
    for chunk in iter_slices(len(cells), _CELL_BATCH_SIZE):
        bitmask = sum(
            feature_bits[axis][cells[chunk, axis]] for axis in range(num_features)
        )
        contributions = lookup.reshape(-1, num_features).take(
            np.arange(num_leaves) * num_masks + bitmask, axis=0
        )
        values[chunk] = tree.value.T @ contributions
    return values


def _build_shap_lookup(share: np.ndarray) -> np.ndarray:
    """Build a table of Shapley values for the probability of reaching a leaf, indexed by leaf, bitmask and feature.

    The value function is a product with one factor per feature: its share if absent from the
    coalition, 0 or 1 if present. Its Shapley values are integrals of a polynomial along the line
    from all absent to all present (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    num_features = share.shape[1]
    in_range = np.arange(2**num_features)[:, None] >> np.arange(num_features) & 1
    delta = in_range - share[:, None, :]
    integral = 0
    for node, weight in zip(*np.polynomial.legendre.leggauss((num_features + 1) // 2)):
        factors = share[:, None, :] + delta * ((node + 1) / 2)
        integral += (weight / 2) * factors.prod(axis=2, keepdims=True) / factors
    return delta * integral


def _class_index() -> Column:
    return (col("place") / len(FEATURES)).cast("int")


def _feature_index() -> Column:
    return col("place") % len(FEATURES)


def _cluster_and_feature(forest: Forest) -> list[Column]:
    return [
        array_literal(forest.clusters, "int")[_class_index()].alias("cluster_no"),
        lit(list(FEATURES))[_feature_index()].alias("feature"),
    ]
