"""Random forest surrogate model used to explain the cluster labels."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, element_at

from shoptrail.functions.literals import array_literal
from shoptrail.operators.scaling import with_feature_vector
from shoptrail.session import materialize, new_scratch_path, spread
from shoptrail.settings import SEED

NUM_TREES = 50
MAX_DEPTH = 10

# Limits the number of candidate split thresholds per feature.
_MAX_BINS = 32


class TreeNode(NamedTuple):
    """A decision tree node. Values <= ``threshold`` go left; leaves have negative child ids."""

    tree: int
    id: int
    left: int
    right: int
    feature: int
    threshold: float | None
    class_weights: list[float]


@dataclass(frozen=True)
class Forest:
    """A fitted random forest and its training data.

    Attributes:
        model: The fitted model, or None if the training set was empty.
        clusters: The cluster_no of each model class, in ascending order.
        buyers: The training rows with their standardized feature vector, ``point``.
    """

    model: RandomForestClassificationModel | None
    clusters: list[int]
    buyers: DataFrame

    def scored(self) -> DataFrame:
        """Return the buyers with a ``probabilities`` array aligned with ``clusters``."""
        if self.model is None:
            return self.buyers.withColumn("probabilities", array_literal([], "double"))
        scored = self.model.transform(
            self.buyers.withColumn("features", array_to_vector("point"))
        )
        probabilities = F.slice(vector_to_array("probability"), 1, len(self.clusters))
        return scored.select(*self.buyers.columns, probabilities.alias("probabilities"))

    def predictions(self) -> DataFrame:
        """Return each buyer's assigned cluster, predicted cluster and prediction probability."""
        max_probability = array_max("probabilities")
        max_position = array_position("probabilities", max_probability).cast("int")
        return self.scored().select(
            "user_id",
            "cluster_no",
            element_at(array_literal(self.clusters, "int"), max_position).alias(
                "predicted_cluster_no"
            ),
            max_probability.alias("probability"),
        )

    def nodes(self) -> list[TreeNode]:
        """Collect the nodes of all trees. The maximum depth bounds the result size.

        The Python API does not expose nodes, so they are read from the saved model's Parquet
        files. Trees with an empty bootstrap sample do not vote and are excluded.
        """
        if self.model is None:
            return []
        spark = self.buyers.sparkSession
        model_path = new_scratch_path(spark, "forest")
        self.model.save(model_path)
        nodes = spark.read.parquet(f"{model_path}/data").selectExpr(
            "treeID AS tree",
            "nodeData.id AS id",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.split.featureIndex AS feature",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
            f"slice(nodeData.impurityStats, 1, {len(self.clusters)}) AS class_weights",
        )
        non_empty_nodes = nodes.filter(array_max("class_weights") > 0).toArrow()
        return [TreeNode(**fields) for fields in non_empty_nodes.to_pylist()]


def fit_forest(
    labeled_df: DataFrame,
    trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> Forest:
    """Train a random forest on rows of user_id, the six features and cluster_no, with no holdout set."""
    buyers = with_feature_vector(spread(materialize(labeled_df), "user_id"))
    clusters = sorted(
        row.cluster_no for row in buyers.select("cluster_no").distinct().collect()
    )
    if not clusters:
        return Forest(None, clusters, buyers)
    # A binary model serializes its SparkSession into every task, which fails once the session has
    # used an Observation. Declaring an unused third class avoids this without affecting results.
    num_classes = max(len(clusters), 3)
    class_index = (
        array_position(array_literal(clusters, "int"), col("cluster_no")) - 1.0
    )
    label = class_index.alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )
    training_df = buyers.select(array_to_vector("point").alias("features"), label)
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, maxBins=_MAX_BINS, seed=seed
    )
    return Forest(classifier.fit(training_df), clusters, buyers)
