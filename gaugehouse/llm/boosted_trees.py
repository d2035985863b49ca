"""MLlib gradient-boosted trees, stored as plain data and evaluated as a column expression.

An MLlib model only scores rows. An expression can also score array elements, which avoids
exploding a document's candidates into rows and shuffling to regroup them.
"""

import json
import re
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugehouse.llm.corpus import bind

# A split node stores its two children's indices in the tree's node list. A leaf has only a value.
_NODE_SCHEMA = "struct<feature: int, limit: double, low: int, high: int, value: double>"
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)|Else")


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble, stored as each tree's nodes (root first) and the maximum tree depth."""

    trees: list[list[dict[str, float]]]
    depth: int

    @classmethod
    def of(cls, model: GBTClassificationModel) -> Self:
        """Extract the trees from a model fitted on continuous features."""
        fitted_trees = model.trees
        parsed_trees = map(
            _parse_nodes,
            (tree.toDebugString for tree in fitted_trees),
            model.treeWeights,
        )
        return cls(list(parsed_trees), max(tree.depth for tree in fitted_trees))

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature array, matching the MLlib model."""
        trees = F.from_json(
            F.lit(json.dumps(self.trees)), f"array<array<{_NODE_SCHEMA}>>"
        )

        def predict_tree(tree: Column, feature_values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = feature_values[node["feature"]] <= node["limit"]
                child = tree[F.when(goes_left, node["low"]).otherwise(node["high"])]
                return F.when(node["value"].isNull(), child).otherwise(node)

            return F.aggregate(F.array_repeat(F.lit(0), self.depth), tree[0], descend)[
                "value"
            ]

        def compute_margin(feature_values: Column) -> Column:
            return F.aggregate(
                trees,
                F.lit(0.0),
                lambda acc, tree: acc + predict_tree(tree, feature_values),
            )

        return 1 / (1 + F.exp(-2 * bind(features, compute_margin)))


def _parse_nodes(description: str, weight: float) -> list[dict[str, float]]:
    nodes: list[dict[str, float]] = []
    pending_splits = []
    for feature, threshold, prediction in _NODE_PATTERN.findall(description):
        if feature:
            nodes.append(
                {
                    "feature": int(feature),
                    "limit": float(threshold),
                    "low": len(nodes) + 1,
                }
            )
            pending_splits.append(nodes[-1])
        elif prediction:
            nodes.append({"value": weight * float(prediction)})
        else:
            pending_splits.pop()["high"] = len(nodes)
    return nodes
