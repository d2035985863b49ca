"""Latency anomaly classifier, trained using the producers' anomaly flags as labels."""

import json
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions import fields
from gaugehouse.sources.scratch import materialize
from gaugehouse.sources.storage import Location

# Each feature is ln(1 + value), quantized to this many steps per unit, or -1 if unknown.
FEATURE_STEPS = {
    fields.LATENCY: 24,
    fields.COMPLETION_TOKENS: 3,
    fields.PROMPT_TOKENS: 1,
}
THRESHOLD = 0.5


@dataclass(frozen=True)
class AnomalyModel:
    """A decision tree, or a constant anomaly rate if the training data is missing a class."""

    anomaly_share: float
    tree: DecisionTreeClassificationModel | None = None

    @classmethod
    def train(
        cls, events: DataFrame, max_depth: int = 5, seed: int = 0
    ) -> "AnomalyModel":
        """Train the model on all labelled events.

        Events with the same features and label are aggregated into one weighted example, so the
        input is scanned once and the training set does not grow with the number of events.
        """
        examples = materialize(
            events.filter(F.isnotnull(fields.ANOMALY))
            .groupBy(
                *_build_features(), F.col(fields.ANOMALY).cast("double").alias("label")
            )
            .agg(F.count("*").cast("double").alias("weight"))
        )
        anomaly_share = examples.selectExpr(
            "try_divide(sum(label * weight), sum(weight))"
        ).first()[0]
        if anomaly_share in (None, 0.0, 1.0):
            return cls(anomaly_share or 0.0)
        classifier = DecisionTreeClassifier(
            weightCol="weight",
            impurity="entropy",
            maxDepth=max_depth,
            maxBins=512,
            minWeightFractionPerNode=0.002,
            seed=seed,
        )
        feature_vector = array_to_vector(
            F.array(examples.columns[: len(FEATURE_STEPS)])
        )
        return cls(
            anomaly_share,
            classifier.fit(examples.withColumn("features", feature_vector)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyModel":
        metadata = json.loads(Location(spark, f"{path}/model.json").read_text())
        tree = (
            DecisionTreeClassificationModel.load(f"{path}/tree")
            if metadata["has_tree"]
            else None
        )
        return cls(metadata["anomaly_share"], tree)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        metadata_file = Location(spark, f"{path}/model.json")
        if metadata_file.exists():
            raise FileExistsError(f"there is a model at {path} already")
        if self.tree:
            self.tree.save(f"{path}/tree")
        metadata = {
            "anomaly_share": self.anomaly_share,
            "has_tree": self.tree is not None,
        }
        metadata_file.publish(json.dumps(metadata))

    def score(self, events: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` to a batch or stream without reading the anomaly flag."""
        if self.tree is None:
            scored_df = events.withColumn("score", F.lit(self.anomaly_share))
        else:
            features_df = events.withColumn(
                "features", array_to_vector(F.array(*_build_features()))
            )
            score = vector_to_array(F.col("probability"))[1]
            scored_df = self.tree.transform(features_df).select(
                *events.columns, score.alias("score")
            )
        return scored_df.withColumn("predicted", F.col("score") >= THRESHOLD)


def compute_classification_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with the precision, recall and F1 of ``predicted`` on labelled rows."""
    true_positives = F.count_if(F.col("label") & F.col("predicted"))
    actual_positives = F.count_if("label")
    predicted_positives = F.count_if("predicted")
    return scored_df.filter("label IS NOT NULL").agg(
        F.try_divide(true_positives, predicted_positives).alias("precision"),
        F.try_divide(true_positives, actual_positives).alias("recall"),
        F.try_divide(2 * true_positives, predicted_positives + actual_positives).alias(
            "f1"
        ),
    )


def _build_features() -> list[Column]:
    return [
        F.when(F.col(field) >= 0, F.rint(F.log1p(field) * steps))
        .otherwise(-1.0)
        .alias(field.rpartition(".")[2])
        for field, steps in FEATURE_STEPS.items()
    ]
