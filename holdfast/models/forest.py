"""Random forest churn model, trained and scored with Spark ML."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.base import (
    FEATURES_COL,
    LABEL_COL,
    ChurnModel,
    TrainingSet,
    build_feature_vector,
)
from holdfast.models.scaling import Scaler
from holdfast.runtime import cached
from holdfast.settings import SEED

MIN_TASK_ROWS = 2_000

_PROBABILITY_COL = "_probabilities"


@dataclass(frozen=True)
class ForestShape:
    """Random forest hyperparameters. Depth and leaf size limits bound the model size for any amount of training data.

    With 20,000 customers, validation performance plateaus at the default depth. Spark ML allows a depth of up to 30.
    """

    trees: int = 100
    max_depth: int = 12
    min_leaf_size: int = 10


DEFAULT_FOREST_PARAMS = ForestShape()


@dataclass(frozen=True)
class ForestModel(ChurnModel):
    """A fitted random forest. A row's probability is the mean churn rate of the leaves it falls into."""

    name = "random_forest"
    forest: RandomForestClassificationModel

    def with_probability(self, features: DataFrame, output_col: str) -> DataFrame:
        predictions = self.forest.transform(
            features.select("*", build_feature_vector(self.scaler))
        )
        return predictions.withColumn(
            output_col, vector_to_array(F.col(_PROBABILITY_COL))[1]
        ).drop(FEATURES_COL, _PROBABILITY_COL)

    @property
    def shape(self) -> ForestShape:
        return ForestShape(
            self.forest.getNumTrees,
            self.forest.getMaxDepth(),
            self.forest.getMinInstancesPerNode(),
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return the impurity-based feature importances in descending order."""
        feature_importances = zip(
            self.scaler.names, self.forest.featureImportances.toArray().tolist()
        )
        return sorted(feature_importances, key=lambda item: (-item[1], item[0]))

    def save(self, spark: SparkSession, path: str) -> None:
        self.forest.write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, scaler: Scaler) -> Self:
        return cls(
            scaler, RandomForestClassificationModel.read().session(spark).load(path)
        )


def fit_forest(
    training_set: TrainingSet, params: ForestShape = DEFAULT_FOREST_PARAMS
) -> ForestModel:
    """Train a random forest that considers ``sqrt(n_features)`` features at each split."""
    estimator = RandomForestClassifier(
        featuresCol=FEATURES_COL,
        labelCol=LABEL_COL,
        probabilityCol=_PROBABILITY_COL,
        predictionCol="",
        rawPredictionCol="",
        numTrees=params.trees,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_leaf_size,
        featureSubsetStrategy="sqrt",
        seed=SEED,
        # Cache each row's node in every tree to avoid traversing from the root at each level.
        cacheNodeIds=True,
    )
    # Bootstrap sampling depends on partitioning and row order, so make both independent of the storage layout.
    num_partitions = training_set.tasks(MIN_TASK_ROWS)
    partitioned = training_set.rows.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    # Spark ML plans its input four times; without caching, each plan would read and shuffle all rows again.
    with cached(replace(training_set, rows=partitioned).vectors()) as vectors:
        return ForestModel(training_set.scaler, estimator.fit(vectors))
