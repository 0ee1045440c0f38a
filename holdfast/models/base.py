"""Shared training set and scoring and persistence interface for the churn models."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.probabilities import predicts_churn
from holdfast.models.scaling import Scaler

FEATURES_COL = "_inputs"
LABEL_COL = "churn"

# Training makes many passes, and a partition with more rows than this may not stay in memory between them.
MAX_TASK_ROWS = 250_000

# Smaller datasets are still split across up to this many tasks.
MIN_TASKS = 8


@dataclass(frozen=True)
class ChurnModel(ABC):
    """A fitted classifier and its feature scaler."""

    name: ClassVar[str]
    scaler: Scaler

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``churn_probability`` and ``prediction`` columns to a DataFrame of unscaled features."""
        scored = self.with_probability(features, "churn_probability")
        return scored.withColumn(
            "prediction", predicts_churn(F.col("churn_probability")).cast("int")
        )

    @abstractmethod
    def with_probability(self, features: DataFrame, output_col: str) -> DataFrame:
        """Add the churn probability as ``output_col`` to a DataFrame of unscaled features."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier, without its scaler, to a new directory."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str, scaler: Scaler) -> Self:
        """Load a classifier written by ``save``."""


@dataclass(frozen=True)
class TrainingSet:
    """Labelled, unscaled training rows with their row count and scaler."""

    rows: DataFrame
    count: int
    scaler: Scaler

    def vectors(self) -> DataFrame:
        """Return the label and scaled feature vector of each row."""
        # Setting the number of classes in the metadata saves Spark ML a pass over the data.
        label = (
            F.col(LABEL_COL)
            .cast("double")
            .alias(LABEL_COL, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
        )
        return self.rows.select(label, build_feature_vector(self.scaler))

    def tasks(self, min_task_rows: int) -> int:
        """Return the number of training partitions, assuming task overhead dominates below ``min_task_rows`` rows.

        This depends on the row count and never on cluster size, because random forest sampling depends on partitioning.
        """
        return max(
            min(MIN_TASKS, self.count // min_task_rows),
            math.ceil(self.count / MAX_TASK_ROWS),
            1,
        )


def build_feature_vector(scaler: Scaler) -> Column:
    """Assemble the scaled features into the vector column ``FEATURES_COL``."""
    return array_to_vector(scaler.as_array()).alias(
        FEATURES_COL, metadata={"ml_attr": {"num_attrs": len(scaler.scales)}}
    )
