"""Prepare model inputs from the feature table: cast to double, fill nulls and standardise."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.runtime import create_local_df, write_parquet
from holdfast.schemas import DOUBLE, INT, MODEL_FEATURES, STRING, schema

# A saved scaler has one row per model feature, in feature vector order.
SCALER_SCHEMA = schema(
    position=INT, feature_name=STRING, mean_value=DOUBLE, std_value=DOUBLE
)


class FeatureScale(NamedTuple):
    """A feature's mean and standard deviation, and the SQL expression for its z-score."""

    name: str
    mean: float
    deviation: float

    @property
    def sql(self) -> str:
        if not self.deviation:
            return "0D"
        return f"({_fill_null_expr(self.name)} - double('{self.mean!r}')) / double('{self.deviation!r}')"


@dataclass(frozen=True)
class Scaler:
    """Standardises features to z-scores, mapping constant features to 0.

    Uses the population standard deviation, whereas Spark's ``StandardScaler`` uses the sample standard deviation.
    """

    scales: Sequence[FeatureScale]

    @property
    def names(self) -> list[str]:
        return [scale.name for scale in self.scales]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score, filling nulls with 0 before scaling."""
        return df.withColumns({scale.name: F.expr(scale.sql) for scale in self.scales})

    def as_array(self) -> Column:
        """Return the scaled features as an array column, in feature vector order."""
        return F.expr(f"array({', '.join(scale.sql for scale in self.scales)})")

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(position, *scale) for position, scale in enumerate(self.scales)]
        write_parquet(create_local_df(spark, rows, SCALER_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            tuple(
                FeatureScale(*scale)
                for _, *scale in sorted(
                    spark.read.schema(SCALER_SCHEMA).parquet(path).collect()
                )
            )
        )


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the model features present in ``df``, in feature vector order."""
    return [name for name in MODEL_FEATURES if name in df.columns]


def build_labelled_matrix(features: DataFrame) -> DataFrame:
    """Select the id, null-filled model features and label of each customer with a known churn outcome."""
    feature_exprs = [
        f"{_fill_null_expr(name)} as {name}" for name in get_feature_names(features)
    ]
    return features.filter("churn in (0, 1)").selectExpr(
        "customer_id", *feature_exprs, "int(churn) as churn"
    )


def describe_features(matrix: DataFrame) -> DataFrame:
    """Compute each feature's mean, population standard deviation, range and correlation with churn."""
    names = get_feature_names(matrix)
    stats = (
        matrix.select("churn", F.posexplode(F.array(*names)).alias("position", "value"))
        .groupBy("position")
        .agg(
            F.expr("count(*) as row_count"),
            F.expr("avg(value) as mean_value"),
            F.expr("if(min(value) = max(value), 0, stddev_pop(value)) as std_value"),
            F.expr("min(value) as min_value"),
            F.expr("max(value) as max_value"),
            F.expr("covar_pop(value, churn) as covariance"),
            F.expr("avg(churn) as churn_rate"),
        )
    )
    return stats.selectExpr(
        f"array({', '.join(map(repr, names))})[position] as feature_name",
        "row_count",
        "mean_value",
        "std_value",
        "min_value",
        "max_value",
        "try_divide(covariance, std_value * sqrt(churn_rate * (1 - churn_rate))) as churn_correlation",
    )


def fit_scaler(matrix: DataFrame) -> Scaler:
    """Fit a scaler on all rows of the matrix. If it is empty, every feature is treated as constant."""
    names = get_feature_names(matrix)
    stats_template = (
        "struct(nvl(avg({0}), 0), if(min({0}) < max({0}), stddev_pop({0}), 0))"
    )
    [stats_row] = matrix.selectExpr(*map(stats_template.format, names)).collect()
    return Scaler(
        tuple(FeatureScale(name, *stats) for name, stats in zip(names, stats_row))
    )


def _fill_null_expr(name: str) -> str:
    return f"coalesce(double({name}), 0)"
