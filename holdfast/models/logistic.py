"""Logistic regression churn model, trained with Spark ML and scored with a plain SQL expression."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.base import FEATURES_COL, LABEL_COL, ChurnModel, TrainingSet
from holdfast.models.scaling import Scaler
from holdfast.runtime import cached, create_local_df, write_parquet
from holdfast.schemas import DOUBLE, STRING, schema

INTERCEPT = "intercept"
COEFFICIENT_SCHEMA = schema(term=STRING, coefficient=DOUBLE)

MIN_TASK_ROWS = 10_000

# Principal components with an explained variance ratio at or below this are treated as numerical noise.
NOISE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LogisticModel(ChurnModel):
    """A fitted logistic regression. ``coefficients`` holds each scaled feature's weight and the ``INTERCEPT``."""

    name = "logistic_regression"
    coefficients: Mapping[str, float]

    def with_probability(self, features: DataFrame, output_col: str) -> DataFrame:
        return features.withColumn(
            output_col, F.expr(f"1 / (1 + exp(-({self._log_odds})))")
        )

    def reasons(self, features: DataFrame, top_n: int) -> DataFrame:
        """Return up to ``top_n`` features that most increase the log-odds of each customer predicted to churn.

        A feature's ``contribution`` is relative to the average customer. Only positive contributions are returned.
        """
        terms = ", ".join(
            f"struct(-({term}) as rank_key, '{name}' as name, double({name}) as value)"
            for name, term in self._contributions.items()
        )
        top_terms = f"slice(sort_array(array({terms})), 1, {top_n})"
        at_risk = self.score(features).filter("prediction = 1")
        ranked = at_risk.selectExpr(
            "customer_id",
            "churn_probability",
            f"posexplode({top_terms}) as (index, reason)",
        )
        return ranked.selectExpr(
            "customer_id",
            "churn_probability",
            "index + 1 as reason_rank",
            "reason.name as feature_name",
            "reason.value as feature_value",
            "-reason.rank_key as contribution",
        ).filter("contribution > 0")

    def objective(self, labelled: DataFrame) -> float:
        """Return the total log loss plus the L2 penalty (half the sum of the squared feature weights)."""
        margins = labelled.selectExpr(
            f"(2 * {LABEL_COL} - 1) * ({self._log_odds}) as margin"
        )
        # Numerically stable form of ln(1 + exp(-margin)) that cannot overflow.
        loss = margins.agg(
            F.expr("sum(greatest(-margin, 0) + log1p(exp(-abs(margin))))")
        ).first()[0]
        return (
            loss + sum(self.coefficients[name] ** 2 for name in self.scaler.names) / 2
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_parquet(
            create_local_df(spark, self.coefficients.items(), COEFFICIENT_SCHEMA), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, scaler: Scaler) -> Self:
        return cls(
            scaler, dict(spark.read.schema(COEFFICIENT_SCHEMA).parquet(path).collect())
        )

    @property
    def _contributions(self) -> dict[str, str]:
        return {
            scale.name: f"{self.coefficients[scale.name]!r}D * {scale.sql}"
            for scale in self.scaler.scales
        }

    @property
    def _log_odds(self) -> str:
        return " + ".join(
            [f"{self.coefficients[INTERCEPT]!r}D", *self._contributions.values()]
        )


def fit_logistic(training_set: TrainingSet) -> LogisticModel:
    """Fit an L2-regularised logistic regression, minimising total log loss plus half the sum of squared weights.

    Features such as spend and transaction count are nearly collinear, so the optimiser would need hundreds
    of iterations. Fitting on the principal components reduces this to about twenty. The loss and penalty
    are both rotation-invariant, so rotating the weights back gives the same optimum.
    """
    scaler = training_set.scaler
    # Spark minimises the mean loss, so the penalty is divided by the number of rows.
    estimator = LogisticRegression(
        labelCol=LABEL_COL,
        regParam=1 / training_set.count,
        standardization=False,
        maxIter=500,
        tol=1e-7,
    )
    with cached(
        training_set.vectors().coalesce(training_set.tasks(MIN_TASK_ROWS))
    ) as vectors:
        pca_model = PCA(
            k=len(scaler.scales), inputCol=FEATURES_COL, outputCol="rotated"
        ).fit(vectors)
        has_variance = Vectors.dense(
            pca_model.explainedVariance.toArray() > NOISE_TOLERANCE
        )
        noise_filter = ElementwiseProduct(
            scalingVec=has_variance, inputCol="rotated", outputCol="features"
        )
        lr_model = estimator.fit(noise_filter.transform(pca_model.transform(vectors)))
    weights = pca_model.pc.toArray() @ lr_model.coefficients.toArray()
    coefficients = {
        scale.name: float(weight) if scale.deviation else 0.0
        for scale, weight in zip(scaler.scales, weights)
    }
    return LogisticModel(scaler, coefficients | {INTERCEPT: lr_model.intercept})
