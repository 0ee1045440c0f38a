"""Tests for model training and scoring, checked against a reference Newton solver and by holdout accuracy."""

import json
import random

import numpy
import pytest
from pyspark.sql import functions as F

from holdfast.models import forest
from holdfast.models.base import TrainingSet
from holdfast.models.forest import ForestShape, fit_forest
from holdfast.models.logistic import fit_logistic
from holdfast.models.scaling import fit_scaler
from holdfast.operators.evaluation import compute_model_metrics
from holdfast.plans import scoring
from holdfast.schemas import DOUBLE, INT, MODEL_FEATURES, STRING
from holdfast.storage.workspace import Workspace
from holdfast.streaming.customers import stream_score_customers
from tests.support import index_by, create_df, values

FEATURE_COLUMNS = list(MODEL_FEATURES)
PARAM_GRID = [ForestShape(trees=20, max_depth=0), ForestShape(trees=20, max_depth=4)]


def fit_logistic_newton(features, labels):
    """Fit L2-regularised logistic regression with Newton's method and return the weights, intercept last.

    Minimises the summed log loss plus half the sum of squared feature weights. The intercept is not penalised.
    """
    design = numpy.column_stack([features, numpy.ones(len(features))])
    penalty = numpy.diag([1.0] * (design.shape[1] - 1) + [0.0])
    weights = numpy.zeros(design.shape[1])
    for _ in range(30):
        probs = predict_probabilities(features, weights)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + penalty
        weights -= numpy.linalg.solve(
            hessian, design.T @ (probs - numpy.asarray(labels)) + penalty @ weights
        )
    return weights


def predict_probabilities(features, weights):
    return 1 / (1 + numpy.exp(-(numpy.asarray(features) @ weights[:-1] + weights[-1])))


def to_pandas_by_id(df):
    """Convert to a pandas DataFrame indexed and sorted by customer ID."""
    return (
        df.toArrow()
        .to_pandas()
        .fillna({"customer_id": "no id"})
        .set_index("customer_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Workspace(spark, str(tmp_path_factory.mktemp("models")))


@pytest.mark.parametrize(
    "ages",
    [[30, 50], [40] * 9, [20, 21, 22, 70, 71, 72], [*range(20, 80), 10**9]],
    ids=["two rows", "constant", "separable", "one huge outlier"],
)
def test_fit_logistic_handles_collinear_and_constant_features(spark, ages):
    rows = [
        (str(index), age, 2.0 * age, 1.0, int(index >= len(ages) // 2))
        for index, age in enumerate(ages)
    ]
    train_df = create_df(
        spark,
        rows,
        customer_id=STRING,
        age=DOUBLE,
        income=DOUBLE,
        num_products=DOUBLE,
        churn=INT,
    )
    scaler = fit_scaler(train_df)
    model = fit_logistic(TrainingSet(train_df, len(rows), scaler))
    scaled_pdf = to_pandas_by_id(scaler.apply(train_df))
    expected = fit_logistic_newton(scaled_pdf[scaler.names], scaled_pdf.churn)
    assert list(model.coefficients.values()) == pytest.approx(expected, abs=1e-4)
    assert model.coefficients["num_products"] == 0


def test_fit_forest_scans_training_data_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(age):
        read_count.add(1)
        return age

    rows = [(str(index), float(index), int(index >= 100)) for index in range(200)]
    train_df = create_df(spark, rows, customer_id=STRING, age=DOUBLE, churn=INT)
    instrumented_df = train_df.withColumn("age", F.udf(count_read, DOUBLE)("age"))
    fit_forest(
        TrainingSet(instrumented_df, len(rows), fit_scaler(train_df)), ForestShape(2, 2)
    )
    assert read_count.value == len(rows)
