"""Batch scoring with the saved best model, and churn risk reports built from the scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.probabilities import HIGH_RISK_THRESHOLD, MEDIUM_RISK_THRESHOLD
from holdfast.models.logistic import LogisticModel
from holdfast.models.training import TooFewLabels, empty_without_labels
from holdfast.operators import risk
from holdfast.operators.lookup import join_requests, filter_requested_rows
from holdfast.operators.ordering import get_top_two_values, filter_to_max_value
from holdfast.plans import stages
from holdfast.plans.training import latest_trained_run
from holdfast.runtime import materialize
from holdfast.schemas import BIGINT, DOUBLE, INT, SCORES_SCHEMA, STRING, schema
from holdfast.settings import DEFAULT_RUN_TIME, INFERENCE
from holdfast.sources.tables import read_table, read_tables
from holdfast.storage.workspace import Workspace

REQUESTED_SCORES_SCHEMA = schema(
    request_id=BIGINT, customer_id=STRING, churn_probability=DOUBLE, prediction=INT
)
CHURN_REASONS_SCHEMA = schema(
    customer_id=STRING,
    churn_probability=DOUBLE,
    reason_rank=INT,
    feature_name=STRING,
    feature_value=DOUBLE,
    contribution=DOUBLE,
)


@empty_without_labels(SCORES_SCHEMA)
def run_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Score every customer with the latest saved best model and write the scores under this run's ID.

    Training runs only if no run at or before ``run_time`` has saved a model.
    """
    workspace = Workspace(spark, output_dir)
    try:
        trained_run_id = latest_trained_run(workspace, data_dir, run_time)
    except TooFewLabels as exc:
        with workspace.log.stage(INFERENCE, run_time):
            raise TooFewLabels(f"Nobody was scored. {exc}") from exc
    return stages.infer(workspace, run_time, trained_run_id)


@empty_without_labels(REQUESTED_SCORES_SCHEMA)
def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Score the customers in each request using the latest stored features and model.

    An empty customer list selects all customers. Each customer is scored once, even if they appear in several requests.
    """
    workspace = Workspace(spark, output_dir)
    requests_df = read_table(spark, data_dir, "feature_requests")
    trained_run_id = latest_trained_run(workspace, data_dir, run_time)
    features_df = filter_requested_rows(
        workspace.features.history.read(trained_run_id), requests_df
    )
    scores_df = (
        workspace.models.load(trained_run_id)
        .score(features_df)
        .select("customer_id", "churn_probability", "prediction")
    )
    return workspace.table("requested_scores", REQUESTED_SCORES_SCHEMA).append(
        join_requests(materialize(scores_df), requests_df)
    )


@empty_without_labels(CHURN_REASONS_SCHEMA)
def churn_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    reasons: int = 3,
) -> DataFrame:
    """Return the top feature contributions for each at-risk customer, using the latest saved logistic model."""
    workspace = Workspace(spark, output_dir)
    trained_run_id = latest_trained_run(workspace, data_dir, run_time)
    model = workspace.models.load(trained_run_id, LogisticModel.name)
    return model.reasons(workspace.features.history.read(trained_run_id), reasons)


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores by run and model: customers scored, high-risk customers, mean probability and invalid rows."""
    return (
        read_table(spark, data_dir, "score_history")
        .groupBy("run_id", "model_name")
        .agg(*risk.score_measures())
    )


def risk_bands(
    spark: SparkSession,
    data_dir: str,
    medium: float = MEDIUM_RISK_THRESHOLD,
    high: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Add the predicted class and a risk level, based on the ``medium`` and ``high`` thresholds, to the latest scores."""
    return risk.with_risk_levels(_read_latest_scores(spark, data_dir), medium, high)


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by risk level transition between the two latest scoring runs, including unchanged levels."""
    scores_df = read_table(spark, data_dir, "score_history")
    return risk.level_changes(scores_df, *get_top_two_values(scores_df, "run_id"))


def top_risk_customers(
    spark: SparkSession, data_dir: str, calls: int = risk.CALLS_PER_LOCATION
) -> DataFrame:
    """Build the retention call list: the highest-risk non-churned customers per model and location."""
    return risk.call_list(
        _read_latest_scores(spark, data_dir),
        read_table(spark, data_dir, "customer_extract"),
        calls,
    )


def spend_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected churners and spend at risk among non-churned customers, per model and account type."""
    extracts = read_tables(spark, data_dir, "customer_extract", "transaction_extract")
    return risk.expected_losses(_read_latest_scores(spark, data_dir), *extracts)


def _read_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_to_max_value(read_table(spark, data_dir, "score_history"), "run_id")
