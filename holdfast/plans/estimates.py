"""Approximate versions of the jobs whose exact results need multiple passes or a lot of memory."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import estimates
from holdfast.operators.cleaning import IMPUTED_COLUMNS
from holdfast.operators.evaluation import join_labels
from holdfast.operators.features import compute_customer_totals
from holdfast.sources.tables import read_table, read_tables


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median age and income of every snapshot in one pass."""
    return estimates.estimate_medians(
        read_table(spark, data_dir, "customer_snapshots"), IMPUTED_COLUMNS
    )


def approx_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag high-value customers using the approximate 80th percentile of spend."""
    extracts = read_tables(spark, data_dir, "customer_extract", "transaction_extract")
    return estimates.flag_high_value(compute_customer_totals(*extracts))


def approx_unique_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's distinct merchant category count, using constant memory per customer."""
    return estimates.estimate_distinct_merchants(
        read_table(spark, data_dir, "transaction_extract")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active customer count for each month and its trailing three-month window."""
    return estimates.estimate_active_customers(
        read_table(spark, data_dir, "transaction_extract")
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per run and model without sorting the scores."""
    return estimates.estimate_auc(
        join_labels(*read_tables(spark, data_dir, "score_history", "customer_extract"))
    )


def approx_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail durations of each stage across all flows."""
    return estimates.estimate_duration_quantiles(
        read_table(spark, data_dir, "stage_metrics")
    )
