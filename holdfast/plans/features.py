"""Jobs that build the customer feature table, its intermediate aggregates and derived reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import activity, features, spending
from holdfast.runtime import materialize
from holdfast.settings import DEFAULT_RUN_TIME
from holdfast.sources.extracts import read_extracts
from holdfast.sources.tables import read_table, read_tables


def transaction_recency(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Parse each transaction's date and compute its age in whole days as of the run time."""
    recency_df = activity.with_recency(
        read_table(spark, data_dir, "transaction_extract"), run_time
    )
    return recency_df.select(
        "transaction_id",
        "customer_id",
        "transaction_at",
        "date_status",
        "days_since_transaction",
    )


def transaction_features(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Aggregate transactions per customer: spend statistics, recency, most frequent type and distinct merchants."""
    return spending.summarise_transactions(
        read_table(spark, data_dir, "transaction_extract"), run_time
    )


def support_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate support tickets per customer: count, average resolution time and average satisfaction."""
    return activity.summarise_tickets(read_table(spark, data_dir, "support_extract"))


def feature_table(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the 28-column customer feature table from the three extracts."""
    return features.build_features(*read_extracts(spark, data_dir), run_time).rows


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose total spend is above the exact 80th percentile."""
    extracts = read_tables(spark, data_dir, "customer_extract", "transaction_extract")
    totals_df = materialize(features.compute_customer_totals(*extracts))
    cutoff = F.lit(features.high_value_cutoff(totals_df)).cast("double")
    return totals_df.withColumn("cutoff", cutoff).filter("total_amount > cutoff")


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and spend by account type, location and each of the three segment flags."""
    return features.compute_segment_churn(
        features.build_segment_features(*read_extracts(spark, data_dir))
    )
