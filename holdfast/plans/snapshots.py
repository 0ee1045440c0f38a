"""Jobs over the daily customer snapshots: latest state, SCD Type 2 history, diffs and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import snapshots
from holdfast.operators.ordering import get_top_two_values, filter_to_max_value
from holdfast.sources.tables import read_table
from holdfast.storage.workspace import Workspace


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest landed customer snapshot."""
    return filter_to_max_value(
        read_table(spark, data_dir, "customer_snapshots"), "snapshot_id"
    )


def update_customer_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the snapshots into the customer master table, which holds the latest record of every customer ever seen."""
    return Workspace(spark, output_dir).customer_master.merge(
        read_table(spark, data_dir, "customer_snapshots")
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the snapshots, with a validity period for each version of a customer."""
    return snapshots.build_scd2_history(
        read_table(spark, data_dir, "customer_snapshots")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers added, removed or changed between the two latest snapshots."""
    snapshots_df = read_table(spark, data_dir, "customer_snapshots")
    return snapshots.diff_snapshots(
        snapshots_df, *get_top_two_values(snapshots_df, "snapshot_id")
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of age, income and tenure against the earliest snapshot."""
    snapshots_df = read_table(spark, data_dir, "customer_snapshots")
    return snapshots.compute_population_drift(
        snapshots_df, snapshots_df.agg(F.min("snapshot_id")).first()[0]
    )
