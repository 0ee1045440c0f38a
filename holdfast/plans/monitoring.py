"""Jobs that monitor all deployments of the daily job using their logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import health
from holdfast.plans import stages
from holdfast.settings import DEFAULT_RUN_TIME
from holdfast.sources.tables import read_table, read_tables
from holdfast.storage.workspace import Workspace


def flow_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flow's health from its last ten log entries, including flows that never ran."""
    return health.with_health(*read_tables(spark, data_dir, "flows", "stage_metrics"))


def health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flows whose recent success rate is below 80%, each with its latest failure."""
    return health.alerts(read_table(spark, data_dir, "stage_metrics"))


def health_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flow's health as of every log entry, to show when alerts started and ended."""
    return health.timeline(read_table(spark, data_dir, "stage_metrics"))


def stage_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failures across all flows by stage and error message."""
    return health.failure_causes(read_table(spark, data_dir, "stage_metrics"))


def training_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each trained model to the data version current at training time and the preceding data quality result."""
    return health.model_lineage(
        *read_tables(spark, data_dir, "stage_metrics", "data_versions")
    )


def monitoring_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Report each flow's health and recent per-stage performance, and write alerts for unhealthy flows."""
    flows_df, log_entries_df = read_tables(spark, data_dir, "flows", "stage_metrics")
    return stages.summarise_health(
        Workspace(spark, output_dir), flows_df, log_entries_df, run_time
    )


def run_summary_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Summarise each flow's current data version, best model, feature registry and health."""
    tables = read_tables(
        spark, data_dir, "flows", "data_versions", "stage_metrics", "feature_catalog"
    )
    return stages.summarise_run(Workspace(spark, output_dir), *tables, run_time)


def collect_log_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the flows' entries to the stored log, which deduplicates them and retains the latest 100 per flow."""
    return Workspace(spark, output_dir).log.append(
        read_table(spark, data_dir, "stage_metrics")
    )
