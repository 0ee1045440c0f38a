"""Data versioning jobs for all deployments. The stored manifest is seeded from ``data_versions`` on first use."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import versions
from holdfast.operators.versions import DAILY_DESCRIPTION, MAX_RETAINED_VERSIONS
from holdfast.plans import stages
from holdfast.settings import DEFAULT_RUN_TIME, run_id
from holdfast.sources.tables import read_table, read_tables
from holdfast.storage.workspace import Workspace


def version_create(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    description: str = DAILY_DESCRIPTION,
) -> DataFrame:
    """Record a new current version for each flow from its latest raw files, and return the files it references.

    Idempotent: rerunning with the same ``run_time`` adds no versions.
    """
    manifest = Workspace(spark, output_dir).manifest
    manifest.adopt(read_table(spark, data_dir, "data_versions"))
    flows_df, raw_files_df = read_tables(spark, data_dir, "flows", "raw_files")
    new_versions_df = versions.build_versions_from_latest_files(
        flows_df, raw_files_df, run_time, description
    )
    added_df = manifest.add(new_versions_df, f"files_{run_id(run_time)}")
    history_df = manifest.read().filter(
        F.col("version_no") < added_df.agg(F.min("version_no")).first()[0]
    )
    previous_df = versions.get_current_versions(history_df).selectExpr(
        "flow_id", "version_id as previous_version"
    )
    return added_df.join(previous_df, "flow_id", "left").selectExpr(
        "flow_id",
        "version_id",
        "description",
        "previous_version",
        "inline_outer(files) as (entity, path, size)",
    )


def version_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep: int = MAX_RETAINED_VERSIONS,
) -> DataFrame:
    """Prune the stored manifest to the latest ``keep`` versions per flow and return them. No data files are deleted."""
    workspace = Workspace(spark, output_dir)
    retained_df = workspace.manifest.trim(keep, _read_versions(workspace, data_dir))
    summary_df = retained_df.selectExpr(
        "version_no",
        "flow_id",
        "version_id",
        "created_at",
        "bigint(size(files)) as file_count",
    )
    return versions.get_latest_versions(summary_df, keep, rank="age").selectExpr(
        *summary_df.columns, "age = 1 as is_current"
    )


def versioning_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Report each flow's five latest versions, then prune the manifest to the latest ten per flow."""
    workspace = Workspace(spark, output_dir)
    return stages.summarise_versions(
        workspace, _read_versions(workspace, data_dir), run_time
    )


def version_file_audit(
    spark: SparkSession, data_dir: str, keep: int = MAX_RETAINED_VERSIONS
) -> DataFrame:
    """Audit raw files against the retained versions, flagging missing files, size changes and unreferenced files."""
    versions_df, raw_files_df = read_tables(
        spark, data_dir, "data_versions", "raw_files"
    )
    return versions.audit_files(
        versions.get_latest_versions(versions_df, keep), raw_files_df
    )


def _read_versions(workspace: Workspace, data_dir: str) -> DataFrame:
    manifest_table = workspace.manifest.table
    return (
        manifest_table.read()
        if manifest_table.exists()
        else read_table(workspace.spark, data_dir, "data_versions")
    )
