"""Data versioning: file manifests, version retention, and audits of the referenced files."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_literal
from holdfast.operators.ordering import top_n_per_group
from holdfast.schemas import ENTITIES
from holdfast.settings import version_id

# Number of most recent versions per flow to retain in the manifest and to show in the report.
MAX_RETAINED_VERSIONS = 10
MAX_REPORTED_VERSIONS = 5

BYTES_PER_MB = 1024 * 1024

# Description of the version recorded by an ingestion run.
DAILY_DESCRIPTION = "Daily data ingestion completed"

_RAW_FILE_PATTERN = (
    rf"\Adata/raw/({'|'.join(entity.name for entity in ENTITIES)})/[^/]*\.csv\z"
)


def get_latest_versions(
    versions: DataFrame, n: int, rank: str | None = None
) -> DataFrame:
    """Return the latest ``n`` versions per flow. ``rank`` names an optional rank column, where 1 is the current one."""
    return top_n_per_group(versions, ["flow_id"], [F.desc("version_no")], n, rank)


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each flow."""
    return get_latest_versions(versions, 1)


def count_versions(versions: DataFrame, count_col: str) -> DataFrame:
    """Return the number of versions per flow in ``count_col``."""
    return versions.groupBy("flow_id").agg(F.count("*").alias(count_col))


def build_versions_from_latest_files(
    flows: DataFrame, raw_files: DataFrame, run_time: datetime, description: str
) -> DataFrame:
    """Build a new version for each flow, referencing the latest CSV file of each entity that has one."""
    entity_files = raw_files.withColumn(
        "type", F.regexp_extract("path", _RAW_FILE_PATTERN, 1)
    ).filter("type != ''")
    latest_files = top_n_per_group(
        entity_files, ["flow_id", "type"], [F.desc("created_at"), F.desc("path")]
    )
    file_exprs = ", ".join(
        f"max(if(type = '{entity.name}', struct(type, path, size), null))"
        for entity in ENTITIES
    )
    files_by_flow = latest_files.groupBy("flow_id").agg(
        F.expr(f"array({file_exprs}) as files")
    )
    return flows.join(files_by_flow, "flow_id", "left").select(
        "flow_id",
        F.lit(version_id(run_time)).alias("version_id"),
        timestamp_literal(run_time).alias("created_at"),
        F.lit(description).alias("description"),
        F.expr("coalesce(array_compact(files), array()) as files"),
    )


def with_file_totals(versions: DataFrame) -> DataFrame:
    """Add each version's file count and total size in megabytes."""
    total_bytes_expr = (
        "aggregate(files, 0D, (bytes, file) -> bytes + coalesce(file.size, 0))"
    )
    return versions.selectExpr(
        "*",
        "bigint(size(files)) as file_count",
        f"{total_bytes_expr} / {BYTES_PER_MB} as total_mb",
    )


def build_version_report(
    versions: DataFrame, n: int = MAX_REPORTED_VERSIONS
) -> DataFrame:
    """Return the latest ``n`` versions per flow with file totals, the current version ID and the total version count."""
    current_version = F.first("version_id").over(
        Window.partitionBy("flow_id").orderBy(F.desc("version_no"))
    )
    recent_versions = get_latest_versions(
        with_file_totals(versions).drop("files"), n
    ).withColumn("current_version", current_version)
    return recent_versions.join(
        count_versions(versions, "total_versions"), "flow_id"
    ).select(*recent_versions.columns, "total_versions")


def audit_files(versions: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Reconcile referenced files with existing ones, marking each 'missing', 'unreferenced', 'size_changed' or 'ok'."""
    referenced_files = (
        versions.selectExpr("flow_id", "version_no", "inline(files)")
        .filter("path is not null")
        .groupBy("flow_id", "path", "version_no")
        .agg(F.max("size").alias("size"))
        .groupBy("flow_id", "path")
        .agg(
            F.expr("count(*) as versions"),
            F.expr("max_by(size, version_no) as recorded_size"),
        )
    )
    status_expr = """case when size is null then 'missing'
        when versions is null then 'unreferenced'
        when recorded_size != size then 'size_changed' else 'ok' end"""
    return referenced_files.join(raw_files, ["flow_id", "path"], "full").selectExpr(
        "flow_id",
        "path",
        "coalesce(versions, 0) as version_count",
        "recorded_size",
        "size as actual_size",
        f"{status_expr} as status",
    )
