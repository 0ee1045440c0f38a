"""Readers for the JSON logs, manifests and registries written by single-node deployments.

Each deployment has its own directory, named after its flow ID. The readers combine the documents of all
deployments into the input tables of the monitoring and versioning jobs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.ordering import with_row_index

# A field declared as a string that contains an object is read as a JSON string.
_LOG_DDL = """pipeline_runs array<struct<
    timestamp: timestamp_ntz, stage: string, duration_seconds: double, status: string, additional_info: string>>"""
_MANIFEST_DDL = """versions array<struct<
    version_id: string, timestamp: timestamp_ntz, description: string,
    files: array<struct<type: string, path: string, size: bigint>>>>"""
_REGISTRY_DDL = """features map<string, struct<description: string, type: string>>,
    version string, created_date timestamp_ntz"""


def read_log_documents(spark: SparkSession, base_dir: str, file_name: str) -> DataFrame:
    """Read the logs at ``<base_dir>/<flow_id>/<file_name>`` as ``stage_metrics``. Corrupt logs yield no rows."""
    return _read_document_items(spark, base_dir, file_name, _LOG_DDL).selectExpr(
        "number as entry_id",
        "flow_id",
        "item.timestamp as logged_at",
        "item.stage",
        "item.duration_seconds",
        "item.status",
        "coalesce(item.additional_info, '{}') as additional_info",
    )


def read_manifest_documents(
    spark: SparkSession, base_dir: str, file_name: str
) -> DataFrame:
    """Read the manifests at ``<base_dir>/<flow_id>/<file_name>`` as ``data_versions``."""
    return _read_document_items(spark, base_dir, file_name, _MANIFEST_DDL).selectExpr(
        "number as version_no",
        "flow_id",
        "item.version_id",
        "item.timestamp as created_at",
        "item.description",
        "item.files",
    )


def read_registry_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature registry as ``feature_catalog``."""
    registry_df = spark.read.json(path, _REGISTRY_DDL, multiLine=True, mode="FAILFAST")
    return registry_df.selectExpr(
        "explode(features)", "version", "created_date"
    ).selectExpr(
        "key as feature_name",
        "value.description",
        "value.type as feature_type",
        "version as registry_version",
        "created_date as created_at",
    )


def _read_document_items(
    spark: SparkSession, base_dir: str, file_name: str, schema_ddl: str
) -> DataFrame:
    """Explode each document's top-level array and number the items from 1, ordered by flow ID and position."""
    documents_df = spark.read.json(
        f"{base_dir}/*/{file_name}", schema_ddl, multiLine=True
    )
    items_df = documents_df.select(
        _flow_id_from_path(file_name),
        F.posexplode(documents_df.columns[0]).alias("position", "item"),
    )
    indexed_df = with_row_index(
        items_df.filter("flow_id is not null"), ["flow_id", "position"], "number"
    )
    return indexed_df.withColumn("number", F.col("number") + 1)


def _flow_id_from_path(file_name: str) -> Column:
    path_parts = F.split("_metadata.file_path", "/")
    return (
        F.element_at(path_parts, -2 - file_name.count("/"))
        .try_cast("long")
        .alias("flow_id")
    )
