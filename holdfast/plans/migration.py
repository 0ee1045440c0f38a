"""Migration from single-node deployments, which store their log and manifest as JSON documents."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import union_all
from holdfast.sources.documents import (
    read_log_documents,
    read_manifest_documents,
    read_registry_document,
)
from holdfast.sources.tables import read_table
from holdfast.sources.text_files import list_raw_files, warn_of_unnumbered


def import_deployments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    log_file: str = "log.json",
    manifest_file: str = "manifest.json",
    registry_path: str | None = None,
) -> DataFrame:
    """Convert the ``<data_dir>/<flow_id>`` directories into input tables for the monitoring and versioning jobs.

    ``log_file`` and ``manifest_file`` are relative to each flow's directory. Existing tables in ``output_dir``
    are never overwritten. Returns the row count of each new table.
    """
    warn_of_unnumbered(spark, data_dir)
    written_tables: dict[str, DataFrame] = {}

    def write_table(name: str, df: DataFrame) -> None:
        df.write.parquet(f"{output_dir}/{name}.parquet")
        written_tables[name] = read_table(spark, output_dir, name)

    write_table("stage_metrics", read_log_documents(spark, data_dir, log_file))
    write_table(
        "data_versions", read_manifest_documents(spark, data_dir, manifest_file)
    )
    write_table("raw_files", list_raw_files(spark, data_dir))
    flow_ids_df = union_all(
        df.select("flow_id") for df in written_tables.values()
    ).distinct()
    write_table("flows", flow_ids_df.selectExpr("flow_id", "string(null) as flow_name"))
    if registry_path:
        write_table("feature_catalog", read_registry_document(spark, registry_path))
    return union_all(
        df.selectExpr(f"'{name}' as table_name", "count(*) as row_count")
        for name, df in written_tables.items()
    )
