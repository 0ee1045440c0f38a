"""Readers for the input tables, stored as ``<table>.parquet`` files or directories in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.filesystem import HadoopPath
from holdfast.schemas import INPUT_TABLE_SCHEMAS
from holdfast.sources.outputs import read_output
from holdfast.storage.workspace import Workspace

# Cap the input size of each micro-batch so that a backlog is processed incrementally.
MAX_BATCH_BYTES = 256 * 2**30


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists as Parquet in ``data_dir``."""
    return HadoopPath(spark, f"{data_dir}/{table_name}.parquet").exists()


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. ``data_dir`` may also be the daily job's output directory."""
    if has_table(spark, data_dir, table_name):
        return spark.read.schema(INPUT_TABLE_SCHEMAS[table_name]).parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    output_df = read_output(Workspace(spark, data_dir), table_name)
    if output_df is None:
        raise FileNotFoundError(f"There is no table {table_name} in {data_dir}.")
    return output_df


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for ingestion or validation."""
    if has_table(spark, data_dir, table_name):
        return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return read_table(spark, data_dir, table_name)


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_files: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up newly added files."""
    rate_limit = (
        {"maxFilesPerTrigger": batch_files}
        if batch_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # The braces make the path a glob pattern, which lets the file source accept a single file as well.
    return (
        spark.readStream.schema(INPUT_TABLE_SCHEMAS[table_name])
        .options(**rate_limit)
        .parquet(f"{data_dir}/{{{table_name}}}.parquet")
    )
