"""Parquet tables bucketed by a join key, so that joins on that key never shuffle them.

Spark only reads bucketing metadata from its catalog. Each table is registered there temporarily while it is written
or opened, and the bucket count is encoded in the directory name, so no persistent metastore is required.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.filesystem import HadoopPath

BUCKET_ROWS = 4_000_000

_PREFIX = "buckets-"


def write_bucketed_table(rows: DataFrame, folder: str, key: str) -> DataFrame:
    """Write materialized rows under a new directory, one file per bucket, and read them back as a bucketed table."""
    num_buckets = max(math.ceil(rows.count() / BUCKET_ROWS), 1)
    path = HadoopPath(rows.sparkSession, f"{folder}/{_PREFIX}{num_buckets}").qualified()
    with _temp_table_name(rows.sparkSession) as table_name:
        writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        writer.saveAsTable(table_name, "parquet", path=path)
    return read_bucketed_table(rows.sparkSession, folder, key, rows.schema)


def read_bucketed_table(
    spark: SparkSession, folder: str, key: str, schema: StructType
) -> DataFrame:
    """Read the table that ``write_bucketed_table`` wrote under ``folder``."""
    [bucket_dir] = [
        name for name in HadoopPath(spark, folder).names() if name.startswith(_PREFIX)
    ]
    path = (
        HadoopPath(spark, f"{folder}/{bucket_dir}")
        .qualified()
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""create table {table_name} ({schema.toNullable().toDDL()}) using parquet
            clustered by ({key}) into {bucket_dir.removeprefix(_PREFIX)} buckets location '{path}'"""
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. The table is external, so its files are preserved."""
    table_name = f"holdfast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
