"""Sources for the three daily extracts.

A source is a function that maps an entity to a DataFrame, so any Spark reader can feed the daily job.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_literal
from holdfast.operators.ordering import with_row_index
from holdfast.schemas import CUSTOMER_COLUMNS, CUSTOMERS, ENTITIES, Entity
from holdfast.sources.tables import has_table, read_raw_table, read_table, read_tables
from holdfast.sources.text_files import read_csv_extract

Source = Callable[[Entity], DataFrame]

EXTRACT_TABLES = tuple(entity.table for entity in ENTITIES)


def read_extracts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the customer, transaction and support extracts with their declared schemas."""
    return read_tables(spark, data_dir, *EXTRACT_TABLES)


def folder_source(
    spark: SparkSession, data_dir: str, multiline: bool = False
) -> Source:
    """Return a source that reads from a directory, e.g. ``customer_extract.parquet`` or else ``customers.csv``.

    ``multiline`` allows line breaks inside quoted CSV fields.
    """

    def read(entity: Entity) -> DataFrame:
        if has_table(spark, data_dir, entity.table):
            return read_raw_table(spark, data_dir, entity.table)
        return read_csv_extract(
            spark, f"{data_dir}/{entity.name}.csv", entity, multiline
        )

    return read


def source_as_of(
    spark: SparkSession, data_dir: str, customers_df: DataFrame, as_of: datetime
) -> Source:
    """Return a point-in-time source for a past run: the given customers and the activity received before ``as_of``."""
    before_cutoff = F.col("received_at") < timestamp_literal(as_of)
    return lambda entity: (
        customers_df
        if entity == CUSTOMERS
        else read_table(spark, data_dir, entity.table).filter(before_cutoff)
    )


def catalog_source(
    spark: SparkSession,
    namespace: str,
    tables: Sequence[str] = EXTRACT_TABLES,
    order_by: Sequence[str] = CUSTOMER_COLUMNS,
) -> Source:
    """Return a source that reads three tables from a catalog, such as a metastore or a JDBC catalog.

    Tables are unordered, but deduplicating customers requires a row order. If ``row_no`` is missing, customer
    rows are numbered from 1, sorted by ``order_by`` and then all remaining columns, ascending with nulls last.
    """
    table_names = dict(zip(ENTITIES, tables, strict=True))

    def read(entity: Entity) -> DataFrame:
        df = spark.table(
            f"{namespace}.{table_names[entity]}" if namespace else table_names[entity]
        )
        if entity != CUSTOMERS or "row_no" in df.columns:
            return df
        sort_cols = [
            F.asc_nulls_last(name) for name in dict.fromkeys([*order_by, *df.columns])
        ]
        return with_row_index(df, sort_cols, "row_no").select(
            F.expr("row_no + 1 as row_no"), *df.columns
        )

    return read
