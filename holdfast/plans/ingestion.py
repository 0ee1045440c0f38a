"""Ingestion jobs for the three daily extracts and for raw CSV deliveries from branch systems."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import deliveries
from holdfast.operators.joins import lookup_join
from holdfast.plans import stages
from holdfast.runtime import run_concurrently, has_at_most_rows, materialize, union_all
from holdfast.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMERS,
    ENTITIES,
    SUPPORT,
    TRANSACTIONS,
    Entity,
)
from holdfast.settings import DEFAULT_RUN_TIME, INGESTION, run_id
from holdfast.sources.extracts import EXTRACT_TABLES, catalog_source, folder_source
from holdfast.sources.text_files import read_lines
from holdfast.storage.workspace import Workspace

# Each task writes a part file for every input file it holds lines from. Above this file count,
# shuffle the lines by delivery before writing to avoid producing many small files.
MAX_UNSHUFFLED_FILES = 100


def ingest_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    multiline: bool = False,
) -> DataFrame:
    """Ingest the three extracts as snapshots of a new data version and profile each stored snapshot.

    ``multiline`` allows newlines in quoted CSV fields.
    """
    workspace = Workspace(spark, output_dir)
    version_df = stages.ingest(
        workspace, folder_source(spark, data_dir, multiline), run_time
    )

    def profile_snapshot(entity: Entity) -> DataFrame:
        snapshot_df = workspace.snapshots(entity).read(run_id(run_time))
        null_count_expr = " + ".join(
            f"int(`{name}` is null)" for name in snapshot_df.columns
        )
        return snapshot_df.selectExpr(
            f"'{entity.name}' as type",
            "count(*) as row_count",
            "count(distinct customer_id) as customer_count",
            f"coalesce(sum({null_count_expr}), 0) as null_cells",
        )

    files_df = version_df.selectExpr("version_id", "inline(files)")
    return files_df.join(union_all(map(profile_snapshot, ENTITIES)), "type").selectExpr(
        "type as entity",
        f"'{run_id(run_time)}' as snapshot_id",
        "version_id",
        "row_count",
        "customer_count",
        "null_cells",
        "path",
        "size as size_bytes",
    )


def ingest_source_tables(
    spark: SparkSession,
    namespace: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    tables: Sequence[str] = EXTRACT_TABLES,
    order_by: Sequence[str] = CUSTOMER_COLUMNS,
) -> DataFrame:
    """Ingest the extracts from three catalog tables as a new data version and return the ingested customer rows.

    ``tables`` names the customer, transaction and ticket tables. Customers without a ``row_no`` are numbered by
    the ``order_by`` columns. Each returned row includes the ingested transaction and ticket counts for its customer ID.
    """
    workspace = Workspace(spark, output_dir)
    stages.ingest(
        workspace, catalog_source(spark, namespace, tables, order_by), run_time
    )
    customers, transactions, tickets = (
        workspace.snapshots(entity).read(run_id(run_time)) for entity in ENTITIES
    )
    activity = union_all(
        [
            transactions.selectExpr("customer_id", "1 as booking"),
            tickets.select("customer_id"),
        ]
    )
    counts = activity.groupBy("customer_id").agg(
        F.count("booking").alias("bookings"), F.count("*").alias("both")
    )
    return lookup_join(customers, materialize(counts), "customer_id", "left").select(
        F.lit(run_id(run_time)).alias("snapshot_id"),
        *customers.columns,
        F.expr("nvl(bookings, 0) as transaction_rows"),
        F.expr("nvl(`both` - bookings, 0) as ticket_rows"),
    )


def ingest_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Ingest all CSV deliveries in one batch and return the status of each file.

    Valid lines are written as typed rows and malformed lines are quarantined. A delivery stops at its
    first file without the expected header, and only complete deliveries are versioned.
    """
    workspace = Workspace(spark, output_dir)
    lines_df = read_lines(spark, data_dir)
    with workspace.log.stage(INGESTION, run_time) as attempt:
        outcomes_df = materialize(deliveries.compute_file_outcomes(lines_df))
        valid_files_df = outcomes_df.filter(F.col("status") == deliveries.LANDED)
        needs_rebalance = not has_at_most_rows(valid_files_df, MAX_UNSHUFFLED_FILES)

        def ingest_entity(entity: Entity) -> tuple[str, DataFrame]:
            parsed_df = deliveries.parse_lines(
                lines_df, entity, valid_files_df, other_files=False
            )
            if needs_rebalance:
                parsed_df = parsed_df.hint("rebalance", "delivery_id")
            return entity.name, workspace.deliveries(entity).replace_many(
                parsed_df, then_by=["destination"]
            )

        stored_dfs = dict(
            run_concurrently(
                spark, *[partial(ingest_entity, entity) for entity in ENTITIES]
            )
        )
        folders = {
            entity.name: workspace.deliveries(entity).live()[-1].folder
            for entity in ENTITIES
        }
        files_df = materialize(deliveries.with_stored_counts(outcomes_df, stored_dfs))
        versions_df = deliveries.build_delivery_versions(
            files_df, folders, workspace.flow_id, run_time
        )
        workspace.manifest.add(versions_df, f"deliveries_{run_id(run_time)}")
        deliveries_df = deliveries.compute_delivery_outcomes(files_df).withColumn(
            "flow_id", F.lit(workspace.flow_id)
        )
        attempt.note_each(deliveries_df, order=["delivery_id"])
        return files_df.select(
            "delivery_id",
            "entity",
            "status",
            "landed_rows",
            "rejected_rows",
            "versioned",
        )


def read_customer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all customer files against their schema, quarantining malformed lines with a rejection reason."""
    return _read_entity_files(Workspace(spark, output_dir), data_dir, CUSTOMERS)


def read_transaction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all transaction files against their schema, quarantining malformed lines with a rejection reason."""
    return _read_entity_files(Workspace(spark, output_dir), data_dir, TRANSACTIONS)


def read_support_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all support files against their schema, quarantining malformed lines with a rejection reason."""
    return _read_entity_files(Workspace(spark, output_dir), data_dir, SUPPORT)


def _read_entity_files(
    workspace: Workspace, data_dir: str, entity: Entity
) -> DataFrame:
    lines_df = read_lines(workspace.spark, data_dir)
    parsed_df = deliveries.parse_lines(
        lines_df, entity, materialize(deliveries.get_files_with_valid_header(lines_df))
    )
    stored_df = workspace.parsed_lines(entity).replace_many(
        parsed_df, [deliveries.LANDED, deliveries.QUARANTINE]
    )
    return stored_df.select(
        "delivery_id", "line_no", "status", *entity.file_schema.names
    )
