"""Streaming jobs for the transaction and support ticket feeds."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.dates import parse_timestamp
from holdfast.functions.numbers import total
from holdfast.operators import spending
from holdfast.operators.activity import aggregate_activity, aggregate_daily_totals
from holdfast.operators.deliveries import LANDED, QUARANTINE
from holdfast.schemas import (
    DATE,
    STRING,
    TRANSACTION_EXTRACT_SCHEMA,
    schema,
    field_types,
)
from holdfast.settings import DEFAULT_RUN_TIME
from holdfast.sources.tables import stream_table
from holdfast.storage.workspace import Workspace
from holdfast.streaming.sinks import (
    StreamingTable,
    is_new_group,
    build_rollup_sink,
    build_upsert_sink,
    with_batch_time,
)

LANDED_FEED_SCHEMA = schema(
    **field_types(TRANSACTION_EXTRACT_SCHEMA),
    reason=STRING,
    destination=STRING,
    received_day=DATE,
)


def live_landing(feed: DataFrame, workspace: Workspace) -> StreamingTable:
    """Build a stream that lands transactions exactly once by received date, quarantining invalid rows with a reason."""
    quarantine_reason = (
        F.when(F.isnull("customer_id"), "id_missing")
        .when(F.isnull("transaction_date"), "date_missing")
        .when(parse_timestamp(F.col("transaction_date")).isNull(), "date_unreadable")
    )
    routed_df = feed.withColumn("reason", quarantine_reason).selectExpr(
        "*",
        f"if(reason is null, '{LANDED}', '{QUARANTINE}') as destination",
        # Quarantined rows are not partitioned by day, to avoid creating many small files.
        "if(reason is null, date(received_at), null) as received_day",
    )
    path = workspace.table_path("transaction_feed")
    writer = routed_df.writeStream.format("parquet").partitionBy(
        "destination", "received_day"
    )
    return StreamingTable(
        writer.options(
            path=path, checkpointLocation=workspace.checkpoint_path("transaction_feed")
        ),
        lambda: workspace.spark.read.schema(LANDED_FEED_SCHEMA).parquet(path),
    )


def build_transaction_features_stream(
    feed: DataFrame, workspace: Workspace, run_time: datetime
) -> StreamingTable:
    """Build a stream that computes per-customer transaction features from partial aggregates in Spark's state store."""
    partial_aggregates_df = spending.compute_partial_aggregates(
        with_batch_time(feed), is_new_group()
    )
    compute_updates = partial(spending.measure, is_new="is_new")
    sink = build_rollup_sink(
        partial_aggregates_df,
        workspace,
        "transaction_measures",
        spending.MEASURES_SCHEMA,
        compute_updates,
        spending.apply_updates,
    )
    return StreamingTable(
        sink.writer,
        lambda: sink.read().select(*spending.transaction_feature_columns(run_time)),
    )


def live_customer_activity(
    transactions: DataFrame, tickets: DataFrame, workspace: Workspace
) -> StreamingTable:
    """Build a stream that aggregates spend and tickets per customer, regardless of lag between the two feeds."""
    return build_upsert_sink(
        aggregate_activity(transactions, tickets),
        workspace,
        "customer_activity",
        ["customer_id"],
    )


def live_daily_activity(feed: DataFrame, workspace: Workspace) -> StreamingTable:
    """Build a stream of totals per booking day and transaction type. Late rows update their original booking day."""
    return build_upsert_sink(
        aggregate_daily_totals(feed),
        workspace,
        "daily_activity",
        ["booking_day", "transaction_type"],
    )


def compute_landing_totals(landed_df: DataFrame) -> DataFrame:
    """Return the row count and total amount per received date and destination."""
    return landed_df.groupBy(
        F.expr("date(received_at) as received_day"), "destination"
    ).agg(F.count("*").alias("row_count"), total("amount").alias("total_amount"))


def stream_land_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new transactions from the feed, quarantine invalid rows, and return daily totals."""
    feed = stream_table(spark, data_dir, "transaction_extract")
    return compute_landing_totals(
        live_landing(feed, Workspace(spark, output_dir)).catch_up()
    )


def stream_transaction_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Incrementally update each customer's transaction features from the feed."""
    feed = stream_table(spark, data_dir, "transaction_extract")
    return build_transaction_features_stream(
        feed, Workspace(spark, output_dir), run_time
    ).catch_up()


def stream_customer_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the transaction and ticket feeds into an activity table with one row per customer."""
    feeds = [
        stream_table(spark, data_dir, name)
        for name in ("transaction_extract", "support_extract")
    ]
    return live_customer_activity(*feeds, Workspace(spark, output_dir)).catch_up()


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain totals per booking day and transaction type, updating them as late rows arrive."""
    feed = stream_table(spark, data_dir, "transaction_extract")
    return live_daily_activity(feed, Workspace(spark, output_dir)).catch_up()
