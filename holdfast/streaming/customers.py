"""Streaming deduplication, validation and scoring of customer records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.training import empty_without_labels
from holdfast.operators.features import make_feature_builder
from holdfast.plans.training import latest_trained_run
from holdfast.runtime import run_concurrently
from holdfast.schemas import (
    BIGINT,
    CUSTOMER_COLUMNS,
    CUSTOMER_EXTRACT_SCHEMA,
    DOUBLE,
    INT,
    STRING,
    schema,
)
from holdfast.settings import DEFAULT_RUN_TIME
from holdfast.sources.tables import stream_table
from holdfast.storage.workspace import Workspace
from holdfast.streaming.sinks import (
    StreamingTable,
    is_new_group,
    build_rollup_sink,
    build_merge_sink,
    build_upsert_sink,
    with_batch_time,
)

ROW_SCORES_SCHEMA = schema(
    row_no=BIGINT, customer_id=STRING, churn_probability=DOUBLE, prediction=INT
)
SNAPSHOT_COUNTS_SCHEMA = schema(
    snapshot_id=STRING,
    total_records=BIGINT,
    missing_values=BIGINT,
    negative_incomes=BIGINT,
    ids=BIGINT,
)


def live_first_rows(customers: DataFrame, workspace: Workspace) -> StreamingTable:
    """Build a stream that keeps each customer's row count and first row in file order, regardless of arrival order."""
    deduplicated_df = customers.groupBy("customer_id").agg(
        F.min_by(F.struct(*CUSTOMER_EXTRACT_SCHEMA.names), "row_no").alias("first"),
        F.count("*").alias("rows_seen"),
    )
    return build_upsert_sink(
        deduplicated_df.select("first.*", "rows_seen"),
        workspace,
        "first_customer_rows",
        ["customer_id"],
    )


def live_snapshot_quality(snapshots: DataFrame, workspace: Workspace) -> StreamingTable:
    """Build a stream that maintains a data quality report for each snapshot.

    Each row is aggregated into both its snapshot's totals and its customer ID's group before the shuffle, so a hot
    key causes no skew. Duplicates are total rows minus distinct IDs, with each ID counted in its first micro-batch.
    """
    null_count_expr = " + ".join(f"int({name} is null)" for name in CUSTOMER_COLUMNS)
    stacked_df = with_batch_time(snapshots).selectExpr(
        "*", "stack(2, true, null, false, customer_id) as (is_total, id)"
    )
    aggregated_df = stacked_df.groupBy("snapshot_id", "is_total", "id").agg(
        F.expr("count(*) as total_records"),
        F.expr(f"sum({null_count_expr}) as missing_values"),
        F.expr("count_if(income < 0) as negative_incomes"),
        is_new_group(),
    )

    def merge_updates(updates_df: DataFrame) -> DataFrame:
        # Snapshot totals never decrease and are at least any per-ID count, so the maximum is the latest total.
        totals = [
            F.max(name).alias(name)
            for name in ("total_records", "missing_values", "negative_incomes")
        ]
        return updates_df.groupBy("snapshot_id").agg(*totals, F.sum("ids").alias("ids"))

    def compute_updates(changed_df: DataFrame) -> DataFrame:
        return merge_updates(
            changed_df.withColumn("ids", F.expr("int(is_new and not is_total)"))
        )

    sink = build_rollup_sink(
        aggregated_df,
        workspace,
        "snapshot_counts",
        SNAPSHOT_COUNTS_SCHEMA,
        compute_updates,
        merge_updates,
    )
    metric_exprs = (
        "total_records - ids as duplicate_customers",
        "missing_values",
        "negative_incomes",
    )
    report_exprs = (
        "snapshot_id",
        "total_records",
        *metric_exprs,
        "negative_incomes = 0 as passed",
    )
    return StreamingTable(sink.writer, lambda: sink.read().selectExpr(*report_exprs))


def live_scores(
    customers: DataFrame, workspace: Workspace, run_id: str
) -> StreamingTable:
    """Build a stream that scores each row using a run's saved cleaning parameters, activity data and best model."""
    build_features, model = run_concurrently(
        workspace.spark,
        lambda: make_feature_builder(workspace.features.load(run_id)),
        lambda: workspace.models.load(run_id),
    )
    scores_table = workspace.table("live_scores", ROW_SCORES_SCHEMA)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_table.append(model.score(build_features(batch_df)), str(batch_id))
        scores_table.compact()

    return build_merge_sink(
        customers, workspace, "live_scores", score_batch, scores_table.read
    )


def stream_dedupe_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate customers into a table, keeping the first row in file order even if rows arrive out of order."""
    return live_first_rows(
        stream_table(spark, data_dir, "customer_extract"), Workspace(spark, output_dir)
    ).catch_up()


def stream_validate_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the data quality report for each customer snapshot as its rows arrive."""
    snapshots = stream_table(spark, data_dir, "customer_snapshots")
    return live_snapshot_quality(snapshots, Workspace(spark, output_dir)).catch_up()


@empty_without_labels(ROW_SCORES_SCHEMA)
def stream_score_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Score incoming customer rows with the latest saved model, training one first if none exists."""
    workspace = Workspace(spark, output_dir)
    trained_run_id = latest_trained_run(workspace, data_dir, run_time)
    return live_scores(
        stream_table(spark, data_dir, "customer_extract"), workspace, trained_run_id
    ).catch_up()
