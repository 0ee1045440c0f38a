"""Streaming health monitoring for all flows, based on their stage log entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from holdfast.operators.health import HEALTH_COLUMNS, WARNING, health_by_flow
from holdfast.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, schema
from holdfast.sources.tables import stream_table
from holdfast.storage.workspace import Workspace
from holdfast.streaming.sinks import StreamingTable, build_merge_sink

RECENT_ENTRY_SCHEMA = schema(
    entry_id=BIGINT, logged_at=TIMESTAMP, duration_seconds=DOUBLE, status=STRING
)
FLOW_STATE_SCHEMA = schema(
    flow_id=BIGINT,
    health_status=STRING,
    success_rate=DOUBLE,
    avg_duration=DOUBLE,
    last_run=TIMESTAMP,
    total_runs=BIGINT,
    previous_status=STRING,
    recent=ArrayType(RECENT_ENTRY_SCHEMA),
)
ALERTS_SCHEMA = schema(flow_id=BIGINT, success_rate=DOUBLE, last_run=TIMESTAMP)


def live_health(entries: DataFrame, workspace: Workspace) -> StreamingTable:
    """Build a stream that tracks flow health and appends to ``health_alerts`` when a flow transitions to warning.

    A flow's state holds its ten most recent entries and a total count. Each micro-batch is reduced to
    ten entries per flow before the shuffle, so a high-volume flow does not cause skew.
    """
    state_table = workspace.keyed_table("flow_health", ["flow_id"], FLOW_STATE_SCHEMA)
    alerts_table = workspace.table("health_alerts", ALERTS_SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = state_table.append(
            _update_flow_states(
                state_table.read(only=batch_df.select("flow_id").distinct()), batch_df
            ),
            str(batch_id),
        )
        new_warnings_df = updated_df.filter(
            f"health_status = '{WARNING}' and previous_status is distinct from '{WARNING}'"
        )
        alerts_table.append(new_warnings_df, str(batch_id))
        state_table.compact()
        alerts_table.compact()

    def read_health() -> DataFrame:
        return state_table.read().select("flow_id", *HEALTH_COLUMNS)

    return build_merge_sink(entries, workspace, "flow_health", merge_batch, read_health)


def stream_flow_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each flow's health from the stage log and record an alert when a flow transitions to warning."""
    return live_health(
        stream_table(spark, data_dir, "stage_metrics"), Workspace(spark, output_dir)
    ).catch_up()


def _update_flow_states(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    entries = state_df.selectExpr("flow_id", "inline(recent)").unionByName(
        batch_df.select("flow_id", *RECENT_ENTRY_SCHEMA.names)
    )
    health_df = health_by_flow(
        entries, F.collect_list(F.struct(*RECENT_ENTRY_SCHEMA.names)).alias("recent")
    )
    previous_df = state_df.selectExpr(
        "flow_id",
        "health_status as previous_status",
        "total_runs - size(recent) as older_runs",
    )
    total_runs = F.expr("total_runs + coalesce(older_runs, 0)")
    return health_df.join(previous_df, "flow_id", "left").withColumn(
        "total_runs", total_runs
    )
