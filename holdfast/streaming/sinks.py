"""Streaming sinks that incrementally update output tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from holdfast.storage.tables import Table
from holdfast.storage.workspace import Workspace


@dataclass(frozen=True)
class StreamingTable:
    """A configured stream writer paired with a function that reads its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start and return a query that updates the table at the given trigger interval until stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        query = self.writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def build_upsert_sink(
    aggregated_df: DataFrame, workspace: Workspace, name: str, keys: Sequence[str]
) -> StreamingTable:
    """Build a sink that upserts the changed groups of a streaming aggregation.

    Each row holds its group's full state, so replaying a micro-batch after a restart is idempotent.
    """
    table = workspace.keyed_table(name, keys, aggregated_df.schema)

    def upsert_batch(changed_df: DataFrame, batch_id: int) -> None:
        table.append(changed_df)
        table.compact()

    sink = build_merge_sink(aggregated_df, workspace, name, upsert_batch, table.read)
    return StreamingTable(sink.writer.outputMode("update"), sink.read)


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp to each row. A replayed batch keeps its original timestamp."""
    return stream_df.withColumn("batch_time", F.current_timestamp())


def is_new_group() -> Column:
    """Return an ``is_new`` aggregate that is true only in a group's first micro-batch. Requires ``with_batch_time``."""
    return F.expr("min(batch_time) = max(batch_time) as is_new")


def build_rollup_sink(
    aggregated_df: DataFrame,
    workspace: Workspace,
    name: str,
    schema: StructType,
    compute_updates: Callable[[DataFrame], DataFrame],
    merge_updates: Callable[[DataFrame], DataFrame],
) -> StreamingTable:
    """Build a sink that rolls up a streaming aggregation. Exact distinct counts need this, but Spark disallows it.

    The fine-grained groups stay in Spark's state store. ``compute_updates`` converts a micro-batch's changed groups
    into updates, appended exactly once. ``merge_updates`` runs on read, so a batch never reads or shuffles stored data.
    """
    table = Table(workspace.spark, workspace.table_path(name), schema, merge_updates)

    def append_batch(changed_df: DataFrame, batch_id: int) -> None:
        if table.labelled(str(batch_id)):
            # The state store commits a replayed batch only after all its rows have been consumed.
            changed_df.write.format("noop").mode("append").save()
        else:
            table.append(compute_updates(changed_df), str(batch_id))
        table.compact()

    sink = build_merge_sink(aggregated_df, workspace, name, append_batch, table.read)
    return StreamingTable(sink.writer.outputMode("update"), sink.read)


def build_merge_sink(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    merge_batch: Callable[[DataFrame, int], None],
    read_table: Callable[[], DataFrame],
) -> StreamingTable:
    """Pass each micro-batch to ``merge_batch``. After a restart, the last batch may be replayed with the same ID."""
    writer = stream_df.writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", workspace.checkpoint_path(name)
    )
    return StreamingTable(writer, read_table)
