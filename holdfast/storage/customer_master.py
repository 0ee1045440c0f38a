"""Customer master table, holding the latest record for every customer seen in any snapshot."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.ordering import get_max_value
from holdfast.operators.snapshots import CUSTOMER_MASTER_SCHEMA, merge_into_master
from holdfast.storage.tables import Table


class CustomerMaster:
    """Customer master table. Each merge is a full rewrite, since a snapshot contains nearly every customer."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, CUSTOMER_MASTER_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, snapshots_df: DataFrame) -> DataFrame:
        """Upsert customers from one or more snapshots and return the updated table."""
        max_incoming_id = get_max_value(snapshots_df, "snapshot_id")
        if max_incoming_id is None:
            return self.read()
        # Each revision is labelled with the latest snapshot ID merged so far.
        latest_id = max(
            [max_incoming_id, *[revision.label for revision in self.table.live()]]
        )
        return self.table.replace(
            merge_into_master(self.read(), snapshots_df, latest_id), latest_id
        )
