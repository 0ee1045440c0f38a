"""Transaction features updated incrementally per batch, without rescanning historical transactions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import spending
from holdfast.runtime import working_tables
from holdfast.schemas import BOOLEAN, INT, STRING, schema, field_types
from holdfast.storage.tables import BucketedTable, Table

PARTIAL_AGG_STATE_SCHEMA = schema(
    key=STRING, **field_types(spending.PARTIAL_AGG_SCHEMA), is_new=BOOLEAN
)
MEASURES_STATE_SCHEMA = schema(**field_types(spending.MEASURES_SCHEMA), last_batch=INT)

# Bucket by the full composite key to avoid skew from customers with very many categories.
_KEY_EXPR = "to_json(array(customer_id, string(kind), value)) as key"


class IncrementalFeatures:
    """Stores cumulative per-customer measures and the partial aggregates they are derived from.

    A merge looks up only the batch's keys in the bucketed partial aggregates and appends the changed
    rows, so shuffle and write volume scale with the batch size rather than the state size. The state
    is independent of the run time, so rows for inactive customers never go stale.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.measures = Table(
            spark,
            f"{path}/customer_measures",
            MEASURES_STATE_SCHEMA,
            spending.apply_updates,
        )
        self.tallies = BucketedTable(
            spark, f"{path}/running_tallies", ["key"], PARTIAL_AGG_STATE_SCHEMA
        )
        self._old_layout = Table(spark, f"{path}/measures")

    def read(self, run_time: datetime) -> DataFrame:
        """Return each customer's features as of ``run_time`` and the ID of the last batch they appeared in."""
        return self.measures.read().select(
            *spending.transaction_feature_columns(run_time), "last_batch"
        )

    def merge(self, transactions_df: DataFrame, batch_id: int) -> None:
        """Merge a batch, idempotently by ``batch_id``. An interrupted merge must be retried before the next batch."""
        if self._old_layout.exists():
            raise RuntimeError(
                f"{self._old_layout.path} is from Holdfast 0.1; merge all batches into a new folder."
            )
        label = str(batch_id)
        if self.measures.labelled(label):
            return
        if not self.tallies.labelled(label):
            with working_tables(transactions_df.sparkSession) as materialize:
                batch_aggs_df = materialize(
                    spending.compute_partial_aggregates(transactions_df)
                )
                existing_aggs_df = self.tallies.read(
                    only=batch_aggs_df.selectExpr(_KEY_EXPR)
                )
                self.tallies.append(
                    spending.merge_partial_aggregates(
                        batch_aggs_df, existing_aggs_df
                    ).selectExpr("*", _KEY_EXPR),
                    label,
                )
        changed_aggs_df = self.tallies.rows_of(self.tallies.labelled(label))
        self.measures.append(
            spending.measure(changed_aggs_df, "is_new").withColumn(
                "last_batch", F.lit(batch_id)
            ),
            label,
        )
        self.measures.compact()
        self.tallies.compact()
