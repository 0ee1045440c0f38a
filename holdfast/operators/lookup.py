"""Lookups on tables keyed by customer ID. An empty list of IDs always selects all customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join
from holdfast.runtime import create_local_df, materialize
from holdfast.schemas import STRING, schema

# Up to this many IDs use a filter that is pushed down to the Parquet scan; longer lists use a semi join.
MAX_FILTER_IDS = 200

# Number of hash shards the table is split into when serving a request for all customers.
NUM_SHARDS = 1024

_HAS_NO_CUSTOMER_IDS = "customer_ids is null or size(customer_ids) = 0"


def filter_by_customer_ids(
    df: DataFrame, customer_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows for the given customer IDs, or all rows if no IDs are given."""
    if not customer_ids:
        return df
    if len(customer_ids) <= MAX_FILTER_IDS:
        return df.filter(F.col("customer_id").isin(list(customer_ids)))
    ids_df = create_local_df(
        df.sparkSession,
        [(customer_id,) for customer_id in customer_ids],
        schema(customer_id=STRING),
    )
    return df.join(ids_df, "customer_id", "left_semi")


def filter_requested_rows(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rows matched by at least one request, without duplicating rows that match several."""
    if not requests.filter(_HAS_NO_CUSTOMER_IDS).isEmpty():
        return df
    return df.join(
        requests.selectExpr("explode(customer_ids) as customer_id").distinct(),
        "customer_id",
        "left_semi",
    )


def join_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per request and requested customer. ``df`` should be read from storage.

    A request for all customers is exploded into one request per shard. Both request types then run
    as parallel equi-joins, and every joined pair is an output row.
    """
    requested_ids = requests.select(
        "request_id", F.explode(F.array_distinct("customer_ids")).alias("customer_id")
    )
    requested_shards = materialize(
        requests.filter(_HAS_NO_CUSTOMER_IDS).select(
            "request_id", F.expr(f"explode(sequence(0, {NUM_SHARDS - 1})) as _shard")
        )
    )
    sharded_df = df.withColumn(
        "_shard", F.pmod(F.hash("customer_id"), F.lit(NUM_SHARDS))
    )
    output_cols = ["request_id", *df.columns]
    matched_by_id = lookup_join(requested_ids, df, "customer_id").select(*output_cols)
    return matched_by_id.unionByName(
        lookup_join(sharded_df, requested_shards, "_shard").select(*output_cols)
    )
