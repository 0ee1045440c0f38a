"""Per-customer transaction features: spend, standard deviation, recency, most frequent type and distinct merchants.

A single scan unpivots each transaction into three rows: its amount, its type and its merchant category. These are
aggregated by customer and value, then rolled up by customer. Both stages use fixed-size aggregation buffers, so
neither heavy skew (one customer with a third of all rows) nor high category cardinality needs special handling.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import timestamp_literal, whole_days_between
from holdfast.operators.activity import prepare_transactions
from holdfast.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, schema, field_types

# Values of the kind column. All of a customer's amounts share one partial aggregate, whose value is the empty string.
AMOUNT, TYPE, MERCHANT = range(3)

PARTIAL_AGG_KEYS = ["customer_id", "kind", "value"]
_MOMENTS_SCHEMA = schema(
    transaction_count=BIGINT,
    total_amount=DOUBLE,
    squared_deviations=DOUBLE,
    last_at=TIMESTAMP,
)
PARTIAL_AGG_SCHEMA = schema(
    customer_id=STRING,
    kind=INT,
    value=STRING,
    uses=BIGINT,
    **field_types(_MOMENTS_SCHEMA),
)

# Per-customer measures from which the features are derived. None of them depends on the run time.
MEASURES_SCHEMA = schema(
    customer_id=STRING,
    row_count=BIGINT,
    **field_types(_MOMENTS_SCHEMA),
    top_type=schema(rarity=BIGINT, value=STRING),
    unique_merchants=BIGINT,
)


def summarise_transactions(transactions: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row of features for each customer with at least one transaction."""
    return measure(compute_partial_aggregates(transactions)).select(
        *transaction_feature_columns(run_time)
    )


def compute_partial_aggregates(
    transactions: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate batch or streaming transactions into ``PARTIAL_AGG_SCHEMA`` rows, plus any ``extra_aggs``."""
    unpivoted_df = prepare_transactions(transactions).selectExpr(
        "* except (amount, transaction_at)",
        f"""stack(3,
            {AMOUNT}, '', amount, transaction_at,
            {TYPE}, transaction_type, null, null,
            {MERCHANT}, merchant_category, null, null) as (kind, value, amount, transaction_at)""",
    )
    return (
        unpivoted_df.filter("value is not null")
        .groupBy(*PARTIAL_AGG_KEYS)
        .agg(
            F.expr("count(*) as uses"),
            F.expr("count(amount) as transaction_count"),
            F.expr("coalesce(sum(amount), 0) as total_amount"),
            F.expr(
                "coalesce(var_pop(amount) * count(amount), 0) as squared_deviations"
            ),
            F.expr("max(transaction_at) as last_at"),
            *extra_aggs,
        )
    )


def merge_partial_aggregates(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Merge each new partial aggregate with the old one for the same key; ``is_new`` flags keys with no match.

    Squared deviations are combined with the parallel variance formula of Chan, Golub and LeVeque, which,
    unlike a sum of squares, is numerically stable when amounts are large and close together.
    """
    new_count = "new.transaction_count"
    old_count = "old.transaction_count"
    mean_delta = f"try_divide(new.total_amount, {new_count}) - try_divide(old.total_amount, {old_count})"
    weight = f"try_divide(double({new_count}) * {old_count}, {new_count} + {old_count})"
    joined_df = new_df.alias("new").join(old_df.alias("old"), PARTIAL_AGG_KEYS, "left")
    return joined_df.selectExpr(
        *PARTIAL_AGG_KEYS,
        *[
            f"new.{name} + coalesce(old.{name}, 0) as {name}"
            for name in ("uses", "transaction_count", "total_amount")
        ],
        f"""new.squared_deviations + coalesce(old.squared_deviations, 0) + coalesce(pow({mean_delta}, 2) * {weight}, 0)
            as squared_deviations""",
        "greatest(new.last_at, old.last_at) as last_at",
        "old.uses is null as is_new",
    )


def measure(tallies: DataFrame, is_new: str = "true") -> DataFrame:
    """Roll up partial aggregates into one ``MEASURES_SCHEMA`` row per customer.

    The top type is the most frequent one, with ties broken by the smallest value. Given only the running
    aggregates changed by a batch, and an ``is_new`` SQL predicate identifying the new keys, the result is
    an incremental update for ``apply_updates``.
    """
    return tallies.groupBy("customer_id").agg(
        F.expr("max(uses) as row_count"),
        *[
            F.expr(f"max(if(kind = {AMOUNT}, {name}, null)) as {name}")
            for name in _MOMENTS_SCHEMA.names
        ],
        F.expr(
            f"min(if(kind = {TYPE}, struct(-uses as rarity, value), null)) as top_type"
        ),
        F.expr(f"count_if(kind = {MERCHANT} and {is_new}) as unique_merchants"),
    )


def apply_updates(updates: DataFrame) -> DataFrame:
    """Combine incremental updates into each customer's current measures, taking the maximum of any extra column.

    Counts increase monotonically, so the moments with the highest row count are the latest, and a type can only
    become the most frequent in a batch that changes its count.
    """
    return updates.groupBy("customer_id").agg(
        F.expr("max(row_count) as row_count"),
        *[
            F.expr(f"max_by({name}, row_count) as {name}")
            for name in _MOMENTS_SCHEMA.names
        ],
        F.expr("min(top_type) as top_type"),
        F.expr("sum(unique_merchants) as unique_merchants"),
        *[
            F.max(name).alias(name)
            for name in updates.columns
            if name not in MEASURES_SCHEMA.names
        ],
    )


def transaction_feature_columns(run_time: datetime) -> list[Column | str]:
    """Return the column expressions that derive the features from a customer's measures."""
    return [
        "customer_id",
        "total_amount",
        F.expr("try_divide(total_amount, transaction_count) as avg_amount"),
        "transaction_count",
        F.expr(
            "if(transaction_count > 1, sqrt(squared_deviations / (transaction_count - 1)), 0) as amount_std"
        ),
        whole_days_between(F.col("last_at"), timestamp_literal(run_time)).alias(
            "days_since_last_transaction"
        ),
        F.expr("top_type.value as most_frequent_type"),
        "unique_merchants",
    ]
