"""Date parsing and per-customer, daily and point-in-time aggregations for transactions and support tickets."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import (
    parse_timestamp,
    timestamp_literal,
    whole_days_between,
)
from holdfast.functions.numbers import to_indicator, total, nan_to_null
from holdfast.runtime import union_all


def with_recency(transactions: DataFrame, run_time: datetime) -> DataFrame:
    """Add each transaction's parsed timestamp, parse status and age in whole days."""
    transaction_at = F.col("transaction_at")
    status = (
        F.when(F.isnull("transaction_date"), "missing")
        .when(transaction_at.isNull(), "unreadable")
        .otherwise("ok")
    )
    return transactions.withColumn(
        "transaction_at", parse_timestamp(F.col("transaction_date"))
    ).withColumns(
        {
            "date_status": status,
            "days_since_transaction": whole_days_between(
                transaction_at, timestamp_literal(run_time)
            ),
        }
    )


def prepare_transactions(transactions: DataFrame) -> DataFrame:
    """Drop transactions with a null customer ID, replace NaN amounts with null and parse dates."""
    return transactions.filter("customer_id is not null").withColumns(
        {
            "amount": nan_to_null("amount"),
            "transaction_at": parse_timestamp(F.col("transaction_date")),
        }
    )


def prepare_tickets(tickets: DataFrame) -> DataFrame:
    """Drop tickets with a null customer ID and parse dates."""
    valid_tickets = tickets.filter("customer_id is not null")
    return valid_tickets.withColumn("ticket_at", parse_timestamp(F.col("ticket_date")))


def summarise_tickets(tickets: DataFrame) -> DataFrame:
    """Aggregate tickets per customer. The count excludes tickets without a valid date; the averages include them."""
    return (
        prepare_tickets(tickets)
        .groupBy("customer_id")
        .agg(
            F.count("ticket_at").alias("total_tickets"),
            F.avg(nan_to_null("resolution_time_hours")).alias("avg_resolution_time"),
            F.avg("satisfaction_score").alias("avg_satisfaction"),
        )
    )


def with_total_spend(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``total_amount`` to rows keyed by customer, defaulting to 0 for customers without transactions."""
    spend = transactions.groupBy("customer_id").agg(
        total("amount").alias("total_amount")
    )
    return customers.join(spend, "customer_id", "left").fillna(0.0, ["total_amount"])


def aggregate_activity(transactions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return one row per customer in either source. Uses a single aggregation, so it also supports streaming."""
    events = union_all(
        [
            prepare_transactions(transactions).select(
                "customer_id", "received_at", "amount"
            ),
            prepare_tickets(tickets).select(
                "customer_id", "received_at", "ticket_at", "satisfaction_score"
            ),
        ]
    )
    return events.groupBy("customer_id").agg(
        total("amount").alias("total_amount"),
        F.expr("count(amount) as transaction_count"),
        F.expr("count(ticket_at) as total_tickets"),
        F.expr("coalesce(avg(satisfaction_score), 0) as avg_satisfaction"),
        to_indicator(F.count("ticket_at") > 0).alias("has_complaints"),
        F.expr("max(received_at) as last_received_at"),
    )


def aggregate_daily_totals(transactions: DataFrame) -> DataFrame:
    """Count rows and late arrivals (over 24 hours) and sum amounts per booking day and type. Supports streaming."""
    parsed = transactions.withColumn(
        "transaction_at", parse_timestamp(F.col("transaction_date"))
    )
    return (
        parsed.groupBy(
            F.expr("date(transaction_at) as booking_day"), "transaction_type"
        ).agg(
            F.expr("count(transaction_at) as row_count"),
            total("amount").alias("total_amount"),
            F.expr(
                "count_if(received_at > transaction_at + interval 24 hours) as late_rows"
            ),
        )
        # Drop unparseable dates after aggregating; filtering before the groupBy would parse every date twice.
        .filter("row_count > 0")
    )


def aggregate_activity_as_of(
    transactions: DataFrame, tickets: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Compute each customer's point-in-time activity from the rows received before the start of each run date.

    Each row is aggregated once, under the first run date after its arrival, and cumulative sums carry
    it forward to later dates. The input is therefore processed the same number of times for one date or many.
    """
    dates = sorted(set(run_dates))
    if not dates:
        raise ValueError("At least one run date is needed.")
    cases = " ".join(
        f"when received_at < timestamp_ntz'{day}' then {index}"
        for index, day in enumerate(dates)
    )

    def assign_period(df: DataFrame) -> DataFrame:
        before_cutoff = df.filter(f"received_at < timestamp_ntz'{dates[-1]}'")
        return before_cutoff.withColumn("period", F.expr(f"case {cases} end"))

    period_transactions = assign_period(prepare_transactions(transactions))
    new_merchants = (
        period_transactions.filter("merchant_category is not null")
        .groupBy("customer_id", "merchant_category")
        .agg(F.min("period").alias("period"))
        .select("customer_id", "period", F.lit(1).alias("new_merchant"))
    )
    events = union_all(
        [
            period_transactions.select(
                "customer_id", "period", "amount", "transaction_at"
            ),
            new_merchants,
            assign_period(prepare_tickets(tickets)).select(
                "customer_id", "period", "ticket_at"
            ),
        ]
    )
    period_totals = events.groupBy("customer_id", "period").agg(
        total("amount").alias("total_amount"),
        F.count("amount").alias("transaction_count"),
        F.count("new_merchant").alias("unique_merchants"),
        F.count("ticket_at").alias("total_tickets"),
        F.max("transaction_at").alias("last_at"),
    )

    # Each customer has at most one row per run date here, so the window partitions are small.
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    cumulative_window = customer_window.rowsBetween(Window.unboundedPreceding, 0)
    sum_columns = [
        "total_amount",
        "transaction_count",
        "unique_merchants",
        "total_tickets",
    ]
    running_totals = period_totals.select(
        "customer_id",
        "period",
        F.lead("period", 1, len(dates)).over(customer_window).alias("next_period"),
        F.max("last_at").over(cumulative_window).alias("last_at"),
        *[F.sum(name).over(cumulative_window).alias(name) for name in sum_columns],
    )
    dates_sql = ", ".join(f"date'{day}'" for day in dates)
    snapshots = running_totals.withColumn(
        "as_of",
        F.expr(f"explode(slice(array({dates_sql}), period + 1, next_period - period))"),
    )
    recency = whole_days_between(F.col("last_at"), F.col("as_of").cast("timestamp_ntz"))
    return snapshots.select(
        "as_of",
        "customer_id",
        *sum_columns,
        recency.alias("days_since_last_transaction"),
    )
