"""Approximate aggregations using mergeable sketches, each built in a single pass with bounded memory per group."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import to_indicator
from holdfast.operators.activity import prepare_transactions
from holdfast.operators.evaluation import RUN_MODEL_KEYS
from holdfast.operators.features import HIGH_VALUE_QUANTILE
from holdfast.runtime import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Number of quantiles that summarise each class's scores. Each represents an equal number of rows.
CURVE_QUANTILES = 1000

# Relative standard error of a customer's distinct merchant count in the thousands; it is lower for smaller counts.
MERCHANT_COUNT_RSD = 0.035

# Approximate limit on customers per task, since even an empty merchant sketch takes over 800 bytes.
CUSTOMERS_PER_TASK = 50_000

# Customers with more rows than this are hot keys, whose rows are not shuffled to a single task.
HOT_KEY_ROWS = 100_000

# Monthly distinct customer counts are exact up to 2 ** 14, with a standard error of 0.8% above that.
CUSTOMER_SKETCH_BITS = 14

DURATION_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_quantiles(
    column: Column | str, probabilities: float | Sequence[float]
) -> Column:
    """Return an aggregate expression for one approximate quantile, or an array of them, at ``QUANTILE_ACCURACY``."""
    probabilities_sql = (
        f"array({', '.join(f'{p}D' for p in probabilities)})"
        if isinstance(probabilities, Sequence)
        else f"{probabilities}D"
    )
    return F.percentile_approx(column, F.expr(probabilities_sql), QUANTILE_ACCURACY)


def estimate_medians(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count and approximate median for each snapshot and column."""
    estimates = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            estimate_quantiles(F.col(name).cast("double"), 0.5).alias(
                "median_estimate"
            ),
        )
        for name in columns
    ]
    per_snapshot = snapshots.groupBy("snapshot_id").agg(
        F.array(*estimates).alias("estimates")
    )
    return per_snapshot.select("snapshot_id", F.inline("estimates"))


def flag_high_value(totals: DataFrame) -> DataFrame:
    """Add an approximate high-value cutoff to customer totals and flag the customers above it."""
    materialized = materialize(totals)
    cutoff = materialized.agg(
        estimate_quantiles("total_amount", float(HIGH_VALUE_QUANTILE))
    ).first()[0]
    with_cutoff = materialized.withColumn("cutoff", F.lit(cutoff).cast("double"))
    return with_cutoff.withColumn(
        "is_high_value", to_indicator(F.expr("total_amount > cutoff"))
    )


def estimate_distinct_merchants(transactions: DataFrame) -> DataFrame:
    """Count each customer's rows and estimate their distinct merchant categories with HyperLogLog++.

    A task holds one sketch per customer it sees, so rows are first repartitioned by customer, with the partition
    count scaled to the number of customers. The few hot keys are instead sketched map-side and their sketches merged.
    """

    def count_merchants(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(
            F.count("*").alias("row_count"),
            F.approx_count_distinct("merchant_category", MERCHANT_COUNT_RSD).alias(
                "unique_merchants"
            ),
        )

    valid_df = transactions.filter("customer_id is not null").select(
        "customer_id", "merchant_category"
    )
    counts = materialize(valid_df.groupBy("customer_id").count())
    hot_keys = F.broadcast(counts.filter(F.col("count") > HOT_KEY_ROWS))
    num_partitions = max(
        math.ceil(counts.count() / CUSTOMERS_PER_TASK),
        valid_df.sparkSession.sparkContext.defaultParallelism,
    )
    non_skewed_df = valid_df.join(hot_keys, "customer_id", "left_anti").repartition(
        num_partitions, "customer_id"
    )
    return count_merchants(non_skewed_df).unionByName(
        count_merchants(valid_df.join(hot_keys, "customer_id", "left_semi"))
    )


def estimate_active_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and per rolling three months by merging monthly theta sketches."""
    monthly_sketches = (
        prepare_transactions(transactions)
        .groupBy(F.expr("trunc(date(transaction_at), 'month') as month"))
        .agg(
            F.expr("count(transaction_at) as rows"),
            # Hash the ID first because the sketch ignores empty strings.
            F.expr(
                f"theta_sketch_agg(xxhash64(customer_id), {CUSTOMER_SKETCH_BITS}) as customers"
            ),
        )
        .filter("rows > 0")
    )
    return (
        monthly_sketches.selectExpr("*", "explode(array(0, 1, 2)) as months_later")
        .groupBy(F.expr("add_months(month, months_later) as month_start"))
        .agg(
            F.expr("max(if(months_later = 0, rows, null)) as row_count"),
            F.expr(
                "max(if(months_later = 0, theta_sketch_estimate(customers), null)) as active_customers"
            ),
            F.expr(
                f"theta_sketch_estimate(theta_union_agg(customers, {CUSTOMER_SKETCH_BITS})) as active_three_months"
            ),
        )
        .filter("row_count is not null")
    )


def estimate_auc(scored: DataFrame, keys: Sequence[str] = RUN_MODEL_KEYS) -> DataFrame:
    """Estimate ROC AUC from evenly spaced quantiles of each class's scores.

    The quantiles approximate each class's distribution to within 0.0006, so the estimate is within 0.0012
    of the exact AUC. Unlike with fixed-width bins, this bound holds however tightly the scores cluster.
    """
    probabilities = [
        (index + 0.5) / CURVE_QUANTILES for index in range(CURVE_QUANTILES)
    ]
    class_quantiles = scored.groupBy(*keys, "churn").agg(
        F.count("*").alias("rows"),
        estimate_quantiles("churn_probability", probabilities).alias("quantiles"),
    )
    # Each group has at most 2,000 points, so the window partitions are small.
    points = class_quantiles.select(
        *keys, "churn", "rows", F.explode("quantiles").alias("score")
    )
    negative_count = F.count_if(F.col("churn") == 0)
    negatives_at_or_below = negative_count.over(
        Window.partitionBy(*keys).orderBy("score")
    )
    tied_negatives = negative_count.over(Window.partitionBy(*keys, "score"))
    return (
        points.withColumn("wins", negatives_at_or_below - tied_negatives / 2)
        .groupBy(*keys)
        .agg(
            F.expr("max(churn * rows) as positives"),
            F.expr("max((1 - churn) * rows) as negatives"),
            F.expr(
                "try_divide(sum(churn * wins), sum(churn) * sum(1 - churn)) as auc_estimate"
            ),
        )
    )


def estimate_duration_quantiles(
    entries: DataFrame, quantiles: Mapping[str, float] = DURATION_QUANTILES
) -> DataFrame:
    """Estimate the given duration quantiles for each stage and status."""
    aggregated = entries.groupBy("stage", "status").agg(
        F.count("*").alias("entry_count"),
        estimate_quantiles("duration_seconds", list(quantiles.values())).alias(
            "estimates"
        ),
    )
    quantile_columns = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return aggregated.select("stage", "status", "entry_count", *quantile_columns)
