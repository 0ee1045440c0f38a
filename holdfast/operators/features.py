"""The customer feature table: cleaned customer attributes, activity aggregates, and derived ratios and flags."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import to_indicator, round_to_cents
from holdfast.operators.activity import summarise_tickets, with_total_spend
from holdfast.operators.cleaning import (
    CleaningParams,
    make_cleaner,
    deduplicate_customers,
    fit_cleaning,
)
from holdfast.operators.joins import prepare_lookup_join
from holdfast.operators.quantiles import exact_quantiles
from holdfast.operators.spending import summarise_transactions
from holdfast.runtime import run_concurrently, materialize
from holdfast.schemas import (
    CUSTOMER_COLUMNS,
    FEATURE_TABLE_SCHEMA,
    MODEL_FEATURES,
    SUPPORT_FEATURES_SCHEMA,
    TRANSACTION_FEATURES_SCHEMA,
)

ACTIVITY_COLUMNS = (*TRANSACTION_FEATURES_SCHEMA.names, *SUPPORT_FEATURES_SCHEMA.names)
ZERO_FILL_COLUMNS = [name for name in ACTIVITY_COLUMNS if name != "most_frequent_type"]

# Customers are flagged as high-value above this spend quantile, and as recent below this tenure.
HIGH_VALUE_QUANTILE = Fraction(4, 5)
RECENT_CUSTOMER_MONTHS = 12

SEGMENT_COLUMNS = (
    "account_type",
    "location",
    "is_high_value",
    "is_recent_customer",
    "has_complaints",
)


@dataclass(frozen=True)
class FeatureSet:
    """A feature table and the fitted parameters used to build it."""

    rows: DataFrame
    cleaning: CleaningParams
    high_value_cutoff: float | None


def build_features(
    customers: DataFrame,
    transactions: DataFrame,
    tickets: DataFrame,
    run_time: datetime,
) -> FeatureSet:
    """Build one row of features per customer from the three extracts."""
    return combine_features(
        customers,
        summarise_transactions(transactions, run_time),
        summarise_tickets(tickets),
    )


def combine_features(
    customers: DataFrame, transaction_summary: DataFrame, ticket_summary: DataFrame
) -> FeatureSet:
    """Build the features from the customers file and the per-customer transaction and ticket summaries.

    All three join inputs have one row per customer, so the joins have no hot keys and reuse the
    existing partitioning. The result is materialized once because the high-value cutoff depends
    on every row, and computing it should not rescan the transactions.
    """
    with_activity = (
        deduplicate_customers(customers)
        .join(transaction_summary, "customer_id", "left")
        .join(ticket_summary, "customer_id", "left")
        .fillna(0, ZERO_FILL_COLUMNS)
        .select(*CUSTOMER_COLUMNS, *ACTIVITY_COLUMNS)
    )

    def materialize_and_fit_cutoff() -> tuple[DataFrame, float | None]:
        materialized = materialize(with_activity)
        return materialized, high_value_cutoff(materialized)

    def fit_cleaner() -> tuple[CleaningParams, Callable[[DataFrame], DataFrame]]:
        params = fit_cleaning(customers)
        return params, make_cleaner(params)

    (joined, cutoff), (cleaning_params, clean) = run_concurrently(
        customers.sparkSession, materialize_and_fit_cutoff, fit_cleaner
    )
    return FeatureSet(
        _with_flags(_with_ratios(clean(joined)), cutoff).select(
            *FEATURE_TABLE_SCHEMA.names
        ),
        cleaning_params,
        cutoff,
    )


def make_feature_builder(feature_set: FeatureSet) -> Callable[[DataFrame], DataFrame]:
    """Return a function that builds features for new customer rows using a previous run's activity and parameters.

    Nothing is refitted and no rows are dropped, so the result doesn't depend on how the input is batched.
    """
    add_activity = prepare_lookup_join(
        feature_set.rows.select("customer_id", *ACTIVITY_COLUMNS), "customer_id"
    )
    clean = make_cleaner(feature_set.cleaning)

    def build(customers: DataFrame) -> DataFrame:
        joined = add_activity(customers).fillna(0, ZERO_FILL_COLUMNS)
        return _with_flags(_with_ratios(clean(joined)), feature_set.high_value_cutoff)

    return build


def high_value_cutoff(customers: DataFrame) -> float | None:
    """Compute the exact ``total_amount`` quantile above which a customer is high-value."""
    totals = customers.select(round_to_cents("total_amount").alias("total_amount"))
    return exact_quantiles(totals, ["total_amount"], HIGH_VALUE_QUANTILE)[
        "total_amount"
    ]


def compute_customer_totals(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each distinct customer's total spend, rounded to cents."""
    totals = with_total_spend(customers.select("customer_id").distinct(), transactions)
    return totals.withColumn("total_amount", round_to_cents("total_amount"))


def build_segment_features(
    customers: DataFrame, transactions: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Build just the features ``compute_segment_churn`` needs, reading only customer IDs and amounts from transactions."""
    with_totals = with_total_spend(deduplicate_customers(customers), transactions)
    joined = with_totals.join(summarise_tickets(tickets), "customer_id", "left")
    materialized = materialize(
        joined.select(
            "account_type",
            "location",
            "tenure_months",
            "churn",
            "total_amount",
            "total_tickets",
        )
    )
    return _with_flags(materialized, high_value_cutoff(materialized))


def compute_segment_churn(features: DataFrame) -> DataFrame:
    """Compute churn rate and spend for each segment and overall, in a single pass."""
    segment_pairs = ", ".join(f"'{name}', string({name})" for name in SEGMENT_COLUMNS)
    stack_expr = f"stack({len(SEGMENT_COLUMNS) + 1}, {segment_pairs}, 'all', 'all') as (dimension, segment)"
    return (
        features.selectExpr(stack_expr, "churn", "total_amount")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.expr("count_if(churn in (0, 1)) as labelled"),
            F.expr("count_if(churn = 1) as churned"),
            F.expr(
                "try_divide(count_if(churn = 1), count_if(churn in (0, 1))) as churn_rate"
            ),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def compute_registry_coverage(features: DataFrame, registry: DataFrame) -> DataFrame:
    """Reconcile the registry with the feature table, reporting presence in each, model usage and null counts."""
    null_counts = features.selectExpr(
        *[f"count_if(`{name}` is null) as `{name}`" for name in features.columns]
    )
    column_stats = null_counts.unpivot(
        [], features.columns, "feature_name", "null_count"
    )
    return column_stats.join(
        registry.withColumn("listed", F.lit(True)), "feature_name", "full"
    ).select(
        "feature_name",
        F.isnotnull("null_count").alias("in_table"),
        F.isnotnull("listed").alias("documented"),
        "feature_type",
        "description",
        F.col("feature_name").isin(*MODEL_FEATURES).alias("used_by_model"),
        "null_count",
    )


def _with_ratios(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "try_divide(income, num_products + 1D) as income_per_product",
        "try_divide(total_amount, transaction_count + 1D) as amount_per_transaction",
        "try_divide(total_tickets, tenure_months + 1D) as tickets_per_tenure",
    )


def _with_flags(df: DataFrame, cutoff: float | None) -> DataFrame:
    return df.withColumns(
        {
            "is_high_value": to_indicator(
                round_to_cents("total_amount") > F.lit(cutoff)
            ),
            "is_recent_customer": to_indicator(
                F.col("tenure_months") < RECENT_CUSTOMER_MONTHS
            ),
            "has_complaints": to_indicator(F.col("total_tickets") > 0),
        }
    )
