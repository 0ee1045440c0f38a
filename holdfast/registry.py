"""Default feature registry describing each feature table column, used by deployments without their own registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import create_local_df
from holdfast.schemas import FEATURE_CATALOG_SCHEMA

REGISTRY_VERSION = "1.0"

FEATURE_DEFINITIONS = (
    (
        "customer_id",
        "The id under which the source systems know the customer",
        "categorical",
    ),
    ("age", "Age in years, from 18 to 80; the median if unknown", "numerical"),
    ("income", "Income per year; the median if unknown", "numerical"),
    ("account_type", "The kind of account, as delivered", "categorical"),
    ("tenure_months", "Months since the account was opened", "numerical"),
    ("location", "The customer's town, as delivered", "categorical"),
    ("has_credit_card", "Whether the customer holds a credit card", "binary"),
    ("num_products", "Products that the customer holds", "numerical"),
    (
        "is_active_member",
        "Whether the source system counts the customer as active",
        "binary",
    ),
    ("churn", "The label: whether the customer has left", "binary"),
    (
        "account_type_encoded",
        "Position of the account type among the sorted types",
        "categorical",
    ),
    ("location_encoded", "Position of the town among the sorted towns", "categorical"),
    ("total_amount", "Sum of the amounts, refunds deducted", "numerical"),
    ("avg_amount", "Mean of the amounts", "numerical"),
    ("transaction_count", "Transactions that have an amount", "numerical"),
    ("amount_std", "Sample standard deviation of the amounts", "numerical"),
    (
        "days_since_last_transaction",
        "Whole days from the latest transaction to the run",
        "numerical",
    ),
    ("most_frequent_type", "The commonest type of transaction", "categorical"),
    ("unique_merchants", "Distinct merchant categories", "numerical"),
    ("total_tickets", "Support tickets with a readable date", "numerical"),
    ("avg_resolution_time", "Mean hours until a ticket was resolved", "numerical"),
    ("avg_satisfaction", "Mean of the ratings given for tickets", "numerical"),
    ("income_per_product", "Income divided by the products plus one", "numerical"),
    (
        "amount_per_transaction",
        "Total amount divided by the transactions plus one",
        "numerical",
    ),
    (
        "tickets_per_tenure",
        "Tickets divided by the months of tenure plus one",
        "numerical",
    ),
    (
        "is_high_value",
        "Whether the total amount is above the 80th percentile",
        "binary",
    ),
    ("is_recent_customer", "Whether the tenure is under twelve months", "binary"),
    ("has_complaints", "Whether the customer has any ticket", "binary"),
)


def build_default_registry(spark: SparkSession, created_at: datetime) -> DataFrame:
    """Return ``FEATURE_DEFINITIONS`` as a DataFrame with the ``feature_catalog`` schema."""
    return create_local_df(
        spark,
        [(*feature, REGISTRY_VERSION, created_at) for feature in FEATURE_DEFINITIONS],
        FEATURE_CATALOG_SCHEMA,
    )
