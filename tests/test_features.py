"""Tests for cleaning and feature engineering on a small dataset with hand-computed expected values."""

import random
from datetime import date, datetime

import pytest

from holdfast.models.scaling import fit_scaler, build_labelled_matrix
from holdfast.operators.activity import aggregate_activity_as_of
from holdfast.operators.features import build_features, make_feature_builder
from holdfast.plans.feature_store import month_starts
from holdfast.plans.features import transaction_features
from holdfast.plans.features_sql import TRANSACTION_FEATURES
from holdfast.schemas import MODEL_FEATURES
from tests.support import (
    assert_matches_sql,
    index_by,
    get_physical_plan,
    table,
    values,
    write_tables,
)

RUN_TIME = datetime(2025, 6, 10)

CUSTOMERS = [
    {"row_no": 9, "customer_id": "a", "age": 99, "income": 900, "location": "Dropped"},
    {
        "row_no": 1,
        "customer_id": "a",
        "age": 17,
        "income": 100,
        "location": "b",
        "tenure_months": 11,
        "churn": 1,
    },
    {
        "row_no": 2,
        "customer_id": "b",
        "age": 81,
        "location": "B",
        "num_products": 1,
        "tenure_months": 12,
        "churn": 0,
    },
    {
        "row_no": 3,
        "customer_id": "c",
        "income": 200,
        "num_products": -1,
        "tenure_months": -1,
    },
    {
        "row_no": 4,
        "customer_id": None,
        "age": 40,
        "income": 400,
        "location": "b",
        "churn": 0,
    },
]
TRANSACTIONS = [
    {
        "customer_id": "a",
        "amount": 10.0,
        "transaction_type": "Pay",
        "transaction_date": "2025-06-08 12:00:00",
    },
    {
        "customer_id": "a",
        "amount": 30.0,
        "transaction_type": "Buy",
        "merchant_category": "food",
    },
    {"customer_id": "b", "amount": 5.0, "transaction_date": "2025-06-10 00:00:01"},
    {"customer_id": None, "amount": 1000.0},
    {"customer_id": "stranger", "amount": 1000.0},
]
TICKETS = [
    {
        "customer_id": "a",
        "ticket_date": "2025-01-01 00:00:00",
        "resolution_time_hours": 3.0,
        "satisfaction_score": 1,
    },
    {"customer_id": "a", "ticket_date": "yesterday", "satisfaction_score": 4},
]

# Expected values for customers a, b, c and the customer with a null ID, in that order.
EXPECTED = {
    "age": [18, 80, 60.5, 40],
    "income": [100, 300, 200, 400],
    "location_encoded": [1, 0, 2, 1],
    "total_amount": [40, 5, 0, 0],
    "amount_std": [200**0.5, 0, 0, 0],
    "days_since_last_transaction": [1, -1, 0, 0],
    "most_frequent_type": ["Buy", None, None, None],
    "unique_merchants": [1, 0, 0, 0],
    "total_tickets": [1, 0, 0, 0],
    "avg_satisfaction": [2.5, 0, 0, 0],
    "income_per_product": [None, 150, None, None],
    "amount_per_transaction": [40 / 3, 2.5, 0, 0],
    "tickets_per_tenure": [1 / 12, 0, None, None],
    "is_high_value": [1, 0, 0, 0],
    "is_recent_customer": [1, 0, 1, 0],
    "has_complaints": [1, 0, 0, 0],
}


@pytest.fixture(scope="module")
def features(spark):
    extracts = {
        "customer_extract": CUSTOMERS,
        "transaction_extract": TRANSACTIONS,
        "support_extract": TICKETS,
    }
    return build_features(
        *[table(spark, name, records) for name, records in extracts.items()], RUN_TIME
    )


def test_feature_values(features):
    rows = index_by("customer_id", features.rows)
    assert len(rows) == 4
    for column, expected in EXPECTED.items():
        assert [
            rows[customer_id][column] for customer_id in ("a", "b", "c", None)
        ] == pytest.approx(expected), column


def test_medians_include_duplicates_and_cutoff_includes_zeros(features):
    assert features.cleaning.medians == {"age": 60.5, "income": 300}
    assert features.high_value_cutoff == pytest.approx(19)


def test_feature_builder_applies_fitted_values_to_new_rows(spark, features):
    new_customers_df = table(
        spark,
        "customer_extract",
        [{"customer_id": "a", "location": "New"}, {"customer_id": "z"}],
    )
    columns = (
        "customer_id",
        "age",
        "location_encoded",
        "total_amount",
        "is_high_value",
    )
    assert values(make_feature_builder(features)(new_customers_df), *columns) == [
        ("a", 60.5, None, 40, 1),
        ("z", 60.5, 2, 0, 0),
    ]


def test_matrix_skips_missing_features_and_constant_features_scale_to_zero(features):
    matrix_df = build_labelled_matrix(features.rows.drop("income"))
    assert matrix_df.columns == [
        "customer_id",
        *[name for name in MODEL_FEATURES if name != "income"],
        "churn",
    ]
    scaled_pdf = fit_scaler(matrix_df).apply(matrix_df).toPandas()
    assert list(scaled_pdf["has_credit_card"]) == [0, 0, 0]
    assert (scaled_pdf["age"].mean(), scaled_pdf["age"].std(ddof=0)) == pytest.approx(
        (0, 1)
    )


@pytest.mark.parametrize(
    ("types", "merchants"), [(32, 1024), (33, 64), (2, 1025), (2000, 2000)]
)
def test_transaction_features_are_exact_for_any_category_cardinality(
    spread, tmp_path, types, merchants
):
    rng = random.Random(5)
    transactions = [
        {
            "customer_id": rng.choice(
                ["pooled", str(rng.randrange(30)), str(rng.randrange(300))]
            ),
            "amount": rng.randrange(10_000) / 100,
            "transaction_type": f"type {i % types}",
            "merchant_category": f"merchant {i % merchants}",
        }
        for i in range(3000)
    ]
    data_dir = write_tables(
        tmp_path,
        transaction_extract=[*transactions, {"customer_id": "blank"}, {"amount": 1.0}],
    )
    result_df = transaction_features(spread, data_dir)
    assert [
        get_physical_plan(result_df).count(operator)
        for operator in ("FileScan", "Exchange")
    ] == [1, 2]
    assert_matches_sql(result_df, TRANSACTION_FEATURES, data_dir)


def test_point_in_time_features_exclude_records_not_yet_received(spark):
    transaction = {
        "customer_id": "a",
        "transaction_date": "2025-01-10 00:00:00",
        "amount": 1.0,
    }
    transactions = [
        transaction | {"received_at": received_at}
        for received_at in (datetime(2025, 1, 10), datetime(2025, 2, 1))
    ]
    as_of_dates = month_starts(date(2025, 3, 15), 4)
    assert as_of_dates == [
        date(2024, 12, 1),
        date(2025, 1, 1),
        date(2025, 2, 1),
        date(2025, 3, 1),
    ]
    activity_df = aggregate_activity_as_of(
        table(spark, "transaction_extract", transactions),
        table(spark, "support_extract", []),
        as_of_dates,
    )
    assert values(
        activity_df, "as_of", "total_amount", "days_since_last_transaction"
    ) == [
        (date(2025, 2, 1), 1.0, 22),
        (date(2025, 3, 1), 2.0, 50),
    ]
