"""Compare estimates with exact results, using edge-case rows plus enough data to trigger sketch compression."""

import math
import random
from collections import defaultdict
from datetime import datetime

import numpy
import pytest
from pyspark.sql import functions as F

from holdfast.operators.estimates import MERCHANT_COUNT_RSD, estimate_distinct_merchants
from holdfast.plans import estimates
from holdfast.plans.common_sql import parse_timestamp_sql
from holdfast.plans.evaluation_sql import ROC_AUC
from holdfast.plans.features_sql import CUSTOMER_TOTALS
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    index_by,
    largest_partition_share,
    collect_records,
    run_sql,
    write_tables,
)

CUSTOMERS = 45_000


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(13)
    tables = build_edge_case_tables()
    for i in range(CUSTOMERS):
        key = {"customer_id": f"E{i}"}
        churn = rng.randrange(2)
        customer = key | {
            "row_no": 10**6 + i,
            "income": int(rng.lognormvariate(10, 2)),
            "churn": churn,
        }
        tables["customer_extract"].append(customer)
        tables["customer_snapshots"].append(
            customer | {"snapshot_id": "20251201_000000"}
        )
        # Cluster the scores within about 1e-6 of each other, where fixed-width bins could not distinguish them.
        clustered_score = 0.4 + (rng.random() + 0.3 * churn) / 10**6
        tables["score_history"].append(
            key
            | {
                "run_id": "large",
                "model_name": "m",
                "churn_probability": clustered_score,
            }
        )
        tables["stage_metrics"].append(
            {
                "stage": "large",
                "status": "success",
                "duration_seconds": rng.expovariate(),
            }
        )
        tables["transaction_extract"] += [
            key
            | {
                "transaction_date": "2023-01-05 00:00:00",
                "amount": rng.randrange(10**6) / 100,
            },
            {
                "customer_id": f"E{int(rng.paretovariate(0.6))}",
                "transaction_date": str(datetime(2023, rng.choice([3, 4]), 1)),
                "merchant_category": str(rng.randrange(20_000)),
            },
        ]
    return tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, tables):
    return write_tables(tmp_path_factory.mktemp("estimates"), **tables)


def group_values(rows, keys, column):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row.get(key) for key in keys)].append(row.get(column))
    return groups


def assert_near_quantile(estimate, sample, probability, rank_error):
    sample = numpy.array(sample)
    assert sample.min() <= estimate <= sample.max()
    assert (sample < estimate).mean() <= probability + rank_error
    assert (sample > estimate).mean() <= 1 - probability + rank_error


def test_approx_medians(spark, data_dir, tables):
    rows = {
        (row["snapshot_id"], row["column_name"]): row
        for row in collect_records(estimates.approx_medians(spark, data_dir))
    }
    for column in ("age", "income"):
        for (snapshot_id,), column_values in group_values(
            tables["customer_snapshots"], ["snapshot_id"], column
        ).items():
            row, non_null_values = rows.pop((snapshot_id, column)), [
                value for value in column_values if value is not None
            ]
            assert row["value_count"] == len(non_null_values)
            if non_null_values:
                assert_near_quantile(
                    row["median_estimate"], non_null_values, 0.5, 0.001
                )
            else:
                assert row["median_estimate"] is None
    assert not rows


def test_approx_high_value(spark, data_dir):
    rows = index_by("customer_id", estimates.approx_high_value(spark, data_dir))
    totals = {
        row["customer_id"]: row["total_amount"]
        for row in run_sql(CUSTOMER_TOTALS, data_dir).to_pylist()
    }
    assert {
        customer_id: row["total_amount"] for customer_id, row in rows.items()
    } == totals
    [cutoff] = {row["cutoff"] for row in rows.values()}
    assert_near_quantile(cutoff, list(totals.values()), 0.8, 0.001)
    assert all(
        row["is_high_value"] == (row["total_amount"] > cutoff) for row in rows.values()
    )


def test_approx_unique_merchants(spark, data_dir, tables):
    rows = index_by("customer_id", estimates.approx_unique_merchants(spark, data_dir))
    merchants = group_values(
        tables["transaction_extract"], ["customer_id"], "merchant_category"
    )
    assert len(rows) == len(merchants) - 1
    num_within_tolerance = 0
    for customer_id, row in rows.items():
        exact_count = len(set(merchants[customer_id,]) - {None})
        error = abs(row["unique_merchants"] - exact_count)
        assert row["row_count"] == len(merchants[customer_id,])
        assert (row["unique_merchants"] == 0) == (exact_count == 0)
        assert error <= max(5, 0.3 * exact_count)
        num_within_tolerance += error <= max(2, 0.1 * exact_count)
    assert num_within_tolerance >= 0.99 * len(rows)


def test_merchant_sketch_partitions_scale_with_customer_count(spark):
    single_partition_spark = spark.newSession()
    single_partition_spark.conf.set("spark.sql.shuffle.partitions", "1")
    transactions_df = single_partition_spark.range(240_000).selectExpr(
        "if(id < 120000, string(id), 'busy') as customer_id",
        "string(nullif(id % 5000, 0)) as merchant_category",
    )
    result_df = estimate_distinct_merchants(transactions_df)
    assert largest_partition_share(result_df) < 0.4
    agg_exprs = F.count("*"), F.approx_count_distinct(
        "merchant_category", MERCHANT_COUNT_RSD
    )
    assert sorted(result_df.collect()) == sorted(
        transactions_df.groupBy("customer_id").agg(*agg_exprs).collect()
    )


def test_approx_active_customers(spark, data_dir):
    exact_sql = f"""
    with dated as (
        select customer_id, date_trunc('month', {parse_timestamp_sql("transaction_date")})::date as month
        from transaction_extract where customer_id is not null and month is not null)
    select m.month, count(*) filter (d.month = m.month) as row_count,
        count(distinct customer_id) filter (d.month = m.month) as active_customers,
        count(distinct customer_id) as active_three_months
    from (select distinct month from dated) m join dated d on d.month between m.month - interval 2 month and m.month
    group by m.month
    """
    rows = index_by("month_start", estimates.approx_active_customers(spark, data_dir))
    for expected in run_sql(exact_sql, data_dir).to_pylist():
        row = rows.pop(expected["month"])
        assert row["row_count"] == expected["row_count"]
        for column in ("active_customers", "active_three_months"):
            assert math.isclose(row[column], expected[column], rel_tol=0.05, abs_tol=2)
    assert not rows


def test_approx_roc_auc(spark, data_dir):
    rows = {
        (row["run_id"], row["model_name"]): row
        for row in collect_records(estimates.approx_roc_auc(spark, data_dir))
    }
    for expected in run_sql(ROC_AUC, data_dir).to_pylist():
        row = rows.pop((expected["run_id"], expected["model_name"]))
        assert (row["positives"], row["negatives"]) == (
            expected["positives"],
            expected["negatives"],
        )
        assert row["auc_estimate"] == pytest.approx(expected["auc_score"], abs=0.002)
    assert not rows


def test_approx_stage_durations(spark, data_dir, tables):
    durations = group_values(
        tables["stage_metrics"], ["stage", "status"], "duration_seconds"
    )
    for row in collect_records(estimates.approx_stage_durations(spark, data_dir)):
        sample = durations.pop((row["stage"], row["status"]))
        assert row["entry_count"] == len(sample)
        for column, probability in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert_near_quantile(row[column], sample, probability, 0.002)
    assert not durations


@pytest.mark.parametrize(
    "name", [name for name in vars(estimates) if name.startswith("approx_")]
)
def test_empty_input_returns_no_estimates(spark, empty_dir, name):
    assert not collect_records(getattr(estimates, name)(spark, empty_dir))
