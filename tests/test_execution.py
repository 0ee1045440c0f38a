"""Tests for job execution: predicate pushdown, column pruning, shuffle counts and recovery from executor loss."""

import re
from functools import reduce

import pytest

from holdfast.operators.activity import summarise_tickets
from holdfast.operators.cleaning import deduplicate_customers
from holdfast.operators.spending import summarise_transactions
from holdfast.plans import evaluation, features, monitoring, scoring, snapshots
from holdfast.settings import DEFAULT_RUN_TIME
from holdfast.sources.extracts import read_extracts
from tests.support import assert_same_table, simulate_executor_loss, get_physical_plan


@pytest.mark.parametrize(
    "job",
    [features.feature_table, evaluation.roc_auc, evaluation.lift_by_decile],
    ids=lambda job: job.__name__,
)
def test_results_can_be_recomputed_after_executor_loss(spread, awkward_dir, job):
    result_df = job(spread, awkward_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spread)
    assert_same_table(result_df.toArrow(), expected)


@pytest.mark.parametrize(
    ("job", "column"),
    [(snapshots.latest_snapshot, "snapshot_id"), (scoring.risk_bands, "run_id")],
)
def test_latest_run_filter_is_pushed_down_to_scan(spark, awkward_dir, job, column):
    assert f"EqualTo({column},2025" in get_physical_plan(job(spark, awkward_dir))


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (monitoring.flow_health, "additional_info"),
        (scoring.spend_at_risk, "merchant_category"),
    ],
)
def test_unused_wide_columns_are_pruned(spark, awkward_dir, job, column):
    scanned_columns = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(job(spark, awkward_dir))
    )
    assert scanned_columns and column not in "".join(scanned_columns)


def test_feature_table_inputs_join_without_extra_shuffle(spread, awkward_dir):
    customers_df, transactions_df, tickets_df = read_extracts(spread, awkward_dir)
    spending_df = summarise_transactions(transactions_df, DEFAULT_RUN_TIME)
    join_inputs = (
        deduplicate_customers(customers_df),
        spending_df,
        summarise_tickets(tickets_df),
    )
    joined_df = reduce(
        lambda left, right: left.join(right, "customer_id", "left"), join_inputs
    )
    assert [
        get_physical_plan(df).count("Exchange hashpartitioning")
        for df in (*join_inputs, joined_df)
    ] == [1, 2, 1, 4]
