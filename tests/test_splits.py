"""Tests for the sizes and stability of customer train/test splits."""

import math
from collections import Counter

import pytest
from holdfast.plans.common_sql import FIRST_CUSTOMER_ROWS
from holdfast.plans.model_inputs import stable_split, stratified_split
from holdfast.schemas import INT, STRING
from tests.support import create_df, run_sql, values, write_tables


def labelled(spark, num_retained, num_churned):
    ids = [None, "", *[f"C{index:05}" for index in range(num_retained + num_churned)]]
    return create_df(
        spark,
        zip(ids, [0] * num_retained + [1] * num_churned),
        customer_id=STRING,
        churn=INT,
    )


def collect_split_assignments(df, split):
    return values(df.withColumn("part", split.part))


def test_stratified_split_covers_deduplicated_labelled_customers(spread, awkward_dir):
    expected = run_sql(
        f"select customer_id, churn from ({FIRST_CUSTOMER_ROWS}) where churn in (0, 1)",
        awkward_dir,
    )
    rows = values(stratified_split(spread, awkward_dir))
    assert Counter(row[:2] for row in rows) == Counter(
        tuple(row.values()) for row in expected.to_pylist()
    )
    for label in (0, 1):
        split_names = [split_name for _, churn, split_name in rows if churn == label]
        assert split_names.count("test") == round(len(split_names) / 5)


def test_stable_split_keeps_assignments_across_snapshots(spark, tmp_path):
    snapshots = [
        {
            "snapshot_id": f"day {day}",
            "row_no": index,
            "customer_id": f"C{index}",
            "churn": (index + day) % 2,
        }
        for day in range(3)
        for index in range(500 * day, 3000 + 500 * day)
    ]
    edge_cases = [
        {"snapshot_id": "day 0", "row_no": -2},
        {"snapshot_id": "day 0", "row_no": -1, "customer_id": "C1"},
    ]
    rows = values(
        stable_split(
            spark, write_tables(tmp_path, customer_snapshots=snapshots + edge_cases)
        )
    )
    assert len(rows) == len(snapshots)
    assert [row[:3] for row in rows if row[2] is None] == [("day 0", "C1", None)]
    assert (
        len({(customer_id, split_name) for _, customer_id, _, split_name in rows})
        == 4000
    )
    test_counts = Counter(
        (day, churn) for day, _, churn, split_name in rows if split_name == "test"
    )
    for stratum, size in Counter((day, churn) for day, _, churn, _ in rows).items():
        assert abs(test_counts[stratum] - size / 5) <= 2 + 2 * math.sqrt(size)
