"""Tests that check jobs against hand-computed results on a small synthetic dataset with ties, nulls and duplicates."""

import math
from datetime import datetime

import pytest

from holdfast.plans import (
    cleaning,
    evaluation,
    feature_store,
    features,
    monitoring,
    scoring,
    snapshots,
    validation,
)
from holdfast.schemas import SUPPORT
from tests.support import values, write_tables

DAYS = [datetime(2025, 1, day) for day in range(1, 9)]


def rows(columns, *records):
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


TABLES = {
    # Customers a and b churned, c and d were retained, and e is unlabelled.
    "customer_extract": rows(
        "row_no customer_id age account_type location churn",
        (9, "a", 30, "Plus", "Ulm", 0),
        (1, "a", 30, "Plus", "Ulm", 1),
        (2, "b", None, None, "Ulm", 1),
        (3, "c", 90, "Plus", None, 0),
        (4, "d", 10, None, None, 0),
        (5, "e", 50, "plus", "Ulm", None),
        (6, None, 60, "Plus", "", 1),
        (8, None, 60, "Plus", "", 1),
    ),
    "transaction_extract": rows(
        "transaction_id customer_id amount received_at",
        (1, "c", 100.0, DAYS[0]),
        (1, "c", -20.0, DAYS[2]),
        (2, "A", math.nan, DAYS[0]),
        (None, None, 5.0, DAYS[0]),
        (None, None, 7.0, DAYS[0]),
    ),
    "support_extract": rows(
        "customer_id ticket_date",
        ("a ", None),
        ("A", None),
        ("d", "2025-01-01 00:00:00"),
    ),
    # In run 2, model m gives b and c the same score, scores d twice, and has three rows missing a label or probability.
    "score_history": rows(
        "run_id model_name customer_id churn_probability",
        *[
            ("2", "m", *score)
            for score in (("a", 1.0), ("c", 0.6), ("b", 0.6), ("d", 0.6), ("d", 0.3))
        ],
        *[("2", "m", *score) for score in (("e", 0.5), (None, 0.9), ("a", None))],
        *[
            ("1", model, *score)
            for model in ("m", "k")
            for score in (("a", 0.5), ("c", 0.1))
        ],
        ("1", "j", "a", 0.9),
    ),
    "customer_snapshots": rows(
        "snapshot_id row_no customer_id age account_type",
        ("s1", 1, "a", 30, None),
        ("s1", 2, "b", 40, None),
        ("s2", 2, "a", 99, None),
        ("s2", 1, "a", 30, None),
        ("s3", 1, "a", 31, "Plus"),
        ("s3", 2, "b", 40, None),
    ),
    "extract_lines": rows(
        "delivery_id entity line_no line",
        *[
            (1, "customers", *line)
            for line in enumerate(["income,age,age", "-5,41.0,x", "", '1,"2', ",,"], 1)
        ],
        (2, "customers", 2, "no header"),
        (
            1,
            "support",
            1,
            SUPPORT.header.replace("ticket_id,customer_id", "customer_id,Ticket_id"),
        ),
        (1, "support", 2, "one line"),
        (1, "support", 3, ""),
        (2, "support", 1, SUPPORT.header),
    ),
    "stage_metrics": rows(
        "entry_id flow_id logged_at stage duration_seconds status additional_info",
        (1, 1, DAYS[7], "inference", 6.0, "failed", '{"error": "caf\\u00e9"}'),
        *[
            (entry_id, 1, DAYS[entry_id], "inference", 1.0, "success", "{}")
            for entry_id in (2, 3, 4, 5)
        ],
        (6, 1, DAYS[6], "inference", 2.0, "Success", '{"error": "cut'),
        (7, 2, DAYS[0], "inference", 3.0, "failed", '{"error": "café"}'),
    ),
    "feature_catalog": rows(
        "feature_name feature_type", ("churn", "binary"), ("Age", "numerical")
    ),
}

LATEST_RUN_FILTER = "run_id = '2'"

# Maps each job to (row filter, columns to select, expected rows).
EXAMPLES = {
    evaluation.classification_metrics: (
        "model_name = 'm'",
        "run_id tp fp fn tn accuracy precision_score recall_score f1_score",
        [("1", 0, 0, 1, 1, 0.5, 0, 0, 0), ("2", 2, 2, 0, 1, 0.6, 0.5, 1, 2 / 3)],
    ),
    evaluation.roc_curve: (
        f"{LATEST_RUN_FILTER} or model_name = 'j'",
        "run_id tp fp threshold recall_score false_positive_rate precision_score",
        [
            ("1", 1, 0, 0.9, 1, None, 1),
            ("2", 1, 0, 1.0, 0.5, 0, 1),
            ("2", 2, 2, 0.6, 1, 2 / 3, 0.5),
            ("2", 2, 3, 0.3, 1, 1, 0.4),
        ],
    ),
    evaluation.best_thresholds: (
        LATEST_RUN_FILTER,
        "threshold f1_score",
        [(1.0, 2 / 3)],
    ),
    evaluation.best_model: (
        "true",
        "run_id model_name auc_score accuracy models_compared",
        [("1", "k", 1, 0.5, 2), ("2", "m", 5 / 6, 0.6, 1)],
    ),
    evaluation.quality_by_segment: (
        LATEST_RUN_FILTER,
        "account_type accuracy auc_score",
        [("Plus", 0.5, 1), (None, 2 / 3, 0.75)],
    ),
    evaluation.score_calibration: (
        LATEST_RUN_FILTER,
        "band row_count avg_probability churn_rate brier_score",
        [(3, 1, 0.3, 0, 0.09), (6, 3, 0.6, 1 / 3, 0.88 / 3), (9, 1, 1, 1, 0)],
    ),
    evaluation.lift_by_decile: (
        LATEST_RUN_FILTER,
        "decile row_count churned lift captured_share",
        [
            (1, 1, 1, 2.5, 0.5),
            (3, 1, 1, 2.5, 1),
            (5, 1, 0, 0, 1),
            (7, 1, 0, 0, 1),
            (9, 1, 0, 0, 1),
        ],
    ),
    scoring.top_risk_customers: (
        "true",
        "location risk_rank customer_id churn_probability",
        [("Ulm", 1, "e", 0.5), (None, 1, "c", 0.6), (None, 2, "d", 0.6)],
    ),
    scoring.spend_at_risk: (
        "true",
        "account_type customers expected_churners total_amount amount_at_risk",
        [("Plus", 1, 0.6, 80, 48), ("plus", 1, 0.5, 0, 0), (None, 1, 0.6, 0, 0)],
    ),
    scoring.risk_migration: (
        "model_name = 'm'",
        "old_level new_level customers",
        [("Low", "Medium", 1), ("Medium", "High", 1), (None, "Medium", 3)],
    ),
    validation.header_drift: (
        "entity = 'support'",
        "delivery_id column_name drift declared_position found_position lines_affected",
        [
            (1, "Ticket_id", "unexpected", None, 2, 1),
            (1, "customer_id", "moved", 2, 1, 1),
            (1, "ticket_id", "missing", 1, None, 1),
        ],
    ),
    validation.validate_customer_files: (
        "true",
        "delivery_id total_records bad_values array_join(issues,'/') passed",
        [
            (
                1,
                2,
                1,
                "Column age has incorrect data type/Negative income values found",
                False,
            ),
            (2, 0, 0, "", True),
        ],
    ),
    validation.duplicate_customers: (
        "true",
        "customer_id extra_rows first_row_no last_row_no conflicting",
        [("a", 1, 1, 9, True), (None, 1, 6, 8, False)],
    ),
    validation.duplicate_transactions: (
        "true",
        "transaction_id extra_rows day(first_received_at) day(last_received_at) min_amount max_amount counted_amount",
        [(1, 1, 1, 3, -20, 100, 80)],
    ),
    validation.orphan_activity: (
        "true",
        "customer_id transaction_rows ticket_rows total_amount",
        [("A", 1, 1, 0), ("a ", 0, 1, 0), (None, 2, 0, 12)],
    ),
    validation.missing_values: (
        "column_name in ('location', 'amount')",
        "entity row_count null_count null_share",
        [("customers", 8, 2, 0.25), ("transactions", 5, 1, 0.2)],
    ),
    snapshots.customer_history: (
        "true",
        "customer_id age valid_from valid_to",
        [
            ("a", 30, "s1", "s3"),
            ("a", 31, "s3", None),
            ("b", 40, "s1", "s2"),
            ("b", 40, "s3", None),
        ],
    ),
    # With s1 as the baseline, age 31 falls in the same bin as 40. Out of a smoothed total of 7.5,
    # one bin count goes from 1.5 to 0.5 and another from 1.5 to 2.5.
    snapshots.snapshot_drift: (
        "snapshot_id = 's3'",
        "column_name row_count psi",
        [
            ("age", 2, math.log(1.5 / 0.5 * 2.5 / 1.5) / 7.5),
            ("income", 2, 0),
            ("tenure_months", 2, 0),
        ],
    ),
    cleaning.apply_saved_cleaning: (
        "customer_id > 'a'",
        "customer_id age income account_type_encoded location_encoded has_unseen",
        [
            ("b", 35.5, None, 1, None, True),
            ("c", 80, None, 0, 0, False),
            ("d", 18, None, 1, 0, False),
            ("e", 50, None, None, None, True),
        ],
    ),
    features.churn_by_segment: (
        "dimension in ('account_type', 'all') or segment = '1'",
        "dimension segment customers labelled churned churn_rate total_amount",
        [
            ("account_type", "Plus", 3, 3, 2, 2 / 3, 80),
            ("account_type", "plus", 1, 0, 0, None, 0),
            ("account_type", None, 2, 2, 1, 0.5, 0),
            ("all", "all", 6, 5, 3, 0.6, 80),
            ("has_complaints", "1", 1, 1, 0, 0, 0),
            ("is_high_value", "1", 1, 1, 0, 0, 80),
        ],
    ),
    feature_store.feature_registry_coverage: (
        "lower(feature_name) in ('age', 'churn')",
        "feature_name in_table documented feature_type used_by_model null_count",
        [
            ("Age", False, True, "numerical", False, None),
            ("age", True, False, None, True, 0),
            ("churn", True, True, "binary", False, 1),
        ],
    ),
    monitoring.stage_failures: (
        "true",
        "error_text failures flows_affected day(first_at) day(last_at) seconds_lost",
        [("café", 2, 2, 1, 8, 9), (None, 1, 1, 7, 7, 2)],
    ),
    monitoring.health_timeline: (
        "entry_id >= 4",
        "entry_id success_rate avg_duration health_status transition",
        [
            (4, 0.75, 2.25, "warning", None),
            (5, 0.8, 2, "healthy", "cleared"),
            (6, 4 / 6, 2, "warning", "raised"),
            (7, 0, 3, "warning", "raised"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, pool):
    data_dir = write_tables(tmp_path_factory.mktemp("examples"), **TABLES)

    def run_job(job, condition, columns):
        return values(
            job(spark, data_dir)
            .filter(condition)
            .selectExpr(*columns)
            .toDF(*map(str, range(len(columns))))
        )

    return {
        job: pool.submit(run_job, job, condition, columns.split())
        for job, (condition, columns, _) in EXAMPLES.items()
    }


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(results, job):
    assert results[job].result() == [pytest.approx(row) for row in EXAMPLES[job][2]]
