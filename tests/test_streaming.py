"""Tests for streaming jobs with out-of-order input, multiple micro-batches, restarts and batch replay."""

import random
from datetime import datetime
from pathlib import Path

import pytest
from holdfast.plans import features_sql, monitoring_sql
from holdfast.settings import DEFAULT_RUN_TIME
from holdfast.sources.tables import read_table, stream_table
from holdfast.storage.workspace import Workspace
from holdfast.streaming import (
    customers,
    customers_sql,
    health,
    transactions,
    transactions_sql,
)
from tests.awkward_tables import build_edge_case_tables
from tests.support import assert_matches_sql, values, write_parquet_file


def live_transaction_features(feed, workspace):
    return transactions.build_transaction_features_stream(
        feed, workspace, DEFAULT_RUN_TIME
    )


# Maps each stream to its source tables and the reference SQL for its expected final output.
STREAMS = {
    transactions.live_landing: (
        ["transaction_extract"],
        transactions_sql.LANDING_TOTALS,
    ),
    live_transaction_features: (
        ["transaction_extract"],
        features_sql.TRANSACTION_FEATURES,
    ),
    transactions.live_customer_activity: (
        ["transaction_extract", "support_extract"],
        transactions_sql.CUSTOMER_ACTIVITY,
    ),
    transactions.live_daily_activity: (
        ["transaction_extract"],
        transactions_sql.DAILY_ACTIVITY,
    ),
    customers.live_first_rows: (["customer_extract"], customers_sql.FIRST_ROWS_SEEN),
    customers.live_snapshot_quality: (
        ["customer_snapshots"],
        customers_sql.SNAPSHOT_QUALITY,
    ),
    health.live_health: (["stage_metrics"], monitoring_sql.ACTIVE_FLOW_HEALTH),
}


def delete_last_commit(workspace):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    [commits_dir] = Path(workspace.root).glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory, pool):
    tables = {
        name: random.Random(1).sample(rows, len(rows))
        for name, rows in build_edge_case_tables().items()
    }

    def run_with_restarts(stream, sources, data_dir):
        workspace = Workspace(spark, f"{data_dir}/output")

        def write_and_process(parts):
            for name in sources:
                for part in parts:
                    write_parquet_file(
                        f"{data_dir}/{name}.parquet/{part}.parquet",
                        name,
                        tables[name][part::3],
                    )
            return stream(
                *[
                    stream_table(spark, data_dir, name, batch_files=1)
                    for name in sources
                ],
                workspace,
            ).catch_up()

        write_and_process([0, 1])
        delete_last_commit(workspace)
        write_and_process([])
        return write_and_process([2])

    return {
        stream: pool.submit(
            run_with_restarts, stream, sources, str(tmp_path_factory.mktemp("feed"))
        )
        for stream, (sources, _) in STREAMS.items()
    }


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_output_is_independent_of_row_order_batching_and_restarts(
    stored, awkward_dir, stream
):
    result_df = stored[stream].result()
    if stream is transactions.live_landing:
        result_df = transactions.compute_landing_totals(result_df)
    assert_matches_sql(result_df, STREAMS[stream][1], awkward_dir)


def test_quarantined_transactions_include_rejection_reason(stored):
    assert values(
        stored[transactions.live_landing]
        .result()
        .select("destination", "reason")
        .distinct()
    ) == [
        ("landed", None),
        ("quarantine", "date_missing"),
        ("quarantine", "date_unreadable"),
        ("quarantine", "id_missing"),
    ]


def test_health_stream_alerts_on_each_transition_to_warning(spark, tmp_path, workspace):
    entry = {"flow_id": 1, "logged_at": datetime(2025, 1, 1), "duration_seconds": 1.0}
    (tmp_path / "stage_metrics.parquet").mkdir()
    query = health.live_health(
        stream_table(spark, str(tmp_path), "stage_metrics"), workspace
    ).start("0 seconds")
    try:
        for batch, statuses in enumerate(
            [["failed"], ["failed"], ["success"] * 8, ["failed"] * 3]
        ):
            rows = [
                entry | {"entry_id": 10 * batch + index, "status": status}
                for index, status in enumerate(statuses)
            ]
            write_parquet_file(tmp_path / "arriving", "stage_metrics", rows)
            (tmp_path / "arriving").rename(
                tmp_path / f"stage_metrics.parquet/{batch}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        workspace.table("health_alerts").read(), "flow_id", "success_rate"
    ) == [(1, 0.0), (1, 0.7)]
