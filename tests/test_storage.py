"""Tests for table storage: read consistency after failed writes, retries and updates."""

import json
import os
import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from holdfast import buckets
from holdfast.filesystem import HadoopPath
from holdfast.operators.features import build_features
from holdfast.operators.lookup import MAX_FILTER_IDS
from holdfast.plans.feature_store import feature_backfill, refresh_transaction_features
from holdfast.plans.features_sql import TRANSACTION_FEATURES
from holdfast.plans.monitoring_sql import RETAINED_ENTRIES
from holdfast.plans.snapshots_sql import CUSTOMER_MASTER
from holdfast.plans.versioning import version_create
from holdfast.runtime import materialize, get_shared_dir
from holdfast.schemas import BIGINT, STRING, schema
from holdfast.settings import DEFAULT_RUN_TIME
from holdfast.sources.tables import read_table
from holdfast.storage import tables
from holdfast.storage.tables import BucketedTable, KeyedTable, PartitionedTable, Table
from tests.support import (
    assert_matches_sql,
    index_by,
    create_df,
    get_physical_plan,
    collect_records,
    table,
    values,
    write_tables,
)

KEY_NUMBER_SCHEMA = schema(key=STRING, number=BIGINT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, rows, key=STRING, number=BIGINT)


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    target = Table(spark, str(tmp_path), KEY_NUMBER_SCHEMA)
    assert values(target.read()) == []
    target.replace(pairs(("a", 1)))
    failing_df = spark.range(4).selectExpr(
        "'b' as key", "if(id = 3, raise_error('lost'), id) as number"
    )
    with pytest.raises(Exception, match="lost"):
        target.replace(failing_df)
    assert values(target.read()) == [("a", 1)]
    target.append(pairs(("c", 3)))
    assert values(target.read()) == [("a", 1), ("c", 3)]


def test_replace_retains_old_files_for_existing_readers(spark, tmp_path, pairs):
    target = Table(spark, str(tmp_path), KEY_NUMBER_SCHEMA)
    previous_df = target.replace(pairs(("a", 1)))
    target.replace(previous_df.withColumn("number", F.col("number") + 1))
    assert (values(previous_df), values(target.read())) == ([("a", 1)], [("a", 2)])
    assert target.superseded() == [f"{tmp_path}/revision=1"]


def test_compaction_preserves_upserts_and_idempotency_labels(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_REVISIONS", 2)
    target = KeyedTable(spark, str(tmp_path), ["key"], KEY_NUMBER_SCHEMA)
    for batch_id in [*range(9), 0]:
        target.append(
            pairs((None, batch_id), (str(batch_id % 2), batch_id)), f"batch/{batch_id}"
        )
        target.compact()
    assert values(target.read()) == [("0", 8), ("1", 7), (None, 8)]
    assert len({os.path.dirname(path) for path in target.read().inputFiles()}) <= 2


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LIVE_REVISIONS", 3)
    target = KeyedTable(spark, str(tmp_path), ["key"], KEY_NUMBER_SCHEMA)
    base_files = target.append(
        spark.range(20_000).selectExpr("string(id) as key", "id as number")
    ).inputFiles()
    for number in range(7):
        target.append(pairs(("0", -number)))
        target.compact()
    assert set(base_files) < set(target.read().inputFiles())
    assert len(KeyedTable(spark, str(tmp_path), ["key"], KEY_NUMBER_SCHEMA).live()) <= 3
    assert values(target.read().filter("number < 2")) == [("0", -6), ("1", 1)]


def test_writer_relists_directory_only_after_external_write(
    spark, tmp_path, pairs, monkeypatch
):
    list_calls, original_names = [], HadoopPath.names
    monkeypatch.setattr(
        HadoopPath,
        "names",
        lambda path: list_calls.append(path) or original_names(path),
    )
    target = Table(spark, str(tmp_path), KEY_NUMBER_SCHEMA)
    for batch_id in (0, 1, 2, 1):
        target.append(pairs(("a", batch_id)), str(batch_id))
    assert len(list_calls) == 1
    Table(spark, str(tmp_path), KEY_NUMBER_SCHEMA).append(pairs(("b", 3)))
    assert values(target.read(), "number") == [(0,), (1,), (2,), (3,)]


def test_bucketed_table_lookup_shuffles_only_lookup_keys(spread, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_ROWS", 300)
    target = BucketedTable(
        spread, str(tmp_path / "o'clock table"), ["key"], KEY_NUMBER_SCHEMA
    )
    target.append(spread.range(1000).selectExpr("string(id) as key", "id as number"))
    matched_df = target.read(
        only=spread.range(998, 1003).selectExpr("string(id) as key")
    )
    assert re.search(
        r"Join.*FileScan.*Bucketed: true.*Exchange.*Range",
        get_physical_plan(matched_df),
        re.DOTALL,
    )
    assert get_physical_plan(matched_df).count("Exchange") == 1
    assert values(matched_df) == [("998", 998), ("999", 999)]
    assert not [
        entry
        for entry in spread.catalog.listTables()
        if entry.name.startswith("holdfast")
    ]


def test_partitions_are_overwritten_independently(spark, tmp_path, pairs):
    target = PartitionedTable(spark, str(tmp_path), "key", schema=schema(number=BIGINT))
    target.replace_many(pairs(("007", 1), ("a b/c", 2), ("z", 3)))
    target.replace("a b/c", pairs((None, 20)).drop("key"))
    target.replace_many(pairs(), values=["z"])
    assert values(target.read_all()) == [("007", 1), ("a b/c", 20)]
    assert (values(target.read("007")), values(target.read("unknown"))) == ([(1,)], [])
    assert len(target.superseded()) == 2


def test_materialize_writes_to_shared_dir(spark):
    [file] = materialize(spark.range(0, 5, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_feature_store_serves_latest_run_and_publishes_idempotently(spark, workspace):
    activity_dfs = table(spark, "transaction_extract", []), table(
        spark, "support_extract", []
    )

    def make_features(*ids):
        customers = [
            {"row_no": index, "customer_id": key, "age": 30 + index}
            for index, key in enumerate(ids)
        ]
        return build_features(
            table(spark, "customer_extract", customers), *activity_dfs, DEFAULT_RUN_TIME
        )

    store = workspace.features
    second_run = make_features("b", "c", None)
    for run_id, run in (
        ("1", make_features("gone", "b")),
        ("2", second_run),
        ("2", second_run),
    ):
        store.publish(run_id, run)
    expected_ids = [("b",), ("c",), (None,)]
    assert (
        values(store.get(), "customer_id")
        == values(store.get([]), "customer_id")
        == expected_ids
    )
    assert values(store.history.read_all().groupBy("run_id").count()) == [
        ("1", 2),
        ("2", 3),
    ]
    assert store.load("1").cleaning.medians == {"age": 30.5, "income": None}

    lookup_ids = ["b", "b", "B", "gone", None]
    assert "In(customer_id" in get_physical_plan(store.get(lookup_ids))
    for ids in (
        lookup_ids,
        lookup_ids + [str(index) for index in range(MAX_FILTER_IDS)],
    ):
        assert values(store.get(ids), "customer_id") == [("b",)]
    with pytest.raises(FileNotFoundError):
        store.load("3")


def test_backfill_overwrites_only_requested_dates(spark, tmp_path, workspace):
    dates = [date(2025, 2, 1), date(2025, 3, 1), date(2025, 4, 1)]
    transaction = {
        "customer_id": "a",
        "amount": 1.0,
        "received_at": datetime(2025, 1, 5),
    }
    for count, run_dates in ((1, dates), (2, dates[1:2]), (0, dates[2:])):
        data_dir = write_tables(
            tmp_path / str(count), transaction_extract=[transaction] * count
        )
        feature_backfill(spark, data_dir, workspace.root, run_dates=run_dates)
    history_df = workspace.features.activity_history.read_all()
    assert values(history_df, "as_of", "total_amount") == [
        (dates[0], 1.0),
        (dates[1], 2.0),
    ]


def test_running_features_merge_is_idempotent_and_recovers_from_failure(
    spark, awkward_dir, workspace, monkeypatch
):
    transactions_df = read_table(spark, awkward_dir, "transaction_extract")
    running = workspace.features.running

    def merge_batch(batch_id):
        running.merge(
            transactions_df.filter(f"pmod(hash(transaction_id), 3) = {batch_id}"),
            batch_id,
        )

    def raise_storage_error(*_):
        raise OSError("storage is gone")

    for batch_id in (0, 1):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
            patch.setattr(running.measures, "append", raise_storage_error)
            merge_batch(batch_id)
        merge_batch(batch_id)
    for batch_id in (1, 2, 0):
        merge_batch(batch_id)
    assert_matches_sql(
        running.read(DEFAULT_RUN_TIME).drop("last_batch"),
        TRANSACTION_FEATURES,
        awkward_dir,
    )


def test_daily_refresh_stddev_is_numerically_stable_for_large_amounts(
    spark, tmp_path, workspace
):
    for day, delta in ((1, 0.0), (2, 0.5), (2, 0.5)):
        data_dir = write_tables(
            tmp_path / str(day),
            transaction_extract=[{"customer_id": "a", "amount": 1e12 + delta}],
        )
        features_df = refresh_transaction_features(
            spark, data_dir, workspace.root, datetime(2026, 1, day)
        )
    assert values(features_df, "transaction_count", "amount_std", "last_batch") == [
        (2, 0.125**0.5, 20260102)
    ]


def test_snapshots_can_be_merged_in_any_order(spark, awkward_dir, workspace):
    snapshots_df = read_table(spark, awkward_dir, "customer_snapshots")
    for day_pattern in ("29|31", "27", "28|30|31", "00"):
        workspace.customer_master.merge(
            snapshots_df.filter(F.col("snapshot_id").rlike(f"^202512({day_pattern})"))
        )
    assert_matches_sql(workspace.customer_master.read(), CUSTOMER_MASTER, awkward_dir)


def test_log_deduplicates_entries(spark, awkward_dir, workspace):
    entries_df = read_table(spark, awkward_dir, "stage_metrics")
    for batch_filter in ("entry_id % 2 = 0", "true", "entry_id % 3 = 0"):
        workspace.log.append(entries_df.filter(batch_filter))
    assert_matches_sql(workspace.log.read(), RETAINED_ENTRIES, awkward_dir)


def test_stage_is_logged_once_with_details_or_error(workspace):
    workspace.log.keep = 2
    for stage_name in ("dropped", "good"):
        with workspace.log.stage(stage_name, DEFAULT_RUN_TIME) as attempt:
            attempt.note(rows=3)
    with pytest.raises(ValueError, match="no input"), workspace.log.stage(
        "bad", DEFAULT_RUN_TIME
    ):
        raise ValueError("no input")
    entries = values(
        workspace.log.read(), "entry_id", "stage", "status", "additional_info"
    )
    assert [(*entry[:3], json.loads(entry[3])) for entry in entries] == [
        (2, "good", "success", {"rows": 3}),
        (3, "bad", "failed", {"error": "no input"}),
    ]


def test_log_skips_corrupt_files_but_raises_on_missing_revision(workspace, caplog):
    def log_stage(stage_name):
        with workspace.log.stage(stage_name, DEFAULT_RUN_TIME):
            pass
        [file] = Path(workspace.log.table.live()[-1].folder).glob("part-*")
        return file

    _ = log_stage("before")
    corrupt_file = log_stage("damaged")
    corrupt_file.write_bytes(b"made-up damage")
    latest_file = log_stage("after")
    assert values(workspace.log.read(), "entry_id", "stage") == [
        (1, "before"),
        (3, "after"),
    ]
    assert "are damaged" in caplog.text
    assert corrupt_file.read_bytes() == b"made-up damage"

    latest_file.parent.rename(latest_file.parent.with_name("unmounted"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        workspace.log.read()


def test_version_create_is_idempotent(spark, awkward_dir, workspace):
    expected = values(version_create(spark, awkward_dir, workspace.root))
    row_count = workspace.manifest.read().count()
    assert values(version_create(spark, awkward_dir, workspace.root)) == expected
    assert workspace.manifest.read().count() == row_count


def test_new_version_becomes_current_and_preserves_existing_versions(
    spark, awkward_dir, workspace
):
    existing = index_by("version_no", read_table(spark, awkward_dir, "data_versions"))
    version_create(spark, awkward_dir, workspace.root)
    versions = index_by("version_no", workspace.manifest.read())
    assert {number: versions[number] for number in existing} == existing
    current = index_by("flow_id", workspace.manifest.current())
    for flow in collect_records(read_table(spark, awkward_dir, "flows")):
        assert current[flow["flow_id"]]["version_id"] == "v20260101_000000"

    retained = index_by("version_no", workspace.manifest.trim())
    assert (
        retained
        == {number: versions[number] for number in retained}
        == index_by("version_no", workspace.manifest.trim())
    )
    assert index_by("flow_id", workspace.manifest.current()) == current
