"""Tests for ingestion from tables, CSV files and JSON documents. All files, including corrupt ones, are synthetic."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet
import pytest
from holdfast.plans import feature_store, ingestion, monitoring, stages, versioning
from holdfast.plans.ingestion_sql import DELIVERY_OUTCOMES
from holdfast.plans.migration import import_deployments
from holdfast.schemas import CUSTOMERS, ENTITIES, SUPPORT, TRANSACTIONS
from holdfast.settings import DEFAULT_RUN_TIME
from holdfast.sources.extracts import catalog_source
from holdfast.sources.tables import read_table
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by,
    collect_records,
    table,
    values,
)


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that splits even small files into many input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    return session


def test_ingest_extracts_adds_snapshot_matching_source(
    spark, awkward_dir, empty_dir, workspace
):
    ingestion.ingest_extracts(spark, empty_dir, workspace.root, datetime(2025, 12, 31))
    summary = index_by(
        "entity", ingestion.ingest_extracts(spark, awkward_dir, workspace.root)
    )
    for entity in ENTITIES:
        rows, snapshots = build_edge_case_tables()[entity.table], workspace.snapshots(
            entity
        )
        assert list(snapshots.folders()) == ["20251231_000000", "20260101_000000"]
        assert_same_rows(snapshots.read(), read_table(spark, awkward_dir, entity.table))
        path = snapshots.folders()["20260101_000000"]
        assert summary[entity.name] == {
            "entity": entity.name,
            "snapshot_id": "20260101_000000",
            "version_id": "v20260101_000000",
            "row_count": len(rows),
            "customer_count": len({row["customer_id"] for row in rows} - {None}),
            "null_cells": sum(
                row.get(name) is None
                for row in rows
                for name in entity.extract_schema.names
            ),
            "path": path,
            "size_bytes": sum(
                file.stat().st_size for file in Path(path).glob("part-*")
            ),
        }
    assert values(workspace.manifest.current(), "version_no", "version_id") == [
        (2, "v20260101_000000")
    ]


def test_ingest_reads_from_catalog_source(spark, awkward_dir, workspace):
    for entity in ENTITIES:
        read_table(spark, awkward_dir, entity.table).createOrReplaceGlobalTempView(
            entity.table
        )
    stages.ingest(workspace, catalog_source(spark, "global_temp"), DEFAULT_RUN_TIME)
    assert_same_rows(
        workspace.snapshots(SUPPORT).read(),
        read_table(spark, awkward_dir, SUPPORT.table),
    )


def test_catalog_customer_row_numbers_follow_column_sort_order(spark, workspace):
    rows = [
        {"customer_id": key, "age": age}
        for key, age in (("b", 1), (None, 2), ("a", None), ("a", 3), ("b", 1))
    ]
    table(spark, CUSTOMERS.table, rows).drop("row_no").repartition(
        3
    ).createOrReplaceGlobalTempView("people")
    table(spark, TRANSACTIONS.table, rows).createOrReplaceGlobalTempView("bookings")
    views = "people", "bookings", "calls"
    with pytest.raises(Exception, match="calls"):
        ingestion.ingest_source_tables(
            spark, "global_temp", workspace.root, tables=views, order_by=["customer_id"]
        )
    assert workspace.manifest.read().isEmpty()

    table(spark, SUPPORT.table, rows[:2]).createOrReplaceGlobalTempView("calls")
    ingested_df = ingestion.ingest_source_tables(
        spark, "global_temp", workspace.root, tables=views
    )
    assert values(
        ingested_df, "row_no", "customer_id", "age", "transaction_rows", "ticket_rows"
    ) == [
        (1, "a", 3, 2, 0),
        (2, "a", None, 2, 0),
        (3, "b", 1, 2, 1),
        (4, "b", 1, 2, 1),
        (5, None, 2, 0, 0),
    ]
    assert values(workspace.log.read(), "entry_id", "status") == [
        (1, "failed"),
        (2, "success"),
    ]


@pytest.fixture(scope="module")
def rough_files(tmp_path_factory):
    """Write CSV files with an unparseable tenure, a quoted line break, and an unquoted comma in an amount."""
    csv_dir = tmp_path_factory.mktemp("rough")
    lines_by_entity = {
        CUSTOMERS: ['a,,,,24.0,5" disk,,,,', "b,,,,unknown,,,,,"],
        TRANSACTIONS: [
            '1,a,,2.5,Pay,"two',
            'lines"',
            "2,a,,1,234.50,Pay,food",
            "3,b,,4,Pay,food",
        ],
        SUPPORT: [],
    }
    for entity, lines in lines_by_entity.items():
        write_text(
            csv_dir / f"{entity.name}.csv", "\n".join([entity.header, *lines, ""])
        )
    return str(csv_dir)


def test_publishes_valid_values_and_quarantines_malformed_records(
    spark, rough_files, workspace
):
    features_df = feature_store.land_and_publish(
        spark, rough_files, workspace.root, multiline=True
    )
    columns = (
        "customer_id",
        "tenure_months",
        "location",
        "total_amount",
        "most_frequent_type",
    )
    assert values(features_df, *columns) == [
        ("a", 24, '5" disk', 2.5, "Pay"),
        ("b", None, None, 4, "Pay"),
    ]
    assert values(workspace.quarantine(TRANSACTIONS).read()) == [
        ("2,a,,1,234.50,Pay,food", "shape")
    ]
    landing_report = values(workspace.report("landing").read())
    assert landing_report == [
        ("customers", 2, 0),
        ("support", 0, 0),
        ("transactions", 2, 1),
    ]


def test_deliveries_are_landed_quarantined_versioned_and_logged(
    spark, tmp_path, workspace
):
    lines = {
        CUSTOMERS: ["a,30,,,,,,,,1", "b,thirty,,,,,,,,1", 'c,"open'],
        TRANSACTIONS: [],
        SUPPORT: ["1,a,,1.5,4"],
    }
    for delivery_id in (9, 10, 11):
        for entity, body in lines.items():
            header = (
                "id,other"
                if (delivery_id, entity) == (11, TRANSACTIONS)
                else entity.header
            )
            write_text(
                tmp_path / f"deliveries/{delivery_id}/{entity.name}.csv",
                "\n".join([header, *body]),
            )
    outcomes_df = ingestion.ingest_deliveries(spark, str(tmp_path), workspace.root)

    assert values(outcomes_df.filter("delivery_id = 11").drop("delivery_id")) == [
        ("customers", "landed", 1, 2, False),
        ("support", "skipped", 0, 0, False),
        ("transactions", "failed", 0, 0, False),
    ]
    quarantined_df = (
        workspace.deliveries(CUSTOMERS).read("9").filter("destination = 'quarantine'")
    )
    assert values(quarantined_df, "line", "status") == [
        ("b,thirty,,,,,,,,1", "type"),
        ('c,"open', "shape"),
    ]
    versions = index_by("version_no", workspace.manifest.read())
    assert [versions[version_no]["description"] for version_no in sorted(versions)] == [
        "Delivery 9",
        "Delivery 10",
    ]
    customers_path, transactions_path, support_path = (
        file["path"] for file in versions[2]["files"]
    )
    assert values(spark.read.parquet(customers_path), "customer_id", "age") == [
        ("a", 30)
    ]
    assert values(spark.read.parquet(support_path), "resolution_time_hours") == [(1.5,)]
    assert transactions_path is None
    assert versions[2]["files"][0]["size"] == sum(
        file.stat().st_size for file in Path(customers_path).glob("part-*")
    )
    assert values(workspace.log.read(), "entry_id", "status") == [
        (1, "success"),
        (2, "success"),
        (3, "failed"),
    ]

    ingestion.ingest_deliveries(spark, str(tmp_path), workspace.root)
    assert index_by("version_no", workspace.manifest.read()) == versions


def test_ingest_deliveries_limits_output_file_count(
    splitting, awkward_dir, tmp_path, workspace, monkeypatch
):
    monkeypatch.setattr(ingestion, "MAX_UNSHUFFLED_FILES", 2)
    repartitioned_df = read_table(splitting, awkward_dir, "extract_lines").repartition(
        6
    )
    repartitioned_df.write.parquet(f"{tmp_path}/extract_lines.parquet")
    outcomes_df = ingestion.ingest_deliveries(splitting, str(tmp_path), workspace.root)
    assert_matches_sql(outcomes_df, DELIVERY_OUTCOMES, awkward_dir)
    assert len(workspace.deliveries(CUSTOMERS).read("13").inputFiles()) == 2


def test_read_support_files_quarantines_raw_text_of_rejected_lines(
    spark, awkward_dir, workspace
):
    rejected_df = ingestion.read_support_files(
        spark, awkward_dir, workspace.root
    ).filter("status != 'ok'")
    lines_df = read_table(spark, awkward_dir, "extract_lines").filter(
        "entity = 'support'"
    )
    columns = ("delivery_id", "line_no", "status", "line")
    quarantined = values(workspace.parsed_lines(SUPPORT).read("quarantine"), *columns)
    assert quarantined and quarantined == values(
        rejected_df.join(lines_df, ["delivery_id", "line_no"]), *columns
    )


def test_reports_read_json_imported_from_single_node_deployments(spark, tmp_path):
    def make_log_entry(stage, seconds, status, **details):
        fields = {
            "stage": stage,
            "duration_seconds": seconds,
            "status": status,
            "additional_info": details,
        }
        return fields | {"timestamp": "2025-08-01T10:00:00.250000"}

    log = [make_log_entry("data_ingestion", 100.0, "success")]
    log += [
        make_log_entry("data_ingestion", 1.0, "failed", error="No route to host")
    ] * 7
    log += [
        make_log_entry("data_ingestion", 3.0, "success"),
        *[make_log_entry("inference", seconds, "success") for seconds in (4, 2)],
    ]
    files = [
        {"type": "customers", "path": "data/raw/customers/a.csv", "size": 3 * 2**19}
    ]
    versions = [
        {"version_id": name, "timestamp": "2025-08-01T10:00:00", "files": files}
        for name in ("v2", "v1")
    ]
    registry = {
        "features": {"age": {"description": "Years", "type": "numerical"}},
        "version": "1.0",
    }
    write_text(
        tmp_path / "old/5/out/runs.json", json.dumps({"pipeline_runs": log}, indent=2)
    )
    write_text(
        tmp_path / "old/5/manifest.json",
        json.dumps({"versions": versions, "current_version": "v1"}),
    )
    write_text(tmp_path / "old/6/out/runs.json", '{"pipeline_runs": [{"stage": "cut of')
    write_text(tmp_path / "old/6/data/raw/support/b.csv", "12345")
    write_text(tmp_path / "old/6/data/raw/support/c d.csv", "")
    write_text(tmp_path / "registry.json", json.dumps(registry))

    data_dir = str(tmp_path / "tables")
    import_deployments(
        spark,
        f"{tmp_path}/old",
        data_dir,
        "out/runs.json",
        registry_path=f"{tmp_path}/registry.json",
    )

    columns = (
        "flow_id",
        "stage",
        "stage_runs",
        "stage_success_rate",
        "success_rate",
        "avg_duration",
        "total_runs",
    )
    assert values(monitoring.monitoring_summary(spark, data_dir), *columns) == [
        (5, "data_ingestion", 8, 0.125, 0.3, 1.6, 11),
        (5, "inference", 2, 1.0, 0.3, 1.6, 11),
        (6, None, 0, None, None, None, 0),
    ]
    assert values(
        monitoring.health_alerts(spark, data_dir), "flow_id", "last_error"
    ) == [(5, "No route to host")]
    summary_df = versioning.versioning_summary(spark, data_dir)
    assert values(summary_df, "version_id", "total_mb", "current_version") == [
        ("v1", 1.5, "v1"),
        ("v2", 1.5, "v1"),
    ]
    assert values(
        versioning.version_file_audit(spark, data_dir), "path", "actual_size", "status"
    ) == [
        ("data/raw/customers/a.csv", None, "missing"),
        ("data/raw/support/b.csv", 5, "unreferenced"),
        ("data/raw/support/c d.csv", 0, "unreferenced"),
    ]
    assert (
        collect_records(read_table(spark, data_dir, "feature_catalog"))[0][
            "feature_type"
        ]
        == "numerical"
    )
