"""End-to-end tests for two daily runs from CSV files into one output directory, and for their downstream jobs."""

import csv
from datetime import datetime

import pytest

from holdfast.plans import features, scoring, snapshots
from holdfast.schemas import ENTITIES
from tests.support import values

MONDAY, TUESDAY, WEDNESDAY = (datetime(2026, 1, day, 2) for day in (5, 6, 7))
RUN_IDS = ["20260105_020000", "20260106_020000"]


def write_csv_extracts(csv_dir, tables):
    csv_dir.mkdir()
    for entity in ENTITIES:
        with open(
            csv_dir / f"{entity.name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(
                file, entity.file_schema.names, extrasaction="ignore"
            )
            writer.writeheader()
            writer.writerows(tables[entity.table])
    return str(csv_dir)


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table score_history"):
        scoring.score_summary(spark, str(tmp_path))
