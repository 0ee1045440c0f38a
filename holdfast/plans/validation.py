"""Data quality jobs: the daily job's quality gate and diagnostic reports for extracts and raw files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import deliveries, quality
from holdfast.operators.ordering import get_max_value
from holdfast.operators.quality import EXTRACT_RULES, QUALITY_GATE_RULES, Rule
from holdfast.plans import stages
from holdfast.runtime import create_local_df, union_all
from holdfast.schemas import CUSTOMERS, ENTITIES
from holdfast.settings import DEFAULT_RUN_TIME, run_id
from holdfast.sources.extracts import read_extracts
from holdfast.sources.tables import read_raw_table, read_table
from holdfast.sources.text_files import read_lines
from holdfast.storage.workspace import Workspace


def validate_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Sequence[Rule] = QUALITY_GATE_RULES,
) -> DataFrame:
    """Validate the latest customer snapshot, then write and return its quality report.

    The report is returned even if validation fails; ``stages.require_valid`` then blocks downstream stages.
    """
    snapshots_df = read_raw_table(spark, data_dir, "customer_snapshots")
    latest_id = get_max_value(snapshots_df, "snapshot_id")
    if latest_id is None:
        return create_local_df(spark, [], stages.QUALITY_REPORT_SCHEMA)
    latest_df = snapshots_df.filter(F.col("snapshot_id") == latest_id)
    return stages.validate(
        Workspace(spark, output_dir),
        {CUSTOMERS.name: latest_df},
        latest_id,
        run_time,
        rules,
    )


def validate_customer_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Validate data types and income values in every raw customer file, then write and return the issues per file."""
    report_df = deliveries.check_customer_files(read_lines(spark, data_dir))
    return (
        Workspace(spark, output_dir)
        .report("file_quality")
        .replace(run_id(run_time), report_df)
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the schema drift that causes deliveries to fail: missing, unexpected or reordered header columns."""
    return deliveries.detect_schema_drift(read_lines(spark, data_dir))


def customer_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the customer extract as delivered, in file order."""
    return read_table(spark, data_dir, "customer_extract").orderBy("row_no").limit(rows)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the three extracts."""
    return union_all(
        quality.count_missing(df).selectExpr(f"'{name}' as entity", "*")
        for name, df in _read_extracts_by_entity(spark, data_dir).items()
    )


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate customers in the extract and flag those with conflicting records."""
    return quality.find_duplicate_customers(
        read_table(spark, data_dir, "customer_extract")
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transactions in the feed, which are overcounted in the features."""
    return quality.find_duplicate_transactions(
        read_table(spark, data_dir, "transaction_extract")
    )


def quality_rules(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Sequence[Rule] = EXTRACT_RULES,
) -> DataFrame:
    """Count the rows that violate each rule and flag the rules that block the run."""
    return quality.evaluate_rules(
        _read_extracts_by_entity(spark, data_dir), rules, run_time
    )


def orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions and tickets with no matching customer, which are excluded from the features."""
    return quality.find_orphan_activity(*read_extracts(spark, data_dir))


def _read_extracts_by_entity(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {
        entity.name: df for entity, df in zip(ENTITIES, read_extracts(spark, data_dir))
    }
