"""Jobs that populate the feature store and serve features from it."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.activity import aggregate_activity_as_of
from holdfast.operators.features import build_features, compute_registry_coverage
from holdfast.operators.lookup import join_requests
from holdfast.plans import stages
from holdfast.plans.features import feature_table
from holdfast.runtime import run_concurrently
from holdfast.schemas import ENTITIES
from holdfast.settings import DEFAULT_RUN_TIME, version_id
from holdfast.sources.extracts import folder_source
from holdfast.sources.outputs import cast_to_schema
from holdfast.sources.tables import read_table, read_tables
from holdfast.storage.workspace import Workspace

BACKFILL_MONTHS = 12


def publish_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Overwrite the feature table with this run's features, add them to the history, and return the stored table."""
    workspace = Workspace(spark, output_dir)
    stages.publish_features(
        workspace, stages.read_validated_extracts(spark, data_dir, run_time), run_time
    )
    return workspace.features.get()


def land_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    multiline: bool = False,
) -> DataFrame:
    """Ingest the extracts and overwrite the feature table from them, skipping the quality gate and training.

    Malformed CSV records are quarantined and excluded from features. ``multiline`` allows newlines in quoted fields.
    """
    workspace = Workspace(spark, output_dir)
    manifest_entry = stages.ingest(
        workspace, folder_source(spark, data_dir, multiline), run_time
    ).first()
    return stages.publish_features(
        workspace, _read_version_extracts(spark, manifest_entry), run_time
    )


def reproduce_version(
    spark: SparkSession,
    data_dir: str,
    version: str = version_id(DEFAULT_RUN_TIME),
    flow_id: int = 1,
) -> DataFrame:
    """Rebuild a data version's features from the snapshots and creation time recorded in the manifest.

    ``data_dir`` is the daily job's output directory and is not modified. The quality gate is skipped.
    """
    manifest_entry = Workspace(spark, data_dir).manifest.find(flow_id, version)
    features = build_features(
        *_read_version_extracts(spark, manifest_entry), manifest_entry["created_at"]
    )
    return features.rows.select(F.lit(version).alias("version_id"), "*")


def feature_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Look up stored features for each request's customer IDs; an empty list selects all customers.

    If the feature table does not exist yet, this run's features are published first.
    """
    workspace = Workspace(spark, output_dir)
    if not workspace.features.table.exists():
        stages.publish_features(
            workspace,
            stages.read_validated_extracts(spark, data_dir, run_time),
            run_time,
        )
    return join_requests(
        workspace.features.get(), read_table(spark, data_dir, "feature_requests")
    )


def feature_registry_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Write the feature registry and compare it with the feature table.

    The result shows each feature's null count and whether it is documented, in the table and used by the model.
    """
    registry = Workspace(spark, output_dir).features.registry
    features_df, _ = run_concurrently(
        spark,
        lambda: feature_table(spark, data_dir, run_time),
        lambda: registry.replace(read_table(spark, data_dir, "feature_catalog")),
    )
    return compute_registry_coverage(features_df, registry.read())


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Backfill point-in-time activity features for the given dates, leaving other dates unchanged.

    ``run_dates`` defaults to the first day of each of the twelve months up to the run time.
    """
    dates = month_starts(run_time, BACKFILL_MONTHS) if run_dates is None else run_dates
    activity = aggregate_activity_as_of(
        *read_tables(spark, data_dir, "transaction_extract", "support_extract"), dates
    )
    history = Workspace(spark, output_dir).features.activity_history
    return history.replace_many(activity, [day.isoformat() for day in dates])


def refresh_transaction_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Merge a daily batch of transactions into the stored transaction features and return the full table.

    The merge is idempotent: the run date (e.g. 20260101) is the batch ID, and each batch is applied only once.
    """
    running_aggregates = Workspace(spark, output_dir).features.running
    running_aggregates.merge(
        read_table(spark, data_dir, "transaction_extract"),
        int(run_time.strftime("%Y%m%d")),
    )
    return running_aggregates.read(run_time)


def month_starts(end_date: date, count: int) -> list[date]:
    """Return the first day of each of the ``count`` months ending with the month of ``end_date``."""
    end_month = end_date.year * 12 + end_date.month - 1
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(end_month - count + 1, end_month + 1)
    ]


def _read_version_extracts(spark: SparkSession, version: Row) -> list[DataFrame]:
    paths = {file["type"]: file["path"] for file in version["files"]}
    if missing_entities := [
        entity.name for entity in ENTITIES if not paths.get(entity.name)
    ]:
        raise LookupError(
            f"Version {version['version_id']} names no snapshot of {missing_entities[0]}."
        )
    return [
        cast_to_schema(spark.read.parquet(paths[entity.name]), entity.extract_schema)
        for entity in ENTITIES
    ]
