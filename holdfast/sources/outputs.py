"""Expose the daily job's outputs as input tables so that the other jobs can run on them."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.numbers import lenient_cast
from holdfast.runtime import union_all
from holdfast.schemas import (
    CUSTOMER_SNAPSHOTS_SCHEMA,
    CUSTOMERS,
    ENTITIES,
    SCORE_HISTORY_SCHEMA,
    STRING,
    field_types,
)
from holdfast.storage.workspace import Workspace


def read_output(workspace: Workspace, table_name: str) -> DataFrame | None:
    """Read the workspace equivalent of an input table, or return None. Extracts use the latest snapshot."""
    entity = next((entity for entity in ENTITIES if entity.table == table_name), None)
    if entity and workspace.snapshots(entity).exists():
        return cast_to_schema(workspace.snapshots(entity).read(), entity.extract_schema)
    if table_name == "customer_snapshots" and workspace.snapshots(CUSTOMERS).exists():
        return _read_customer_snapshots(workspace)
    if table_name == "score_history" and workspace.scores.exists():
        return workspace.scores.read_all().select(*SCORE_HISTORY_SCHEMA.names)

    if table_name == "stage_metrics" and workspace.log.table.exists():
        return workspace.log.read()
    if table_name == "flows" and workspace.log.table.exists():
        return (
            workspace.log.read()
            .selectExpr("flow_id", "string(null) as flow_name")
            .distinct()
        )
    passthrough_tables = {
        "data_versions": workspace.manifest.table,
        "feature_catalog": workspace.features.registry,
    }
    return (
        passthrough_tables[table_name].read()
        if table_name in passthrough_tables and passthrough_tables[table_name].exists()
        else None
    )


def cast_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select the target columns present in a raw extract and cast them. Values that cannot be cast become null."""
    source_types = field_types(df.schema)
    target_types = {
        name: data_type
        for name, data_type in field_types(target_schema).items()
        if name in source_types
    }
    return df.select(
        *[
            lenient_cast(F.col(name), source_types[name], data_type).alias(name)
            for name, data_type in target_types.items()
        ]
    )


def _read_customer_snapshots(workspace: Workspace) -> DataFrame:
    """Read all customer snapshots. They keep their source types, so each distinct schema needs its own scan."""
    snapshots = workspace.snapshots(CUSTOMERS)
    paths_by_schema = defaultdict(list)
    for path in snapshots.folders().values():
        paths_by_schema[
            workspace.spark.read.parquet(path).schema.add("snapshot_id", STRING)
        ].append(path)
    return union_all(
        cast_to_schema(
            workspace.spark.read.load(
                paths, "parquet", schema, basePath=snapshots.path
            ),
            CUSTOMER_SNAPSHOTS_SCHEMA,
        )
        for schema, paths in paths_by_schema.items()
    )
