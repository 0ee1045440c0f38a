"""Data version manifest. A flow's current version is the most recently appended one."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.ordering import get_max_value, with_row_index
from holdfast.operators.versions import (
    MAX_RETAINED_VERSIONS,
    get_current_versions,
    get_latest_versions,
)
from holdfast.runtime import create_local_df
from holdfast.schemas import DATA_VERSIONS_SCHEMA
from holdfast.settings import version_id
from holdfast.storage.tables import Table


class Manifest:
    """Tracks the data versions of one or more flows and the files in each version."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, DATA_VERSIONS_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def current(self) -> DataFrame:
        """Return the current version of each flow."""
        return get_current_versions(self.read())

    def adopt(self, versions: DataFrame) -> None:
        """Initialize the manifest from externally recorded versions. No-op if it already exists."""
        if not self.table.exists():
            self.table.replace(versions)

    def record(
        self, flow_id: int, run_time: datetime, description: str, files: Sequence[tuple]
    ) -> DataFrame:
        """Idempotently append a run's version and return it. ``files`` holds (type, path, size) tuples."""
        version_row = (
            self._next_number(),
            flow_id,
            version_id(run_time),
            run_time,
            description,
            files,
        )
        label = f"{flow_id}_{version_id(run_time)}"
        return self.table.append(
            create_local_df(self.table.spark, [version_row], DATA_VERSIONS_SCHEMA),
            label,
        )

    def add(self, versions: DataFrame, run_label: str) -> DataFrame:
        """Append a batch of versions, numbered after the existing ones, and return all versions stored for the run.

        Versions recorded by a previous attempt of the same run are skipped, even if they have since been trimmed.
        """
        prior_revisions = self.table.labelled(run_label)
        if prior_revisions:
            versions = versions.join(
                self.table.rows_of(prior_revisions),
                ["flow_id", "version_id"],
                "left_anti",
            )
        indexed_df = with_row_index(
            versions, ["flow_id", F.length("version_id"), "version_id"], "version_no"
        )
        if not (prior_revisions and indexed_df.isEmpty()):
            self.table.write(
                indexed_df.withColumn(
                    "version_no", F.col("version_no") + self._next_number()
                ),
                run_label,
            )
        return self.table.rows_of(self.table.labelled(run_label))

    def find(self, flow_id: int, version: str) -> Row:
        """Return the flow's latest manifest entry with the given version ID."""
        matching_df = self.read().filter(
            (F.col("flow_id") == flow_id) & (F.col("version_id") == version)
        )
        latest_row = matching_df.orderBy(F.desc("version_no")).first()
        if latest_row is None:
            raise LookupError(
                f"The manifest of flow {flow_id} has no version {version}."
            )
        return latest_row

    def trim(
        self,
        max_versions: int = MAX_RETAINED_VERSIONS,
        versions: DataFrame | None = None,
    ) -> DataFrame:
        """Retain only the latest ``max_versions`` versions per flow and return them. Data files are not deleted.

        Pass ``versions`` to use in place of the stored ones, which avoids writing a new manifest in full first.
        """
        return self.table.replace(
            get_latest_versions(
                self.read() if versions is None else versions, max_versions
            )
        )

    def _next_number(self) -> int:
        max_version_no = (
            get_max_value(self.read(), "version_no") if self.table.exists() else None
        )
        return (max_version_no or 0) + 1
