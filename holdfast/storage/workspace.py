"""Storage layout for all job outputs under a single root directory."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from holdfast.filesystem import HadoopPath
from holdfast.runtime import new_scratch_path
from holdfast.schemas import BIGINT, MALFORMED_RECORDS_SCHEMA, SCORES_SCHEMA, Entity
from holdfast.storage.customer_master import CustomerMaster
from holdfast.storage.feature_store import FeatureStore
from holdfast.storage.manifest import Manifest
from holdfast.storage.model_store import ModelStore
from holdfast.storage.stage_log import StageLog
from holdfast.storage.tables import KeyedTable, PartitionedTable, Table


class Workspace:
    """Storage for one deployment. Without a root, it uses a temporary directory scoped to the application."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        flow_id: int = 1,
        feature_view: str | None = None,
    ):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "workspace")).rstrip("/")
        self.flow_id = flow_id
        self.features = FeatureStore(spark, f"{self.root}/feature_store", feature_view)
        self.models = ModelStore(spark, f"{self.root}/models")
        self.scalers = ModelStore(spark, f"{self.root}/scalers")
        self.scores = PartitionedTable(
            spark, f"{self.root}/scores", "run_id", schema=SCORES_SCHEMA
        )
        self.manifest = Manifest(spark, f"{self.root}/manifest")
        self.log = StageLog(spark, f"{self.root}/log", flow_id)
        self.customer_master = CustomerMaster(spark, self.table_path("customer_master"))

    def snapshots(self, entity: Entity) -> PartitionedTable:
        """Return the table of an entity's raw extracts, stored as received with no schema enforcement."""
        return PartitionedTable(
            self.spark, f"{self.root}/raw/{entity.name}", "snapshot_id"
        )

    def quarantine(self, entity: Entity) -> PartitionedTable:
        """Return the table of malformed records from an entity's CSV extracts, which snapshots exclude."""
        path = f"{self.root}/quarantine/{entity.name}"
        return PartitionedTable(
            self.spark, path, "snapshot_id", schema=MALFORMED_RECORDS_SCHEMA
        )

    def deliveries(self, entity: Entity) -> PartitionedTable:
        """Return the table of typed rows and quarantined lines from an entity's delivered files."""
        return PartitionedTable(
            self.spark, f"{self.root}/deliveries/{entity.name}", "delivery_id", BIGINT
        )

    def parsed_lines(self, entity: Entity) -> PartitionedTable:
        """Return the table of typed rows and quarantined lines from the files last parsed without being ingested."""
        return PartitionedTable(
            self.spark, f"{self.root}/parsed_lines/{entity.name}", "destination"
        )

    def experiment(self, name: str) -> ModelStore:
        """Return an experiment's model store, isolated from the models used for scoring."""
        return ModelStore(self.spark, f"{self.root}/experiments/{name}")

    def report(self, name: str, schema: StructType | None = None) -> PartitionedTable:
        """Return the named report table, partitioned by run."""
        return PartitionedTable(
            self.spark, f"{self.root}/reports/{name}", "run_id", schema=schema
        )

    def table(self, name: str, schema: StructType | None = None) -> Table:
        return Table(self.spark, self.table_path(name), schema)

    def keyed_table(
        self, name: str, keys: Sequence[str], schema: StructType | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.table_path(name), keys, schema)

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint_path(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def finished_steps(self, run_id: str) -> set[str]:
        """Return the completed steps of a daily run, which a rerun can skip."""
        return set(HadoopPath(self.spark, f"{self.root}/progress/{run_id}").names())

    def mark_finished(self, run_id: str, step: str) -> None:
        HadoopPath(self.spark, f"{self.root}/progress/{run_id}/{step}").touch()
