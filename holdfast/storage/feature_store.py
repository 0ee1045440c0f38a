"""Feature store: the current feature table, its history, fitted parameters and registry."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.filesystem import HadoopPath
from holdfast.operators.cleaning import IMPUTED_COLUMNS, CleaningParams
from holdfast.operators.features import FeatureSet
from holdfast.operators.lookup import filter_by_customer_ids
from holdfast.runtime import run_concurrently, create_local_df
from holdfast.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FEATURE_CATALOG_SCHEMA,
    FEATURE_TABLE_SCHEMA,
    STRING,
    schema,
)
from holdfast.storage.running_features import IncrementalFeatures
from holdfast.storage.tables import PartitionedTable, RevisionLog, Table

CATEGORY_CODES_SCHEMA = schema(
    column_name=STRING, category=STRING, code=BIGINT, customers=BIGINT
)
FITTED_VALUES_SCHEMA = schema(name=STRING, value=DOUBLE)


class FeatureStore:
    """Versioned feature storage. If ``view`` is set, that catalog view tracks the current table for SQL consumers."""

    def __init__(self, spark: SparkSession, path: str, view: str | None = None):
        self.spark = spark
        self.view = view
        self.table = RevisionLog(spark, f"{path}/customer_features")
        self.history = PartitionedTable(
            spark, f"{path}/feature_history", "run_id", schema=FEATURE_TABLE_SCHEMA
        )
        self.registry = Table(spark, f"{path}/registry", FEATURE_CATALOG_SCHEMA)
        self.activity_history = PartitionedTable(
            spark, f"{path}/activity_history", "as_of", DATE
        )
        self.running = IncrementalFeatures(spark, f"{path}/transaction_features")
        self._codes = PartitionedTable(
            spark, f"{path}/category_codes", "run_id", schema=CATEGORY_CODES_SCHEMA
        )
        self._values = PartitionedTable(
            spark, f"{path}/fitted_values", "run_id", schema=FITTED_VALUES_SCHEMA
        )

    def publish(self, run_id: str, features: FeatureSet) -> DataFrame:
        """Write or overwrite a run's history partition and make it the current table.

        The current table is only a pointer into the history. It is updated last, so readers never
        see features without their fitted parameters.
        """
        published_df, _ = run_concurrently(
            self.spark,
            lambda: self.history.replace(run_id, features.rows),
            lambda: self.save_cleaning(
                run_id, features.cleaning, high_value_cutoff=features.high_value_cutoff
            ),
        )
        with self.table.writing(run_id, replacing_from=0) as pointer_path:
            HadoopPath(self.spark, pointer_path).make_folder()
        if self.view:
            partition_path = self.history.folders()[run_id]
            self.spark.sql(
                f"create or replace view {self.view} as select * from parquet.`{partition_path}`"
            )
        return published_df

    def get(self, customer_ids: Sequence[str] | None = None) -> DataFrame:
        """Return the current features for the given customers, or for all customers if none are given."""
        current_run_id = next((revision.label for revision in self.table.live()), "")
        return filter_by_customer_ids(self.history.read(current_run_id), customer_ids)

    def load(self, run_id: str) -> FeatureSet:
        """Load a run's features and fitted parameters."""
        fitted_values = self._load_values(run_id)
        return FeatureSet(
            self.history.read(run_id),
            self._cleaning(run_id, fitted_values),
            fitted_values["high_value_cutoff"],
        )

    def save_cleaning(
        self, run_id: str, cleaning_params: CleaningParams, **extra_values: float | None
    ) -> None:
        """Save a run's imputation medians, category codes and any additional fitted values."""
        fitted_values = {
            f"median_{name}": median for name, median in cleaning_params.medians.items()
        } | extra_values
        run_concurrently(
            self.spark,
            lambda: self._codes.replace(run_id, cleaning_params.codes),
            lambda: self._values.replace(
                run_id,
                create_local_df(
                    self.spark, fitted_values.items(), FITTED_VALUES_SCHEMA
                ),
            ),
        )

    def load_cleaning(self, run_id: str) -> CleaningParams:
        """Load a run's imputation medians and category codes."""
        return self._cleaning(run_id, self._load_values(run_id))

    def _load_values(self, run_id: str) -> dict[str, float | None]:
        if run_id not in self._values.folders() or run_id not in self._codes.folders():
            raise FileNotFoundError(
                f"No fitted values have been saved for run {run_id}."
            )
        return dict(self._values.read(run_id).collect())

    def _cleaning(
        self, run_id: str, fitted_values: Mapping[str, float | None]
    ) -> CleaningParams:
        return CleaningParams(
            {name: fitted_values[f"median_{name}"] for name in IMPUTED_COLUMNS},
            self._codes.read(run_id),
        )
