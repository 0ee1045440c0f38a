"""Customer cleaning jobs: the full pipeline and its individual steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import cleaning
from holdfast.operators.cleaning import ENCODED_COLUMNS, IMPUTED_COLUMNS
from holdfast.operators.ordering import get_max_value
from holdfast.sources.tables import read_table, read_tables
from holdfast.storage.workspace import Workspace


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages and incomes with the exact medians of the whole extract, and flag the imputed values."""
    customers = read_table(spark, data_dir, "customer_extract")
    medians = cleaning.fit_medians(customers)
    return customers.select(
        "row_no",
        "customer_id",
        *[
            cleaning.impute_median(name, medians).alias(name)
            for name in IMPUTED_COLUMNS
        ],
        *[
            (F.isnull(name) & (medians[name] is not None)).alias(f"{name}_imputed")
            for name in IMPUTED_COLUMNS
        ],
    )


def dedupe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers, keeping each customer's first row in file order."""
    return cleaning.deduplicate_customers(
        read_table(spark, data_dir, "customer_extract")
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode account types and locations in sorted order, and count the customers in each category."""
    return cleaning.fit_codes(
        cleaning.deduplicate_customers(read_table(spark, data_dir, "customer_extract"))
    )


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values, deduplicate customers, clip ages and encode categories."""
    return cleaning.apply_cleaning(read_table(spark, data_dir, "customer_extract"))


def apply_saved_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the current extract with medians and codes fitted on the latest snapshot, and flag unseen categories.

    A model requires the same encoding it was trained with, so the codes are saved and loaded rather than refitted.
    """
    snapshots, customers = read_tables(
        spark, data_dir, "customer_snapshots", "customer_extract"
    )
    feature_store = Workspace(spark, output_dir).features
    latest_id = get_max_value(snapshots, "snapshot_id")
    artifact_name = f"snapshot_{latest_id}"
    feature_store.save_cleaning(
        artifact_name,
        cleaning.fit_cleaning(snapshots.filter(F.col("snapshot_id") == latest_id)),
    )
    code_cols = [f"{name}_encoded" for name in ENCODED_COLUMNS]
    return cleaning.apply_cleaning(
        customers, feature_store.load_cleaning(artifact_name)
    ).selectExpr(
        "customer_id",
        *IMPUTED_COLUMNS,
        *code_cols,
        f"{' or '.join(f'{name} is null' for name in code_cols)} as has_unseen",
    )
