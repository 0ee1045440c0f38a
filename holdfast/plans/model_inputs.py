"""Jobs that prepare model inputs: the feature matrix, feature scaling and train/test splits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.models.scaling import describe_features, fit_scaler, build_labelled_matrix
from holdfast.operators.cleaning import (
    get_first_customer_values,
    get_labelled_customers,
)
from holdfast.operators.splits import TEST_SHARE, holdout_split, stable_holdout
from holdfast.plans.features import feature_table
from holdfast.runtime import materialize
from holdfast.settings import DEFAULT_RUN_TIME, SEED, run_id
from holdfast.sources.tables import read_table
from holdfast.storage.workspace import Workspace


def model_matrix(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Select the 23 model features and the label for each labelled customer, filling missing values with 0."""
    return build_labelled_matrix(feature_table(spark, data_dir, run_time))


def feature_statistics(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Profile each model feature: mean, standard deviation, range and correlation with churn."""
    return describe_features(model_matrix(spark, data_dir, run_time))


def standardized_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Scale each model feature to zero mean and unit variance, and save the scaler for later scoring."""
    matrix_df = model_matrix(spark, data_dir, run_time)
    scaler = fit_scaler(matrix_df)
    Workspace(spark, output_dir).scalers.save_scaler(run_id(run_time), scaler)
    return scaler.apply(matrix_df)


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Split the labelled customers into training and test sets, with exact stratification by class."""
    labelled_df = materialize(
        get_labelled_customers(read_table(spark, data_dir, "customer_extract"))
    )
    return labelled_df.withColumn(
        "split_name", holdout_split(labelled_df, test_share, seed).part
    )


def stable_split(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Assign each customer to a train/test split that stays the same across snapshots."""
    snapshots_df = read_table(spark, data_dir, "customer_snapshots").filter(
        "customer_id is not null"
    )
    customers_df = get_first_customer_values(
        snapshots_df, ["churn"], within=["snapshot_id"]
    )
    return customers_df.withColumn("split_name", stable_holdout(test_share, seed))
