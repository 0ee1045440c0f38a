"""Jobs that evaluate historical scoring runs against current churn labels."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import evaluation
from holdfast.sources.tables import read_tables


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per run and model."""
    return evaluation.compute_confusion_metrics(_read_labelled_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and model."""
    metrics_df = evaluation.compute_model_metrics(
        _read_labelled_scores(spark, data_dir)
    )
    return metrics_df.select(
        "run_id", "model_name", "positives", "negatives", "auc_score"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, false-positive rate and precision at every threshold, for threshold tuning."""
    return evaluation.compute_curve_points(_read_labelled_scores(spark, data_dir))


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the probability threshold for contacting customers that maximises F1 per run and model."""
    return evaluation.find_best_f1_thresholds(_read_labelled_scores(spark, data_dir))


def quality_by_segment(
    spark: SparkSession, data_dir: str, segment: str = "account_type"
) -> DataFrame:
    """Compute metrics per run, model and customer segment, to identify where a model underperforms."""
    scores_df = _read_labelled_scores(spark, data_dir, segment)
    return evaluation.compute_model_metrics(
        scores_df, [*evaluation.RUN_MODEL_KEYS, segment]
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the highest ROC AUC in each run."""
    return evaluation.select_best_models(
        evaluation.compute_model_metrics(_read_labelled_scores(spark, data_dir))
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual churn in ten probability bins per run and model."""
    return evaluation.compute_calibration(_read_labelled_scores(spark, data_dir))


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and the cumulative share of churners captured per decile, highest risk first."""
    return evaluation.compute_decile_lift(_read_labelled_scores(spark, data_dir))


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    return evaluation.join_labels(
        *read_tables(spark, data_dir, "score_history", "customer_extract"), attributes
    )
