"""Evaluation of model scores against observed churn labels.

A model's scores form one very large group with many ties. Rows are therefore aggregated by distinct
score first, and order-dependent metrics are computed in parallel over range partitions of those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.probabilities import is_probability, predicts_churn
from holdfast.operators.cleaning import get_labelled_customers
from holdfast.operators.joins import salted_join
from holdfast.operators.ordering import (
    SLICE_COL,
    top_n_per_group,
    range_partition,
    with_running_sums,
)

RUN_MODEL_KEYS = ("run_id", "model_name")
METRICS = ("accuracy", "precision_score", "recall_score", "f1_score", "auc_score")

_RATIO_METRICS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision_score": ("tp", "tp + fp"),
    "recall_score": ("tp", "tp + fn"),
    "f1_score": ("2 * tp", "2 * tp + fp + fn"),
}


def join_labels(
    scores: DataFrame, customers: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Inner join valid scores to labelled customers, adding the ``churn`` label and requested attributes."""
    valid_scores = scores.filter(is_probability(F.col("churn_probability")))
    return salted_join(
        valid_scores, get_labelled_customers(customers, attributes), "customer_id"
    )


def compute_confusion_metrics(
    scored: DataFrame, keys: Sequence[str] = RUN_MODEL_KEYS
) -> DataFrame:
    """Compute each group's confusion matrix, accuracy, precision, recall and F1, with churn as the positive class."""
    predicted = predicts_churn(F.col("churn_probability"))
    churned = F.col("churn") == 1
    confusion_matrix = scored.groupBy(*keys).agg(
        F.count_if(predicted & churned).alias("tp"),
        F.count_if(predicted & ~churned).alias("fp"),
        F.count_if(~predicted & churned).alias("fn"),
        F.count_if(~predicted & ~churned).alias("tn"),
    )
    return confusion_matrix.withColumns(_build_ratio_metrics())


def compute_model_metrics(
    scored: DataFrame, keys: Sequence[str] = RUN_MODEL_KEYS
) -> DataFrame:
    """Compute each group's class counts and ``METRICS``. ROC AUC is exact, with ties counting as half.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher. These concordant
    pairs (``wins``) are counted within each range partition, then across partitions from their totals.
    """

    def count_concordant_pairs(
        df: DataFrame, group_columns: Sequence[str], order_column: str
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*group_columns)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        ranked = df.withColumn("beaten", F.sum("negatives").over(preceding_window))
        return ranked.groupBy(*group_columns).agg(
            F.expr("sum(wins + double(positives) * coalesce(beaten, 0)) as wins"),
            *[
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "tp", "fp")
            ],
        )

    predicted = predicts_churn(F.col("churn_probability")).cast("long")
    score_counts = range_partition(
        _count_classes(scored, [*keys, "churn_probability"]),
        [*keys, "churn_probability"],
    ).withColumns(
        {
            "wins": F.expr("double(positives) * negatives / 2"),
            "tp": predicted * F.col("positives"),
            "fp": predicted * F.col("negatives"),
        }
    )
    totals = count_concordant_pairs(
        count_concordant_pairs(score_counts, [*keys, SLICE_COL], "churn_probability"),
        keys,
        SLICE_COL,
    ).selectExpr(
        "*",
        "positives - tp as fn",
        "negatives - fp as tn",
        "try_divide(wins, double(positives) * negatives) as auc_score",
    )
    return totals.withColumns(_build_ratio_metrics()).select(
        *keys, "positives", "negatives", *METRICS
    )


def select_best_models(metrics: DataFrame) -> DataFrame:
    """Select the model with the highest ROC AUC in each run, breaking ties by ascending model name."""
    candidates = metrics.filter("auc_score is not null")
    with_model_count = candidates.withColumn(
        "models_compared", F.count("*").over(Window.partitionBy("run_id"))
    )
    best_models = top_n_per_group(
        with_model_count, ["run_id"], [F.desc("auc_score"), "model_name"]
    )
    return best_models.select(
        "run_id", "model_name", "auc_score", "accuracy", "models_compared"
    )


def compute_curve_points(
    scored: DataFrame, keys: Sequence[str] = RUN_MODEL_KEYS
) -> DataFrame:
    """Compute recall, false positive rate and precision using each distinct score as an inclusive threshold."""
    return _count_by_threshold(scored, keys).selectExpr(
        *keys,
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, total_positives) as recall_score",
        "try_divide(fp, total_negatives) as false_positive_rate",
        "tp / (tp + fp) as precision_score",
    )


def find_best_f1_thresholds(
    scored: DataFrame, keys: Sequence[str] = RUN_MODEL_KEYS
) -> DataFrame:
    """Find the inclusive threshold that maximises F1 for each group with positives, taking the highest on a tie."""
    points = _count_by_threshold(scored, keys).filter("total_positives > 0")
    threshold_metrics = points.selectExpr(
        *keys,
        "threshold",
        "tp + fp as contacted",
        "tp / (tp + fp) as precision_score",
        "tp / total_positives as recall_score",
        "2 * tp / (tp + fp + total_positives) as f1_score",
    )
    return top_n_per_group(
        threshold_metrics, keys, [F.desc("f1_score"), F.desc("threshold")]
    )


def compute_calibration(
    scored: DataFrame, keys: Sequence[str] = RUN_MODEL_KEYS, num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed churn rates in equal-width probability bins."""
    bin_index = F.expr(
        f"int(least(floor(churn_probability * {num_bins}), {num_bins - 1})) as band"
    )
    return scored.groupBy(*keys, bin_index).agg(
        F.expr("count(*) as row_count"),
        F.expr("avg(churn_probability) as avg_probability"),
        F.expr("avg(churn) as churn_rate"),
        F.expr("avg(pow(churn_probability - churn, 2)) as brier_score"),
    )


def compute_decile_lift(
    scored: DataFrame, keys: Sequence[str] = RUN_MODEL_KEYS
) -> DataFrame:
    """Compute churn counts and lift per score decile, highest scores first, breaking ties by customer ID.

    Duplicate rows are collapsed into one row with a count. That row covers a range of ranks, which
    is split across the deciles it overlaps.
    """
    row_counts = scored.groupBy(*keys, "churn_probability", "customer_id", "churn").agg(
        F.count("*").alias("rows")
    )
    rank_ranges = with_running_sums(
        row_counts, keys, [F.desc("churn_probability"), "customer_id"], "rows"
    )
    # Ranks are zero-based. Each collapsed row covers [running_rows - rows, running_rows), and
    # zero-based decile t starts at rank ceil(t * total_rows / 10).
    decile_indices = "sequence(10 * (running_rows - rows) div total_rows, 10 * (running_rows - 1) div total_rows)"
    start = "greatest(running_rows - rows, (tenth * total_rows + 9) div 10)"
    end = "least(running_rows, ((tenth + 1) * total_rows + 9) div 10)"
    deciles = (
        rank_ranges.withColumn("tenth", F.expr(f"explode({decile_indices})"))
        .groupBy(*keys, F.expr("int(tenth) + 1 as decile"))
        .agg(
            F.expr(f"sum({end} - {start}) as row_count"),
            F.expr(f"sum(churn * ({end} - {start})) as churned"),
        )
        .filter("row_count > 0")
    )
    group_window = Window.partitionBy(*keys)
    total_churned = F.sum("churned").over(group_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(
                F.expr("churned / row_count"),
                total_churned / F.sum("row_count").over(group_window),
            ),
            "captured_share": F.try_divide(
                F.sum("churned").over(group_window.orderBy("decile")), total_churned
            ),
        }
    )


def _count_classes(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored.groupBy(*keys).agg(
        F.expr("count_if(churn = 1) as positives"),
        F.expr("count_if(churn = 0) as negatives"),
    )


def _count_by_threshold(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positives (``tp``) and negatives (``fp``) at or above each distinct score, along with class totals."""
    score_counts = _count_classes(scored, [*keys, "churn_probability"])
    cumulative_counts = with_running_sums(
        score_counts, keys, [F.desc("churn_probability")], "positives", "negatives"
    )
    return cumulative_counts.withColumnsRenamed(
        {
            "churn_probability": "threshold",
            "running_positives": "tp",
            "running_negatives": "fp",
        }
    )


def _build_ratio_metrics() -> dict[str, Column]:
    return {
        name: F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0)")
        for name, (numerator, denominator) in _RATIO_METRICS.items()
    }
