"""DuckDB SQL equivalents of the evaluation jobs."""

from holdfast.plans.common_sql import FIRST_CUSTOMER_ROWS

_LABELLED_SCORES = f"""
select run_id, model_name, customer_id, churn_probability as p, churn, account_type
from score_history join ({FIRST_CUSTOMER_ROWS}) using (customer_id)
where churn_probability between 0 and 1 and churn in (0, 1)
"""


def _confusion_metrics_sql(keys: str) -> str:
    return f"""
    select {keys},
        count(*) filter (p > 0.5 and churn = 1) as tp,
        count(*) filter (p > 0.5 and churn = 0) as fp,
        count(*) filter (p <= 0.5 and churn = 1) as fn,
        count(*) filter (p <= 0.5 and churn = 0) as tn,
        (tp + tn) / count(*) as accuracy,
        coalesce(tp / nullif(tp + fp, 0), 0) as precision_score,
        coalesce(tp / nullif(tp + fn, 0), 0) as recall_score,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) as f1_score
    from ({_LABELLED_SCORES}) group by {keys}
    """


def _roc_auc_sql(keys: str) -> str:
    """Return SQL for ROC AUC using the Mann-Whitney rank-sum formula, with average ranks for ties."""
    return f"""
    with ranked as (
        select *,
            rank() over (partition by {keys} order by p) + (count(*) over (partition by {keys}, p) - 1) / 2 as mean_rank
        from ({_LABELLED_SCORES}))
    select {keys},
        count(*) filter (churn = 1) as positives,
        count(*) filter (churn = 0) as negatives,
        (sum(mean_rank * churn) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) as auc_score
    from ranked group by {keys}
    """


CLASSIFICATION_METRICS = _confusion_metrics_sql("run_id, model_name")

ROC_AUC = _roc_auc_sql("run_id, model_name")

QUALITY_BY_ACCOUNT_TYPE = f"""
select a.* exclude (auc_score), accuracy, precision_score, recall_score, f1_score, auc_score
from ({_roc_auc_sql("run_id, model_name, account_type")}) a
join ({_confusion_metrics_sql("run_id, model_name, account_type")}) c
    on a.run_id = c.run_id and a.model_name = c.model_name and a.account_type is not distinct from c.account_type
"""

ROC_CURVE = f"""
with points as (
    select distinct run_id, model_name, p as threshold,
        (sum(churn) over downwards)::bigint as tp,
        (sum(1 - churn) over downwards)::bigint as fp
    from ({_LABELLED_SCORES}) window downwards as (partition by run_id, model_name order by p desc))
select *,
    tp / nullif(max(tp) over (partition by run_id, model_name), 0) as recall_score,
    fp / nullif(max(fp) over (partition by run_id, model_name), 0) as false_positive_rate,
    tp / (tp + fp) as precision_score
from points
"""

BEST_THRESHOLDS = f"""
with rated as (
    select run_id, model_name, threshold, tp + fp as contacted, precision_score, recall_score,
        2 * tp / (tp + fp + max(tp) over (partition by run_id, model_name)) as f1_score
    from ({ROC_CURVE}) where recall_score is not null)
from rated qualify row_number() over (partition by run_id, model_name order by f1_score desc, threshold desc) = 1
"""

BEST_MODEL = f"""
select run_id, model_name, auc_score, accuracy, count(*) over (partition by run_id) as models_compared
from ({ROC_AUC}) join ({CLASSIFICATION_METRICS}) using (run_id, model_name)
where auc_score is not null
qualify row_number() over (partition by run_id order by auc_score desc, model_name) = 1
"""

SCORE_CALIBRATION = f"""
select run_id, model_name, least(floor(p * 10), 9)::int as band, count(*) as row_count,
    avg(p) as avg_probability, avg(churn) as churn_rate, avg((p - churn) ** 2) as brier_score
from ({_LABELLED_SCORES}) group by all
"""

LIFT_BY_DECILE = f"""
with ranked as (
    select *,
        (10 * (row_number() over (model order by p desc, customer_id) - 1) // count(*) over model + 1)::int as decile,
        avg(churn) over model as churn_rate,
        sum(churn) over model as churners
    from ({_LABELLED_SCORES}) window model as (partition by run_id, model_name))
select run_id, model_name, decile, count(*) as row_count, sum(churn)::bigint as churned,
    avg(churn) / nullif(churn_rate, 0) as lift,
    sum(sum(churn)) over (partition by run_id, model_name order by decile) / nullif(churners, 0) as captured_share
from ranked group by run_id, model_name, decile, churn_rate, churners
"""
