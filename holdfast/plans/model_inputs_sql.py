"""DuckDB SQL equivalents of the model input and feature statistics jobs."""

from holdfast.plans.features_sql import FEATURE_TABLE
from holdfast.schemas import MODEL_FEATURES

MODEL_MATRIX = f"""
select customer_id, {", ".join(f"coalesce({name}, 0)::double as {name}" for name in MODEL_FEATURES)},
    churn::int as churn
from ({FEATURE_TABLE}) where churn in (0, 1)
"""

FEATURE_STATISTICS = f"""
select feature_name,
    count(*) as row_count,
    avg(x) as mean_value,
    if(min(x) = max(x), 0, stddev_pop(x)) as std_value,
    min(x) as min_value,
    max(x) as max_value,
    if(min(x) = max(x) or min(churn) = max(churn), null, corr(x, churn)) as churn_correlation
from (unpivot ({MODEL_MATRIX}) on columns(* exclude (customer_id, churn)) into name feature_name value x)
group by feature_name
"""

_Z_SCORE_TEMPLATE = (
    "coalesce(({0} - avg({0}) over ()) / nullif(stddev_pop({0}) over (), 0), 0) as {0}"
)

STANDARDIZED_FEATURES = f"""
select customer_id, {", ".join(map(_Z_SCORE_TEMPLATE.format, MODEL_FEATURES))}, churn from ({MODEL_MATRIX})
"""
