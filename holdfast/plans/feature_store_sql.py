"""DuckDB SQL equivalents of the feature store jobs."""

from holdfast.plans.common_sql import (
    TOTAL_SPEND_EXPR,
    parse_timestamp_sql,
    days_between_sql,
)
from holdfast.plans.features_sql import FEATURE_TABLE
from holdfast.schemas import MODEL_FEATURES

REQUESTED_FEATURES = f"""
with features as materialized ({FEATURE_TABLE})
select request_id, features.*
from (select distinct request_id, unnest(customer_ids) as id from feature_requests) join features on id = customer_id
union all
select request_id, features.* from feature_requests join features on coalesce(len(customer_ids), 0) = 0
"""

REGISTRY_COVERAGE = f"""
with nulls as (
    unpivot (select count(*) - count(columns(*)) from ({FEATURE_TABLE}))
    on columns(*) into name feature_name value null_count)
select feature_name,
    null_count is not null as in_table,
    description is not null as documented,
    feature_type,
    description,
    feature_name in {MODEL_FEATURES} as used_by_model,
    null_count
from nulls full join feature_catalog using (feature_name)
"""

POINT_IN_TIME_ACTIVITY = f"""
with dates as (select unnest(generate_series(date '2025-02-01', date '2026-01-01', interval 1 month)) as moment),
activity as (from transaction_extract union all by name from support_extract)
select moment::date as as_of, customer_id,
    {TOTAL_SPEND_EXPR} as total_amount,
    count(amount) filter (not isnan(amount)) as transaction_count,
    count(distinct merchant_category) as unique_merchants,
    count({parse_timestamp_sql("ticket_date")}) as total_tickets,
    {days_between_sql(f"max({parse_timestamp_sql('transaction_date')})", "moment")} as days_since_last_transaction
from dates join activity on received_at < moment
where customer_id is not null
group by moment, customer_id
"""
