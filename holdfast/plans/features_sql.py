"""DuckDB SQL equivalents of the feature jobs."""

from holdfast.plans.cleaning_sql import CLEAN_CUSTOMERS
from holdfast.plans.common_sql import (
    RUN_TIME,
    TOTAL_SPEND_EXPR,
    parse_timestamp_sql,
    days_between_sql,
)

TRANSACTION_RECENCY = f"""
select transaction_id, customer_id, {parse_timestamp_sql("transaction_date")} as transaction_at,
    case when transaction_date is null then 'missing' when transaction_at is null then 'unreadable' else 'ok' end
        as date_status,
    {days_between_sql("transaction_at", RUN_TIME)} as days_since_transaction
from transaction_extract
"""

TRANSACTION_FEATURES = f"""
with commonest as (
    select customer_id, transaction_type as most_frequent_type
    from transaction_extract where transaction_type is not null
    group by customer_id, transaction_type
    qualify row_number() over (partition by customer_id order by count(*) desc, transaction_type) = 1)
select customer_id,
    {TOTAL_SPEND_EXPR} as total_amount,
    avg(amount) filter (not isnan(amount)) as avg_amount,
    count(amount) filter (not isnan(amount)) as transaction_count,
    coalesce(stddev_samp(amount) filter (not isnan(amount)), 0) as amount_std,
    {days_between_sql(f"max({parse_timestamp_sql('transaction_date')})", RUN_TIME)} as days_since_last_transaction,
    most_frequent_type,
    count(distinct merchant_category) as unique_merchants
from transaction_extract left join commonest using (customer_id)
where customer_id is not null
group by customer_id, most_frequent_type
"""

SUPPORT_FEATURES = f"""
select customer_id,
    count({parse_timestamp_sql("ticket_date")}) as total_tickets,
    avg(resolution_time_hours) filter (not isnan(resolution_time_hours)) as avg_resolution_time,
    avg(satisfaction_score) as avg_satisfaction
from support_extract where customer_id is not null group by customer_id
"""

FEATURE_TABLE = f"""
with joined as (
    select c.*,
        coalesce(total_amount, 0) as total_amount,
        coalesce(avg_amount, 0) as avg_amount,
        coalesce(transaction_count, 0) as transaction_count,
        coalesce(amount_std, 0) as amount_std,
        coalesce(days_since_last_transaction, 0) as days_since_last_transaction,
        most_frequent_type,
        coalesce(unique_merchants, 0) as unique_merchants,
        coalesce(total_tickets, 0) as total_tickets,
        coalesce(avg_resolution_time, 0) as avg_resolution_time,
        coalesce(avg_satisfaction, 0) as avg_satisfaction
    from ({CLEAN_CUSTOMERS}) c
    left join ({TRANSACTION_FEATURES}) using (customer_id)
    left join ({SUPPORT_FEATURES}) using (customer_id))
select *,
    income / nullif(num_products + 1, 0) as income_per_product,
    total_amount / (transaction_count + 1) as amount_per_transaction,
    total_tickets / nullif(tenure_months + 1, 0) as tickets_per_tenure,
    (round(total_amount, 2) > quantile_cont(round(total_amount, 2), 0.8) over ())::int as is_high_value,
    coalesce(tenure_months < 12, false)::int as is_recent_customer,
    (total_tickets > 0)::int as has_complaints
from joined
"""

CUSTOMER_TOTALS = f"""
select customer_id, round({TOTAL_SPEND_EXPR}, 2) as total_amount
from (select distinct customer_id from customer_extract) left join transaction_extract using (customer_id)
group by customer_id
"""

HIGH_VALUE_CUSTOMERS = f"""
select *, quantile_cont(total_amount, 0.8) over () as cutoff from ({CUSTOMER_TOTALS}) qualify total_amount > cutoff
"""

CHURN_BY_SEGMENT = f"""
with segments as (
    select churn, total_amount,
        unnest(['account_type', 'location', 'is_high_value', 'is_recent_customer', 'has_complaints', 'all'])
            as dimension,
        unnest([account_type, location, is_high_value::text, is_recent_customer::text, has_complaints::text, 'all'])
            as segment
    from ({FEATURE_TABLE}))
select dimension, segment,
    count(*) as customers,
    count(*) filter (churn in (0, 1)) as labelled,
    count(*) filter (churn = 1) as churned,
    churned / nullif(labelled, 0) as churn_rate,
    sum(total_amount) as total_amount
from segments group by dimension, segment
"""
