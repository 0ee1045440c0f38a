"""DuckDB reference queries for the output of the transaction and ticket streams after all rows are processed."""

from holdfast.plans.common_sql import TOTAL_SPEND_EXPR, parse_timestamp_sql

_PARSED_TRANSACTIONS = f"select *, {parse_timestamp_sql('transaction_date')} as booked_at from transaction_extract"

LANDING_TOTALS = f"""
select received_at::date as received_day,
    if(customer_id is null or booked_at is null, 'quarantine', 'landed') as destination,
    count(*) as row_count, {TOTAL_SPEND_EXPR} as total_amount
from ({_PARSED_TRANSACTIONS}) group by all
"""

CUSTOMER_ACTIVITY = f"""
select customer_id,
    {TOTAL_SPEND_EXPR} as total_amount,
    count(amount) filter (not isnan(amount)) as transaction_count,
    count({parse_timestamp_sql("ticket_date")}) as total_tickets,
    coalesce(avg(satisfaction_score), 0) as avg_satisfaction,
    (total_tickets > 0)::int as has_complaints,
    max(received_at) as last_received_at
from (from transaction_extract union all by name from support_extract)
where customer_id is not null group by customer_id
"""

DAILY_ACTIVITY = f"""
select booked_at::date as booking_day, transaction_type, count(*) as row_count, {TOTAL_SPEND_EXPR} as total_amount,
    count(*) filter (received_at > booked_at + interval 24 hours) as late_rows
from ({_PARSED_TRANSACTIONS}) where booked_at is not null group by all
"""
