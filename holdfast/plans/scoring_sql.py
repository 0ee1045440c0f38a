"""DuckDB SQL equivalents of the jobs that read stored scores."""

from holdfast.plans.common_sql import FIRST_CUSTOMER_ROWS, TOTAL_SPEND_EXPR

_SCORES = "select *, case when churn_probability between 0 and 1 then churn_probability end as p from score_history"
_LATEST_SCORES = (
    f"from ({_SCORES}) where run_id = (select max(run_id) from score_history)"
)

_REMAINING_CUSTOMERS = f"""
from (select model_name, customer_id, max(p) as p from ({_LATEST_SCORES}) where p is not null group by all)
join ({FIRST_CUSTOMER_ROWS}) using (customer_id)
where churn is distinct from 1
"""

SCORE_SUMMARY = f"""
select run_id, model_name, count(p) as customers_scored, count(*) filter (p > 0.5) as high_risk_customers,
    avg(p) as avg_churn_probability, count(*) - count(p) as invalid_rows
from ({_SCORES}) group by all
"""

RISK_BANDS = f"""
select run_id, model_name, customer_id, churn_probability, (p > 0.5)::int as prediction,
    case when p > 0.7 then 'High' when p > 0.3 then 'Medium' when p >= 0 then 'Low' end as risk_level
from ({_LATEST_SCORES})
"""

RISK_MIGRATION = f"""
with runs as (select run_id, row_number() over (order by run_id desc) as age from score_history group by run_id),
levels as (
    select age, model_name, customer_id,
        case when max(p) > 0.7 then 'High' when max(p) > 0.3 then 'Medium' else 'Low' end as level
    from ({_SCORES}) join runs using (run_id)
    where p is not null and customer_id is not null and exists (from runs where age = 2)
    group by age, model_name, customer_id)
select model_name, o.level as old_level, n.level as new_level, count(*) as customers
from (from levels where age = 2) o full join (from levels where age = 1) n using (model_name, customer_id)
group by all
"""

TOP_RISK_CUSTOMERS = f"""
select model_name, location,
    (row_number() over (partition by model_name, location order by p desc, customer_id))::int as risk_rank,
    customer_id, p as churn_probability
from ({_REMAINING_CUSTOMERS}) qualify risk_rank <= 10
"""

SPEND_AT_RISK = f"""
select model_name, account_type, count(*) as customers, sum(p) as expected_churners,
    sum(coalesce(spend, 0)) as total_amount, sum(p * coalesce(spend, 0)) as amount_at_risk
from ({_REMAINING_CUSTOMERS})
left join (select customer_id, {TOTAL_SPEND_EXPR} as spend from transaction_extract group by customer_id) using (customer_id)
group by all
"""
