"""DuckDB reference queries for the expected output of the customer streams after all rows are processed."""

FIRST_ROWS_SEEN = """
select *, count(*) over (partition by customer_id) as rows_seen
from customer_extract qualify row_no = min(row_no) over (partition by customer_id)
"""

SNAPSHOT_QUALITY = """
select snapshot_id,
    count(*) as total_records,
    count(*) - count(distinct [customer_id]) as duplicate_customers,
    10 * count(*) - count(customer_id) - count(age) - count(income) - count(account_type) - count(tenure_months)
        - count(location) - count(has_credit_card) - count(num_products) - count(is_active_member) - count(churn)
        as missing_values,
    count(*) filter (income < 0) as negative_incomes,
    negative_incomes = 0 as passed
from customer_snapshots group by snapshot_id
"""
