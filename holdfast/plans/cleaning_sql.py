"""DuckDB SQL equivalents of the cleaning jobs."""

from holdfast.plans.common_sql import FIRST_CUSTOMER_ROWS

IMPUTED_CUSTOMERS = """
select row_no, customer_id,
    coalesce(age, median(age) over ()) as age,
    coalesce(income, median(income) over ()) as income,
    c.age is null and count(c.age) over () > 0 as age_imputed,
    c.income is null and count(c.income) over () > 0 as income_imputed
from customer_extract c
"""

DEDUPLICATED_CUSTOMERS = FIRST_CUSTOMER_ROWS


def _codes(fit_query: str) -> str:
    return f"""
    with firsts as (from ({fit_query}) qualify row_number() over (partition by customer_id order by row_no) = 1),
    categories as (
        select 'account_type' as column_name, account_type as category from firsts
        union all select 'location', location from firsts)
    select column_name, category,
        row_number() over (partition by column_name order by category nulls last) - 1 as code,
        count(*) as customers
    from categories group by column_name, category
    """


def _clean_customers_sql(fit_query: str) -> str:
    return f"""
    with codes as ({_codes(fit_query)}),
    filled as (
        select * exclude (row_no) replace (
            coalesce(age, (select median(age) from ({fit_query}))) as age,
            coalesce(income, (select median(income) from ({fit_query}))) as income)
        from ({FIRST_CUSTOMER_ROWS}))
    select filled.* replace (case when age < 18 then 18 when age > 80 then 80 else age end as age),
        a.code as account_type_encoded, l.code as location_encoded
    from filled
    left join codes a on a.column_name = 'account_type' and a.category is not distinct from account_type
    left join codes l on l.column_name = 'location' and l.category is not distinct from location
    """


CATEGORY_CODES = _codes("from customer_extract")

CLEAN_CUSTOMERS = _clean_customers_sql("from customer_extract")

CUSTOMERS_CLEANED_WITH_SAVED_PARAMS = f"""
select customer_id, age, income, account_type_encoded, location_encoded,
    account_type_encoded is null or location_encoded is null as has_unseen
from ({_clean_customers_sql("from customer_snapshots qualify snapshot_id = max(snapshot_id) over ()")})
"""
