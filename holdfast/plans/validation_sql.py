"""DuckDB SQL equivalents of the data quality jobs."""

from holdfast.plans.common_sql import (
    ATTRIBUTES,
    RUN_TIME,
    TOTAL_SPEND_EXPR,
    parse_timestamp_sql,
)
from holdfast.plans.ingestion_sql import DECLARED_HEADERS, SPLIT_LINES, INTEGER_PATTERN
from holdfast.schemas import DOUBLE, ENTITIES

QUALITY_REPORT = r"""
with counts as (
    select snapshot_id,
        count(*) as total_records,
        count(*) - count(distinct [customer_id]) as duplicate_customers,
        count(*) - count(columns(* exclude (snapshot_id, row_no))) as 'missing_\0',
        count(*) filter (income < 0) as negative_incomes,
        count(*) filter (age < 18 or age > 100) as ages_out_of_range,
        (negative_incomes = 0)::bigint as passed
    from customer_snapshots where snapshot_id = (select max(snapshot_id) from customer_snapshots)
    group by snapshot_id)
unpivot counts on columns(* exclude (snapshot_id)) into name item value result
"""

CUSTOMER_FILE_ISSUES = f"""
with lines as (from ({SPLIT_LINES}) where entity = 'customers'),
records as (
    select delivery_id, r.line_no,
        r.fields[list_position(h.fields, 'age')] as age,
        r.fields[list_position(h.fields, 'income')] as income,
        r.fields[list_position(h.fields, 'churn')] as churn
    from lines r join lines h using (delivery_id)
    where h.line_no = 1 and r.line_no > 1 and r.line <> '' and len(r.fields) = len(h.fields)),
counts as (
    select delivery_id,
        count(line_no) as total_records,
        count(*) filter (not regexp_full_match(age, '{INTEGER_PATTERN}')) as bad_age,
        count(*) filter (not regexp_full_match(income, '{INTEGER_PATTERN}')) as bad_income,
        count(*) filter (not regexp_full_match(churn, '{INTEGER_PATTERN}')) as bad_churn,
        count(*) filter (regexp_full_match(income, '{INTEGER_PATTERN}') and try_cast(income as bigint) < 0) as negative
    from (select distinct delivery_id from lines) left join records using (delivery_id)
    group by delivery_id)
select delivery_id, total_records, bad_age + bad_income + bad_churn as bad_values,
    if(bad_age > 0, ['Column age has incorrect data type'], [])
        || if(bad_income > 0, ['Column income has incorrect data type'], [])
        || if(bad_churn > 0, ['Column churn has incorrect data type'], [])
        || if(negative > 0, ['Negative income values found'], []) as issues,
    len(issues) = 0 as passed
from counts
"""

HEADER_DRIFT = f"""
with headers as (from extract_lines join ({DECLARED_HEADERS}) using (entity) where line_no = 1),
names as (
    select distinct delivery_id, entity, line, header, unnest(string_split(line || ',' || header, ',')) as column_name
    from headers),
positions as (
    select delivery_id, entity, column_name,
        list_position(string_split(header, ','), column_name) as declared_position,
        list_position(string_split(line, ','), column_name) as found_position
    from names),
sizes as (
    select delivery_id, entity, count(*) filter (line_no > 1 and line <> '') as lines_affected
    from extract_lines group by all)
select delivery_id, entity, column_name,
    case when found_position is null then 'missing' when declared_position is null then 'unexpected' else 'moved' end
        as drift,
    declared_position, found_position, lines_affected
from positions join sizes using (delivery_id, entity)
where declared_position is distinct from found_position
"""

CUSTOMER_PREVIEW = "select * from customer_extract order by row_no limit 5"

MISSING_VALUES = " union all ".join(f"""
    select '{entity.name}' as entity, '{field.name}' as column_name, count(*) as row_count,
        count(*) - count({field.name}) filter ({f"not isnan({field.name})" if field.dataType == DOUBLE else "true"})
            as null_count,
        null_count / nullif(row_count, 0) as null_share
    from {entity.table}
    """ for entity in ENTITIES for field in entity.extract_schema)

DUPLICATE_CUSTOMERS = f"""
select customer_id, count(*) - 1 as extra_rows, min(row_no) as first_row_no, max(row_no) as last_row_no,
    count(distinct ({ATTRIBUTES})) > 1 as conflicting
from customer_extract group by customer_id having count(*) > 1
"""

DUPLICATE_TRANSACTIONS = f"""
select transaction_id, count(*) - 1 as extra_rows,
    min(received_at) as first_received_at, max(received_at) as last_received_at,
    min(amount) filter (not isnan(amount)) as min_amount, max(amount) filter (not isnan(amount)) as max_amount,
    {TOTAL_SPEND_EXPR} as counted_amount
from transaction_extract where transaction_id is not null group by transaction_id having count(*) > 1
"""

_RULES = (
    ("customers", "customer_extract", "id_missing", "customer_id is null"),
    ("customers", "customer_extract", "income_negative", "income < 0"),
    ("customers", "customer_extract", "age_out_of_range", "age not between 18 and 100"),
    ("transactions", "transactions", "id_missing", "customer_id is null"),
    (
        "transactions",
        "transactions",
        "date_unreadable",
        "transaction_date is not null and moment is null",
    ),
    ("transactions", "transactions", "date_in_future", f"moment > {RUN_TIME}"),
    ("support", "tickets", "id_missing", "customer_id is null"),
    (
        "support",
        "tickets",
        "date_unreadable",
        "ticket_date is not null and moment is null",
    ),
    ("support", "tickets", "date_in_future", f"moment > {RUN_TIME}"),
    ("support", "tickets", "hours_negative", "resolution_time_hours < 0"),
)
_RULE_COUNTS_TEMPLATE = """
select '{0}' as entity, '{2}' as rule_name, count(*) as checked_rows, count(*) filter ({3}) as bad_rows from {1}
"""

RULE_RESULTS = f"""
with transactions as (select *, {parse_timestamp_sql("transaction_date")} as moment from transaction_extract),
tickets as (select *, {parse_timestamp_sql("ticket_date")} as moment from support_extract)
select *, rule_name = 'income_negative' and bad_rows > 0 as blocking
from ({" union all ".join(_RULE_COUNTS_TEMPLATE.format(*rule) for rule in _RULES)})
"""

ORPHAN_ACTIVITY = f"""
with activity as (
    select customer_id, amount, 1 as booking from transaction_extract
    union all by name select customer_id, 1 as ticket from support_extract)
select customer_id, count(booking) as transaction_rows, count(ticket) as ticket_rows, {TOTAL_SPEND_EXPR} as total_amount
from activity anti join customer_extract using (customer_id)
group by customer_id
"""
