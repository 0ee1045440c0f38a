"""DuckDB SQL equivalents of the raw CSV ingestion jobs."""

from holdfast.plans.common_sql import parse_timestamp_sql
from holdfast.schemas import (
    BIGINT,
    CUSTOMERS,
    DOUBLE,
    ENTITIES,
    SUPPORT,
    TIMESTAMP,
    TRANSACTIONS,
    Entity,
)

INTEGER_PATTERN = r"-?\d{1,18}"

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",]*'

# Split each line into unquoted fields. The field list is null if the line's quoting is malformed.
SPLIT_LINES = f"""
select *, case when regexp_full_match(line || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*') then
    list_transform(
        regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), ''))
    end as fields
from extract_lines
"""


def _parse_lines_sql(entity: Entity) -> str:
    select_exprs, type_error_conditions = [], []
    for position, field in enumerate(entity.file_schema, start=1):
        raw = f"fields[{position}]"
        parsed = {
            BIGINT: f"if(regexp_full_match({raw}, '{INTEGER_PATTERN}'), try_cast({raw} as bigint), null)",
            DOUBLE: rf"if(regexp_full_match({raw}, '{INTEGER_PATTERN}(\.\d+)?'), try_cast({raw} as double), null)",
            TIMESTAMP: parse_timestamp_sql(raw),
        }.get(field.dataType, raw)
        select_exprs.append(f"if(status = 'ok', {parsed}, null) as {field.name}")
        type_error_conditions.append(f"{raw} is not null and ({parsed}) is null")
    return f"""
    with lines as (from ({SPLIT_LINES}) where entity = '{entity.name}'),
    judged as (
        select *, case
            when delivery_id not in (select delivery_id from lines where line_no = 1 and line = '{entity.header}')
                then 'header'
            when len(fields) is distinct from {len(select_exprs)} then 'shape'
            when {" or ".join(type_error_conditions)} then 'type'
            else 'ok' end as status
        from lines where line_no > 1 and line <> '')
    select delivery_id, line_no, status, {", ".join(select_exprs)} from judged
    """


CUSTOMER_LINES = _parse_lines_sql(CUSTOMERS)
TRANSACTION_LINES = _parse_lines_sql(TRANSACTIONS)
SUPPORT_LINES = _parse_lines_sql(SUPPORT)

DECLARED_HEADERS = f"""
from (values {", ".join(str((step, entity.name, entity.header)) for step, entity in enumerate(ENTITIES))})
    declared(step, entity, header)
"""

DELIVERY_OUTCOMES = f"""
with statuses as (
    select delivery_id, 'customers' as entity, status from ({CUSTOMER_LINES})
    union all select delivery_id, 'transactions', status from ({TRANSACTION_LINES})
    union all select delivery_id, 'support', status from ({SUPPORT_LINES})),
counts as (
    select delivery_id, entity, count(*) filter (status = 'ok') as good, count(*) filter (status <> 'ok') as bad
    from statuses group by all),
expected as (select distinct delivery_id, unnest([0, 1, 2]) as step from extract_lines),
files as (
    select delivery_id, entity, step,
        min(step) filter (line is distinct from header) over (partition by delivery_id) as failed_step
    from expected join ({DECLARED_HEADERS}) using (step)
    left join (from extract_lines where line_no = 1) using (delivery_id, entity))
select delivery_id, entity,
    case when step = failed_step then 'failed' when step > failed_step then 'skipped' else 'landed' end as status,
    if(status = 'landed', coalesce(good, 0), 0) as landed_rows,
    if(status = 'landed', coalesce(bad, 0), 0) as rejected_rows,
    failed_step is null as versioned
from files left join counts using (delivery_id, entity)
"""
