"""DuckDB SQL equivalents of the daily job's stage outcomes and output row counts."""

from holdfast.plans.common_sql import FIRST_CUSTOMER_ROWS

_RUN_STATS = f"""
select
    (select count(*) from customer_extract) as customer_rows,
    (select count(*) from transaction_extract) as transaction_rows,
    (select count(*) from support_extract) as ticket_rows,
    count(*) as customers,
    not exists (from customer_extract where income < 0) as valid,
    least(count(*) filter (churn = 0), count(*) filter (churn = 1)) >= 3 as labelled
from ({FIRST_CUSTOMER_ROWS})
"""

STAGE_OUTCOMES = f"""
with stages as (
    select unnest([
        {{stage: 'data_ingestion', status: 'success', stored: customer_rows + transaction_rows + ticket_rows}},
        {{stage: 'data_validation', status: if(valid, 'success', 'failed'), stored: customer_rows}},
        {{stage: 'data_preparation_training', status: if(valid, if(labelled, 'success', 'failed'), 'skipped'),
            stored: customers}},
        {{stage: 'inference', status: if(valid and labelled, 'success', 'skipped'), stored: customers}},
        {{stage: 'report_generation', status: if(valid and labelled, 'success', 'skipped'), stored: null}},
        {{stage: 'monitoring_summary', status: 'success', stored: null}},
        {{stage: 'data_versioning_summary', status: 'success', stored: null}}], recursive := true)
    from ({_RUN_STATS}))
select stage, status, if(status = 'success', stored, null) as row_count from stages
"""

STORED_ROW_COUNTS = f"""
select
    unnest(['customers', 'transactions', 'support', 'versions', 'feature_history', 'customer_features', 'scores'])
        as output_name,
    unnest([customer_rows, transaction_rows, ticket_rows, 1,
        if(valid, customers, 0), if(valid, customers, 0), if(valid and labelled, customers, 0)]) as row_count
from ({_RUN_STATS})
"""
