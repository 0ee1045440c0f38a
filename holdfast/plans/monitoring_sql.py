"""DuckDB SQL equivalents of the monitoring jobs."""

from holdfast.plans.common_sql import json_field_sql

_RECENT_ENTRIES = "from stage_metrics qualify row_number() over (partition by flow_id order by entry_id desc) <= 10"

_TRAINING_RUNS = f"""
select entry_id, flow_id, logged_at,
    {json_field_sql("best_model", "varchar")} as best_model,
    {json_field_sql("best_auc_score", "double")} as auc_score,
    {json_field_sql("best_accuracy", "double")} as accuracy
from stage_metrics where stage = 'data_preparation_training' and status = 'success'
"""

ACTIVE_FLOW_HEALTH = f"""
select flow_id,
    if(avg((status = 'success')::int) >= 0.8, 'healthy', 'warning') as health_status,
    avg((status = 'success')::int) as success_rate,
    avg(duration_seconds) as avg_duration,
    arg_max(logged_at, entry_id) as last_run,
    (select count(*) from stage_metrics m where m.flow_id = r.flow_id) as total_runs
from ({_RECENT_ENTRIES}) r group by flow_id
"""

FLOW_HEALTH = f"""
select flow_id, flow_name, coalesce(health_status, 'no_data') as health_status, success_rate, avg_duration, last_run,
    coalesce(total_runs, 0) as total_runs
from flows left join ({ACTIVE_FLOW_HEALTH}) using (flow_id)
"""

HEALTH_ALERTS = f"""
select flow_id, success_rate, count(*) over (partition by flow_id) as failed_entries,
    stage as last_failed_stage, logged_at as last_failed_at, {json_field_sql("error", "varchar")} as last_error
from ({_RECENT_ENTRIES}) join ({ACTIVE_FLOW_HEALTH}) using (flow_id)
where status <> 'success' and success_rate < 0.8
qualify entry_id = max(entry_id) over (partition by flow_id)
"""

HEALTH_TIMELINE = """
with states as (
    select entry_id, flow_id, logged_at,
        avg((status = 'success')::int) over recent as success_rate,
        avg(duration_seconds) over recent as avg_duration,
        if(success_rate >= 0.8, 'healthy', 'warning') as health_status
    from stage_metrics window recent as (partition by flow_id order by entry_id rows 9 preceding))
select *, case when health_status <> lag(health_status, 1, 'healthy') over (partition by flow_id order by entry_id)
    then if(health_status = 'warning', 'raised', 'cleared') end as transition
from states
"""

STAGE_FAILURES = f"""
select stage, {json_field_sql("error", "varchar")} as error_text, count(*) as failures,
    count(distinct flow_id) as flows_affected, min(logged_at) as first_at, max(logged_at) as last_at,
    sum(duration_seconds) as seconds_lost
from stage_metrics where status <> 'success' group by all
"""

TRAINING_LINEAGE = f"""
with versions as (from data_versions qualify version_no = max(version_no) over (partition by flow_id, created_at))
select entry_id, t.flow_id, logged_at, version_no, version_id, best_model, auc_score,
    lag(auc_score) over (partition by t.flow_id order by entry_id) as previous_auc
from ({_TRAINING_RUNS}) t asof left join versions v on t.flow_id = v.flow_id and logged_at >= created_at
"""

MONITORING_SUMMARY = f"""
with stages as (
    select flow_id, stage, count(*) as runs, avg((status = 'success')::int) as stage_success_rate,
        avg(duration_seconds) as stage_avg_duration
    from ({_RECENT_ENTRIES}) group by all)
select flow_id, stage, coalesce(runs, 0) as stage_runs, stage_success_rate, stage_avg_duration,
    health_status, success_rate, avg_duration, last_run, total_runs, health_status = 'warning' as alert
from ({FLOW_HEALTH}) left join stages using (flow_id)
"""

RUN_SUMMARY = f"""
with versions as (select flow_id, arg_max(version_id, version_no) as data_version from data_versions group by all),
models as (from ({_TRAINING_RUNS}) qualify entry_id = max(entry_id) over (partition by flow_id))
select flow_id, data_version, best_model, auc_score, accuracy,
    (select count(*) from feature_catalog) as feature_count,
    (select max(registry_version) from feature_catalog) as registry_version,
    health_status, coalesce(success_rate, 0) as success_rate, coalesce(avg_duration, 0) as avg_duration, total_runs
from ({FLOW_HEALTH}) left join versions using (flow_id) left join models using (flow_id)
"""

RETAINED_ENTRIES = """
select * from stage_metrics qualify row_number() over (partition by flow_id order by entry_id desc) <= 100
"""
