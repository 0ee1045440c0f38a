"""DuckDB SQL equivalents of the versioning jobs."""

_RANKED_VERSIONS = "select *, row_number() over (partition by flow_id order by version_no desc) as age from data_versions"

NEW_VERSIONS = f"""
with candidates as (select *, string_split(path, '/') as parts, parts[3] as entity from raw_files),
newest as (
    from candidates
    where len(parts) = 4 and parts[:2] = ['data', 'raw'] and entity in ('customers', 'transactions', 'support')
        and ends_with(path, '.csv')
    qualify row_number() over (partition by flow_id, entity order by created_at desc, path desc) = 1),
previous as (select flow_id, version_id as previous_version from ({_RANKED_VERSIONS}) where age = 1)
select flow_id, 'v20260101_000000' as version_id, 'Daily data ingestion completed' as description,
    previous_version, entity, path, size
from flows left join previous using (flow_id) left join newest using (flow_id)
"""

RETAINED_VERSIONS = f"""
select version_no, flow_id, version_id, created_at, len(files) as file_count, age = 1 as is_current
from ({_RANKED_VERSIONS}) where age <= 10
"""

VERSIONING_SUMMARY = f"""
select version_no, flow_id, version_id, created_at, description,
    len(files) as file_count,
    coalesce(list_sum([file.size for file in files]), 0) / 1048576 as total_mb,
    arg_max(version_id, version_no) over (partition by flow_id) as current_version,
    count(*) over (partition by flow_id) as total_versions,
    least(total_versions, 10) as kept_versions
from ({_RANKED_VERSIONS}) qualify age <= 5
"""

FILE_AUDIT = f"""
with entries as (select flow_id, version_no, unnest(files, recursive := true) from ({_RANKED_VERSIONS}) where age <= 10),
named as (
    select flow_id, path, count(distinct version_no) as versions,
        first(size order by version_no desc, size desc nulls last) as recorded_size
    from entries where path is not null group by all)
select flow_id, path, coalesce(versions, 0) as version_count, recorded_size, size as actual_size,
    case when size is null then 'missing' when version_count = 0 then 'unreferenced'
        when recorded_size <> size then 'size_changed' else 'ok' end as status
from named full join raw_files using (flow_id, path)
"""
