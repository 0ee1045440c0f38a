"""DuckDB SQL equivalents of the snapshot jobs."""

from holdfast.plans.common_sql import ATTRIBUTES

LATEST_SNAPSHOT = (
    "select * from customer_snapshots qualify snapshot_id = max(snapshot_id) over ()"
)

_CUSTOMER_STATES = """
from customer_snapshots where customer_id is not null
qualify row_number() over (partition by snapshot_id, customer_id order by row_no) = 1
"""

_SNAPSHOT_SEQUENCE = """
select snapshot_id, row_number() over in_order as day, lead(snapshot_id) over in_order as next_id
from customer_snapshots group by snapshot_id window in_order as (order by snapshot_id)
"""

CUSTOMER_MASTER = f"""
select customer_id, {ATTRIBUTES},
    min(snapshot_id) over (partition by customer_id) as first_snapshot,
    max(snapshot_id) over (partition by customer_id) as last_snapshot,
    snapshot_id = (select max(snapshot_id) from customer_snapshots) as is_present
from ({_CUSTOMER_STATES}) qualify snapshot_id = last_snapshot
"""

CUSTOMER_HISTORY = f"""
with runs as (
    select *, day - row_number() over (partition by customer_id, {ATTRIBUTES} order by day) as run
    from ({_CUSTOMER_STATES}) join ({_SNAPSHOT_SEQUENCE}) using (snapshot_id))
select customer_id, {ATTRIBUTES}, min(snapshot_id) as valid_from, last(next_id order by day) as valid_to
from runs group by customer_id, {ATTRIBUTES}, run
"""

_CHANGED_COLUMNS_EXPR = " || ".join(
    f"if(o.{name} is distinct from n.{name}, ['{name}'], [])"
    for name in ATTRIBUTES.split(", ")
)

SNAPSHOT_DIFF = f"""
with pair as (from ({_SNAPSHOT_SEQUENCE}) where next_id is not null order by day desc limit 1),
o as (from ({_CUSTOMER_STATES}) where snapshot_id = (select snapshot_id from pair)),
n as (from ({_CUSTOMER_STATES}) where snapshot_id = (select next_id from pair))
select customer_id,
    (select snapshot_id from pair) as old_snapshot,
    (select next_id from pair) as new_snapshot,
    case when o.row_no is null then 'added' when n.row_no is null then 'removed' else 'changed' end as change_kind,
    if(change_kind = 'changed', {_CHANGED_COLUMNS_EXPR}, []) as changed_columns
from o full join n using (customer_id)
where change_kind <> 'changed' or len(changed_columns) > 0
"""

SNAPSHOT_DRIFT = """
with cells as (
    select snapshot_id, row_no, snapshot_id = (select min(snapshot_id) from customer_snapshots) as is_baseline,
        unnest(['age', 'income', 'tenure_months']) as column_name, unnest([age, income, tenure_months]) as x
    from customer_snapshots),
baseline as (select column_name, list(x order by x) as xs from cells where is_baseline and x is not null group by all),
cuts as (select column_name, xs[ceil(unnest(range(1, 10)) * len(xs) / 10)::bigint] as cut from baseline),
binned as (
    select snapshot_id, row_no, cells.column_name, if(x is null, 10, count(cut)) as bin
    from cells left join cuts on cells.column_name = cuts.column_name and cut < x
    group by snapshot_id, row_no, cells.column_name, x),
sizes as (select snapshot_id, is_baseline, column_name, count(*) as row_count from cells group by all),
shares as (
    select snapshot_id, is_baseline, column_name, row_count, bin, (count(row_no) + 0.5) / (row_count + 5.5) as share
    from (select *, unnest(range(11)) as bin from sizes) left join binned using (snapshot_id, column_name, bin)
    group by snapshot_id, is_baseline, column_name, row_count, bin)
select s.snapshot_id, column_name, s.row_count, sum((s.share - b.share) * ln(s.share / b.share)) as psi
from shares s join shares b using (column_name, bin)
where b.is_baseline and not s.is_baseline
group by all
"""
