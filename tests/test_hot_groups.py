"""Compare ranks, running totals, joins and quantiles with plain Python, using skewed data.

One hot key accounts for a third of the rows.
"""

import random
from fractions import Fraction
from itertools import accumulate, groupby

import numpy
import pytest
from pyspark.sql import functions as F

from holdfast.operators import joins, ordering
from holdfast.operators.quantiles import exact_quantiles
from holdfast.plans import (
    feature_store,
    feature_store_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
)
from holdfast.schemas import BIGINT, DOUBLE
from tests.awkward_tables import NAN, build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    create_df,
    largest_partition_share,
    get_physical_plan,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def items():
    rng = random.Random(3)
    keys = [rng.choice([0, rng.randrange(40), rng.randrange(40)]) for _ in range(600)]
    return [
        (key, step, rng.randrange(-50, 50))
        for key, step in zip(keys, rng.sample(range(10**6), len(keys)))
    ]


@pytest.fixture(scope="module")
def groups(items):
    return [
        list(group) for _, group in groupby(sorted(items), key=lambda item: item[0])
    ]


@pytest.fixture(scope="module")
def rows(spread, items):
    return create_df(spread, items, key=BIGINT, step=BIGINT, amount=BIGINT)


def test_range_partition_splits_hot_key(rows):
    assert (
        largest_partition_share(ordering.range_partition(rows, ["key", "step"])) < 0.2
    )


def test_row_index(rows, items, groups):
    global_index_df = ordering.with_row_index(rows, [F.desc("step")], "position")
    assert values(global_index_df, "position", "step") == list(
        enumerate(sorted((item[1] for item in items), reverse=True))
    )
    per_key_index_df = ordering.with_row_index(
        rows, ["step"], "position", within=["key"]
    )
    assert values(per_key_index_df) == [
        (*item, position) for group in groups for position, item in enumerate(group)
    ]


def test_running_sums(rows, groups):
    expected = []
    for group in groups:
        running_sums = list(accumulate(amount for _, _, amount in group))
        expected += [
            (*item, running_sum, running_sums[-1])
            for item, running_sum in zip(group, running_sums)
        ]
    assert (
        values(ordering.with_running_sums(rows, ["key"], ["step"], "amount"))
        == expected
    )


@pytest.mark.parametrize("block_rows", [50, 1000])
def test_running_max(rows, groups, block_rows):
    expected = [
        (key, step, running_max)
        for group in groups
        for (key, step, _), running_max in zip(
            group, accumulate((amount for _, _, amount in group), max)
        )
    ]
    assert (
        values(ordering.with_running_max(rows, ["key"], ["step"], "amount", block_rows))
        == expected
    )


@pytest.mark.parametrize("block_rows", [3, 50, 1000])
def test_lookback_window_spans_block_boundaries(rows, groups, block_rows):
    def trailing_sum(window):
        return {"trailing": F.sum("amount").over(window.rowsBetween(-5, 0))}

    expected = [
        (*item, sum(amount for _, _, amount in group[max(index - 5, 0) : index + 1]))
        for group in groups
        for index, item in enumerate(group)
    ]
    assert (
        values(
            ordering.with_lookback_columns(
                rows, ["key"], ["step"], 5, trailing_sum, block_rows
            )
        )
        == expected
    )


def test_as_of_join_matches_latest_state_at_or_before_each_event(spread, items):
    events, states = items[:400], items[400:]
    joined_df = joins.as_of_join(
        create_df(spread, events, key=BIGINT, event_id=BIGINT, happened=BIGINT),
        create_df(spread, states, key=BIGINT, state_id=BIGINT, since=BIGINT),
        ["key"],
        ("happened", "event_id"),
        ("since", "state_id"),
    )
    expected = []
    for key, event_id, event_time in events:
        prior_states = [
            (valid_from, state_id)
            for state_key, state_id, valid_from in states
            if state_key == key and valid_from <= event_time
        ]
        expected.append((event_id, max(prior_states, default=(None, None))[1]))
    assert values(joined_df, "event_id", "state_id") == sorted(expected)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (monitoring.health_timeline, monitoring_sql.HEALTH_TIMELINE),
        (monitoring.training_lineage, monitoring_sql.TRAINING_LINEAGE),
    ],
    ids=["health_timeline", "training_lineage"],
)
def test_flow_spanning_multiple_window_blocks_matches_sql(spread, tmp_path, job, sql):
    tables = build_edge_case_tables()
    entries = random.Random(4).choices(
        tables["stage_metrics"], k=4 * ordering.BLOCK_ROWS
    )
    tables["stage_metrics"] += [
        entry | {"entry_id": 10**7 + n, "flow_id": 2} for n, entry in enumerate(entries)
    ]
    data_dir = write_tables(tmp_path, **tables)
    assert_matches_sql(job(spread, data_dir), sql, data_dir)


def test_top_n_applies_partial_limit_before_shuffle(rows):
    plan = get_physical_plan(ordering.top_n_per_group(rows, ["key"], ["step"], 10))
    assert "Partial" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [joins.salted_join, joins.lookup_join])
def test_salted_and_lookup_joins_match_plain_join(spread, items, join, how):
    fact_df = create_df(
        spread,
        [*items, *items[:9], (None, 0, 0)],
        key=BIGINT,
        step=BIGINT,
        amount=BIGINT,
    )
    dimension_df = create_df(
        spread,
        [*[(key, -key) for key in range(0, 60, 2)], (None, 1)],
        key=BIGINT,
        label=BIGINT,
    )
    assert values(join(fact_df, dimension_df, "key", how)) == values(
        fact_df.join(dimension_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_lookup_join_avoids_broadcasting_large_dimension_and_distributes_duplicate_hot_rows(
    spread, hot_key
):
    fact_df = spread.range(0, 90_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) as key"
    )
    dimension_df = spread.range(joins.MAX_BROADCAST_ROWS + 1).selectExpr(
        "id as key", "id as label"
    )
    joined_df = joins.lookup_join(fact_df, dimension_df, "key", "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        largest_partition_share(fact_df.join(dimension_df, "key", "left"))
        > 1 / 3
        > largest_partition_share(joined_df)
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (feature_store.feature_lookup, feature_store_sql.REQUESTED_FEATURES),
        (ingestion.read_customer_files, ingestion_sql.CUSTOMER_LINES),
    ],
    ids=["feature_lookup", "read_customer_files"],
)
def test_jobs_match_sql_with_broadcast_disabled(
    spread, awkward_dir, monkeypatch, job, sql
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(job(spread, awkward_dir), sql, awkward_dir)


SAMPLES = {
    "one": [3.5],
    "two": [1.0, 2.0],
    "mostly_zero": [0.0] * 90 + [1.0, 250.0, -4.0],
    "crowded": [1e9 + step * 1e-6 for step in range(300)] + [1e9 + 5e5, 1e9 - 5e5],
    "wide": [sign * 10.0**power for sign in (1, -1) for power in range(-300, 300, 7)],
    "gaps": [None, NAN, 4.0, 1.0, -0.0, 0.0, 9.0],
    "nothing": [None, NAN],
}


@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(1, 2), Fraction(4, 5), Fraction(1)]
)
def test_exact_quantiles(spark, share):
    max_length = max(map(len, SAMPLES.values()))
    padded_rows = zip(
        *[sample + [None] * (max_length - len(sample)) for sample in SAMPLES.values()]
    )
    actual = exact_quantiles(
        create_df(spark, padded_rows, **dict.fromkeys(SAMPLES, DOUBLE)),
        list(SAMPLES),
        share,
    )
    assert actual.pop("nothing") is None
    for name, quantile in actual.items():
        expected = numpy.nanquantile(
            numpy.array(SAMPLES[name], dtype=float), float(share)
        )
        assert quantile == pytest.approx(
            expected, rel=1e-15 if name == "crowded" else 1e-12, abs=0
        ), name
