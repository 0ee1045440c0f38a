"""Skew-tolerant ranking, running totals and trailing windows.

A plain window processes each group in a single task. These operators instead range-partition the rows
into slices, process each slice independently, and carry only per-slice aggregates across slices.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.runtime import Materializer, materialize

SLICE_COL = "_slice"

# Maximum number of rows per group to sort in a single window partition.
BLOCK_ROWS = 10_000

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col`` if given.

    Spark applies the limit within each input partition before the shuffle, so a group's final
    task receives at most ``n`` rows from each partition.
    """
    row_number_col = rank_col or "_rank"
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold Spark doesn't push the limit down, so apply it per partition explicitly.
        df = df.withColumn(SLICE_COL, F.spark_partition_id())
        local_rank = F.row_number().over(
            Window.partitionBy(*keys, SLICE_COL).orderBy(*order_by)
        )
        df = (
            df.withColumn(row_number_col, local_rank)
            .filter(f"{row_number_col} <= {n}")
            .drop(row_number_col, SLICE_COL)
        )
    ranked_df = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
    )
    top_n_df = ranked_df.filter(f"{row_number_col} <= {n}")
    return top_n_df if rank_col else top_n_df.drop(row_number_col)


def get_max_value(df: DataFrame, col_name: str) -> Any:
    """Return a column's maximum, or None if it has no non-null values."""
    return df.agg(F.max(col_name)).first()[0]


def filter_to_max_value(df: DataFrame, col_name: str) -> DataFrame:
    """Return the rows where a column equals its maximum, using a literal filter to allow predicate pushdown."""
    return df.filter(F.col(col_name) == F.lit(get_max_value(df, col_name)))


def iter_sorted_distinct_values(df: DataFrame, col_name: str) -> Iterator:
    """Iterate over a column's sorted distinct values, one partition at a time, for jobs that process runs in order."""
    return (
        value
        for (value,) in df.select(col_name)
        .distinct()
        .orderBy(col_name)
        .toLocalIterator()
    )


def get_top_two_values(df: DataFrame, col_name: str) -> tuple[Any, Any]:
    """Return a column's (second largest, largest) distinct values, or (None, None) if it has fewer than two."""
    values = [
        value
        for (value,) in df.select(col_name).distinct().orderBy(F.desc(col_name)).take(2)
    ]
    return (values[1], values[0]) if len(values) == 2 else (None, None)


def range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition by ``order_by`` into slices of similar size, with the partition ID in ``SLICE_COL``.

    The range boundaries are sampled and differ between evaluations. Read the result once, or materialize it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COL, F.spark_partition_id()
    )


def with_row_index(
    df: DataFrame,
    order_by: Order,
    index_col: str,
    within: Sequence[str] = (),
    store: Materializer = materialize,
) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``, which must have no ties.

    ``within`` lists low-cardinality, non-null grouping columns; the index restarts for each
    group. Rows are numbered within their slice and then offset by the row count of the preceding
    slices, so only one count per slice and group is collected to the driver.
    """
    sliced_df = store(
        range_partition(df, [*within, *order_by])
        .sortWithinPartitions(*within, *order_by)
        .withColumn("_serial", F.monotonically_increasing_id())
    )
    slice_stats = sorted(
        sliced_df.groupBy(*within, SLICE_COL)
        .agg(F.min("_serial"), F.count("*"))
        .collect()
    )
    num_slices = 1 + max((row[SLICE_COL] for row in slice_stats), default=0)
    offsets = defaultdict(lambda: [0] * num_slices)
    preceding_counts = Counter()
    for *group, slice_id, min_serial, row_count in slice_stats:
        offsets[tuple(group)][slice_id] = preceding_counts[tuple(group)] - min_serial
        preceding_counts[tuple(group)] += row_count
    offset = F.when(F.lit(False), 0)
    for group, slice_offsets in offsets.items():
        slice_offset = F.from_json(F.lit(json.dumps(slice_offsets)), "array<bigint>")[
            F.col(SLICE_COL)
        ]
        in_group = reduce(
            and_,
            [F.col(col_name) == value for col_name, value in zip(within, group)],
            F.lit(True),
        )
        offset = offset.when(in_group, slice_offset)
    return sliced_df.select(*df.columns, (F.col("_serial") + offset).alias(index_col))


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *value_cols: str,
    store: Materializer = materialize,
) -> DataFrame:
    """Add the cumulative sum ``running_<name>`` and the group total ``total_<name>`` for each value column.

    Keys must not be null, and ``order_by`` must have no ties within a group.
    """
    sliced_df = store(range_partition(df, [*keys, *order_by]))
    slice_sums = sliced_df.groupBy(*keys, SLICE_COL).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    slice_summaries = slice_sums.select(
        *keys,
        SLICE_COL,
        *[
            F.sum(name).over(_preceding_slices_window(keys)).alias(f"_before_{name}")
            for name in value_cols
        ],
        *[
            F.sum(name).over(Window.partitionBy(*keys)).alias(f"total_{name}")
            for name in value_cols
        ],
    )
    slice_window = _cumulative_window([*keys, SLICE_COL], order_by)
    local_sums_df = sliced_df.withColumns(
        {f"_own_{name}": F.sum(name).over(slice_window) for name in value_cols}
    )
    return _join_slice_summaries(local_sums_df, slice_summaries, keys).select(
        *df.columns,
        *[
            F.expr(f"_own_{name} + coalesce(_before_{name}, 0) as running_{name}")
            for name in value_cols
        ],
        *[f"total_{name}" for name in value_cols],
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    col_name: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Replace a column with its running maximum within each group.

    Keys must not be null, and ``order_by`` must have no ties within a group.
    """
    if _groups_within_limit(df, keys, block_rows):
        return df.withColumn(
            col_name, F.max(col_name).over(_cumulative_window(keys, order_by))
        )
    sliced_df = materialize(range_partition(df, [*keys, *order_by]))
    slice_maxima = sliced_df.groupBy(*keys, SLICE_COL).agg(
        F.max(col_name).alias(col_name)
    )
    slice_summaries = slice_maxima.select(
        *keys,
        SLICE_COL,
        F.max(col_name).over(_preceding_slices_window(keys)).alias("_before"),
    )
    local_max_df = sliced_df.withColumn(
        col_name, F.max(col_name).over(_cumulative_window([*keys, SLICE_COL], order_by))
    )
    joined_df = _join_slice_summaries(local_max_df, slice_summaries, keys)
    return joined_df.withColumn(col_name, F.greatest(col_name, "_before")).select(
        *df.columns
    )


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add window columns that depend on at most ``lookback_rows`` preceding rows within their group.

    ``build_columns`` receives the ordered window spec. If any group exceeds ``block_rows``, the sorted rows
    are split into blocks of that size, and the preceding ``lookback_rows`` rows are replicated into each block.
    """
    if _groups_within_limit(df, keys, block_rows):
        return df.withColumns(
            dict(build_columns(Window.partitionBy(*keys).orderBy(*order_by)))
        )
    indexed_df = with_row_index(df, [*keys, *order_by], "_position")
    primary_block = f"_position div {block_rows}"
    last_block = f"(_position + {lookback_rows}) div {block_rows}"
    replicated_df = indexed_df.withColumn(
        "_block", F.expr(f"explode(sequence({primary_block}, {last_block}))")
    )
    window = Window.partitionBy("_block", *keys).orderBy("_position")
    return (
        replicated_df.withColumns(dict(build_columns(window)))
        .filter(f"_block = {primary_block}")
        .drop("_block", "_position")
    )


def _groups_within_limit(df: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    """Return whether every group is small enough for a plain window. This reads only the keys and can avoid a sort."""
    return df.groupBy(*keys).count().filter(f"count > {max_rows}").isEmpty()


def _join_slice_summaries(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join rows already partitioned by slice to the per-slice summaries, without reshuffling or re-sorting them."""
    return df.join(summaries.hint("shuffle_hash"), [*keys, SLICE_COL])


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _cumulative_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
