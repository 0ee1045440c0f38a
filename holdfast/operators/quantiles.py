"""Exact distributed quantiles, computed without sorting or moving all values to a single task.

Spark's ``percentile`` builds a map of all distinct values in a single task. This module instead uses
a histogram to find the bucket containing the target rank, then refines that bucket until the
value is determined. Integers and amounts in cents take one or two passes. Only histograms are
collected to the driver, and their size is independent of the row count.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The first histogram is log-scaled, with COARSE_BUCKETS per factor of e; refinements use equal-width buckets.
COARSE_BUCKETS = 128
FINE_BUCKETS = 4096


class _Bucket(NamedTuple):
    rows: int
    low: float
    high: float


class _RankSearch(NamedTuple):
    """Search state for one order statistic: the bucket containing it and its zero-based rank in that bucket."""

    column: str
    bucket: _Bucket
    rank: int

    @property
    def value(self) -> float | None:
        """The target value if the bucket's bounds determine it, otherwise None."""
        if self.rank == 0 or self.bucket.low == self.bucket.high:
            return self.bucket.low
        return self.bucket.high if self.rank == self.bucket.rows - 1 else None


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probability: Fraction
) -> dict[str, float | None]:
    """Return each column's linearly interpolated value at rank ``probability * (n - 1)``, or None if it has no values."""
    column_stats = order_statistics(
        df,
        columns,
        lambda n: [math.floor(probability * (n - 1)), math.ceil(probability * (n - 1))],
    )
    quantiles = dict.fromkeys(columns)
    for column, (count, values) in column_stats.items():
        if count:
            lower, upper = values
            weight = float(probability * (count - 1) % 1)
            quantiles[column] = (
                float(lower) if lower == upper else lower + (upper - lower) * weight
            )
    return quantiles


def order_statistics(
    df: DataFrame, columns: Sequence[str], get_ranks: Callable[[int], Sequence[int]]
) -> dict[str, tuple[int, list]]:
    """Return each column's value count n and its values at the zero-based ascending ranks ``get_ranks(n)``.

    The columns must have the same numeric type. Nulls and NaNs are ignored. ``df`` is scanned
    several times, so it should be read from storage.
    """
    coarse_histograms = _compute_histograms(
        df,
        [
            (F.when(~F.isnan(name), F.col(name)), _coarse_bucket(name))
            for name in columns
        ],
    )
    counts = {
        column: sum(bucket.rows for bucket in buckets)
        for column, buckets in zip(columns, coarse_histograms)
    }
    searches = [
        _locate_rank(column, buckets, rank)
        for column, buckets in zip(columns, coarse_histograms)
        if buckets
        for rank in get_ranks(counts[column])
    ]
    while any(search.value is None for search in searches):
        searches = _refine_searches(df, searches)
    return {
        column: (
            count,
            [search.value for search in searches if search.column == column],
        )
        for column, count in counts.items()
    }


def _coarse_bucket(col_name: str) -> Column:
    return F.expr(
        f"signum(`{col_name}`) * floor(log1p(abs(double(`{col_name}`))) * {COARSE_BUCKETS})"
    )


def _refine_searches(df: DataFrame, searches: list[_RankSearch]) -> list[_RankSearch]:
    """Narrow every unresolved search to a finer bucket, in a single pass over the rows in their current buckets."""
    pending_buckets = list(
        {
            (search.column, search.bucket): None
            for search in searches
            if search.value is None
        }
    )
    filters, series = [], []
    for column, bucket in pending_buckets:
        in_bucket = F.col(column).between(bucket.low, bucket.high)
        value = F.when(in_bucket, F.col(column))
        filters.append(in_bucket)
        series.append(
            (
                value,
                F.floor(
                    (value - bucket.low) / (bucket.high - bucket.low) * FINE_BUCKETS
                ),
            )
        )
    fine_histograms = dict(
        zip(
            pending_buckets,
            _compute_histograms(df.filter(reduce(or_, filters)), series),
        )
    )
    return [
        (
            _locate_rank(
                search.column,
                fine_histograms[search.column, search.bucket],
                search.rank,
            )
            if search.value is None
            else search
        )
        for search in searches
    ]


def _compute_histograms(
    df: DataFrame, series: Sequence[tuple[Column, Column]]
) -> list[list[_Bucket]]:
    """Compute one histogram, in ascending bucket order, for each (value, bucket) expression pair."""
    bucketed_values = F.array(
        *[
            F.struct(value.alias("value"), bucket.alias("bucket"))
            for value, bucket in series
        ]
    )
    bucket_stats_df = (
        df.select(F.posexplode(bucketed_values).alias("series", "cell"))
        .filter("cell.value is not null")
        .groupBy("series", "cell.bucket")
        .agg(F.count("*"), F.min("cell.value"), F.max("cell.value"))
    )
    histograms = [[] for _ in series]
    for series_index, _, *bucket_stats in sorted(bucket_stats_df.collect()):
        histograms[series_index].append(_Bucket(*bucket_stats))
    return histograms


def _locate_rank(column: str, buckets: Sequence[_Bucket], rank: int) -> _RankSearch:
    for bucket in buckets:
        if rank < bucket.rows:
            return _RankSearch(column, bucket, rank)
        rank -= bucket.rows
    raise RuntimeError(
        f"The rank lies beyond the values of {column}; did its rows change between passes?"
    )
