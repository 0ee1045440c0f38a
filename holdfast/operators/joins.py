"""Joins for skewed data, where a single join key may account for a large fraction of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.buckets import write_bucketed_table
from holdfast.operators.ordering import with_running_max
from holdfast.runtime import new_scratch_path

# A dimension is broadcast if it is within both limits. Bytes are measured on the rows cast to strings.
MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 64 * 2**20

# A key is hot if it accounts for more than this fraction of the fact rows, so there are at most 100 hot keys.
HOT_KEY_FRACTION = 0.01


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a materialized dimension, using a broadcast join if it is small and ``salted_join`` otherwise."""
    if _is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    return salted_join(facts, dimension, key, how)


def prepare_lookup_join(
    dimension: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable left ``lookup_join`` whose shuffle size scales with each fact batch, not the dimension.

    The dimension's size is checked only once. A large dimension is bucketed, then semi-joined to each batch's keys.
    """
    if _is_broadcastable(dimension):
        return lambda facts: facts.join(F.broadcast(dimension), key, "left")
    bucketed = write_bucketed_table(
        dimension, new_scratch_path(dimension.sparkSession, "dimension"), key
    )

    def join_batch(facts: DataFrame) -> DataFrame:
        batch_keys = facts.select(key).distinct().hint("shuffle_hash")
        return salted_join(
            facts, bucketed.join(batch_keys, key, "left_semi"), key, "left"
        )

    return join_batch


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one inner or left join of facts to a dimension, salting hot keys to reduce skew.

    Hot keys are detected in one pass over the fact keys. Their fact rows are salted with the input
    partition ID, which also spreads identical rows and is stable across task retries. Only the
    dimension rows of hot keys are replicated. Milder skew is left to adaptive query execution.
    """
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_hashes = (
        facts.select(F.xxhash64(key).alias("hash"))
        .freqItems(["hash"], HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = (
        f"xxhash64({key}) in ({', '.join(map(str, hot_hashes))})"
        if hot_hashes
        else "false"
    )
    salted = facts.withColumn(
        "_salt", F.expr(f"if({is_hot}, spark_partition_id() % {num_salts}, 0)")
    )
    replicated = dimension.withColumn(
        "_salt",
        F.expr(f"explode(if({is_hot}, sequence(0, {num_salts - 1}), array(0)))"),
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_order: tuple[str, str],
    state_order: tuple[str, str],
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time.

    Each order is a (time column, unique ID column) pair; ties between states resolve to the highest ID.
    Events and states are unioned and sorted, and the latest state is forward-filled, so each event
    matches at most one state. Keys and times must not be null.
    """
    state_columns = [
        *state_order,
        *[name for name in states.columns if name not in (*keys, *state_order)],
    ]

    def with_sort_keys(
        df: DataFrame, order: tuple[str, str], is_event: bool
    ) -> DataFrame:
        time_column, id_column = order
        return df.withColumns(
            {
                "_time": F.col(time_column),
                "_is_event": F.lit(is_event),
                "_id": F.col(id_column),
            }
        )

    packed_states = with_sort_keys(states, state_order, False).withColumn(
        "_state", F.struct(*state_columns)
    )
    timeline = with_sort_keys(events, event_order, True).unionByName(
        packed_states.drop(*state_columns), allowMissingColumns=True
    )
    forward_filled = with_running_max(
        timeline, keys, ["_time", "_is_event", "_id"], "_state"
    )
    return forward_filled.filter("_is_event").select(*events.columns, "_state.*")


def _is_broadcastable(dimension: DataFrame) -> bool:
    row_sizes = dimension.selectExpr("octet_length(string(struct(*))) as size").limit(
        MAX_BROADCAST_ROWS + 1
    )
    [(row_count, total_bytes)] = row_sizes.selectExpr(
        "count(*)", "nvl(sum(size), 0)"
    ).collect()
    return row_count <= MAX_BROADCAST_ROWS and total_bytes <= MAX_BROADCAST_BYTES
