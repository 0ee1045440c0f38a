"""Partition documents into size-balanced shards, co-locating linked documents with balanced label propagation.

Linked documents are initially assigned to random shards. In each pass, a document proposes a move to the shard that
holds most of its neighbours, and the best moves are accepted within quotas (after Ugander and Backstrom, 2013): two
shards may swap equal amounts, and a shard's free capacity is split among the remaining moves. Unlinked documents are
assigned last to balance the shards.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import DIGEST_EXPR, DOC_ID_EXPR, TEXT_EXPR
from holdfast.operators.ordering import with_row_index, with_running_sums
from holdfast.runtime import Materializer, materialize, working_tables

NUM_SHARDS = 8
IMBALANCE_TOLERANCE = 0.01
MAX_PASSES = 12

# Nodes are assigned by hash bucket. Using many buckets keeps each one small relative to a shard.
_NUM_HASH_BUCKETS = 2**16


def shard_documents(
    docs: DataFrame,
    links: DataFrame | None = None,
    shards: int = NUM_SHARDS,
    payload: Column | None = None,
) -> DataFrame:
    """Assign each document to a shard and a position within it.

    Returns ``doc_id``, ``size`` (text bytes plus 1), ``shard``, ``slot`` (zero-based position) and ``payload``.

    ``links`` has two columns of document ids; null or unknown ids are ignored. By default each document is linked to
    the first one with identical text. The payload defaults to the whole row as a struct, so its columns can have any
    names. Slots are ordered by hash, which shuffles each shard deterministically regardless of input partitioning.

    Null text is treated as empty. Rows with null or duplicate ids are all assigned, and empty input gives no rows.
    Balance takes priority: a duplicate cluster too large for one shard spans several, but a document is never split.
    """
    payload = F.struct("*") if payload is None else payload
    size = F.expr(f"octet_length({TEXT_EXPR}) + 1L as size")
    digest = F.expr(DIGEST_EXPR).alias("digest")
    with working_tables(docs.sparkSession) as store:
        rows = docs.select(F.expr(DOC_ID_EXPR), size, digest, payload.alias("payload"))
        rows = store(rows.withColumn("row", F.monotonically_increasing_id()))
        nodes = with_row_index(
            rows.drop("payload"), ["doc_id", "digest", "row"], "node", store=store
        )
        if links is None:
            canonical_nodes = nodes.groupBy("digest").agg(
                F.min("node").alias("other"), F.count("*").alias("copies")
            )
            edges = nodes.join(store(canonical_nodes.filter("copies > 1")), "digest")
        else:
            other_nodes = nodes.selectExpr("doc_id as other_id", "node as other")
            edges = (
                links.toDF("doc_id", "other_id")
                .join(nodes, "doc_id")
                .join(other_nodes, "other_id")
            )
        assignments = assign_shards(
            nodes.select("node", "size"), edges.select("node", "other"), store, shards
        )
        slots = with_row_index(
            assignments, [F.xxhash64("node", "shard"), "node"], "slot", ["shard"], store
        )
        row_slots = nodes.select("node", "row").join(slots.drop("size"), "node")
        return materialize(
            rows.join(row_slots, "row").select(
                "doc_id", "size", "shard", "slot", "payload"
            )
        )


def assign_shards(
    nodes: DataFrame,
    edges: DataFrame,
    store: Materializer,
    shards: int = NUM_SHARDS,
    tolerance: float = IMBALANCE_TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Add a ``shard`` column to unique nodes (``node``, ``size``) so that few edges (``node``, ``other``) are cut.

    Shard capacity is ``1 + tolerance`` times the mean shard size. Documents move whole, so a swap can miss its quota
    by one document. Only aggregates, such as totals per shard and per shard pair, are collected to the driver.
    """
    edges = store(
        edges.unionByName(edges.toDF("other", "node"))
        .filter("node != other")
        .distinct()
    )
    total_size, mean_size = nodes.agg(
        F.expr("nvl(sum(size), 0)"), F.expr("nvl(avg(size), 0)")
    ).first()
    capacity = (1 + tolerance) * total_size / shards

    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    linked_nodes = store(nodes.join(degrees, "node"))
    shard, loads = _assign_to_least_loaded(linked_nodes, np.zeros(shards))
    assignments = linked_nodes.withColumn("shard", shard)
    stalled_passes = 0
    for pass_index in range(max_passes):
        proposed_moves = store(_propose_moves(assignments, edges))
        if not proposed_moves.count():
            break
        candidate_moves = store(
            _drop_conflicting_moves(
                proposed_moves, edges, larger_first=pass_index % 2 == 0
            )
        )
        accepted_moves = _select_moves_within_quota(
            candidate_moves, capacity - loads, store
        )
        stalled_passes = stalled_passes + 1 if accepted_moves.isEmpty() else 0
        if stalled_passes == 2:
            break
        with_targets = assignments.join(accepted_moves, "node", "left")
        assignments = store(
            with_targets.selectExpr(
                "node", "size", "degree", "nvl(target, shard) as shard"
            )
        )
        loads = _sum_sizes_by(assignments, F.col("shard"), shards)

    # Assign large unlinked documents first, so the small ones can correct the remaining imbalance.
    all_assignments = store(
        nodes.join(assignments.select("node", "shard"), "node", "left")
    )
    for size_filter in (F.col("size") > mean_size, F.col("size") <= mean_size):
        needs_shard = size_filter & F.isnull("shard")
        shard, loads = _assign_to_least_loaded(
            all_assignments.filter(needs_shard), loads
        )
        all_assignments = all_assignments.withColumn(
            "shard", F.when(needs_shard, shard).otherwise(F.col("shard"))
        )
    return all_assignments


def _sum_sizes_by(nodes: DataFrame, group_key: Column, num_groups: int) -> np.ndarray:
    group_ids, sizes = nodes.groupBy(group_key).sum("size").toArrow().columns
    return np.bincount(group_ids.to_numpy(), sizes.to_numpy(), num_groups)


def _assign_to_least_loaded(
    nodes: DataFrame, loads: np.ndarray
) -> tuple[Column, np.ndarray]:
    """Return a shard expression that fills the least loaded shards to an equal load, and the updated loads."""
    num_buckets = max(_NUM_HASH_BUCKETS, 256 * len(loads))
    bucket = F.pmod(F.xxhash64("node"), F.lit(num_buckets))
    bucket_sizes = _sum_sizes_by(nodes, bucket, num_buckets)
    target_load = (
        (bucket_sizes.sum() + np.sort(loads).cumsum()) / np.arange(1, len(loads) + 1)
    ).min()
    boundaries = np.searchsorted(
        bucket_sizes.cumsum() - bucket_sizes / 2,
        np.maximum(target_load - loads, 0).cumsum()[:-1],
    )
    shard = F.size(F.filter(F.lit(boundaries), lambda boundary: boundary <= bucket))
    return shard, loads + [sizes.sum() for sizes in np.split(bucket_sizes, boundaries)]


def _propose_moves(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that would cut ``gain`` fewer edges by moving to the ``target`` shard.

    ``crowd`` is the minimum degree among the node's neighbours on that shard.
    """
    neighbours = edges.join(
        assignments.selectExpr("node as other", "shard as target", "degree"), "other"
    )
    neighbour_counts = neighbours.groupBy("node", "target").agg(
        F.expr("count(*) as count"), F.expr("min(degree) as crowd")
    )
    best_moves = (
        neighbour_counts.join(assignments, "node")
        .groupBy("node", "size", "shard")
        .agg(
            F.expr("max_by(target, struct(count, -target)) as target"),
            F.expr("max_by(crowd, struct(count, -target)) as crowd"),
            F.expr("max(count) - sum(if(target = shard, count, 0)) as gain"),
        )
    )
    return best_moves.filter("gain > 0")


def _drop_conflicting_moves(
    moves: DataFrame, edges: DataFrame, larger_first: bool
) -> DataFrame:
    """Drop conflicting moves, since two neighbours moving to each other's shard would only swap places.

    A move is dropped if a higher-priority neighbour is leaving its target shard. Priority alternates between the
    larger and the smaller node id on successive passes.
    """
    priority_edges = edges.filter("other > node" if larger_first else "other < node")
    conflicts = priority_edges.join(
        moves.selectExpr("node as other", "shard as target"), "other"
    )
    return moves.join(
        conflicts.select("node", "target").distinct(), ["node", "target"], "anti"
    )


def _select_moves_within_quota(
    moves: DataFrame, free_capacity: np.ndarray, store: Materializer
) -> DataFrame:
    """Return the ``node`` and ``target`` of the moves that fit their quota, prioritised by gain per byte.

    The gain is divided by ``crowd`` so that one huge cluster doesn't use up the capacity of many small ones.
    """
    requested = np.zeros((len(free_capacity), len(free_capacity)))
    for shard, target, size in moves.groupBy("shard", "target").sum("size").collect():
        requested[shard, target] = size
    swapped = np.minimum(requested, requested.T)
    # Free capacity is split among the requests beyond the swaps. An overloaded shard receives less than it sends.
    adjustable = np.where(free_capacity >= 0, requested - swapped, swapped)
    quotas = swapped + adjustable * np.minimum(
        free_capacity / np.maximum(adjustable.sum(axis=0), 1), 1
    )
    if (quotas >= requested).all():
        return moves.select("node", "target")
    sort_keys = F.expr("size / gain * crowd"), "node"
    ranked_moves = with_running_sums(
        moves, ["shard", "target"], sort_keys, "size", store=store
    )
    quota = F.lit(quotas.ravel())[F.col("shard") * len(free_capacity) + F.col("target")]
    return store(
        ranked_moves.filter(F.col("running_size") <= quota).select("node", "target")
    )
