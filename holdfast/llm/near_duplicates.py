"""Near-duplicate document clustering, using LSH on DartMinHash signatures followed by exact verification.

Exact duplicates are removed first. Texts whose signatures match in a band share a bucket. Each task computes exact
similarities within one tile (a subset of a bucket) and emits a spanning forest rather than all matching pairs.
Oversized buckets are split into several tiles. If a bucket holds a single cluster, this first pass connects it at
linear cost. A second pass compares any texts outside the bucket's largest cluster with all the others, so no match
within a bucket is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import mix64, to_list_array
from holdfast.llm.batches import Columns, map_batches, map_groups
from holdfast.llm.components import (
    connected_components,
    find_local_roots,
    with_component_roots,
)
from holdfast.llm.corpus import (
    DIGEST_EXPR,
    DOC_ID_EXPR,
    TEXT_EXPR,
    select_texts_with_digest,
    deduplicate_by_digest,
    lookup_document_values,
    row_key,
    join_results_by_digest,
)
from holdfast.llm.dart_minhash import ShingleConfig
from holdfast.runtime import Materializer, materialize, working_tables

_MAX_BAND_WIDTH = 8
_SIGNATURE_BATCH_BYTES = 2**17

# Bytes per tile slot. A text occupies slots in proportion to its size, with a minimum of one.
_TILE_SLOT_BYTES = 2**14


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters. Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold collides in none of the ``bands``.
    """

    shingling: ShingleConfig = ShingleConfig()
    threshold: float = 0.8
    bands: int = 32
    miss_rate: float = 1e-5
    tile_places: int = 256

    @property
    def band_width(self) -> int:
        """The largest number of hashes per band that satisfies ``miss_rate``, which minimizes false positives."""
        for width in range(_MAX_BAND_WIDTH, 0, -1):
            if (1 - self.threshold**width) ** self.bands <= self.miss_rate:
                return width
        raise ValueError(
            f"{self.bands} bands are too few for a threshold of {self.threshold}."
        )


def cluster_near_duplicates(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its ``class_id`` (the smallest id in its cluster) and whether it is ``kept``.

    Matching ignores ASCII case and whitespace differences, so null, empty and blank texts form one cluster. Texts are
    never truncated. A row with a null id is kept only if its cluster has no other ids. Ties between different texts
    with the same id are broken by digest, and duplicate rows get the same result. Other columns are ignored, and
    empty input produces empty output.
    """
    clustered = join_results_by_digest(
        docs,
        _build_clusters(docs, config),
        F.expr(DOC_ID_EXPR),
        row_key(F.expr(DIGEST_EXPR)).alias("row_key"),
    )
    return clustered.selectExpr("doc_id", "class_id", "row_key = keeper as kept")


def drop_near_duplicates(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each cluster's representative row with all its columns, exactly once even if the row is duplicated."""
    representatives = (
        _build_clusters(docs, config)
        .filter("is_keeper")
        .selectExpr("keeper as row_key")
    )
    return lookup_document_values(
        docs, representatives, F.struct("*").alias("row")
    ).select("row.*")


def _build_clusters(docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Map each ``digest`` to its ``class_id``, the cluster representative's row key (``keeper``) and ``is_keeper``.

    ``is_keeper`` is true for the digest of the representative's own text.
    """
    with working_tables(docs.sparkSession) as store:
        unique_texts = store(deduplicate_by_digest(_compute_lsh_bands(docs, config)))
        members = store(_find_bucket_members(unique_texts, config, store))
        candidate_keys = unique_texts.select("node", "row_key").join(
            members, "node", "semi"
        )
        candidate_texts = store(
            lookup_document_values(
                docs, candidate_keys, F.expr(TEXT_EXPR).alias("text")
            )
        )

        components = connected_components(
            _find_links(_assign_initial_tiles(members), candidate_texts, config), store
        )
        tile_assignments = _assign_unmatched_tiles(
            members.filter("tiles > 1"), components, config, store
        )
        extra_edges = store(_find_links(tile_assignments, candidate_texts, config))
        if not extra_edges.isEmpty():
            components = connected_components(
                components.unionByName(extra_edges), store
            )

        with_roots = store(
            with_component_roots(
                unique_texts.select("node", "digest", "doc_id", "row_key"), components
            )
        )
        first_row = F.expr("min(struct(doc_id is null, doc_id, row_key))").alias(
            "first"
        )
        representatives = store(with_roots.groupBy("root").agg(first_row))
        output_exprs = (
            "first.doc_id as class_id",
            "first.row_key as keeper",
            "first.row_key = row_key as is_keeper",
        )
        return materialize(
            with_roots.join(representatives, "root").selectExpr("digest", *output_exprs)
        )


def _compute_lsh_bands(docs: DataFrame, config: MatchConfig) -> DataFrame:
    num_bands = config.bands
    band_width = config.band_width

    def compute_buckets(batch: pa.RecordBatch) -> Columns:
        signatures = config.shingling.signatures(batch["text"], num_bands * band_width)
        buckets = mix64(signatures).reshape(-1, band_width).sum(axis=1).view(np.int64)
        num_slots = pc.binary_length(batch["text"]).to_numpy() // _TILE_SLOT_BYTES + 1
        return (
            batch["doc_id"],
            batch["digest"],
            num_slots,
            to_list_array(buckets, np.full(len(batch), num_bands)),
        )

    schema = "doc_id bigint, digest binary, places int, buckets array<bigint>"
    return map_batches(
        select_texts_with_digest(docs),
        compute_buckets,
        schema,
        limit=_SIGNATURE_BATCH_BYTES,
    )


def _find_bucket_members(
    texts: DataFrame, config: MatchConfig, store: Materializer
) -> DataFrame:
    """Return the members of buckets with more than one text, deduplicating buckets that have identical members."""
    members = texts.select("node", "places", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("node").alias("pivot"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
        _num_tiles(F.sum("places"), config).alias("tiles"),
    )
    candidate_buckets = (
        bucket_stats.filter("size > 1")
        .groupBy("roster", "size", "pivot", "tiles")
        .agg(F.min("bucket").alias("bucket"))
    )
    return members.join(
        store(candidate_buckets.drop("roster", "size")).hint("shuffle_hash"), "bucket"
    )


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one tile of its bucket, and replicate the pivot to every tile."""
    tiles_expr = "if(node = pivot, sequence(0, tiles - 1), array(pmod(xxhash64(node, bucket), tiles)))"
    return members.selectExpr(
        "node", "node as root", "bucket", f"explode({tiles_expr}) as tile"
    )


def _assign_unmatched_tiles(
    members: DataFrame, components: DataFrame, config: MatchConfig, store: Materializer
) -> DataFrame:
    """Assign second-pass tiles for the members outside their bucket's largest cluster.

    These unmatched members and the largest cluster are hash-partitioned separately. Each unmatched partition is then
    paired with every other partition, one tile per pair.
    """
    with_roots = store(with_component_roots(members, components))
    cluster_sizes = with_roots.groupBy("bucket", "root").agg(
        F.sum("places").alias("places")
    )
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max_by("root", "places").alias("main"),
        _num_tiles(F.max("places"), config).alias("main_parts"),
        _num_tiles(F.sum("places") - F.max("places"), config).alias("stray_parts"),
    )
    partition_expr = "if(root = main, stray_parts + pmod(xxhash64(node), main_parts), pmod(xxhash64(node), stray_parts))"
    paired_partition_expr = (
        "explode(sequence(0, stray_parts - 1 + if(root = main, 0, main_parts)))"
    )
    return (
        with_roots.join(store(bucket_stats.filter("stray_parts > 0")), "bucket")
        .selectExpr(
            "node",
            "root",
            "bucket",
            f"{partition_expr} as part",
            f"{paired_partition_expr} as partner",
        )
        .filter("part != partner")
        .selectExpr(
            "node",
            "root",
            "bucket",
            "shiftleft(least(part, partner), 32) + greatest(part, partner) as tile",
        )
    )


def _find_links(
    tile_assignments: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Compare the texts within each tile, and return edges that connect the component roots of matching texts."""

    def compare_tile(tile: pa.RecordBatch) -> Columns:
        left, right = np.nonzero(
            config.shingling.similarities(tile["text"]) >= config.threshold
        )
        old_roots, root_indices = np.unique(
            tile["root"].to_numpy(), return_inverse=True
        )
        new_roots = old_roots[
            find_local_roots(len(old_roots), root_indices[left], root_indices[right])
        ]
        return old_roots[new_roots != old_roots], new_roots[new_roots != old_roots]

    tiled_texts = tile_assignments.join(texts, "node").drop("node")
    return map_groups(
        tiled_texts, ["bucket", "tile"], compare_tile, "node bigint, root bigint"
    )


def _num_tiles(num_slots: Column, config: MatchConfig) -> Column:
    return F.ceil(num_slots / config.tile_places)
