"""Exact near-duplicate detection for embeddings, using a tiled similarity join along their principal axes.

Unit vectors are rotated onto their principal axes, which preserves cosines and concentrates variance in the leading
dimensions. Sorting by a grid over those dimensions yields compact tiles, and two tiles are compared only if their
bounding boxes are close enough. Dot products are accumulated a few axes at a time. The remaining axes contribute at
most the product of the residual norms, so a pair is pruned as soon as it cannot reach the threshold. This upper bound
uses single precision with a rounding margin, and pairs that end within the margin are verified in double precision.

There are no false negatives. The trade-off is that isotropic vectors make nearly every tile pair a candidate. To limit
that cost, consecutive tiles are grouped into panels, and a tile is shuffled and rotated once per partner panel.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    from_binary,
    lengths_to_row_indices,
    concat_ranges,
    to_list_array,
)
from holdfast.llm.batches import Columns, make_arrow_udf, map_groups, map_partitions
from holdfast.llm.components import (
    connected_components,
    find_local_roots,
    with_component_roots,
)
from holdfast.operators.joins import salted_join
from holdfast.operators.ordering import with_row_index
from holdfast.runtime import Materializer, materialize, working_tables

COSINE_THRESHOLD = 0.95
TILE_ROWS = 2048
MAX_DIMENSIONS = 4096

_GRID_AXES = 3
_BOX_AXES = 16
_AXES_PER_STEP = 16
_ROW_CHUNK_SIZE = 512
_PAIR_CHUNK_SIZE = 1024
_PANEL_BYTES = 2**25

# Switch from dense matrix products to per-pair dot products once less than this fraction of the pairs remains.
_SPARSE_FRACTION = 1 / 64

# Upper bounds on rounding error: for a squared distance in double precision, and for one step in single precision.
_ROUNDING_TOLERANCE = 1e-9
_STEP_ROUNDING_TOLERANCE = 4e-6

_IS_VALID_VECTOR = "exists(vector, x -> x != 0) and forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
_VECTOR_DIGEST_EXPR = "struct(xxhash64(0, vector) as high, xxhash64(1, vector) as low)"


def link_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link rows whose ``embedding`` values have a double-precision cosine similarity of at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked to it), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether that id is its own). Identical vectors are
    deduplicated first, and tasks emit counts and spanning forests, so large duplicate clusters are never expanded into
    pairs. Float vectors are shuffled as floats, and after the comparison only their 128-bit digests are shuffled.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, have no links. Shorter vectors
    are zero-padded. Duplicate rows link to each other, and null ids sort last. Other columns are ignored, and empty
    input gives empty output. ``tile_rows`` does not affect the result.
    """
    element_type = (
        "float"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    vectors = embeddings.selectExpr(
        "bigint(vec_id) as vec_id",
        f"cast(embedding as array<{element_type}>) as vector",
    )
    with working_tables(embeddings.sparkSession) as store:
        distinct_vectors = (
            vectors.filter(_IS_VALID_VECTOR)
            .groupBy("vector")
            .agg(F.expr("min(vec_id) as id"), F.expr("count(*) as copies"))
        )
        points = store(
            distinct_vectors.withColumns(
                {
                    "digest": F.expr(_VECTOR_DIGEST_EXPR),
                    "node": F.monotonically_increasing_id(),
                }
            )
        )
        axes_bc = embeddings.sparkSession.sparkContext.broadcast(
            _compute_principal_axes(points)
        )
        radius = math.sqrt(max(2 - 2 * threshold, 0) + _ROUNDING_TOLERANCE)
        point_dtype = _point_dtype(element_type, len(axes_bc.value))
        tiles = store(
            _build_tiles(points, point_dtype, axes_bc, radius, tile_rows, store)
        )
        assignments = store(
            _assign_tiles_to_panel_pairs(
                _find_candidate_tile_pairs(tiles, radius),
                _get_tiles_per_panel(tiles.count(), tile_rows * point_dtype.itemsize),
            )
        )
        edges = store(
            _compare_tiles(assignments, tiles, point_dtype, axes_bc, threshold)
        )

        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(edges, store)
        points_with_roots = store(
            with_component_roots(points.drop("vector"), components).join(
                link_counts, "node", "left"
            )
        )
        min_ids = store(
            points_with_roots.groupBy("root").agg(F.min("id").alias("first_id"))
        )
        results_by_digest = points_with_roots.join(min_ids, "root").selectExpr(
            "digest", "first_id", "copies - 1 + nvl(links, 0) as others"
        )
        digests = vectors.selectExpr(
            "vec_id", f"if({_IS_VALID_VECTOR}, {_VECTOR_DIGEST_EXPR}, null) as digest"
        )
        joined = salted_join(store(digests), results_by_digest, "digest", "left")
        output_exprs = (
            "nvl(others, 0) as n_links",
            "nvl(first_id, vec_id) as component_id",
        )
        return materialize(
            joined.selectExpr("vec_id", *output_exprs).withColumn(
                "kept", F.expr("vec_id <=> component_id")
            )
        )


class _Tile(NamedTuple):
    """Double-precision vectors, plus their unit vectors rotated onto the principal axes and split into ``steps``.

    Each row of a step holds a slice of the components, the residual norm after it, and the previous step's residual norm.
    """

    vectors: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, axes: np.ndarray) -> "_Tile":
        rotated = np.pad(
            _l2_normalize(vectors) @ axes, [(0, 0), (0, -len(axes) % _AXES_PER_STEP)]
        )
        subvectors = rotated.reshape(len(vectors), -1, _AXES_PER_STEP).swapaxes(0, 1)
        residual_norms = np.sqrt(
            np.cumsum((subvectors[:0:-1] ** 2).sum(axis=2), axis=0)
        )[::-1]
        steps = np.zeros(
            (len(subvectors), len(vectors), _AXES_PER_STEP + 2), np.float32
        )
        steps[:, :, :-2], steps[:-1, :, -2], steps[1:, :, -1] = (
            subvectors,
            residual_norms,
            residual_norms,
        )
        return cls(_rescale_rows(vectors), steps)


def _find_similar_pairs(
    left_tile: _Tile, right_tile: _Tile, threshold: float
) -> Iterator[Columns]:
    """Yield the row index pairs with a cosine similarity of at least ``threshold``, one chunk of left rows at a time.

    Negating the last column on one side lets a single product update the upper bound on the cosine: it adds the
    step's partial dot product and the new residual bound, and subtracts the previous step's residual bound.
    """
    left_steps = left_tile.steps.copy()
    right_steps = right_tile.steps
    left_steps[:, :, -1] *= -1
    margin = len(left_steps) * _STEP_ROUNDING_TOLERANCE
    for start in range(0, len(left_tile.vectors), _ROW_CHUNK_SIZE):
        steps = zip(left_steps, right_steps)
        upper_bounds = None
        for left_step, right_step in steps:
            delta = left_step[start : start + _ROW_CHUNK_SIZE] @ right_step.T
            upper_bounds = delta if upper_bounds is None else upper_bounds + delta
            is_candidate = upper_bounds >= threshold - margin
            if np.count_nonzero(is_candidate) < _SPARSE_FRACTION * is_candidate.size:
                break
        flat_idx = np.flatnonzero(is_candidate)
        left_idx = start + flat_idx // is_candidate.shape[1]
        right_idx = flat_idx % is_candidate.shape[1]
        upper_bounds = upper_bounds.ravel()[flat_idx]
        for left_step, right_step in steps:
            upper_bounds = upper_bounds + np.einsum(
                "ij,ij->i", left_step[left_idx], right_step[right_idx]
            )
            is_candidate = upper_bounds >= threshold - margin
            left_idx = left_idx[is_candidate]
            right_idx = right_idx[is_candidate]
            upper_bounds = upper_bounds[is_candidate]
        is_match = upper_bounds >= threshold + margin
        borderline = np.flatnonzero(~is_match)
        for chunk_start in range(0, len(borderline), _PAIR_CHUNK_SIZE):
            pairs = borderline[chunk_start : chunk_start + _PAIR_CHUNK_SIZE]
            a = left_tile.vectors[left_idx[pairs]]
            b = right_tile.vectors[right_idx[pairs]]
            is_match[pairs] = (a * b).sum(axis=1) / np.sqrt(
                (a * a).sum(axis=1) * (b * b).sum(axis=1)
            ) >= threshold
        if is_match.any():
            yield left_idx[is_match], right_idx[is_match]


def _compute_principal_axes(points: DataFrame) -> np.ndarray:
    """Return the unit vectors' principal axes as columns, by descending variance. Only one moment matrix is collected."""
    dimensions = points.agg(F.max(F.size("vector"))).first()[0] or 1
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(f"An embedding has more than {MAX_DIMENSIONS} components.")
    dimensions = max(dimensions, _GRID_AXES + 1)

    def accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        moments = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            rows = np.column_stack(
                [
                    _l2_normalize(_to_padded_matrix(batch["vector"], dimensions)),
                    np.ones(len(batch)),
                ]
            )
            moments += rows.T @ rows
        yield np.arange(moments.size), moments.ravel()

    moment_sums = (
        map_partitions(
            points.select("vector"), accumulate_moments, "cell bigint, value double"
        )
        .groupBy("cell")
        .sum("value")
    )
    totals = np.zeros((dimensions + 1, dimensions + 1))
    flat_idx, values = moment_sums.toArrow().columns
    totals.flat[flat_idx.to_numpy()] = values.to_numpy()
    scatter = totals[:-1, :-1] - np.outer(totals[-1, :-1], totals[-1, :-1]) / max(
        totals[-1, -1], 1
    )
    return np.ascontiguousarray(np.linalg.eigh(scatter)[1][:, ::-1])


def _build_tiles(
    points: DataFrame,
    point_dtype: np.dtype,
    axes_bc: Broadcast,
    radius: float,
    tile_rows: int,
    store: Materializer,
) -> DataFrame:
    """Return one row per tile, with its bounding box (``low``, ``high``) and its points serialized in ``block``."""

    def project(vectors: np.ndarray) -> np.ndarray:
        return _l2_normalize(vectors) @ axes_bc.value[:, :_BOX_AXES]

    @make_arrow_udf(points.sparkSession, "array<double>")
    def grid_sort_key(vectors: pa.Array) -> pa.Array:
        coords = project(_to_padded_matrix(vectors, len(axes_bc.value)))[
            :, : _GRID_AXES + 1
        ]
        coords[:, :_GRID_AXES] //= _cell_width(radius)
        return to_list_array(coords.ravel(), np.full(len(coords), _GRID_AXES + 1))

    def serialize_tile(tile: pa.RecordBatch) -> Columns:
        block = np.empty(len(tile), point_dtype)
        block["node"], block["copies"] = tile["node"], tile["copies"]
        block["vector"] = _to_padded_matrix(tile["vector"], len(axes_bc.value))
        projected = project(block["vector"])
        return (
            tile["tile"][:1],
            [projected.min(axis=0)],
            [projected.max(axis=0)],
            [block.tobytes()],
        )

    sort_keys = store(points.select("node", grid_sort_key("vector").alias("place")))
    ordered = with_row_index(sort_keys, ["place", "node"], "position", store=store)
    tiled_points = points.drop("id", "digest").join(
        ordered.selectExpr("node", f"position div {tile_rows} as tile"), "node"
    )
    return map_groups(
        tiled_points,
        ["tile"],
        serialize_tile,
        "tile bigint, low array<double>, high array<double>, block binary",
    )


def _find_candidate_tile_pairs(tiles: DataFrame, radius: float) -> DataFrame:
    """Return the tile pairs whose bounding boxes are within ``radius``, repeated for each grid cell they join on."""

    def explode_grid_cells(alias: str, margin: float) -> DataFrame:
        boxes = tiles.select(F.struct("tile", "low", "high").alias(alias))
        for axis in range(_GRID_AXES):
            bounds = (
                F.col(f"{alias}.low")[axis] - margin,
                F.col(f"{alias}.high")[axis] + margin,
            )
            cells = F.sequence(
                *[F.floor(bound / _cell_width(radius)) for bound in bounds]
            )
            boxes = boxes.withColumn(f"cell_{axis}", F.explode(cells))
        return boxes

    gaps_expr = "transform(a.low, (low, axis) -> greatest(low - b.high[axis], b.low[axis] - a.high[axis], 0d))"
    is_within_radius = (
        F.expr(f"aggregate({gaps_expr}, 0d, (total, gap) -> total + gap * gap)")
        <= radius**2
    )
    joined = explode_grid_cells("a", 0).join(
        explode_grid_cells("b", radius), [f"cell_{axis}" for axis in range(_GRID_AXES)]
    )
    return (
        joined.filter("a.tile <= b.tile")
        .filter(is_within_radius)
        .selectExpr("a.tile as one", "b.tile as other")
    )


def _get_tiles_per_panel(num_tiles: int, tile_bytes: int) -> int:
    """Return the panel size: as many tiles as fit in a task, capped at about ``sqrt(num_tiles)`` to keep parallelism."""
    return max(min(math.ceil(math.sqrt(num_tiles)), _PANEL_BYTES // tile_bytes), 1)


def _assign_tiles_to_panel_pairs(pairs: DataFrame, tiles_per_panel: int) -> DataFrame:
    """Return one row per panel pair (``meeting``) and required ``tile``, with its ``partners`` of equal or higher id."""
    panel_pair_expr = f"shiftleft(one div {tiles_per_panel}, 32) + other div {tiles_per_panel} as meeting"
    endpoints = pairs.selectExpr(
        panel_pair_expr, "stack(2, one, other, other, null) as (tile, partner)"
    )
    return endpoints.groupBy("meeting", "tile").agg(
        F.collect_set("partner").alias("partners")
    )


def _compare_tiles(
    assignments: DataFrame,
    tiles: DataFrame,
    point_dtype: np.dtype,
    axes_bc: Broadcast,
    threshold: float,
) -> DataFrame:
    """Return each linked point's local component root and link count (including duplicates), per panel pair."""

    def compare_panel_pair(group: pa.RecordBatch) -> Columns:
        points, offsets = from_binary(group["block"], point_dtype)
        local_tiles = [
            _Tile.of(points["vector"][start:stop], axes_bc.value)
            for start, stop in pairwise(offsets)
        ]
        index_by_tile = {
            tile_id: idx for idx, tile_id in enumerate(group["tile"].to_pylist())
        }
        link_counts = np.zeros(len(points), np.int64)
        roots = np.arange(len(points))
        for tile_idx, partner_ids in enumerate(group["partners"].to_pylist()):
            for partner_idx in map(index_by_tile.get, partner_ids):
                for left_idx, right_idx in _find_similar_pairs(
                    local_tiles[tile_idx], local_tiles[partner_idx], threshold
                ):
                    if tile_idx == partner_idx:
                        left_idx, right_idx = (
                            left_idx[left_idx < right_idx],
                            right_idx[left_idx < right_idx],
                        )
                    src = offsets[tile_idx] + left_idx
                    dst = offsets[partner_idx] + right_idx
                    np.add.at(link_counts, src, points["copies"][dst])
                    np.add.at(link_counts, dst, points["copies"][src])
                    if (needs_union := roots[src] != roots[dst]).any():
                        roots = find_local_roots(
                            len(points),
                            roots[src[needs_union]],
                            roots[dst[needs_union]],
                        )[roots]
        return (
            points["node"][link_counts > 0],
            points["node"][roots[link_counts > 0]],
            link_counts[link_counts > 0],
        )

    assigned_tiles = assignments.hint("merge").join(
        tiles.select("tile", "block"), "tile"
    )
    return map_groups(
        assigned_tiles,
        ["meeting"],
        compare_panel_pair,
        "node bigint, root bigint, links bigint",
    )


def _to_padded_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert the vectors to a matrix with one zero-padded row each."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), dimensions))
    rows[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return rows


def _rescale_rows(rows: np.ndarray) -> np.ndarray:
    """Cast to double precision and scale each row by a power of two so that squaring avoids overflow and underflow."""
    return np.ldexp(
        rows.astype(np.float64), -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1]
    )


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(rows)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _point_dtype(element_type: str, dimensions: int) -> np.dtype:
    element_dtype = "<f4" if element_type == "float" else "<f8"
    return np.dtype(
        [("node", "<i8"), ("copies", "<i8"), ("vector", element_dtype, (dimensions,))]
    )


def _cell_width(radius: float) -> float:
    """Return the grid cell width. Coordinates lie in [-1, 1], so a tile spans at most nine cells per axis."""
    return max(radius, 0.25)
