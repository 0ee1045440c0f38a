"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    to_binary,
)
from holdfast.llm.batches import Columns, map_batches, map_groups
from holdfast.llm.bin_completion import pack_bins
from holdfast.llm.corpus import select_texts
from holdfast.llm.tokenizing import TEXT_BATCH_BYTES, Tokenizer
from holdfast.operators.ordering import with_row_index
from holdfast.runtime import materialize

SEQUENCE_CAPACITY = 4096
GROUP_PIECES = 8192
SEARCH_STEPS = 1_000_000


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens, plus any remainder.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. A null or empty text yields one piece containing
    only the EOS token. Rows with a null or duplicate id are split like any other, and other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenizer.encode(batch["text"])
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // capacity)
        row_indices = lengths_to_row_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            capacity, token_counts[row_indices] - piece_indices * capacity
        )
        return (
            batch["doc_id"].take(row_indices),
            piece_indices,
            piece_indices * capacity,
            lengths,
            to_binary(ids, lengths_to_offsets(lengths)),
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_texts(docs), split_batch, schema, limit=TEXT_BATCH_BYTES)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    group_pieces: int = GROUP_PIECES,
    max_steps: int = SEARCH_STEPS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, using the fewest sequences the search finds.

    Each ``length`` must be between 1 and ``capacity``. Pieces are ordered by a hash of ``doc_id`` and ``piece`` and
    split into groups of exactly ``group_pieces``, so each group reflects the corpus's length distribution. Tasks
    receive only lengths, not tokens, and pack each group by bin completion. After ``max_steps`` the search returns
    the best packing found so far, which is never worse than best fit.

    Pieces of equal length are placed in hash order, so the result is independent of input partitioning and order.
    Duplicate pieces are each placed, and empty input produces empty output. Other columns are preserved, except that
    existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces_with_id = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row")
        )
    )
    lengths = pieces_with_id.selectExpr(
        "row", "piece.length", "xxhash64(piece.doc_id, piece.piece) as draw"
    )
    hash_ordered = with_row_index(lengths, ["draw", "length", "row"], "position")

    def pack_group(group: pa.RecordBatch) -> Columns:
        group = group.sort_by([("position", "descending")])
        sizes = group["length"].to_pylist()
        first_position = group["position"][-1].as_py()
        if not all(size and 0 < size <= capacity for size in sizes):
            raise ValueError(f"A piece must have 1 to {capacity} tokens.")
        row_ids_by_size = defaultdict(list)
        for size, row_id in zip(sizes, group["row"].to_pylist()):
            row_ids_by_size[size].append(row_id)
        placements = [
            (row_ids_by_size[size].pop(), first_position + sequence_index, offset)
            for sequence_index, sequence in enumerate(
                pack_bins(sizes, capacity, max_steps)
            )
            for size, offset in zip(sequence, lengths_to_offsets(sequence))
        ]
        return [list(column) for column in zip(*placements)]

    groups = hash_ordered.selectExpr(
        "row", "length", "position", f"position div {group_pieces} as group"
    )
    assignments = map_groups(
        groups, ["group"], pack_group, "row bigint, sequence_id bigint, offset bigint"
    )
    return pieces_with_id.join(assignments.hint("shuffle_hash"), "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids_expr = (
        "aggregate(parts.ids, x'', (so_far, more) -> concat(so_far, more)) as ids"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id as doc_ids", "parts.offset as offsets"
    )
