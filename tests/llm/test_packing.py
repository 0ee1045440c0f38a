"""Test bin completion against exhaustive search and packed sequences against the documents' token IDs."""

import random
from collections import Counter
from functools import cache

import pytest
import tokenizers

from holdfast.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from holdfast.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from holdfast.llm.tokenizing import Tokenizer, resolve_tokenizer_path
from holdfast.schemas import BIGINT, INT
from tests.llm.corpora import to_multiset, decode_token_ids, odd_rows
from tests.support import index_by, create_df, collect_records


def optimal_bin_count(sizes, capacity):
    @cache
    def min_bins(num_placed, residuals):
        if num_placed == len(sizes):
            return len(residuals)
        candidates = [
            (*residuals[:i], *residuals[i + 1 :], residual - sizes[num_placed])
            for i, residual in enumerate([*residuals, capacity])
        ]
        return min(
            min_bins(num_placed + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if candidate[-1] >= 0
        )

    return min_bins(0, ())


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = random.Random(1), 0
    for _ in range(400):
        sizes = sorted(
            (rng.randint(*rng.choice([(1, 30), (6, 14), (6, 14)])) for _ in range(10)),
            reverse=True,
        )
        bins = pack_bins(sizes, 30, steps=10**6)
        assert sorted((size for items in bins for size in items), reverse=True) == sizes
        assert max(map(sum, bins)) <= 30
        assert (
            bin_count_lower_bound(sizes, 30)
            <= len(bins)
            == optimal_bin_count(sizes, 30)
        )
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 30))
    assert num_improved > 10


def test_beats_best_fit_on_large_input_and_falls_back_at_step_limit():
    rng = random.Random(2)
    sizes = [rng.randint(700, 2000) for _ in range(3000)]
    assert len(pack_bins(sizes, 4096, steps=10**6)) < 0.97 * len(
        best_fit_decreasing(sizes, 4096)
    )
    assert pack_bins(sizes, 4096, steps=10) == best_fit_decreasing(sizes, 4096)


def test_sequences_preserve_all_token_ids_on_edge_cases(spread, odd_docs):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    capacity = 256
    packed_df = pack_pieces(
        split_into_pieces(odd_docs, Tokenizer(spread, path, 1), capacity),
        capacity,
        group_pieces=200,
    )
    pieces = collect_records(packed_df)
    sequences = index_by("sequence_id", assemble_sequences(packed_df))

    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in odd_rows():
        ids = (*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, start // capacity, start, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )

    def get_packed_ids(piece):
        return decode_token_ids(sequences[piece["sequence_id"]]["ids"])[
            piece["offset"] : piece["offset"] + piece["length"]
        ]

    assert (
        Counter(
            (piece["doc_id"], piece["piece"], piece["start"], get_packed_ids(piece))
            for piece in pieces
        )
        == expected
    )
    lengths = [
        len(decode_token_ids(sequence["ids"])) for sequence in sequences.values()
    ]
    assert max(lengths) == capacity
    assert (
        sum(lengths)
        == sum(piece["length"] for piece in pieces)
        > 0.98 * capacity * len(lengths)
    )


def test_packing_of_equal_length_pieces_is_independent_of_partitioning(spread):
    pieces_df = create_df(
        spread,
        [(doc_id, 0, 4) for doc_id in range(60)],
        doc_id=BIGINT,
        piece=INT,
        length=BIGINT,
    )
    single_partition_rows, multi_partition_rows = (
        to_multiset(
            pack_pieces(pieces_df.repartition(num_partitions), 12, group_pieces=30)
        )
        for num_partitions in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert len({sequence_id for *_, sequence_id, _ in single_partition_rows}) == 20


def test_handles_empty_input_and_rejects_oversized_piece(spark, no_docs):
    assert pack_pieces(
        split_into_pieces(
            no_docs, Tokenizer(spark, resolve_tokenizer_path("word_bpe_49k.json"), 1)
        )
    ).isEmpty()
    with pytest.raises(Exception, match="1 to 12 tokens"):
        pack_pieces(
            create_df(spark, [(1, 0, 13)], doc_id=BIGINT, piece=INT, length=BIGINT), 12
        ).collect()
