"""Weighted word shingles, exact weighted Jaccard similarity and DartMinHash signatures (Christiani, 2020).

Each shingle defines a Poisson process of points ("darts") on the weight-rank plane, with one dart per unit area on
average. Darts are seeded by the shingle's hash, so they are identical across texts, and a dart hits a text if it falls
below the shingle's weight in that text. Each dart maps to one signature bucket, which keeps the minimum rank of its
hits. Two texts then collide in a bucket with probability equal to their weighted Jaccard similarity. Only low-rank
darts need to be generated, so ``n`` shingles and ``k`` buckets cost ``n + k log k`` rather than ``n k``.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    SubstringHashes,
    from_binary,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    find_runs,
)
from holdfast.llm.corpus import split_words

# Functions that map a shingle's frequency within a text to its weight.
WEIGHTINGS = {
    "presence": lambda count: np.minimum(count, 1.0),
    "log": lambda count: np.minimum(count, 1.0) + np.log(np.maximum(count, 1)),
    "count": lambda count: count * 1.0,
}

# Width of a shingle hash in bits. The remaining high bits of a key hold the text index.
_SHINGLE_BITS = 48
_COLUMN_CHUNK_SIZE = 4096

# Inverse CDF table for Poisson(1): maps 16 random bits to the number of darts in a unit-area region.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class ShingleConfig:
    """Represents a text as a weighted set of shingles of ``words`` words. A shorter text forms a single shingle."""

    words: int = 5
    weighting: str = "log"

    def signatures(self, texts: pa.Array, num_hashes: int) -> np.ndarray:
        """Return the DartMinHash signatures, one row of ``num_hashes`` values per text."""
        text_idx, shingle_hashes, counts = self._shingles(texts)
        weights = WEIGHTINGS[self.weighting](counts)
        min_ranks = np.full((len(texts), num_hashes), np.inf)
        rank_limits = (
            num_hashes * (math.log(num_hashes) + 2) / np.bincount(text_idx, weights)
        )
        while len(text_idx):
            shingle_idx, buckets, ranks = _generate_darts(
                shingle_hashes, weights, rank_limits[text_idx], num_hashes
            )
            np.minimum.at(
                min_ranks.ravel(), text_idx[shingle_idx] * num_hashes + buckets, ranks
            )
            pending = np.isinf(min_ranks).any(axis=1)[text_idx]
            text_idx = text_idx[pending]
            shingle_hashes = shingle_hashes[pending]
            weights = weights[pending]
            rank_limits = rank_limits * 2
        return min_ranks.view(np.uint64)

    def similarities(self, texts: pa.Array) -> np.ndarray:
        """Return the pairwise weighted Jaccard similarity matrix: sum of minimum weights over sum of maximum weights.

        Each occurrence of a shingle is treated as a separate element with its marginal weight. The sum of minimum
        weights then reduces to a matrix product over the elements that appear in more than one text.
        """
        text_idx, shingle_hashes, counts = self._shingles(texts)
        weight_fn = WEIGHTINGS[self.weighting]
        total_weights = np.bincount(text_idx, weight_fn(counts))
        text_idx = np.repeat(text_idx, counts)
        occurrence = concat_ranges(1, counts)
        elements = (
            np.repeat(shingle_hashes, counts)
            + occurrence.view(np.uint64) * GOLDEN_RATIO_64
        )
        order = np.argsort(elements)
        starts, doc_freqs = find_runs(elements[order])
        starts = starts[doc_freqs > 1]
        doc_freqs = doc_freqs[doc_freqs > 1]

        intersection = np.zeros((len(texts), len(texts)))
        for chunk_start in range(0, len(starts), _COLUMN_CHUNK_SIZE):
            chunk = slice(chunk_start, chunk_start + _COLUMN_CHUNK_SIZE)
            element_idx = order[concat_ranges(starts[chunk], doc_freqs[chunk])]
            features = np.zeros((len(texts), len(starts[chunk])))
            features[
                text_idx[element_idx], lengths_to_row_indices(doc_freqs[chunk])
            ] = np.sqrt(
                weight_fn(occurrence[element_idx])
                - weight_fn(occurrence[element_idx] - 1)
            )
            intersection += features @ features.T
        np.fill_diagonal(intersection, total_weights)
        return (
            intersection / (total_weights[:, None] + total_weights - intersection)
        ).round(12)

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct shingles of each text as parallel arrays of text index, hash and count."""
        words, offsets = split_words(texts)
        data, byte_offsets = from_binary(words)
        lengths = np.diff(offsets)
        padded_offsets = lengths_to_offsets(np.maximum(lengths, self.words))
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], lengths)] = mix64(
            SubstringHashes(data).between(byte_offsets[:-1], byte_offsets[1:])
        )
        shingle_hashes = word_hashes
        for shift in range(1, self.words):
            shingle_hashes = shingle_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[shift:]
        shingles_per_text = np.diff(padded_offsets) - self.words + 1
        keys = shingle_hashes[
            concat_ranges(padded_offsets[:-1], shingles_per_text)
        ] >> (64 - _SHINGLE_BITS)
        keys |= (
            lengths_to_row_indices(shingles_per_text).view(np.uint64) << _SHINGLE_BITS
        )
        keys.sort()
        starts, counts = find_runs(keys)
        return (
            (keys[starts] >> _SHINGLE_BITS).view(np.int64),
            keys[starts] & (2**_SHINGLE_BITS - 1),
            counts,
        )


def _generate_darts(
    shingle_hashes: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
    num_hashes: int,
) -> tuple[np.ndarray, ...]:
    """Return the shingle index, bucket and rank of every dart below its shingle's weight and rank limit.

    The weight axis is split into strips of width 1, 2, 4, ..., and each strip along the rank axis into unit-area regions.
    """
    mantissa, exponent = np.frexp(weights + 1)
    strip_counts = exponent - (mantissa == 0.5)
    shingle_idx = lengths_to_row_indices(strip_counts)
    levels = concat_ranges(0, strip_counts)
    widths = 1 << levels
    scaled_limits = rank_limits[shingle_idx] * widths
    region_counts = np.ceil(scaled_limits).astype(np.int64)

    strip_idx = lengths_to_row_indices(region_counts)
    region_offsets = concat_ranges(0, region_counts)
    seeds = mix64(
        (shingle_hashes[shingle_idx] | levels.view(np.uint64) << _SHINGLE_BITS)[
            strip_idx
        ]
        + region_offsets.view(np.uint64) * GOLDEN_RATIO_64
    )
    dart_counts = _POISSON_TABLE[(seeds >> 48).view(np.int64)]
    region_idx = lengths_to_row_indices(dart_counts)
    # Bit layout of a dart: rank within the region (32 bits), weight within the strip (16) and bucket (16).
    bits = mix64(
        seeds[region_idx]
        + concat_ranges(1, dart_counts).view(np.uint64) * GOLDEN_RATIO_64
    )
    scaled_ranks = region_offsets[region_idx] + (bits >> 32).view(np.int64) * 2.0**-32
    strip_idx = strip_idx[region_idx]

    within_limit = np.flatnonzero(scaled_ranks < scaled_limits[strip_idx])
    bits = bits[within_limit].view(np.int64)
    scaled_ranks = scaled_ranks[within_limit]
    strip_idx = strip_idx[within_limit]
    coverage = (weights[shingle_idx] + 1) / widths - 1
    hits = np.flatnonzero((bits >> 16 & 0xFFFF) < coverage[strip_idx] * 2**16)
    return (
        shingle_idx[strip_idx[hits]],
        (bits[hits] & 0xFFFF) * num_hashes >> 16,
        scaled_ranks[hits] / widths[strip_idx[hits]],
    )
