"""Simple-8b encoding of token ids (Anh and Moffat, 2010), in independently decodable blocks.

The top 4 bits of a 64-bit word select how many values are packed into the other 60. A block encodes ``IDS_PER_BLOCK``
ids, each as ``id + 1``. An id that needs far more bits than is typical for its block would reduce the packing density
of its word, so it is escaped: it is replaced with a 0 and appended to the end of the block.
"""

import numpy as np

from holdfast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from holdfast.llm.tokenizing import TOKEN_DTYPE

IDS_PER_BLOCK = 512
WORD_DTYPE = np.dtype("<u8")

# Values per word and bits per value, indexed by selector. Zero-bit selectors encode runs of 1s.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

# An id is escaped if its bit width exceeds its block's 15/16 quantile by at least this many bits.
_ESCAPE_BITS = 5
_NUM_WIDTHS = 34


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode token ids, returning the packed words and the word offset of each block."""
    sizes = _block_sizes(len(ids))
    values = ids.astype(np.uint64) + 1
    block_indices = lengths_to_row_indices(sizes)
    widths = _bit_widths(values)
    width_counts = np.bincount(
        block_indices * _NUM_WIDTHS + widths, minlength=len(sizes) * _NUM_WIDTHS
    ).reshape(-1, _NUM_WIDTHS)
    typical_widths = (
        (16 * width_counts.cumsum(axis=1) >= 15 * sizes[:, None])
        .argmax(axis=1)
        .astype(np.uint8)
    )
    outliers = np.flatnonzero(widths >= np.repeat(typical_widths + _ESCAPE_BITS, sizes))
    if len(outliers):
        escaped = values[outliers]
        values[outliers] = 0
        values = np.insert(values, sizes.cumsum()[block_indices[outliers]], escaped)
        widths = _bit_widths(values)
        sizes = sizes + np.bincount(block_indices[outliers], minlength=len(sizes))

    block_bounds = lengths_to_offsets(sizes)
    selectors = _find_densest_selectors(widths, block_bounds)
    word_starts = _find_word_starts(selectors, block_bounds)
    selectors = selectors[word_starts]
    words = np.empty(len(word_starts), WORD_DTYPE)
    for selector, word_indices in _group_by_selector(selectors):
        starts = word_starts[word_indices]
        packed = np.full(len(word_indices), selector << 60, np.uint64)
        for slot in range(SELECTOR_COUNTS[selector] if SELECTOR_BITS[selector] else 0):
            packed |= values[starts + slot] << (slot * SELECTOR_BITS[selector])
        words[word_indices] = packed
    return words, np.searchsorted(word_starts, block_bounds)


def decode(words: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """Decode the ``count`` ids of consecutive blocks, given their packed words and the word offset of each block."""
    selectors = (words >> 60).astype(np.uint8)
    word_starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.ones(word_starts[-1], np.uint64)
    for selector, word_indices in _group_by_selector(selectors):
        starts = word_starts[word_indices]
        packed = words[word_indices]
        bits = SELECTOR_BITS[selector]
        for slot in range(SELECTOR_COUNTS[selector] if bits else 0):
            values[starts + slot] = (packed >> (slot * bits)) & ((1 << bits) - 1)
    if len(values) > count:
        block_bounds = word_starts[offsets]
        sizes = _block_sizes(count)
        escaped_indices = concat_ranges(
            block_bounds[:-1] + sizes, np.diff(block_bounds) - sizes
        )
        escaped = values[escaped_indices]
        values = np.delete(values, escaped_indices)
        values[values == 0] = escaped
    return (values - 1).astype(TOKEN_DTYPE)


def _block_sizes(count: int) -> np.ndarray:
    return np.minimum(IDS_PER_BLOCK, count - np.arange(0, count, IDS_PER_BLOCK))


def _bit_widths(values: np.ndarray) -> np.ndarray:
    """Return the minimum slot width, in bits, for each value."""
    return np.frexp((values | 1).view(np.int64))[1].astype(np.uint8) - (values == 1)


def _find_densest_selectors(widths: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position without crossing a block boundary."""
    padded_widths = np.concatenate([widths, np.zeros(SELECTOR_COUNTS[0], np.uint8)])
    padded_widths[block_bounds] = 255
    max_widths = widths.copy()
    selectors = np.full(len(widths), len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        for lookahead in range(
            SELECTOR_COUNTS[selector + 1], SELECTOR_COUNTS[selector]
        ):
            np.maximum(
                max_widths,
                padded_widths[lookahead : lookahead + len(widths)],
                out=max_widths,
            )
        fits = max_widths <= SELECTOR_BITS[selector]
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray, block_bounds: np.ndarray) -> np.ndarray:
    """Return the start position of each word, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    groups = (
        (selector, np.flatnonzero(selectors == selector))
        for selector in range(len(SELECTOR_COUNTS))
    )
    return [
        (selector, word_indices)
        for selector, word_indices in groups
        if len(word_indices)
    ]
