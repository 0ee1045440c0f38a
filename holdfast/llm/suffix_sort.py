"""Build suffix arrays by merge sort with hashed comparisons, and use them to find repeated windows.

Two suffixes are compared by binary search over their polynomial prefix hashes, which finds their longest common
prefix (LCP) in logarithmic time; the next byte determines the order. All adjacent pairs are then checked byte by byte,
which verifies the whole order. If a hash collision has corrupted it, the sort is retried with another base.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from holdfast.llm.arrays import lengths_to_offsets

MODULUS = 2**31 - 1

_INITIAL_HASH_BASE = 1_234_567_891
_MAX_ATTEMPTS = 100


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_sizes: np.ndarray,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of the suffixes at ``starts``, each truncated to its length.

    Consecutive groups of ``group_sizes`` suffixes are sorted independently, but in the same vectorised operations.
    A suffix's LCP is the number of leading bytes it shares with its predecessor, or -1 for the first in a group.
    """
    width = lengths.max() + 1
    symbols = sliding_window_view(np.pad(data, (0, width)), width)[starts] + np.uint16(
        1
    )
    symbols *= np.arange(width) < lengths[:, None]
    group_offsets = lengths_to_offsets(group_sizes)
    non_first_ranks = np.delete(np.arange(len(starts)), group_offsets[:-1])

    for base in range(_INITIAL_HASH_BASE, _INITIAL_HASH_BASE + _MAX_ATTEMPTS):
        suffixes = _HashedSuffixes(symbols, base, modulus)
        order = suffixes.merge_sort(group_offsets)
        left = order[non_first_ranks - 1]
        right = order[non_first_ranks]
        lcp = suffixes.common_extension(left, right)
        if np.bincount(order).max() == 1 and suffixes.verify(left, right, lcp):
            lcp_array = np.full(len(order), -1)
            lcp_array[non_first_ranks] = np.minimum(lcp, lengths[right])
            return order, lcp_array
    raise ArithmeticError(f"The hashes modulo {modulus} collide for every base.")


def find_repeat_extents(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    group_sizes: np.ndarray,
    window_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find windows around each segment's anchor that match another segment of its group at the same relative offset.

    Segments are located at ``offsets`` in ``data``, and each contains an anchor. Two segments share the window that
    starts ``n`` bytes before their anchors if they match for ``n`` bytes backwards and ``window_length - n`` forwards,
    that is, if they fall in the same LCP interval of both suffix arrays. Returns the indices of the segments with such
    windows and, relative to each segment, the start of the first window and the end of the last.
    """
    anchor_positions = offsets[:-1] + anchors
    order, forward_lcp = sort_suffixes(
        data, anchor_positions, offsets[1:] - anchor_positions, group_sizes
    )
    reverse_order, backward_lcp = sort_suffixes(
        data[::-1], len(data) - anchor_positions, anchors, group_sizes
    )
    reverse_rank = np.argsort(reverse_order)[order]

    max_lookback = np.full(len(order), -1)
    min_lookback = np.full(len(order), window_length)
    for lookback in range(
        max(window_length - forward_lcp.max(), 0), backward_lcp.max() + 1
    ):
        interval_keys = (
            np.cumsum(forward_lcp < window_length - lookback) << 32
            | np.cumsum(backward_lcp < lookback)[reverse_rank]
        )
        key_order = np.argsort(interval_keys, kind="stable")
        duplicates = np.flatnonzero(np.diff(interval_keys[key_order]) == 0)
        matches = order[key_order[np.concatenate([duplicates, duplicates + 1])]]
        max_lookback[matches], min_lookback[matches] = lookback, np.minimum(
            min_lookback[matches], lookback
        )
    rows = np.flatnonzero(max_lookback >= 0)
    return (
        rows,
        (anchors - max_lookback)[rows],
        (anchors - min_lookback + window_length)[rows],
    )


class _HashedSuffixes:
    """Suffixes stored as zero-padded matrix rows of ``byte + 1``, with precomputed hashes of all their prefixes."""

    def __init__(self, symbols: np.ndarray, base: int, modulus: int):
        self._symbols = symbols
        self._width = symbols.shape[1]
        powers = np.array(
            [pow(base, exponent, modulus) for exponent in range(self._width - 1)]
        )
        prefix_sums = np.zeros(symbols.shape, np.int64)
        np.cumsum(symbols[:, :-1] * powers, axis=1, out=prefix_sums[:, 1:])
        self._hashes = (
            (prefix_sums - prefix_sums // modulus * modulus).astype(np.int32).ravel()
        )

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right, lcp = (
            left * self._width,
            right * self._width,
            np.zeros(len(left), np.int64),
        )
        for bit in reversed(range((self._width - 1).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), self._width - 1)
            lcp = np.where(
                self._hashes[left + candidate] == self._hashes[right + candidate],
                candidate,
                lcp,
            )
        return lcp

    def merge_sort(self, group_offsets: np.ndarray) -> np.ndarray:
        """Merge runs of 1, 2, 4, ... suffixes, positioning each suffix by binary search in the other run."""
        order = np.arange(group_offsets[-1])
        group_sizes = np.diff(group_offsets)
        group_start = np.repeat(group_offsets[:-1], group_sizes)
        group_end = np.repeat(group_offsets[1:], group_sizes)
        index_in_group = order - group_start
        for run_length in (
            1 << level for level in range(int(group_sizes.max() - 1).bit_length())
        ):
            is_right_run = index_in_group & run_length > 0
            pair_start = group_start + index_in_group // (2 * run_length) * (
                2 * run_length
            )
            other_start = np.where(is_right_run, pair_start, pair_start + run_length)
            low = other_start.copy()
            high = np.minimum(other_start + run_length, group_end)
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                current, pivot = order[active], order[middle]
                lcp = self.common_extension(current, pivot)
                sorts_after = (
                    self._symbols[current, lcp] + is_right_run[active]
                    > self._symbols[pivot, lcp]
                )
                low[active[sorts_after]], high[active[~sorts_after]] = (
                    middle[sorts_after] + 1,
                    middle[~sorts_after],
                )
            order[pair_start + index_in_group % run_length + low - other_start] = (
                order.copy()
            )
        return order

    def verify(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check the order and LCP lengths of adjacent suffixes against their actual bytes."""
        differs = self._symbols[left] != self._symbols[right]
        differs[:, -1] = True
        in_order = self._symbols[left, lcp] <= self._symbols[right, lcp]
        return np.array_equal(differs.argmax(axis=1), lcp) and in_order.all()
