"""Minimizer sampling of the suffixes that must be sorted to find every repeated window of a given length.

A window's anchor is the start of its minimizer: the ``width``-byte substring with the smallest hash, leftmost on ties.
It depends only on the window's content, so identical windows have the same anchor offset. Consecutive windows
usually share an anchor, and together they form a segment. Every window belongs to exactly one segment.
"""

from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import SubstringHashes, find_runs

_POSITION_MASK = np.uint64(2**32 - 1)


class Stretches(NamedTuple):
    """Parallel arrays with one entry per segment: text index, start and stop offsets in the concatenated texts,
    anchor offset relative to the start, minimizer hash (``key``), and hash of the whole segment (``content``).
    """

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    content: np.ndarray

    def take(self, selection: np.ndarray) -> "Stretches":
        return Stretches(*(column[selection] for column in self))


def extract_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, width: int
) -> Stretches:
    """Group all ``length``-byte windows into segments, excluding those that cross a text boundary in ``offsets``."""
    if len(data) < length:
        return Stretches(*np.empty((len(Stretches._fields), 0), np.int64))
    hashes = SubstringHashes(data)
    keys = hashes.sliding(width)
    packed_keys = keys & ~_POSITION_MASK | np.arange(len(keys), dtype=np.uint64)
    minimizers = _sliding_minimum(packed_keys, length - width + 1)

    start = np.union1d(find_runs(minimizers)[0], offsets[offsets < len(minimizers)])
    text_idx = np.searchsorted(offsets, start, "right") - 1
    stop = np.minimum(
        np.append(start[1:], len(minimizers)) - 1 + length, offsets[text_idx + 1]
    )
    anchor = (minimizers[start] & _POSITION_MASK).view(np.int64)
    segments = Stretches(
        text_idx,
        start,
        stop,
        anchor - start,
        keys[anchor].view(np.int64),
        hashes.between(start, stop),
    )
    return segments.take(stop - start >= length)


def collapse_periodic_segments(
    data: np.ndarray, segments: Stretches
) -> tuple[Stretches, Stretches]:
    """Keep only the first segment in each run of identical ones. Text with a short period produces one per period.

    Returns the remaining segments, and one segment spanning each collapsed run, all of whose bytes are repeated.
    """
    text_idx, start, stop = segments[:3]
    run_starts, run_lengths = find_runs(segments.content + text_idx.view(np.uint64))
    keep_mask = np.ones(len(text_idx), bool)
    run_heads = []
    run_stops = []
    for first, last in zip(
        run_starts[run_lengths > 1], (run_starts + run_lengths - 1)[run_lengths > 1]
    ):
        prefix = data[start[first] : stop[last - 1]]
        suffix = data[start[first + 1] : stop[last]]
        if text_idx[first] == text_idx[last] and np.array_equal(prefix, suffix):
            keep_mask[first + 1 : last + 1] = False
            run_heads.append(first)
            run_stops.append(stop[last])
    return segments.take(keep_mask), segments.take(
        np.array(run_heads, np.int64)
    )._replace(stop=np.array(run_stops, np.int64))


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
