"""Test repeated span removal against a brute-force count of all sliding windows."""

import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy
import pytest

from holdfast.llm import suffix_sort
from holdfast.llm.anchors import extract_segments, collapse_periodic_segments
from holdfast.llm.repeats import extract_repeated_spans, remove_repeated_spans
from tests.llm.corpora import documents, odd_rows, generate_texts
from tests.support import index_by, collect_records


def remove_repeats_brute_force(rows, min_length):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + min_length]
        for _, data in encoded_rows
        for i in range(len(data) - min_length + 1)
    )
    results = Counter()
    for doc_id, data in encoded_rows:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if window_counts[data[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", repeat_mask))
        results[
            doc_id,
            len(data),
            spans,
            bytes(
                byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
            ),
        ] += 1
    return results


def collect_results(spans_df):
    return Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            tuple((span["start"], span["stop"]) for span in row["spans"]),
            row["kept"],
        )
        for row in collect_records(spans_df)
    )


@pytest.mark.parametrize(
    "modulus", [suffix_sort.MODULUS, 251], ids=["real modulus", "colliding modulus"]
)
def test_suffix_sort_is_exact_despite_hash_collisions(modulus, monkeypatch):
    verify_results = []
    original_verify = suffix_sort._HashedSuffixes.verify

    def verify_spy(*args):
        verify_results.append(original_verify(*args))
        return verify_results[-1]

    monkeypatch.setattr(suffix_sort._HashedSuffixes, "verify", verify_spy)
    rng = numpy.random.default_rng(1)
    group_sizes = numpy.array([1, 2, 21, 7])
    for _ in range(30):
        data = rng.choice(numpy.array([0, 0, 0, 1, 255], numpy.uint8), 200)
        starts, lengths = rng.integers(170, size=31), rng.integers(30, size=31)
        order, lcp = suffix_sort.sort_suffixes(
            data, starts, lengths, group_sizes, modulus
        )
        suffixes = [
            data[start : start + length].tobytes()
            for start, length in zip(starts, lengths)
        ]
        for group in numpy.split(numpy.arange(31), group_sizes.cumsum()[:-1]):
            expected = sorted(suffixes[i] for i in group)
            assert [suffixes[i] for i in order[group]] == expected
            assert lcp[group].tolist() == [
                -1,
                *(len(commonprefix(pair)) for pair in pairwise(expected)),
            ]
    assert all(verify_results) == (modulus == suffix_sort.MODULUS)


def test_periodic_text_collapses_to_few_segments():
    data = numpy.frombuffer(b"ab" * 50_000, numpy.uint8)
    segments, periodic_spans = collapse_periodic_segments(
        data, extract_segments(data, numpy.array([0, len(data)]), 400, 100)
    )
    assert len(segments.start) <= 3
    assert (periodic_spans.stop - periodic_spans.start).sum() > len(data) - 4


def test_spans_match_brute_force_on_edge_cases_and_at_min_length(spread, odd_docs):
    min_length_text, too_short_text = (
        generate_texts(seed, 200).replace("þ", "th")[:length]
        for seed, length in ((50, 400), (51, 399))
    )
    full_text = generate_texts(52, 100)[:500]
    extra_docs = [
        f"a{min_length_text}b",
        f"c{min_length_text}d",
        f"a{too_short_text}b",
        f"c{too_short_text}d",
        full_text,
        full_text[:250],
        full_text[250:],
    ]
    extra_docs = list(enumerate([*extra_docs, "y" * 400, "z" * 401], 200))
    actual = collect_results(
        extract_repeated_spans(odd_docs.unionByName(documents(spread, extra_docs)))
    )
    assert actual == remove_repeats_brute_force(odd_rows() + extra_docs, 400)
    assert {doc_id for doc_id, _, spans, _ in actual if spans and doc_id >= 200} == {
        200,
        201,
        208,
    }


@pytest.mark.parametrize(("length", "max_group"), [(14, 10_000), (14, 3), (60, 5)])
def test_splitting_oversized_groups_does_not_change_result(spark, length, max_group):
    rng = random.Random(length)

    def generate_noise(length_limit):
        return "".join(rng.choices("ab", k=rng.randrange(length_limit)))

    passage = generate_texts(60, 20)
    line = generate_texts(61, 20)[:50]
    texts = [
        generate_noise(90)
        + rng.choice([passage, line, generate_noise(9) * 30, ""])
        + generate_noise(90)
        for _ in range(90)
    ]
    rows = list(enumerate(texts))
    assert collect_results(
        extract_repeated_spans(documents(spark, rows), length, max_group)
    ) == remove_repeats_brute_force(rows, length)


def test_span_removal_respects_utf8_boundaries_and_preserves_columns(spark):
    # The two-byte characters on either side of the passage share the byte next to it, so the span splits them.
    rows = [
        (1, "xä0123456789éx"),
        (2, "yĤ0123456789èy"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
        (6, "other"),
    ]
    docs = documents(spark, rows)
    before = index_by("doc_id", docs)
    after = index_by("doc_id", remove_repeated_spans(docs, 10))
    changed = {
        1: before[1] | {"text": "xx", "n_chars": 2},
        2: before[2] | {"text": "yy", "n_chars": 2},
    }
    assert after == changed | {doc_id: before[doc_id] for doc_id in (4, 5, 6)}


def test_empty_input_returns_no_rows(no_docs):
    assert extract_repeated_spans(no_docs).isEmpty()
