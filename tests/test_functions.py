"""Tests for column expressions against known results. The malformed inputs are synthetic."""

import json
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from holdfast.functions.csv_fields import (
    field_text,
    matches_field_types,
    split_line,
    try_parse_value,
)
from holdfast.functions.dates import (
    parse_timestamp,
    timestamp_literal,
    whole_days_between,
)
from holdfast.functions.probabilities import is_probability, risk_level
from holdfast.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP
from tests.awkward_tables import INVALID_DATES, EDGE_DATES, NAN
from tests.support import create_df


@pytest.fixture
def check(spark):
    def assert_column_results(column_fn, expected, data_type=STRING):
        result_df = create_df(
            spark, [(value,) for value in expected], value=data_type
        ).select(column_fn(F.col("value")))
        assert dict(zip(expected, (row[0] for row in result_df.collect()))) == expected

    return assert_column_results


def generate_corrupted_variants(text, characters):
    """Return every prefix of `text` and every single-character deletion, substitution or insertion."""
    positions = range(len(text) + 1)
    edits = product(positions, ["", *characters], (0, 1))
    return {text[:end] for end in positions} | {
        text[:pos] + inserted + text[pos + num_deleted :]
        for pos, inserted, num_deleted in edits
    }


def test_parse_timestamp_accepts_only_valid_times_in_expected_format(check):
    check(
        parse_timestamp,
        {text: datetime.fromisoformat(text) for text in EDGE_DATES}
        | dict.fromkeys(INVALID_DATES),
    )


def test_corrupted_timestamp_parses_only_if_it_round_trips_in_python(check):
    def reference_parse(text):
        try:
            parsed = datetime.fromisoformat(text)
        except ValueError:
            return None
        formatted = parsed.isoformat(" ", "microseconds")
        return (
            parsed
            if len(text) in (19, *range(21, 27)) and formatted.startswith(text)
            else None
        )

    texts = generate_corrupted_variants(
        "2024-02-29 23:50:09.12345", "013469 -+:.TZ"
    ) | generate_corrupted_variants("0001-01-01 00:00:00", "0 Z")
    check(parse_timestamp, {text: reference_parse(text) for text in texts})


def test_whole_days_between_floors_to_24_hour_periods(check):
    now = datetime(2025, 3, 10, 6)
    expected = {
        now: 0,
        now - timedelta(hours=12): 0,
        now - timedelta(days=2, microseconds=-1): 1,
        now - timedelta(days=2): 2,
        now + timedelta(microseconds=1): -1,
        now + timedelta(days=1): -1,
        datetime(1, 1, 1, 6): (now - datetime(1, 1, 1, 6)).days,
        None: None,
    }
    check(
        lambda timestamp: whole_days_between(timestamp, timestamp_literal(now)),
        expected,
        TIMESTAMP,
    )


def test_split_line_requires_valid_quoting(check):
    expected = {
        "a, b ,": ["a", " b ", None],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', None],
        '""""': ['"'],
        '"' + '""x' * 50_000 + '"': ['"x' * 50_000],
        'a"b': None,
        '"open,b': None,
        '"a"b': None,
    }
    check(lambda line: F.transform(split_line(line), field_text), expected)


def test_split_line_matches_reference_for_all_short_lines(check):
    def generate_strings(alphabet, max_length):
        return [
            "".join(chars)
            for length in range(max_length + 1)
            for chars in product(alphabet, repeat=length)
        ]

    raw_to_value = {text: text for text in generate_strings("a", 7)}
    raw_to_value |= {
        '"' + text.replace('"', '""') + '"': text for text in generate_strings('a,"', 5)
    }
    expected = {}
    for line in generate_strings('a,"', 7):
        expected[line] = [raw_to_value[line] or None] if line in raw_to_value else None
        for comma_index in (
            index for index, character in enumerate(line) if character == ","
        ):
            if expected[line[:comma_index]] and expected[line[comma_index + 1 :]]:
                expected[line] = (
                    expected[line[:comma_index]] + expected[line[comma_index + 1 :]]
                )
    check(lambda line: F.transform(split_line(line), field_text), expected)


def test_line_matches_field_types_if_every_field_is_empty_or_valid(check):
    valid_cases = dict.fromkeys(["a,1", '"a,b","-1"', ",", '"",""'], True)
    invalid_cases = dict.fromkeys(
        ["a", "a,1,", "a,1.0", "a, 1", "a,1\n", 'a,"1', 'a,""1""'], False
    )
    check(
        lambda line: matches_field_types(line, [STRING, BIGINT]),
        valid_cases | invalid_cases,
    )


def test_numbers_are_parsed_strictly(check):
    invalid_cases = dict.fromkeys(
        ["+7", " 7", "7\n", "1e3", "1.", "NaN", "٧", "9" * 19]
    )
    check(
        lambda text: try_parse_value(text, BIGINT),
        {"-041": -41, "41.0": None} | invalid_cases,
    )
    check(
        lambda text: try_parse_value(text, DOUBLE),
        {"-041": -41.0, "41.50": 41.5} | invalid_cases,
    )


def test_is_probability_accepts_zero_to_one_inclusive(check):
    check(
        is_probability,
        {0.0: True, 1.0: True, -0.1: False, 1.1: False, NAN: False, None: False},
        DOUBLE,
    )


def test_risk_level_thresholds_are_exclusive_lower_bounds(check):
    check(risk_level, {0.3: "Low", 0.31: "Medium", 0.7: "Medium", 0.71: "High"}, DOUBLE)
    check(
        lambda probability: risk_level(probability, 0.1, 0.2),
        {0.15: "Medium", 0.3: "High"},
        DOUBLE,
    )
    with pytest.raises(ValueError, match="Cut points"):
        risk_level(F.lit(0.5), 0.8, 0.2)
