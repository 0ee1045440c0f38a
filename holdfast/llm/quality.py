"""Document quality scoring, using count heuristics and an n-gram likelihood ratio of trusted text to the corpus.

The ratio compares two multinomials over hashed unigrams, bigrams and punctuation runs, as in data selection via
importance resampling (Xie et al., 2023), but is length-normalized and compared with a fixed threshold. Everything is
implemented as Spark SQL expressions.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import DOC_ID_EXPR, VALID_TEXT_EXPR, select_texts
from holdfast.runtime import materialize

NUM_BUCKETS = 2**15
MAX_TRUSTED_DOCS = 500_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Drop a document if the geometric mean of its n-grams' trusted-to-corpus likelihood ratios is below 0.75.
MIN_LOG_RATIO = math.log(0.75)

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PUNCTUATION_PATTERN = r"\p{Punct}+"

# A window's position replaces these low bits of its hash, so both can be sorted as a single integer.
_POSITION_MASK = 2**31 - 1

# Pseudocount added to each bucket of the trusted multinomial. The corpus one gets the same fraction of uniform mass.
_SMOOTHING = 2.0


@dataclass(frozen=True)
class QualityModel:
    """The natural log of the trusted-to-corpus probability ratio for each n-gram hash bucket."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED_DOCS
    ) -> "QualityModel":
        """Fit the model in one pass, counting n-grams in all documents and in those whose ``doc_id`` is in ``trusted``.

        To bound the broadcast size, only the ``max_trusted`` ids with the smallest hashes are used. Only two counts
        per bucket are shuffled and collected. If there is no trusted text, all log ratios are 0.
        """
        trusted_ids = (
            trusted.selectExpr(DOC_ID_EXPR)
            .distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_trusted)
        )
        trusted_lookup = F.broadcast(
            materialize(trusted_ids).withColumn("is_trusted", F.lit(True))
        )
        labeled = select_texts(docs).join(trusted_lookup, "doc_id", "left")
        ngrams = labeled.select(
            "is_trusted",
            F.explode(_with_parsed_text(F.col("text"), _ParsedText.grams)).alias(
                "gram"
            ),
        )
        counts = (
            ngrams.groupBy(_hash_bucket(F.col("gram")))
            .agg(F.count("is_trusted"), F.count("*"))
            .collect()
        )
        trusted_fraction = sum(row[1] for row in counts) / max(
            sum(row[2] for row in counts), 1
        )
        log_ratios = [0.0] * NUM_BUCKETS
        for bucket, trusted_count, corpus_count in counts:
            log_ratios[bucket] = round(
                math.log(
                    (trusted_count + _SMOOTHING)
                    / (trusted_fraction * corpus_count + _SMOOTHING)
                ),
                6,
            )
        return cls(tuple(log_ratios))

    def log_ratio(self, ngrams: Column) -> Column:
        """Return the mean log-likelihood ratio of an array of hashed n-grams, or 0 if the array is empty."""
        lookup_table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        total = F.aggregate(
            ngrams,
            F.lit(0.0),
            lambda acc, ngram: acc + F.get(lookup_table, _hash_bucket(ngram)),
        )
        return total / F.greatest(F.size(ngrams), F.lit(1))


def score_quality(
    docs: DataFrame, model: QualityModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Compute each row's quality metrics and filter result without a shuffle. Words are split on ASCII whitespace.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by five-word windows that occur more than once).
    ``base_failed`` flags rows with too few words or too many repeated words. Any other row is ``kept`` if its
    ``log_ratio`` is at least ``min_log_ratio``.

    A null or empty text has no words and fails. Each row is scored independently on its full text in ``O(n log n)``
    time, regardless of its id or any duplicates. Other columns are ignored.
    """
    text = F.col("text")
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)
    )
    with_metrics = select_texts(docs).select(
        "doc_id",
        _compute_metrics(text, model).alias("words"),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        _let(
            nonblank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        )
        .cast("bigint")
        .alias("n_dup_lines"),
    )
    base_failed = _fails_heuristics(F.col("words"))
    passes_filter = _passes_quality_filter(F.col("words"), min_log_ratio)
    count_cols = (
        "words.n_words",
        "words.word_chars",
        "n_symbols",
        "n_dup_lines",
        "words.n_repeat_words",
    )
    return with_metrics.select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        passes_filter.alias("kept"),
        "words.log_ratio",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all their columns."""
    return docs.filter(
        _let(
            _compute_metrics(F.expr(VALID_TEXT_EXPR), model),
            lambda metrics: _passes_quality_filter(metrics, min_log_ratio),
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Otherwise Spark might re-evaluate it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


class _ParsedText(NamedTuple):
    """A text with its words, word hashes and bigram hashes. The last word is paired with the end of the text."""

    text: Column
    words: Column
    hashes: Column
    pairs: Column

    def grams(self) -> Column:
        return F.concat(
            self.hashes,
            self.pairs,
            _hash_strings(
                F.regexp_extract_all(self.text, F.lit(_PUNCTUATION_PATTERN), 0)
            ),
        )

    def windows(self) -> Column:
        """Return the hash of each five-word sliding window."""
        window_hashes = _combine_hashes(
            _combine_hashes(self.pairs, self.pairs, 2), self.hashes, 4
        )
        return F.slice(
            window_hashes,
            1,
            F.greatest(F.size(self.words) - (REPEAT_WINDOW - 1), F.lit(0)),
        )


def _with_parsed_text(text: Column, body: Callable[[_ParsedText], Column]) -> Column:
    def with_words(words: Column) -> Column:
        def with_hashes(hashes: Column) -> Column:
            return _let(
                _combine_hashes(hashes, hashes, 1),
                lambda bigrams: body(_ParsedText(text, words, hashes, bigrams)),
            )

        return _let(_hash_strings(words), with_hashes)

    # Splitting on a single character is several times faster than matching every word with a regex.
    return _let(
        F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""),
        with_words,
    )


def _hash_strings(strings: Column) -> Column:
    return F.transform(strings, lambda string: F.xxhash64(string))


def _combine_hashes(left: Column, right: Column, offset: int) -> Column:
    """Hash each ``left[i]`` together with ``right[i + offset]``."""
    return F.zip_with(
        left, F.slice(right, offset + 1, F.size(right)), lambda x, y: F.xxhash64(x, y)
    )


def _hash_bucket(ngram: Column) -> Column:
    return ngram.bitwiseAND(NUM_BUCKETS - 1)


def _compute_metrics(text: Column, model: QualityModel) -> Column:
    def build_metrics(parsed: _ParsedText) -> Column:
        return F.struct(
            F.size(parsed.words).cast("bigint").alias("n_words"),
            F.length(F.concat_ws("", parsed.words)).cast("bigint").alias("word_chars"),
            _count_repeated_words(parsed).cast("bigint").alias("n_repeat_words"),
            _let(parsed.grams(), model.log_ratio).alias("log_ratio"),
        )

    return _with_parsed_text(text, build_metrics)


def _count_repeated_words(parsed: _ParsedText) -> Column:
    """Count the words covered by repeated windows. Hashes select candidates, and only those are compared as strings."""

    def format_window(entry: Column) -> Column:
        position = entry.bitwiseAND(_POSITION_MASK).cast("int")
        return F.concat_ws(
            " ",
            *[
                F.get(parsed.words, position + offset)
                for offset in range(REPEAT_WINDOW)
            ],
            position,
        )

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda position, index: F.least(
                position - F.get(positions, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeats(windows: Column) -> Column:
        indexed = F.transform(
            windows,
            lambda window, position: window.bitwiseAND(~_POSITION_MASK).bitwiseOR(
                position
            ),
        )
        candidates = _filter_duplicate_keys(
            indexed, lambda entry: entry.bitwiseAND(~_POSITION_MASK)
        )
        repeated = _filter_duplicate_keys(
            F.transform(candidates, format_window),
            lambda entry: F.substring_index(entry, " ", REPEAT_WINDOW),
        )
        positions = F.transform(
            repeated, lambda entry: F.substring_index(entry, " ", -1).cast("int")
        )
        all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_distinct, 0).otherwise(
            _let(F.sort_array(positions), count_covered_words)
        )

    return _let(parsed.windows(), count_repeats)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries whose key occurs more than once. The key must be a prefix, so that equal keys sort together."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def with_keys(keys: Column) -> Column:
            def is_duplicate(_: Column, index: Column) -> Column:
                return (F.get(keys, index) == F.get(keys, index + 1)) | (
                    F.get(keys, index) == F.get(keys, index - 1)
                )

            return F.filter(sorted_entries, is_duplicate)

        return _let(F.transform(sorted_entries, key), with_keys)

    return _let(F.sort_array(entries), filter_sorted)


def _fails_heuristics(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _passes_quality_filter(metrics: Column, min_log_ratio: float) -> Column:
    return ~_fails_heuristics(metrics) & (metrics["log_ratio"] >= min_log_ratio)
