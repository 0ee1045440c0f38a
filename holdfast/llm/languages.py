"""Language identification with rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams by rank. The out-of-place distance from a document to a language is
the sum of their n-grams' rank differences, with the maximum penalty for n-grams missing from the language profile.
"""

import sys
from collections.abc import Collection
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from holdfast.llm.batches import Columns, make_arrow_udf, map_batches, split_batches
from holdfast.llm.corpus import DOC_ID_EXPR, VALID_TEXT_EXPR
from holdfast.operators.ordering import top_n_per_group
from holdfast.runtime import has_at_most_rows, working_tables

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 2000

# Text in a trained language scores well above this even with only ten words; text in an unseen script scores 0.
MIN_SCORE = 0.2

# Width of an n-gram hash in bits. The remaining high bits of a key hold the text or language index.
_NGRAM_BITS = 48
_NGRAM_MASK = 2**_NGRAM_BITS - 1
_SORT_BATCH_BYTES = 2**16
_COUNT_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained languages in sorted order, and all of their profile entries sorted by n-gram hash."""

    languages: tuple[str, ...]
    size: int
    gram: np.ndarray
    language: np.ndarray
    rank: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
    ) -> "LanguageProfiles":
        """Rank each language's n-grams over the full ``text`` of rows with a non-null ``lang``, breaking ties by hash.

        Counts are pre-aggregated by language and n-gram before the shuffle, so a dominant language causes no skew. Only
        the profiles are collected. Raises ``ValueError`` if they exceed ``MAX_LANGUAGES`` full profiles, which suggests
        that ``lang`` is not a language label.
        """
        labelled = docs.filter("lang is not null").selectExpr(
            "cast(lang as string)", f"{VALID_TEXT_EXPR} as text"
        )
        partial_counts = map_batches(
            labelled,
            _count_ngrams_by_language,
            "lang string, gram bigint, count bigint",
            limit=_COUNT_BATCH_BYTES,
        )
        counts = partial_counts.groupBy("lang", "gram").agg(
            F.sum("count").alias("count")
        )
        with working_tables(docs.sparkSession) as store:
            ranked = store(
                top_n_per_group(
                    counts, ["lang"], [F.desc("count"), "gram"], size, "rank"
                )
            )
            if not has_at_most_rows(ranked, MAX_LANGUAGES * size):
                raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
            entries = ranked.toArrow().sort_by("gram")
        languages = pc.unique(entries["lang"]).sort()
        language_ids = pc.index_in(entries["lang"], languages).to_numpy()
        ngrams = entries["gram"].to_numpy()
        ranks = entries["rank"].to_numpy() - 1
        return cls(tuple(languages.to_pylist()), size, ngrams, language_ids, ranks)

    def nearest(
        self, texts: pa.Array, doc_profile_size: int = DOCUMENT_PROFILE_SIZE
    ) -> pa.StructArray:
        """Return the nearest language (``lang_pred``) and its ``score`` for each text."""
        keys, counts = _count_ngrams(texts)
        ngrams_per_text = np.bincount(keys >> _NGRAM_BITS, minlength=len(texts))
        max_count = counts.max(initial=0)
        sort_keys = np.sort(
            ((keys >> _NGRAM_BITS) * max_count + max_count - counts) * len(keys)
            + np.arange(len(keys))
        )
        profile_sizes = np.minimum(ngrams_per_text, min(doc_profile_size, self.size))
        profile_keys = keys[
            sort_keys[
                concat_ranges(lengths_to_offsets(ngrams_per_text)[:-1], profile_sizes)
            ]
            % max(len(keys), 1)
        ]

        ngrams = profile_keys & _NGRAM_MASK
        match_starts = np.searchsorted(self.gram, ngrams)
        match_counts = np.searchsorted(self.gram, ngrams, "right") - match_starts
        entry_idx = concat_ranges(match_starts, match_counts)
        rank_diffs = np.abs(
            np.repeat(concat_ranges(0, profile_sizes), match_counts)
            - self.rank[entry_idx]
        )
        languages = self.languages or (UNDETERMINED,)
        flat_idx = (
            np.repeat(profile_keys >> _NGRAM_BITS, match_counts) * len(languages)
            + self.language[entry_idx]
        )
        similarities = np.bincount(
            flat_idx, self.size - rank_diffs, len(texts) * len(languages)
        ).reshape(len(texts), -1)
        predictions = pc.if_else(
            profile_sizes > 0,
            pa.array(languages).take(similarities.argmax(axis=1)),
            UNDETERMINED,
        )
        scores = similarities.max(axis=1) / (np.maximum(profile_sizes, 1) * self.size)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, the nearest language ``lang_pred``, and ``score`` (1 - distance / maximum distance).

    Each row is classified independently from its full text alone, without a shuffle. Ties go to the first language in
    sorted order. A text that is null or has no letters gets ``und`` with score 0, as does every text if ``profiles``
    is empty.
    """
    return docs.select(
        F.expr(DOC_ID_EXPR), _predict_language(docs, profiles).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    allowed_languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows, with all columns, that reach ``min_score`` in an allowed language (by default, any trained language).

    If ``profiles`` is empty and ``allowed_languages`` is None, only texts without any letters are dropped.
    """
    if allowed_languages is None and not profiles.languages:
        return docs.filter(F.expr(VALID_TEXT_EXPR).rlike(r"\p{L}"))
    prediction = _predict_language(docs, profiles)
    languages = [
        lang
        for lang in (
            profiles.languages if allowed_languages is None else allowed_languages
        )
        if lang != UNDETERMINED
    ]
    return docs.filter(
        prediction["lang_pred"].isin(languages) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, profiles: LanguageProfiles) -> Column:
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    @make_arrow_udf(docs.sparkSession, "lang_pred string, score double")
    def nearest_language(texts: pa.Array) -> pa.Array:
        chunks = split_batches(
            [pa.record_batch({"text": texts})], "text", _SORT_BATCH_BYTES
        )
        return pa.concat_arrays(
            [profiles_bc.value.nearest(chunk["text"]) for chunk in chunks]
        )

    return nearest_language(F.expr(VALID_TEXT_EXPR))


def _count_ngrams_by_language(batch: pa.RecordBatch) -> Columns:
    """Count the n-grams in a batch, grouped by language."""
    labels = batch["lang"].dictionary_encode()
    sorted_batch = pa.record_batch(
        {"text": batch["text"], "number": labels.indices}
    ).sort_by("number")
    chunks = split_batches([sorted_batch], "text", _SORT_BATCH_BYTES)
    keys, counts = zip(
        *(_count_ngrams(chunk["text"], chunk["number"].to_numpy()) for chunk in chunks)
    )
    keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(inverse, np.concatenate(counts)).astype(np.int64)
    return labels.dictionary.take(keys >> _NGRAM_BITS), keys & _NGRAM_MASK, totals


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their counts. Each key packs a group id (by default the text index) and an n-gram hash.

    Words are lowercased runs of letters. An n-gram stays within one word, padded with a space on each side.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    letters = _build_lowercase_table().take(code_points)
    group_ids = np.arange(len(texts)) if group_ids is None else group_ids
    prefixes = np.repeat(group_ids.astype(np.uint64) << _NGRAM_BITS, lengths)

    is_letter = letters > 0
    hashes = letters * GOLDEN_RATIO_64
    is_valid_ngram = is_letter
    keys_by_length = []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        keys_by_length.append(
            (hashes >> (64 - _NGRAM_BITS) | prefixes[: len(hashes)])[is_valid_ngram]
        )
        hashes = (hashes[:-1] + letters[length:]) * GOLDEN_RATIO_64
        is_valid_ngram = (
            is_valid_ngram[:-1] | is_letter[1:]
            if length == 1
            else is_valid_ngram[:-1] & is_letter[length - 1 : -1]
        )
    keys = np.concatenate(keys_by_length).view(np.int64)
    keys.sort()
    starts, counts = find_runs(keys)
    return keys[starts], counts


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase code point, or 0 for non-letters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = [
        code_point for code_point in range(len(table)) if chr(code_point).isalpha()
    ]
    table[letters] = [ord(chr(code_point).lower()[0]) for code_point in letters]
    return table
