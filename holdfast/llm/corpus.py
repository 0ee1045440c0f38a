"""Shared document helpers: text normalization, word splitting and exact deduplication.

Ids may be duplicated or null. A text is identified by its digest, and a row by its digest and id.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import lengths_to_offsets
from holdfast.operators.joins import salted_join
from holdfast.operators.ordering import top_n_per_group

DOC_ID_EXPR = "cast(doc_id as bigint) as doc_id"
TEXT_EXPR = "coalesce(cast(text as string), '')"
VALID_TEXT_EXPR = f"make_valid_utf8({TEXT_EXPR})"
DIGEST_EXPR = f"unhex(left(sha2({TEXT_EXPR}, 256), 32))"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.selectExpr(DOC_ID_EXPR, f"{VALID_TEXT_EXPR} as text")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace. Return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.values.cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def select_texts_with_digest(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``digest`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        DOC_ID_EXPR, f"{DIGEST_EXPR} as digest", f"{TEXT_EXPR} as text"
    )


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Deduplicate rows of ``doc_id``, ``digest`` and text-derived columns by digest, with map-side aggregation.

    Each text keeps those columns and its smallest ``doc_id``, and gains a ``copies`` count, the ``row_key`` of the
    row with that id, and a unique ``node`` id. Node ids are non-deterministic, so materialize the result.
    """
    value_aggs = [
        F.first(name).alias(name)
        for name in df.columns
        if name not in ("doc_id", "digest")
    ]
    deduped_df = df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *value_aggs
    )
    return deduped_df.withColumns(
        {"row_key": row_key(F.col("digest")), "node": F.monotonically_increasing_id()}
    )


def row_key(digest: Column) -> Column:
    """Build a composite key from the digest and ``doc_id``. Unlike the digest, it avoids skew from duplicate texts."""
    return F.concat(
        digest,
        F.expr("cast(coalesce(cast(cast(doc_id as bigint) as string), '') as binary)"),
    )


def lookup_document_values(
    docs: DataFrame, keys_df: DataFrame, value: Column
) -> DataFrame:
    """Join ``value`` from ``docs`` onto ``keys_df`` by ``row_key``, using an arbitrary row among duplicates."""
    keyed_df = docs.select(row_key(F.expr(DIGEST_EXPR)).alias("row_key"), value)
    return (
        top_n_per_group(keyed_df, ["row_key"], ["row_key"])
        .join(keys_df, "row_key")
        .drop("row_key")
    )


def join_results_by_digest(
    docs: DataFrame, results_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` from ``docs`` and left join the materialized results on ``digest``, salting hot keys."""
    return salted_join(
        docs.select(F.expr(DIGEST_EXPR).alias("digest"), *columns),
        results_df,
        "digest",
        "left",
    )
