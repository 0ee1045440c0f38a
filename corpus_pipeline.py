"""Pipeline from raw documents to packed training sequences: filter, deduplicate, then pack.

Each stage takes the session, the previous stage's output, and the directory of the input tables.
Every stage except the last preserves the document columns.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.jobs import (
    load_packing_tokenizer,
    read_documents,
    read_trusted_doc_ids,
)
from holdfast.llm.languages import LanguageProfiles, filter_by_language
from holdfast.llm.near_duplicates import drop_near_duplicates
from holdfast.llm.packing import split_into_pieces, pack_pieces
from holdfast.llm.quality import QualityModel, filter_by_quality
from holdfast.llm.repeats import remove_repeated_spans
from holdfast.runtime import materialize, working_tables

# Roughly 50 short words, including spaces.
PASSAGE_BYTES = 250


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or dissimilar to those marked good in ``labels``.

    If no document is labelled good, only the count-based rules apply.
    """
    return filter_by_quality(
        docs, QualityModel.fit(docs, read_trusted_doc_ids(spark, sf_dir))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles from the ``lang`` labels and drop documents that match none of them.

    A document's own ``lang`` may be null or wrong. If all labels are null, only texts without letters are dropped.
    """
    return filter_by_language(docs, LanguageProfiles.fit(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates (similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every long passage that occurs more than once, and drop documents left empty as a result."""
    return remove_repeated_spans(docs, PASSAGE_BYTES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 4,096-token sequence."""
    return pack_pieces(split_into_pieces(docs, load_packing_tokenizer(spark)))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    *filter_stages, (_, pack_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with working_tables(spark) as materializer:
        for _, stage in filter_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        return materialize(pack_stage(spark, docs, sf_dir))
