"""Jobs that run each operator on the full tables in a directory and return summary rows instead of the bulk output.

The input tables are ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding). Tokenizer files are read from ``tokenizer_dir``, which defaults to TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.embedding_duplicates import link_similar_embeddings
from holdfast.llm.language_model import LanguageModel
from holdfast.llm.languages import LanguageProfiles, identify_languages
from holdfast.llm.near_duplicates import cluster_near_duplicates
from holdfast.llm.packing import split_into_pieces, pack_pieces
from holdfast.llm.quality import QualityModel, score_quality
from holdfast.llm.repeats import extract_repeated_spans
from holdfast.llm.sentence_pieces import decode_pieces, encode_pieces
from holdfast.llm.sharding import shard_documents
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.tokenizing import Tokenizer, resolve_tokenizer_path
from holdfast.runtime import new_scratch_path

_N_TOKENS_EXPR = "octet_length(ids) div 4 as n_tokens"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of documents labelled as high quality and not labelled as toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter("quality = 1 and toxic is distinct from 1").select("doc_id")


def load_packing_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    return Tokenizer(
        spark, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece; report digests of the token ids and the decoded text."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    decoded = decode_pieces(
        encode_pieces(read_documents(spark, data_dir), model_path), model_path
    )
    return decoded.selectExpr(
        "doc_id",
        _N_TOKENS_EXPR,
        "sha2(ids, 256) as ids_sha256",
        "sha2(text, 256) as decoded_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences; report each piece's position and a checksum of its token ids."""
    pieces = split_into_pieces(
        read_documents(spark, data_dir), load_packing_tokenizer(spark, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read them back; report each document's offset and checksum."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer = Tokenizer(
        spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    write_token_files(read_documents(spark, data_dir), tokenizer, output_path)
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", _N_TOKENS_EXPR, "crc32(ids) as ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on a 75% training split and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, LanguageProfiles.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from its text statistics and its similarity to the trusted documents."""
    docs = read_documents(spark, data_dir)
    return score_quality(
        docs, QualityModel.fit(docs, read_trusted_doc_ids(spark, data_dir))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on an 80% training split and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=5)
    model = LanguageModel.fit(docs.filter(~held_out))
    count_cols = (
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte spans; report the bytes removed per document and a digest of the remaining text."""
    return extract_repeated_spans(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) as n_removed",
        "cast(size(spans) as bigint) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with a cosine similarity of at least 0.95 and flag the one to keep in each connected component."""
    return link_similar_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition all documents into eight shards of roughly equal byte size, co-locating identical texts.

    Shards are balanced by size rather than assigned by key, so ``grown_shard`` (the shard after adding a ninth) is null.
    """
    sharded = shard_documents(
        read_documents(spark, data_dir), payload=F.expr("crc32(coalesce(text, ''))")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "payload as text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return F.expr(f"crc32(cast(doc_id as string)) % {of} <=> {fold}")
