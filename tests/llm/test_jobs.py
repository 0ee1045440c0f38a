"""Test the jobs on the sample tables and the pipeline on a corpus with known defects."""

import hashlib
import math
import zlib
from collections import Counter

import pyarrow.parquet
import pytest
import tokenizers

import corpus_pipeline
from holdfast.llm import jobs
from holdfast.llm.tokenizing import resolve_tokenizer_path
from holdfast.runtime import materialize
from tests.llm.corpora import (
    documents,
    decode_token_ids,
    odd_rows,
    generate_texts,
    replace_every_nth_word,
)
from tests.support import collect_records

OUTPUT_COLUMNS = {
    jobs.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    jobs.sentencepiece_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    jobs.packed_pieces: "doc_id piece start length ids_crc32 sequence_id offset",
    jobs.repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256",
    jobs.document_languages: "doc_id held_out lang_pred score",
    jobs.token_file_round_trip: "doc_id start n_tokens ids_crc32",
    jobs.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept log_ratio",
    jobs.balanced_shards: "doc_id size text_crc32 law shard slot grown_shard",
    jobs.embedding_duplicates: "vec_id n_links component_id kept",
    jobs.near_duplicates: "doc_id class_id kept",
}


@pytest.fixture(scope="module")
def result(spark, sample_dir, pool):
    futures = {
        job: pool.submit(lambda job: collect_records(job(spark, sample_dir)), job)
        for job in OUTPUT_COLUMNS
    }
    return lambda job: futures[job].result()


@pytest.mark.parametrize("job", OUTPUT_COLUMNS, ids=lambda job: job.__name__)
def test_job_output_has_expected_columns_and_all_input_keys(result, sample_dir, job):
    key, *_ = columns = OUTPUT_COLUMNS[job].split()
    table = pyarrow.parquet.read_table(
        f"{sample_dir}/{'documents' if key == 'doc_id' else 'embeddings'}.parquet"
    )
    assert list(result(job)[0]) == columns
    assert {row[key] for row in result(job)} == set(table[key].to_pylist())


def test_models_generalize_to_held_out_docs(result, sample_docs):
    scores = [row for row in result(jobs.language_model_scores) if row["held_out"]]
    assert {row["doc_id"] for row in scores} == {
        doc_id for doc_id in sample_docs if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    assert sum(row["score"] - row["base_score"] for row in scores) > 0.2 * sum(
        row["n_tokens"] for row in scores
    )
    predictions = [row for row in result(jobs.document_languages) if row["held_out"]]
    assert sum(
        row["lang_pred"] == sample_docs[row["doc_id"]]["lang"] for row in predictions
    ) > 0.98 * len(predictions)


def test_quality_predictions_match_labels(result, sample_dir):
    predictions = {row["doc_id"]: row["kept"] for row in result(jobs.quality_verdicts)}
    labels = pyarrow.parquet.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    assert sum(
        predictions[label["doc_id"]] == label["quality"] for label in labels
    ) > 0.95 * len(labels)


def test_tokenization_round_trips_and_packing_minimizes_sequence_count(
    result, sample_docs
):
    for row in result(jobs.sentencepiece_round_trip):
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(sample_docs[row["doc_id"]]["text"].encode()).hexdigest()
        )
    pieces = result(jobs.packed_pieces)
    assert len({piece["sequence_id"] for piece in pieces}) == math.ceil(
        sum(piece["length"] for piece in pieces) / 4096
    )


def write_corpus(docs, output_dir):
    docs.write.parquet(f"{output_dir}/documents.parquet")
    labels_df = docs.filter("doc_id between 200 and 230").selectExpr(
        "doc_id", "1 as quality", "0 as toxic"
    )
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_each_stage_removes_its_target_defect_and_preserves_clean_docs(spark, tmp_path):
    clean_texts = {doc_id: generate_texts(doc_id, 300) for doc_id in range(200, 260)}
    passage = generate_texts(1000, 90)
    defective_texts = {
        **{
            doc_id: generate_texts(doc_id, 300).replace(" ", "$$$ ")
            for doc_id in range(300, 310)
        },
        310: " ".join(chr(0x4E00 + i) * 2 for i in range(50)),
        311: replace_every_nth_word(clean_texts[200], 100),
        312: f"{generate_texts(312, 100)}\n{passage}",
        313: f"{generate_texts(313, 100)} {passage}",
    }
    rows = [*odd_rows(), *clean_texts.items(), *defective_texts.items()]
    docs = original_docs = documents(
        spark, rows, ["north" if doc_id in clean_texts else None for doc_id, _ in rows]
    )
    corpus_dir = write_corpus(docs, tmp_path)
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_docs, docs = docs, materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == original_docs.dtypes
        removed_by_stage[name] = Counter(
            doc_id
            for (doc_id,) in previous_docs.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        )
    assert {0, 1, 2, 3, 4, 7, 8, 9, *range(300, 310)} <= set(
        removed_by_stage["quality_rules"]
    )
    assert 310 in removed_by_stage["language_id"]
    assert removed_by_stage["minhash_near_dedup"] == Counter([11, 12, 100, 311])
    texts = {row["doc_id"]: row["text"] for row in collect_records(docs)}
    assert {doc_id: texts[doc_id] for doc_id in clean_texts} == clean_texts
    assert (texts[312], texts[313]) == (
        f"{generate_texts(312, 100)}\n",
        f"{generate_texts(313, 100)} ",
    )

    pieces = collect_records(corpus_pipeline.run(spark, corpus_dir))
    assert {piece["doc_id"] for piece in pieces} == set(texts)
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    [piece] = [piece for piece in pieces if piece["doc_id"] == 312]
    assert decode_token_ids(piece["ids"]) == (
        *reference_tokenizer.encode(texts[312], add_special_tokens=False).ids,
        1,
    )


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(no_docs, tmp_path)).isEmpty()
