"""Test that iterative operators keep no state on executors, so executor loss after each step leaves results intact."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from holdfast.llm.near_duplicates import cluster_near_duplicates
from holdfast.llm.repeats import extract_repeated_spans
from holdfast.llm.sharding import shard_documents
from tests.llm.corpora import to_multiset, documents, generate_texts
from tests.support import simulate_executor_loss


@pytest.fixture(autouse=True)
def losses_after_every_step(spark, monkeypatch):
    original_write = DataFrameWriter.parquet
    written_paths = []

    def write_with_executor_loss(writer, path, **options):
        original_write(writer, path, **options)
        simulate_executor_loss(spark)
        written_paths.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    yield
    assert len(written_paths) > 3


def test_near_duplicate_chain_forms_one_cluster_after_executor_loss(spark):
    words = [f"w{i}" for i in range(140)]
    chain = [
        (doc_id, " ".join(words[8 * doc_id : 8 * doc_id + 100])) for doc_id in range(5)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, [*chain, (9, generate_texts(9, 100))])
    )
    assert to_multiset(clusters_df, "doc_id", "class_id") == Counter(
        [*((doc_id, 0) for doc_id in range(5)), (9, 9)]
    )


def test_repeated_span_is_removed_after_executor_loss(spark):
    passage = generate_texts(1, 200)
    delimiters = dict(enumerate("ABC"))
    spans_df = extract_repeated_spans(
        documents(
            spark,
            [
                (doc_id, delimiter + passage + delimiter)
                for doc_id, delimiter in delimiters.items()
            ],
        )
    )
    remaining_df = spans_df.selectExpr("doc_id", "string(kept) as kept")
    assert to_multiset(remaining_df) == Counter(
        (doc_id, delimiter * 2) for doc_id, delimiter in delimiters.items()
    )


def test_each_document_gets_one_slot_after_executor_loss(spark):
    rows = [(doc_id, generate_texts(min(doc_id, 197), 20)) for doc_id in range(200)]
    assignments = (
        shard_documents(documents(spark, rows), shards=2)
        .select("doc_id", "shard", "slot")
        .collect()
    )
    assert sorted(row.doc_id for row in assignments) == list(range(200))
    for shard in range(2):
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) == pytest.approx(
            100, abs=10
        )
