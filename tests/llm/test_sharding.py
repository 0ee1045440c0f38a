"""Test that sharding assigns each document exactly once, balances shard sizes and keeps the edge cut small."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from holdfast.llm.sharding import shard_documents
from holdfast.schemas import BIGINT
from tests.llm.corpora import to_multiset, documents, odd_rows, generate_texts
from tests.support import index_by, create_df, collect_records


def get_shard_sizes(rows):
    """Return the size of each shard in bytes, asserting that its slots are contiguous from zero."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_assigns_all_edge_case_docs_regardless_of_partitioning(odd_docs):
    sharded_df = shard_documents(odd_docs)
    assert to_multiset(sharded_df.select("payload.*")) == to_multiset(odd_docs)
    assert to_multiset(sharded_df, "doc_id", "size") == Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in odd_rows()
    )
    assert set(get_shard_sizes(collect_records(sharded_df))) <= set(range(8))
    columns = "doc_id", "size", "shard", "slot"
    assert to_multiset(shard_documents(odd_docs.coalesce(1)), *columns) == to_multiset(
        sharded_df, *columns
    )


def test_duplicates_are_colocated_unless_they_overflow_a_shard(spark):
    hot_text = generate_texts(0, 30)
    duplicate_texts = [
        generate_texts(seed, 30) for seed in range(1, 40) for _ in range(2 + seed % 3)
    ]
    texts = (
        [hot_text] * 400
        + duplicate_texts
        + [generate_texts(seed, 5 + seed % 60) for seed in range(100, 800)]
    )
    rows = collect_records(shard_documents(documents(spark, list(enumerate(texts)))))
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 8
    assert max(shard_sizes.values()) < 1.05 * min(shard_sizes.values())
    shards_per_text = Counter(
        text for text, _ in {(row["payload"]["text"], row["shard"]) for row in rows}
    )
    assert {text for text, count in shards_per_text.items() if count > 1} == {hot_text}


def test_cuts_far_fewer_supplied_edges_than_random_assignment(spark):
    doc_ids = random.Random(1).sample(range(240), 240)
    edges = [
        pair
        for start in range(0, 240, 6)
        for pair in combinations(doc_ids[start : start + 6], 2)
    ]
    edges_df = create_df(
        spark, [*edges, (1, 1), (2, None), (3, 999)], source=BIGINT, target=BIGINT
    )
    assignments = index_by(
        "doc_id",
        shard_documents(
            documents(spark, [(doc_id, f"{doc_id:03}") for doc_id in doc_ids]),
            edges_df,
            shards=4,
        ),
    )
    assert set(get_shard_sizes(assignments.values()).values()) == {240}
    assert sum(
        assignments[src]["shard"] != assignments[dst]["shard"] for src, dst in edges
    ) < 0.2 * len(edges)


def test_empty_input_returns_no_rows(no_docs):
    assert shard_documents(no_docs).isEmpty()
