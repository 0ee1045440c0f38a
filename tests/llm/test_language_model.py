"""Test the language model's token counts, probability normalization and use of context."""

import math
import random
from collections import Counter

import numpy
import pytest

from holdfast.llm import language_model
from holdfast.llm.language_model import LanguageModel
from holdfast.llm.maxent import OUTPUT_DTYPE, NUM_OUTPUTS, Network
from tests.llm.corpora import documents, split_lowercase_words, odd_rows
from tests.support import index_by, values


def tokenize(text):
    return [*split_lowercase_words(text), "end"]


def test_counts_and_base_scores_match_reference_on_edge_cases(odd_docs):
    model = LanguageModel.fit(
        odd_docs.filter("doc_id % 3 != 0"), mixings=1, head_tokens=600
    )
    counts = Counter(
        token
        for doc_id, text in odd_rows()
        if doc_id and doc_id % 3
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert model.masses.sum() == pytest.approx(
        smoothed_total + 0.5 * (len(model.lexicon.range_starts) - 1)
    )

    def compute_expected_row(doc_id, tokens):
        base_score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            round(base_score, 4),
        )

    scores = values(model.score(odd_docs))
    actual = Counter((*row[:3], round(row[3], 4)) for row in scores)
    assert actual == Counter(
        compute_expected_row(doc_id, tokenize(text)) for doc_id, text in odd_rows()
    )
    assert all(-math.inf < row[-1] < 0 for row in scores)


def test_next_token_probabilities_sum_to_one():
    rng = numpy.random.default_rng(1)
    masses = rng.integers(1, 100, NUM_OUTPUTS).astype(float)
    untrained = Network.untrained(masses)
    trained = untrained.trained_on(
        rng.integers(40, size=5000).astype(OUTPUT_DTYPE), numpy.array([0, 5000])
    )
    sequences = numpy.array(
        [[3, 1, 4, next_token] for next_token in range(NUM_OUTPUTS)], OUTPUT_DTYPE
    ).ravel()
    offsets = 4 * numpy.arange(NUM_OUTPUTS + 1)
    untrained_probs, trained_probs = (
        10 ** network.log10_probabilities(sequences, offsets)[3::4]
        for network in (untrained, trained)
    )
    assert untrained_probs == pytest.approx(masses / masses.sum(), rel=1e-4)
    assert trained_probs.sum() == pytest.approx(1, rel=1e-4)
    assert trained_probs[:40].sum() > 2 * untrained_probs[:40].sum()


def test_learns_bigrams_and_skip_grams_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_FAN_IN", 2)
    rng = random.Random(2)

    def generate_sentences(shift=0):
        """Generate word triples in which the first word determines the third and the middle word is noise."""
        opener_ids = [rng.randrange(8) for _ in range(40)]
        return " ".join(
            f"open{opener_id} any{rng.randrange(20)} close{(opener_id + shift) % 8}"
            for opener_id in opener_ids
        )

    train_df = documents(
        spark, [(doc_id, generate_sentences()) for doc_id in range(600)]
    )
    model, repartitioned_model = (
        LanguageModel.fit(
            train_df.repartition(num_partitions), mixings=2, shard_tokens=15_000
        )
        for num_partitions in (1, 5)
    )
    assert numpy.array_equal(model.network.weights, repartitioned_model.network.weights)

    text = generate_sentences()
    held_out = [
        (1, text),
        (2, generate_sentences(shift=1)),
        (3, " ".join(rng.sample(text.split(), 120))),
    ]
    scores = index_by("doc_id", model.score(documents(spark, held_out)))
    assert scores[1]["base_score"] == pytest.approx(scores[3]["base_score"])
    assert scores[3]["score"] < scores[1]["base_score"] < scores[1]["score"] - 50
    assert scores[2]["score"] < scores[1]["score"] - 20


def test_empty_training_set_gives_zero_log_probabilities(odd_docs, no_docs):
    model = LanguageModel.fit(no_docs, mixings=1)
    scores = values(model.score(odd_docs), "n_tokens", "n_known", "base_score", "score")
    assert len(scores) == len(odd_rows())
    assert all(row[1:] == pytest.approx((0, 0, 0), abs=1e-6 * row[0]) for row in scores)
    assert model.score(no_docs).isEmpty()
