"""Test quality filtering and language identification against a pure-Python reference and on held-out documents."""

import re
from collections import Counter

import pyarrow
import pytest

from holdfast.llm.languages import (
    LanguageProfiles,
    identify_languages,
    filter_by_language,
)
from holdfast.llm.quality import QualityModel, score_quality, filter_by_quality
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    documents,
    odd_rows,
    generate_texts,
    split_words,
)
from tests.support import index_by, get_physical_plan, collect_records

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def mixed_docs(spark):
    """Return 60 clean documents followed by 10 each of two kinds of synthetic low-quality text."""
    clean_texts = [generate_texts(seed, 200) for seed in range(80)]
    noisy_texts = [text.replace(" ", "### ") for text in clean_texts[60:70]] + [
        " | ".join(text.split()) for text in clean_texts[70:]
    ]
    return documents(spark, list(enumerate(clean_texts[:60] + noisy_texts)))


def test_quality_counts_match_reference_on_edge_cases(spread, odd_docs):
    threshold_text = "a b c d e " + " ".join(f"w{i}" for i in range(40)) + " a b c d e"
    extra_docs = [
        threshold_text,
        threshold_text.replace(" w7 ", " "),
        "a a a a a a",
        "a b c d 1 a b c d 11",
    ]
    extra_docs = list(
        enumerate([*extra_docs, "x <#>\n \n \nx <#>\nx <#>\r\nx <#>"], 200)
    )
    docs = odd_docs.unionByName(documents(spread, extra_docs))
    scored_df = score_quality(
        docs, QualityModel.fit(docs, docs.where("doc_id between 10 and 30"))
    )
    assert to_multiset(scored_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (doc_id, *compute_expected_counts(text))
        for doc_id, text in odd_rows() + extra_docs
    )
    assert [compute_expected_counts(text)[-1] for _, text in extra_docs[:2]] == [
        False,
        True,
    ]
    assert scored_df.where(
        "kept is null or kept and base_failed or isnan(log_ratio)"
    ).isEmpty()
    assert not re.search("Exchange|Python|Arrow|Pandas", get_physical_plan(scored_df))


def test_drops_low_quality_docs_and_keeps_clean_docs_outside_trusted_set(mixed_docs):
    model = QualityModel.fit(
        mixed_docs, mixed_docs.where("doc_id < 30"), max_trusted=20
    )
    scores = index_by("doc_id", score_quality(mixed_docs, model))
    assert sum(row["base_failed"] for row in scores.values()) < 5
    assert {doc_id for doc_id, row in scores.items() if row["kept"]} == set(range(60))
    assert to_multiset(filter_by_quality(mixed_docs, model)) == to_multiset(
        mixed_docs.where("doc_id < 60")
    )


def test_log_ratio_matches_smoothed_distributions(spark):
    docs = documents(spark, [(1, "good")] * 6 + [(2, "bad")] * 6 + [(3, None)])
    scored_df = score_quality(docs, QualityModel.fit(docs, docs.where("doc_id = 1")))
    ratios = dict(scored_df.selectExpr("doc_id", "exp(log_ratio)").collect())
    assert ratios == pytest.approx(
        {1: (6 + 2) / (3 + 2), 2: 2 / (3 + 2), 3: 1}, rel=1e-5
    )


def test_falls_back_to_base_rules_without_trusted_docs(mixed_docs, no_docs):
    assert (
        score_quality(mixed_docs, QualityModel.fit(mixed_docs, no_docs))
        .where("kept = base_failed")
        .isEmpty()
    )
    assert score_quality(no_docs, QualityModel.fit(no_docs, no_docs)).isEmpty()


@pytest.fixture(scope="module")
def profiles(spread):
    languages = [*SYLLABLES] * 10 + ["north"] * 30
    rows = [
        (seed, generate_texts(seed, 100, language))
        for seed, language in enumerate(languages)
    ]
    return LanguageProfiles.fit(
        documents(
            spread, [*rows, (98, None), (99, "unlabelled")], [*languages, "east", None]
        )
    )


def test_identifies_language_of_unseen_texts_regardless_of_label(spark, profiles):
    languages = [*SYLLABLES] * 20
    rows = [
        (seed, generate_texts(1000 + seed, 10, language).upper())
        for seed, language in enumerate(languages)
    ]
    mixed_language_row = (
        60,
        generate_texts(1, 400, "north") + " " + generate_texts(2, 20_000, "east"),
    )
    docs = documents(
        spark,
        [*rows, mixed_language_row, (61, "語 語語 ελα"), (62, "1 2 3"), (63, None)],
        ["south"] * 64,
    )
    predictions = index_by("doc_id", identify_languages(docs, profiles))
    assert [predictions[doc_id]["lang_pred"] for doc_id in range(61)] == [
        *languages,
        "east",
    ]
    assert (predictions[61]["lang_pred"], predictions[61]["score"]) == ("east", 0)
    assert to_multiset(filter_by_language(docs, profiles)) == to_multiset(
        docs.where("doc_id <= 60")
    )
    assert filter_by_language(docs, profiles, ["south"]).count() == 20


def test_language_score_uses_out_of_place_distance(spark):
    # The profile ranks a, b, c. The first text matches it, the second swaps a and c, and the third replaces c with d.
    text = "aaaaaaaaa bbbbbbb ccccc"

    def interleave_unique_chars(letters):
        return "".join(
            letter + chr(0x4E00 + i)
            for i, letter in enumerate(letters.replace(" ", ""))
        )

    fitted_profiles = LanguageProfiles.fit(
        documents(spark, [(1, interleave_unique_chars(text))], ["abc"]), size=3
    )
    texts = [text, text.translate(str.maketrans("ac", "ca")), text.replace("c", "d")]
    scores = (
        fitted_profiles.nearest(pyarrow.array(map(interleave_unique_chars, texts)))
        .field("score")
        .to_pylist()
    )
    assert scores == pytest.approx([1, 1 - (2 + 2) / 9, 1 - 3 / 9])


def test_language_identification_handles_edge_cases(odd_docs, no_docs, profiles):
    predictions = collect_records(identify_languages(odd_docs, profiles))
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in odd_rows()
    )
    assert (
        Counter((row["doc_id"], row["lang_pred"] == "und") for row in predictions)
        == expected
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)

    empty_profiles = LanguageProfiles.fit(no_docs)
    assert set(
        to_multiset(identify_languages(odd_docs, empty_profiles), "lang_pred", "score")
    ) == {("und", 0)}
    assert identify_languages(no_docs, profiles).isEmpty()
