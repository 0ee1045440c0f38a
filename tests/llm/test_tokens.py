"""Tests for tokenizer parity with the reference libraries and for token file round trips."""

import random
from collections import Counter
from pathlib import Path

import numpy
import pyarrow
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import simple8b, tokenizing
from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.sentence_pieces import (
    SPACE_MARKER,
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from holdfast.llm.token_files import TokenFile, read_token_files, write_token_files
from holdfast.llm.tokenizing import Tokenizer, CachedWordEncoder, resolve_tokenizer_path
from tests.llm.corpora import to_multiset, decode_token_ids, odd_rows
from tests.support import collect_records

FRAGMENTS = [
    *" \n\t\r.,!'-1aé語  　\u0085́▁",
    "  ",
    "'s",
    "the",
    "ing",
    "A",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    min_size=1,
)


def rows_of(ids, offsets):
    return [part.tolist() for part in numpy.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def encoder(model_path):
    return PieceEncoder(Path(model_path).read_bytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    tokenizer = Tokenizer(spark, resolve_tokenizer_path(name), 7)
    reference = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(deadline=None, database=None, max_examples=200)
    @given(TEXTS)
    def assert_matches_reference(texts):
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert (
            rows_of(*tokenizer.encode(pyarrow.array(["cut off", *texts])[1:]))
            == expected
        )

    assert_matches_reference()


def test_word_cache_eviction_preserves_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 200)
    cached_encoder = CachedWordEncoder(
        lambda words: [list(word.encode()) for word in words], b" "
    )
    for _, text in odd_rows()[1:20]:
        assert (
            bytes(cached_encoder.encode(pyarrow.array([text]))[0].tolist())
            == text.encode()
        )


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS)
def test_backtracking_encoder_matches_sentencepiece(encoder, library, texts):
    assert rows_of(*encoder.encode(pyarrow.array(texts))) == library.encode(
        texts, add_bos=True, add_eos=True
    )


def test_backtracking_matches_bpe_merging_when_longest_match_is_wrong(encoder, library):
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(
            library.id_to_piece(rng.randrange(259, 9000)) for _ in range(5)
        ).replace(SPACE_MARKER, "")
        assert encoder.split(text) == encoder.merge(text)
    for length in range(100):
        assert encoder.split(SPACE_MARKER * length + "a") == encoder.merge(
            SPACE_MARKER * length + "a"
        )


def test_decoder_matches_sentencepiece_on_random_ids(model_path, library):
    rng = random.Random(2)
    id_ranges = [(0, 3), (3, 259), (131, 259), (259, 300), (28705, 28706), (0, 32_000)]
    rows = [
        [rng.randrange(*rng.choice(id_ranges)) for _ in range(rng.randrange(7))]
        for _ in range(5000)
    ]
    ids = numpy.array([token_id for row in rows for token_id in row], "<u4")
    decoded = PieceDecoder(Path(model_path).read_bytes()).decode(
        ids, lengths_to_offsets([len(row) for row in rows])
    )
    assert decoded == [library.decode(row) if row else "" for row in rows]


def test_encodes_and_decodes_edge_case_documents(
    odd_docs, no_docs, model_path, library
):
    actual = to_multiset(decode_pieces(encode_pieces(odd_docs, model_path), model_path))
    encoded = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in odd_rows()
    ]
    assert actual == Counter(
        (doc_id, numpy.array(ids, "<u4").tobytes(), library.decode(ids))
        for doc_id, ids in encoded
    )
    assert decode_pieces(encode_pieces(no_docs, model_path), model_path).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.sampled_from([1, 2, 7, 130, 512, 700])),
        min_size=1,
        max_size=8,
    )
)
def test_simple8b_round_trip(segments):
    rng = numpy.random.default_rng(3)
    ids = numpy.concatenate(
        [rng.integers(2**bits, size=count) for bits, count in segments]
    ).astype("<u4")
    words, block_offsets = simple8b.encode(ids)
    assert simple8b.decode(words, block_offsets, len(ids)).tolist() == ids.tolist()
    last_block_start = (len(block_offsets) - 2) * simple8b.IDS_PER_BLOCK
    last_block_ids = simple8b.decode(
        words[block_offsets[-2] :],
        block_offsets[-2:] - block_offsets[-2],
        len(ids) - last_block_start,
    )
    assert last_block_ids.tolist() == ids[last_block_start:].tolist()


@pytest.mark.parametrize(
    ("ids", "words"),
    [
        ([0] * 240, [0]),
        ([1, 2, 3], [13 << 60 | 4 << 40 | 3 << 20 | 2]),
        ([2**32 - 1], [15 << 60 | 2**32]),
        (
            [2] * 14 + [50_000] + [2] * 15,
            [3 << 60 | (2**60 - 1) & ~(3 << 28), 15 << 60 | 50_001],
        ),
    ],
    ids=["a run", "three slots", "the largest id", "an escape"],
)
def test_simple8b_matches_known_encodings(ids, words):
    assert simple8b.encode(numpy.array(ids, "<u4"))[0].tolist() == words


def test_token_files_contain_all_documents_in_order(spread, odd_docs, tmp_path):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    output_dir = str(tmp_path / "token files")
    manifest = collect_records(
        write_token_files(
            odd_docs, Tokenizer(spread, tokenizer_path, 0), output_dir, file_tokens=500
        )
    )
    assert len(manifest) > 8
    # Simulate a partial file left by a task attempt whose executor was lost.
    (tmp_path / "token files/tokens-000000-0000-lost.s8b").write_bytes(b"half a file")

    rows = sorted(
        collect_records(read_token_files(spread, output_dir)),
        key=lambda row: row["start"],
    )
    reference = tokenizers.Tokenizer.from_file(tokenizer_path)
    expected = Counter(
        (doc_id, (*reference.encode(text or "", add_special_tokens=False).ids, 0))
        for doc_id, text in odd_rows()
    )
    assert (
        Counter((row["doc_id"], decode_token_ids(row["ids"])) for row in rows)
        == expected
    )
    assert [row["doc_id"] for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in odd_rows() if doc_id is not None),
    ]
    assert [row["start"] for row in rows] == lengths_to_offsets(
        [len(row["ids"]) // 4 for row in rows]
    )[:-1].tolist()

    largest_entry = max(manifest, key=lambda entry: entry["n_tokens"])
    token_stream = decode_token_ids(b"".join(row["ids"] for row in rows))[
        largest_entry["start"] :
    ]
    with pyarrow.OSFile(f"{output_dir}/{largest_entry['file']}") as source:
        assert tuple(TokenFile(source).ids(1000, 2100)) == token_stream[1000:2100]
    with pytest.raises(ValueError, match="not a whole"):
        TokenFile(
            pyarrow.BufferReader(
                Path(output_dir, largest_entry["file"]).read_bytes()[8:]
            )
        )


def test_empty_input_writes_no_token_files_and_existing_output_dir_is_rejected(
    spark, no_docs, tmp_path
):
    tokenizer = Tokenizer(spark, resolve_tokenizer_path("byte_bpe_50k.json"), 0)
    assert write_token_files(no_docs, tokenizer, f"{tmp_path}/out").isEmpty()
    assert read_token_files(spark, f"{tmp_path}/out").isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, tokenizer, f"{tmp_path}/out")
