"""Tokenize texts, using a cache to avoid re-encoding repeated words.

Token ids are stored as binary columns of little-endian unsigned 32-bit integers, which a trainer can map directly.
"""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from holdfast.llm.arrays import from_binary, to_binary, to_list_array, append_to_rows

TOKEN_DTYPE = np.dtype("<u4")
TEXT_BATCH_BYTES = 2**22
MEMO_BYTES = 48 * 2**20

# Candidate word separators. Text is split before these characters if the tokenizer allows it.
WHITESPACE_BYTES = b" \n"
PUNCTUATION_BYTES = b'!"#$%&()*,-./:;?'

_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class CachedWordEncoder:
    """Encodes texts word by word, caching each word's token ids in at most ``MEMO_BYTES``.

    A new word starts at one of the ``separators``: whitespace after a visible character, or punctuation after an
    ASCII letter. The result is the same as encoding the whole text, provided no token spans such a boundary.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], list[list[int]]], separators: bytes
    ):
        self._encode_words = encode_words
        self._is_separator = np.isin(np.arange(256), list(separators))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        data, offsets = from_binary(texts)
        word_offsets = self._cuts(data, offsets)
        words = to_binary(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ].astype(np.int64)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        positions = np.flatnonzero(data[3:] < ord("A")) + 3
        positions = positions[self._is_separator[data[positions]]]
        prev_bytes = data[positions - 1]
        # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
        after_visible = (
            (prev_bytes > 0x20)
            & (data[positions - 2] != 0xC2)
            & (data[positions - 3] - 0xE1 > 2)
        )
        after_letter = (prev_bytes | 0x20) - ord("a") < 26
        is_boundary[positions] = np.where(
            data[positions] > 0x20, after_letter, after_visible
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        encoded = [
            _to_token_array(
                self._encode_words(batch.cast(pa.string()).to_numpy(False).tolist())
            )
            for batch in batches
        ]
        cached_words = pa.concat_arrays([self._words, new_words])
        cached_ids = pa.concat_arrays([self._ids, *encoded])
        token_ids = cached_ids.take(cache_indices)
        # Frequent words tend to be cached early, so evict the newer half.
        while cached_words.nbytes + cached_ids.nbytes > MEMO_BYTES:
            cached_words = cached_words[: len(cached_words) // 2]
            cached_ids = cached_ids[: len(cached_ids) // 2]
        self._words, self._ids = cached_words, cached_ids
        return token_ids


class Tokenizer:
    """Broadcasts a ``tokenizers`` JSON file for use on executors. Only the driver needs access to the file."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text without adding special tokens, append ``end_id``, and return the ids and their offsets."""
        return append_to_rows(
            *_get_cached_encoder(self._definition.value).encode(texts), self._end_id
        )


@lru_cache(1)
def _get_cached_encoder(definition: str) -> CachedWordEncoder:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def is_safe_separator(character: str) -> bool:
        """Check that the pre-tokenizer splits before this character and that no added token could span the split."""
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if not tokenizer.pre_tokenizer or any(
            character in token.content or token.rstrip for token in added_tokens
        ):
            return False
        sample_pairs = product(
            "a1." if character.isspace() else "a",
            [character + suffix for suffix in ("", "b", " b", ".")],
        )
        return all(
            pre_tokenize(left + right) == pre_tokenize(left) + pre_tokenize(right)
            for left, right in sample_pairs
        )

    return CachedWordEncoder(
        encode_words,
        bytes(
            code
            for code in WHITESPACE_BYTES + PUNCTUATION_BYTES
            if is_safe_separator(chr(code))
        ),
    )


def _to_token_array(ids: list[list[int]]) -> pa.Array:
    return to_list_array(
        np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE),
        np.fromiter(map(len, ids), np.int64),
    )
