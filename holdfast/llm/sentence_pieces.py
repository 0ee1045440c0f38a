"""SentencePiece BPE encoding with backtracking, and decoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, re-encoded from its
characters, yields the same two pieces. The encoder therefore avoids running merges over the full text: it takes the
longest piece at each position, tries shorter ones while that piece is incompatible with the previous one, and
backtracks when none fits.
"""

import codecs
import math
import re
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from holdfast.llm.arrays import from_binary, to_binary, append_to_rows
from holdfast.llm.batches import Columns, map_batches
from holdfast.llm.corpus import DOC_ID_EXPR, select_texts
from holdfast.llm.tokenizing import (
    PUNCTUATION_BYTES,
    WHITESPACE_BYTES,
    TEXT_BATCH_BYTES,
    TOKEN_DTYPE,
    CachedWordEncoder,
)

# The character SentencePiece uses to represent a space within a piece.
SPACE_MARKER = "▁"

# Synthetic text with whitespace and characters that unsupported model types encode differently.
_PROBE_TEXT = " It's  a\ttest.\n\nOf the 12,345 \ufb01ne e\u0301 unbelievably;\r\n x\u00a0 y \u8a9e \U0001f9a9 end  "

_PAIR_CACHE_SIZE = 2**18

# Control pieces decode to nothing but still interrupt a multi-byte character. A byte never valid in UTF-8 does both.
_CONTROL_BYTE = 0xFF
_DECODE_ERROR_HANDLER = "holdfast.stray_bytes"
codecs.register_error(
    _DECODE_ERROR_HANDLER,
    lambda error: (
        "\ufffd" * (error.object[error.start] != _CONTROL_BYTE),
        error.start + 1,
    ),
)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, wrapped in BOS and EOS.

    Raises ValueError unless the model is a BPE model with byte fallback and no normalization. A null or empty text
    yields only BOS and EOS. Each row is encoded independently, regardless of its id or length, and other columns
    are ignored. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(_read_model(model_path))

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], to_binary(
            *_get_encoder(broadcast_model.value).encode(batch["text"])
        )

    return map_batches(
        select_texts(docs),
        encode_batch,
        "doc_id bigint, ids binary",
        limit=TEXT_BATCH_BYTES,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``. Null ids are treated as empty; invalid bytes become U+FFFD."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        _read_model(model_path)
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["ids"],
            _get_decoder(broadcast_model.value).decode(
                *from_binary(batch["ids"], TOKEN_DTYPE)
            ),
        )

    ids_df = encoded.selectExpr(DOC_ID_EXPR, "coalesce(ids, x'') as ids")
    return map_batches(
        ids_df, decode_batch, "doc_id bigint, ids binary, text string", "ids"
    )


class PieceEncoder:
    """Encodes batches of texts. The sentencepiece library is used only to read the model."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        self._ids = {
            processor.id_to_piece(piece_id): piece_id for piece_id in normal_ids
        }
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._begin_id = processor.bos_id()
        self._end_id = processor.eos_id()

        reachable = {piece for piece in self._ids if self.merge(piece) == [piece]}
        self._shorter = {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 1, -1)
                    if piece[:end] in reachable
                ),
                piece[0],
            )
            for piece in reachable
        }
        # Aho-Corasick reports matches by end position, so reverse the pieces and the text to get start positions.
        self._automaton = ahocorasick.Automaton()
        for piece in reachable:
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self.merge(left + right) == [left, right]
        )

        vocab_bytes = "\0".join(reachable).replace(SPACE_MARKER, " ").encode()
        non_separators = b"".join(
            re.findall(rb"(?<=[^\0- ])\s|(?<=[A-Za-z])\W", vocab_bytes)
        )
        separators = bytes(
            byte
            for byte in WHITESPACE_BYTES + PUNCTUATION_BYTES
            if byte not in non_separators
        )
        self._memo = CachedWordEncoder(
            lambda words: [self._word_ids(word) for word in words], separators
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with each text wrapped in BOS and EOS, and the row offsets."""
        texts = texts.cast(pa.string())
        space_prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        ids, offsets = append_to_rows(*self._memo.encode(space_prefixed), self._end_id)
        return np.insert(ids, offsets[:-1], self._begin_id), offsets + np.arange(
            len(offsets)
        )

    def merge(self, text: str) -> list[str]:
        """Run reference BPE: repeatedly merge the highest-scoring adjacent pair, choosing the leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts

    def split(self, text: str) -> list[str]:
        """Return the same pieces as ``merge`` in linear time. Positions are tracked as the number of characters remaining."""
        # The longest match at each position is reported first, so reverse the matches to keep it in the dict.
        longest_matches = dict(reversed(list(self._automaton.iter(text[::-1]))))
        is_compatible = self._compatible
        longest_prefix = self._shorter
        pieces, remaining = [], len(text)
        # Only one valid sequence reaches each position, so a position that failed once never needs to be retried.
        failed_bitset = bytearray(remaining // 8 + 1)
        while remaining:
            piece = longest_matches.get(remaining - 1) or text[-remaining]
            next_remaining = remaining - len(piece)
            while failed_bitset[next_remaining >> 3] >> (next_remaining & 7) & 1 or (
                pieces and not is_compatible(pieces[-1], piece)
            ):
                while len(piece) == 1:
                    failed_bitset[remaining >> 3] |= 1 << (remaining & 7)
                    piece = pieces.pop()
                    remaining += len(piece)
                piece = longest_prefix[piece]
                next_remaining = remaining - len(piece)
            pieces.append(piece)
            remaining = next_remaining
        return pieces

    def _word_ids(self, word: str) -> list[int]:
        ids = []
        for piece in self.split(word.replace(" ", SPACE_MARKER)):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids


class PieceDecoder:
    """Decodes batches of token ids into texts."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(piece_id) for piece_id in range(len(processor))]

        def piece_to_bytes(piece_id: int, piece: str) -> bytes:
            if processor.is_control(piece_id):
                return bytes([_CONTROL_BYTE])
            if (
                processor.is_byte(piece_id)
                and (byte := int(piece[1:-1], 16)) != _CONTROL_BYTE
            ):
                return bytes([byte])
            is_special = processor.is_byte(piece_id) or processor.is_unknown(piece_id)
            return (
                processor.decode([piece_id])
                if is_special
                else piece.replace(SPACE_MARKER, " ")
            ).encode()

        self._spellings = pa.array(
            [piece_to_bytes(piece_id, piece) for piece_id, piece in enumerate(pieces)]
        )
        self._is_control = np.array(
            [processor.is_control(piece_id) for piece_id in range(len(pieces))]
        )
        self._opens_word = np.array(
            [piece.startswith(SPACE_MARKER) for piece in pieces]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of ids, stripping the leading space added during encoding."""
        data, byte_offsets = from_binary(self._spellings.take(ids))
        non_control_indices = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        starts = byte_offsets[first_indices]
        ends = byte_offsets[offsets[1:]]
        has_text = starts < ends
        starts[has_text] += self._opens_word[ids[first_indices[has_text]]]
        return [
            data[start:end].tobytes().decode(errors=_DECODE_ERROR_HANDLER)
            for start, end in zip(starts, ends)
        ]


@lru_cache(1)
def _get_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(1)
def _get_decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


def _read_model(path: str) -> bytes:
    model = Path(path).read_bytes()
    expected_ids = sentencepiece.SentencePieceProcessor(model_proto=model).encode(
        _PROBE_TEXT, add_bos=True, add_eos=True
    )
    if _get_encoder(model).encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
        raise ValueError(
            f"{path} is not a merging model with byte fallback that leaves its text as it is."
        )
    return model
