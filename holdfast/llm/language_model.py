"""Train a maximum-entropy language model on a corpus and score documents with it.

A text is tokenized into ASCII-lowercased words followed by one end token. The most frequent tokens each get a dedicated
output of the ``maxent`` network. All others share outputs by lexicographic range, and split their output's probability
in proportion to their count plus 0.5; another 0.5 is reserved for unknown words. Outputs are grouped into classes in
lexicographic order, which clusters the inflections of a word and, roughly, the words of a language.

The token count table can be any size. Only the fixed-size network and a bounded head of that table are broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    from_binary,
    lengths_to_row_indices,
    to_binary,
    to_list_array,
    append_to_rows,
)
from holdfast.llm.batches import Columns, map_batches, map_groups
from holdfast.llm.corpus import split_words, select_texts
from holdfast.llm.maxent import NUM_CLASSES, OUTPUT_DTYPE, NUM_OUTPUTS, ROWS, Network
from holdfast.runtime import Materializer, materialize, working_tables

SMOOTHING = 0.5
HEAD_TOKENS = 2**17
MIXING_ROUNDS = 4
SHARD_TOKENS = 2**21

# Words are never empty, so the empty token is a safe end-of-text sentinel.
_END_TOKEN = b""
_MAX_HEAD_TOKEN_BYTES = 64
_TEXT_BATCH_BYTES = 2**22
_BLOCK_ROWS = 2048
_FAN_IN = 64


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens with their counts, and the mapping from any token to its network output."""

    tokens: pa.Array
    counts: np.ndarray
    own_outputs: np.ndarray
    range_starts: np.ndarray
    range_outputs: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, counts: np.ndarray) -> "Lexicon":
        """Dedicate half of the outputs to the top tokens, and bucket the other tokens into ranges of similar total count."""
        num_dedicated = NUM_OUTPUTS // 2
        sort_keys = _spellings(tokens)
        tail_idx = num_dedicated + np.argsort(sort_keys[num_dedicated:], kind="stable")
        buckets = (
            (counts[tail_idx].cumsum() - counts[tail_idx])
            * num_dedicated
            // max(counts[tail_idx].sum(), 1)
        )
        range_starts = np.union1d(
            np.zeros(1, np.uint64), sort_keys[tail_idx[1:][np.diff(buckets) > 0]]
        )
        outputs = np.argsort(
            np.argsort(
                np.concatenate([range_starts, sort_keys[:num_dedicated]]), kind="stable"
            )
        ).astype(OUTPUT_DTYPE)
        return cls(
            tokens,
            counts,
            outputs[len(range_starts) :],
            range_starts,
            outputs[: len(range_starts)],
        )

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's output index and count. The count is 0 for tokens outside the lexicon."""
        ranks = (
            pc.index_in(tokens, value_set=self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )
        outputs = self.range_outputs[
            np.searchsorted(self.range_starts, _spellings(tokens), "right") - 1
        ]
        has_dedicated_output = ranks < len(self.own_outputs)
        outputs[has_dedicated_output] = self.own_outputs[ranks[has_dedicated_output]]
        return outputs, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is the full (``token``, ``count``) table; ``masses`` holds smoothed counts per output."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    masses: np.ndarray
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        mixings: int = MIXING_ROUNDS,
        shard_tokens: int = SHARD_TOKENS,
        head_tokens: int = HEAD_TOKENS,
    ) -> "LanguageModel":
        """Count the tokens of all documents and train for one epoch with iterative parameter mixing.

        Documents are hash-partitioned into shards of about ``shard_tokens`` tokens. In each of ``mixings`` rounds, a
        subset of the shards trains network replicas in parallel and their deltas are averaged. Sharding depends only on
        the data, so the model is reproducible on any cluster. With no training documents, every text has probability 1.
        """
        texts = select_texts(docs)
        with working_tables(docs.sparkSession) as store:
            partial_counts = map_batches(
                texts,
                _count_tokens,
                "token binary, count bigint",
                limit=2 * _TEXT_BATCH_BYTES,
            )
            counts = materialize(
                partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
            )
            n_tokens, n_distinct = counts.agg(
                F.expr("nvl(sum(count), 0)"), F.count("*")
            ).first()
            lexicon = _build_lexicon(counts, n_tokens, head_tokens)
            lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

            def sum_output_masses(batch: pa.RecordBatch) -> Columns:
                outputs, _ = lexicon_bc.value.look_up(batch["token"])
                return np.arange(NUM_OUTPUTS), np.bincount(
                    outputs, batch["count"].to_numpy() + SMOOTHING, NUM_OUTPUTS
                )

            def encode(batch: pa.RecordBatch) -> Columns:
                vocab, token_ids, offsets = _tokenize(batch["text"])
                return batch["draw"], to_binary(
                    lexicon_bc.value.look_up(vocab)[0][token_ids], offsets
                )

            masses = SMOOTHING * np.bincount(
                lexicon.range_outputs, minlength=NUM_OUTPUTS
            )
            partial_masses = map_batches(
                counts,
                sum_output_masses,
                "output bigint, mass double",
                "token",
                _TEXT_BATCH_BYTES,
                max_rows=2**20,
            )
            for output, mass in partial_masses.groupBy("output").sum("mass").collect():
                masses[output] += mass

            hashed = texts.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
            encoded = store(
                map_batches(
                    hashed,
                    encode,
                    "draw bigint, outputs binary",
                    limit=_TEXT_BATCH_BYTES,
                )
            )
            shards = max(math.ceil(n_tokens / mixings / shard_tokens), 2)
            sharded = encoded.withColumn(
                "shard", F.expr(f"int(pmod(draw >> 16, {shards}))")
            )
            network = Network.untrained(masses)
            for round_idx in range(mixings):
                network = _train_and_average_shards(
                    network,
                    sharded.filter(f"pmod(draw, {mixings}) = {round_idx}"),
                    shards,
                    store,
                )
        return cls(counts, n_tokens, n_distinct, lexicon, masses, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

        Both scores are log10 probabilities of the whole text: ``base_score`` under smoothed unigram counts and ``score``
        under the model. A null or empty text consists of the end token only. Rows are scored independently, regardless
        of id or duplicates, and other columns are ignored. Only tokens outside the broadcast lexicon are shuffled.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.lexicon, self.masses, self.network)
        )

        def compute_partial_scores(batch: pa.RecordBatch) -> Columns:
            lexicon, masses, network = model_bc.value
            vocab, token_ids, offsets = _tokenize(batch["text"])
            outputs, counts = lexicon.look_up(vocab)
            outputs = outputs[token_ids]
            lengths = np.diff(offsets)
            row_idx = lengths_to_row_indices(lengths)
            is_rare = (counts == 0)[token_ids]
            log_prob_per_mass = (
                network.log10_probabilities(outputs, offsets)
                - np.log10(masses.clip(min=SMOOTHING))[outputs]
            )
            log_counts = np.bincount(row_idx, np.log10(counts + SMOOTHING)[token_ids])
            rare_tokens = to_list_array(
                vocab.take(token_ids[is_rare]),
                np.bincount(row_idx[is_rare], minlength=len(batch)),
            )
            return (
                batch["doc_id"],
                lengths,
                log_counts,
                np.bincount(row_idx, log_prob_per_mass),
                rare_tokens,
            )

        schema = "doc_id bigint, n_tokens bigint, log_counts double, per_mass double, rare array<binary>"
        with working_tables(docs.sparkSession) as store:
            partial_scores = map_batches(
                select_texts(docs),
                compute_partial_scores,
                schema,
                limit=_TEXT_BATCH_BYTES,
            )
            partial_scores = store(
                partial_scores.withColumns(
                    {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
                )
            )
            # Rare tokens were scored as unknown. Correct the scores for those found in the full count table.
            rare_tokens = partial_scores.select("row", F.explode("rare").alias("token"))
            matched = rare_tokens.join(self.counts.hint("shuffle_hash"), "token")
            corrections = matched.groupBy("row").agg(
                F.count("*").alias("n_found"),
                F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
            )
            log_counts = F.expr("log_counts + nvl(gain, 0)")
            log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
            scores = partial_scores.join(corrections, "row", "left").select(
                "doc_id",
                "n_tokens",
                F.expr("n_tokens - n_rare + nvl(n_found, 0) as n_known"),
                (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
                (log_counts + F.col("per_mass")).alias("score"),
            )
            return materialize(scores)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the texts, returning the vocabulary, each token's index into it, and the per-text offsets."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    vocab = pa.concat_arrays([encoded.dictionary, pa.array([_END_TOKEN])])
    return vocab, *append_to_rows(encoded.indices.to_numpy(), offsets, len(vocab) - 1)


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    vocab, token_ids, _ = _tokenize(batch["text"])
    return vocab, np.bincount(token_ids)


def _spellings(tokens: pa.Array) -> np.ndarray:
    """Return integer sort keys that order the tokens lexicographically by their first eight bytes."""
    data, offsets = from_binary(tokens)
    prefixes = sliding_window_view(np.pad(data, (0, 8)), 8)[offsets[:-1]]
    return (
        (prefixes * (np.arange(8) < np.diff(offsets)[:, None]))
        .view(">u8")
        .ravel()
        .astype(np.uint64)
    )


def _build_lexicon(counts: DataFrame, n_tokens: int, head_tokens: int) -> Lexicon:
    """Build the lexicon from the most frequent tokens. A minimum count limits the sort to ``32 * head_tokens`` rows."""
    frequent = counts.filter(
        f"count >= {n_tokens / head_tokens / 32} and octet_length(token) <= {_MAX_HEAD_TOKEN_BYTES}"
    )
    top_tokens = frequent.orderBy(F.desc("count"), "token").limit(head_tokens).toArrow()
    return Lexicon.of(
        top_tokens["token"].combine_chunks().cast(pa.binary()),
        top_tokens["count"].to_numpy(),
    )


def _train_and_average_shards(
    network: Network, encoded: DataFrame, shards: int, store: Materializer
) -> Network:
    """Train one replica per shard, then apply each weight row's mean delta, weighted by the replicas' update counts.

    Deltas are summed per block with a tree aggregation, so neither task size nor collected data grows with ``shards``.
    """
    network_bc = encoded.sparkSession.sparkContext.broadcast(network)

    def train_shard(shard: pa.RecordBatch) -> Columns:
        initial = network_bc.value
        trained = initial.trained_on(
            *from_binary(shard.sort_by("draw")["outputs"], OUTPUT_DTYPE)
        )
        update_counts = (trained.updates - initial.updates).astype(np.float32)[:, None]
        sums = np.hstack(
            [(trained.weights - initial.weights) * update_counts, update_counts]
        )
        starts = np.arange(0, ROWS, _BLOCK_ROWS)
        blocks = to_binary(sums.ravel(), np.append(starts, ROWS) * sums.shape[1])
        return np.full(len(starts), shard["shard"][0].as_py()), starts, blocks

    def sum_blocks(group: pa.RecordBatch) -> Columns:
        values, _ = from_binary(group.sort_by("shard")["sums"], np.float32)
        return (
            group["team"][:1],
            group["block"][:1],
            [values.reshape(len(group), -1).sum(axis=0).tobytes()],
        )

    schema = "shard bigint, block bigint, sums binary"
    deltas = map_groups(
        encoded.repartitionById(shards, "shard"), ["shard"], train_shard, schema
    )
    num_groups = shards
    while num_groups > 1:
        deltas = map_groups(
            deltas.withColumn("team", F.expr(f"shard div {_FAN_IN}")),
            ["team", "block"],
            sum_blocks,
            schema,
        )
        num_groups = math.ceil(num_groups / _FAN_IN)
    blocks = store(deltas).toArrow().sort_by("block")["sums"].combine_chunks()
    network_bc.destroy()
    if not len(blocks):
        return network
    sums = from_binary(blocks, np.float32)[0].reshape(ROWS, NUM_CLASSES + 1)
    weights = network.weights + sums[:, :-1] / sums[:, -1:].clip(min=1)
    return Network(network.bias, weights, network.updates + sums[:, -1] / shards)
