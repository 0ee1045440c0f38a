"""NumPy implementation of a hashed maximum-entropy language model with a class-factored softmax (Mikolov et al., 2011).

The model predicts one of ``NUM_OUTPUTS`` outputs with two ``NUM_CLASSES``-way softmaxes: first the class, then the
member within that class. The logits of each softmax are a bias, which makes the untrained model a unigram model, plus
one weight row per context feature. The features are the bigram, the trigram, and the skip-grams at distances 2 and 3.
"""

from dataclasses import dataclass

import numpy as np

from holdfast.llm.arrays import lengths_to_row_indices

NUM_CLASSES = 32
NUM_OUTPUTS = NUM_CLASSES**2
OUTPUT_DTYPE = np.dtype("<u2")

_CONTEXT_LENGTH = 3
_NUM_FEATURES = 4
_PADDING_ID = NUM_OUTPUTS

# Each feature type hashes to one of this many base rows (a prime). Each softmax uses a row at an offset from the base.
_HASHED_ROWS = 40_009
_NUM_SOFTMAXES = NUM_CLASSES + 1
ROWS = _NUM_FEATURES * (_HASHED_ROWS + _NUM_SOFTMAXES)

_BATCH_TOKENS = 1024
_CUMSUM_MATRIX = np.tri(NUM_CLASSES, dtype=np.float32)

# A row's step size is the learning rate divided by the square root of its update count, which starts at _PRIOR_UPDATES.
_LEARNING_RATE = 1.0
_PRIOR_UPDATES = 30


@dataclass(frozen=True)
class Network:
    bias: np.ndarray
    weights: np.ndarray
    updates: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray) -> "Network":
        """Create a unigram network in which each output's probability is proportional to its frequency."""
        member_freqs = frequencies.reshape(NUM_CLASSES, NUM_CLASSES)
        softmax_freqs = np.vstack([member_freqs.sum(axis=1), member_freqs])
        bias = np.log(
            softmax_freqs,
            out=np.full(softmax_freqs.shape, -np.inf),
            where=softmax_freqs > 0,
        )
        bias -= np.log(softmax_freqs.sum(axis=1, keepdims=True).clip(min=1))
        return cls(
            bias.astype(np.float32),
            np.zeros((ROWS, NUM_CLASSES), np.float32),
            np.full(ROWS, 1.0 * _PRIOR_UPDATES),
        )

    def log10_probabilities(
        self, outputs: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each output, conditioned on the preceding outputs in the same text."""
        padded, positions = _pad_context(outputs, offsets)
        log_probs = np.empty(len(positions))
        for start in range(0, len(positions), _BATCH_TOKENS):
            _, logits, targets = self._scores(
                padded, positions[start : start + _BATCH_TOKENS]
            )
            target_log_probs = logits[np.arange(len(targets)), targets] - np.log(
                np.exp(logits) @ np.ones(NUM_CLASSES, np.float32)
            )
            log_probs[start : start + _BATCH_TOKENS] = target_log_probs.reshape(
                2, -1
            ).sum(axis=0)
        return log_probs / np.log(10)

    def trained_on(self, outputs: np.ndarray, offsets: np.ndarray) -> "Network":
        """Return a copy trained for one epoch of minibatch gradient ascent, using a deterministic shuffle."""
        # A plain copy would keep the dtype object of an unpickled array, which makes ufunc.at many times slower.
        network = Network(
            self.bias, self.weights.astype(np.float32), self.updates.astype(np.float64)
        )
        padded, positions = _pad_context(outputs, offsets)
        rng = np.random.default_rng(len(positions))
        rng.shuffle(positions)
        for start in range(0, len(positions), _BATCH_TOKENS):
            network._step(padded, positions[start : start + _BATCH_TOKENS], rng)
        return network

    def _step(
        self, padded: np.ndarray, positions: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Apply one minibatch update in place, using a sampled gradient.

        The exact softmax gradient is the one-hot target minus the predicted distribution. A single sample from that
        distribution is an unbiased estimate of it, so each update touches two weights per row instead of all of them.
        """
        feature_rows, logits, targets = self._scores(padded, positions)
        cumulative = _CUMSUM_MATRIX @ np.exp(logits).T
        samples = (
            cumulative[:-1] < cumulative[-1] * rng.random(len(targets), np.float32)
        ).sum(axis=0, dtype=np.uint8)
        for rows in feature_rows:
            old_counts = self.updates[rows]
            np.add.at(self.updates, rows, 1.0)
            new_counts = self.updates[rows]
            # Cap each row's update at the mean of its gradients, so rows that are frequent in the batch don't overshoot.
            step_sizes = np.minimum(
                _LEARNING_RATE / np.sqrt(new_counts), 1 / (new_counts - old_counts)
            ).astype(np.float32)
            np.add.at(self.weights.ravel(), rows * NUM_CLASSES + targets, step_sizes)
            np.subtract.at(
                self.weights.ravel(), rows * NUM_CLASSES + samples, step_sizes
            )

    def _scores(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each feature's weight row indices, the logits and the targets, with class predictions before member ones."""
        prev1, prev2, prev3 = (
            padded[positions - lag].astype(np.int64)
            for lag in range(1, _CONTEXT_LENGTH + 1)
        )
        contexts = np.stack([prev1, prev2 * (NUM_OUTPUTS + 1) + prev1, prev2, prev3])
        base_rows = (
            contexts * _NUM_SOFTMAXES % _HASHED_ROWS
            + np.arange(0, ROWS, ROWS // _NUM_FEATURES)[:, None]
        )
        class_ids, member_ids = np.divmod(
            padded[positions].astype(np.int64), NUM_CLASSES
        )
        softmax_ids = np.concatenate([np.zeros_like(class_ids), class_ids + 1])
        feature_rows = np.tile(base_rows, 2) + softmax_ids
        logits = self.bias.take(softmax_ids, axis=0)
        for rows in feature_rows:
            logits += self.weights.take(rows, axis=0)
        return feature_rows, logits, np.concatenate([class_ids, member_ids])


def _pad_context(
    outputs: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with an empty context, and return the padded array and the outputs' positions in it."""
    positions = np.arange(len(outputs)) + _CONTEXT_LENGTH * (
        lengths_to_row_indices(np.diff(offsets)) + 1
    )
    padded = np.full(
        len(outputs) + _CONTEXT_LENGTH * len(offsets), _PADDING_ID, OUTPUT_DTYPE
    )
    padded[positions] = outputs
    return padded, positions
