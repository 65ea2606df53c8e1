"""Training and inference for a convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word vector is the sum of the hashed embeddings of the word and its prefixes, so inflected forms share parameters.
Filters of several widths are convolved over the full text, and the top activations of each (k-max pooling;
Kalchbrenner et al., 2014) feed a logistic output layer, which can thus distinguish one match from repeated matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmatch.llm.kernels.batches import (
    unflatten_bytes,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
    split_words,
)

STEM_LETTERS = (4, 5, 6, 7)
N_FEATURES = 1 + len(STEM_LETTERS)
# Treat non-alphanumeric ASCII bytes as word separators.
SEPARATE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Multipliers of the SplitMix64 generator.
MIXERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
WORDS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class TextCnnConfig:
    """Model and training hyperparameters. Features with a G statistic below `min_evidence` keep a zero embedding."""

    buckets: int = 1 << 22
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 4
    peaks: int = 3
    min_evidence: float = 6.0
    steps: int = 600
    batch_texts: int = 32
    learning_rate: float = 0.01
    seed: int = 0


class EncodedTexts(NamedTuple):
    """A batch of texts with dictionary-encoded words.

    Text n is `codes[bounds[n]:bounds[n + 1]]`, and `features[code]` holds a word's hash buckets.
    """

    features: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def each(self) -> list["Text"]:
        return [
            Text(self.features, codes)
            for codes in np.split(self.codes, self.bounds[1:-1])
        ]


class Text(NamedTuple):
    features: np.ndarray
    codes: np.ndarray


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for multiplier in MIXERS:
        values = (values ^ (values >> 31)) * np.uint64(multiplier)
    return values ^ (values >> 31)


def featurize(texts: pa.Array, buckets: int) -> EncodedTexts:
    """Tokenize texts and hash each word and its prefixes into feature buckets.

    Bucket 0 is reserved for missing features. A text with no words is encoded as a single word with no features.
    """
    data, offsets = flatten_bytes(texts)
    words = split_words(
        unflatten_bytes(data.tobytes().translate(SEPARATE), offsets).view(
            pa.large_string()
        )
    )
    encoded = words.flatten().dictionary_encode()
    data, offsets = flatten_bytes(pc.utf8_lower(encoded.dictionary))

    # The hash is a sum over (position in word, byte) pairs, so any prefix can be hashed with one subtraction.
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(_mix_hash((positions * 256 + data).astype(np.uint64))),
        ]
    )
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_offsets = np.searchsorted(char_starts, offsets)
    n_chars = np.diff(char_offsets)
    features = np.zeros((len(n_chars), N_FEATURES), np.int32)
    for feature_idx, length in enumerate((np.maximum(n_chars, 1), *STEM_LETTERS)):
        ends = char_starts[np.minimum(char_offsets[:-1] + length, char_offsets[1:])]
        hashes = _mix_hash(sums[ends] - sums[offsets[:-1]] + np.uint64(feature_idx))
        features[:, feature_idx] = np.where(
            n_chars >= length, 1 + hashes % np.uint64(buckets - 1), 0
        )
    return EncodedTexts(features, encoded.indices.to_numpy(), list_offsets(words))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass
class TextCnn:
    """Convolutional binary text classifier.

    `known` holds the sorted buckets that have an embedding, and `weights["embedding"]` their vectors. Row 0 is zero.
    """

    settings: TextCnnConfig
    known: np.ndarray
    weights: dict[str, np.ndarray]

    def row_table(self) -> np.ndarray:
        """Build a lookup table from hash bucket to embedding row."""
        rows = np.zeros(self.settings.buckets, np.int32)
        rows[self.known] = np.arange(len(self.known))
        return rows

    def embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.weights["embedding"].take(column, axis=0) for column in rows.T)

    def windows(
        self, vectors: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sliding window view at the maximum filter width, zero-padded so that no window spans two texts.

        Also returns the word positions and text offsets in the padded sequence.
        """
        width = max(self.settings.widths)
        n_dims = self.settings.dimensions
        offsets = bounds + max(width, self.settings.peaks) * np.arange(len(bounds))
        positions = (
            np.arange(len(vectors))
            + np.repeat(offsets[:-1] - bounds[:-1], np.diff(bounds))
            + width
            - 1
        )
        padded = np.zeros((offsets[-1] + width - 1, n_dims), np.float32)
        padded[positions] = vectors
        return (
            np.lib.stride_tricks.sliding_window_view(padded.ravel(), width * n_dims)[
                ::n_dims
            ],
            positions,
            offsets,
        )

    def pool(self, windows: np.ndarray) -> np.ndarray:
        """Return each filter's top-k activations for one text in ascending order, using chunks to bound memory."""
        top_k = np.zeros((len(self.weights["filters"]), 0), np.float32)
        for start in range(0, len(windows), WORDS_AT_ONCE):
            activations = np.hstack(
                [
                    top_k,
                    self.weights["filters"]
                    @ windows[start : start + WORDS_AT_ONCE].copy().T,
                ]
            )
            k = min(self.settings.peaks, activations.shape[1])
            top_k = np.partition(activations, -k)[:, -k:]
        return np.sort(top_k)

    def output(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU activations and positive-class probabilities for `pooled` of shape (texts, filters, k)."""
        hidden = np.maximum(pooled + self.weights["filter_bias"][:, None], 0).astype(
            np.float64
        )
        return hidden, _sigmoid(
            (hidden * self.weights["output"]).sum(axis=(1, 2))
            + self.weights["output_bias"]
        )

    def score(self, texts: pa.Array, row_table: np.ndarray) -> np.ndarray:
        features, codes, bounds = featurize(texts, self.settings.buckets)
        windows, _, padded_offsets = self.windows(
            self.embed(row_table[features]).take(codes, axis=0), bounds
        )
        return self.output(
            np.array(
                [self.pool(text) for text in np.split(windows, padded_offsets[1:-1])]
            )
        )[1]

    def gradients(
        self,
        rows: np.ndarray,
        offset: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
    ) -> dict:
        """Compute the gradients of the mean log loss for a batch, given the embedding rows of its words.

        `offset` is added to the first dimension of each word vector.
        """
        vectors = self.embed(rows)
        vectors[:, 0] += offset
        windows, positions, padded_offsets = self.windows(vectors, bounds)
        activations = self.weights["filters"] @ windows.copy().T
        by_text = zip(
            padded_offsets, np.split(activations, padded_offsets[1:-1], axis=1)
        )
        top_indices = np.array(
            [
                start + np.argsort(values)[:, -self.settings.peaks :]
                for start, values in by_text
            ]
        )
        hidden, scores = self.output(
            activations[np.arange(len(activations))[:, None], top_indices]
        )

        grad_logits = (scores - labels) / len(labels)
        grad_pooled = grad_logits[:, None, None] * self.weights["output"] * (hidden > 0)
        grad_words = (
            grad_pooled[..., None] * self.weights["filters"][:, None]
        ).reshape(-1, self.settings.dimensions)
        padded_rows = np.zeros(
            (len(windows) + max(self.settings.widths), N_FEATURES), np.int32
        )
        padded_rows[positions] = rows
        grad_embedding = np.zeros_like(self.weights["embedding"])
        for column in padded_rows[
            (top_indices[..., None] + np.arange(max(self.settings.widths))).ravel()
        ].T:
            np.add.at(grad_embedding, column[column > 0], grad_words[column > 0])
        return {
            "embedding": grad_embedding,
            "filters": np.einsum("tfp,tfpw->fw", grad_pooled, windows[top_indices])
            * _filter_mask(self.settings),
            "filter_bias": grad_pooled.sum(axis=(0, 2)),
            "output": np.tensordot(grad_logits, hidden, 1),
            "output_bias": grad_logits.sum(keepdims=True),
        }


def _filter_mask(settings: TextCnnConfig) -> np.ndarray:
    """Return a mask of the weights each filter uses, since all filters are stored at the maximum width."""
    filter_sizes = (
        np.repeat(settings.widths, settings.filters)[:, None] * settings.dimensions
    )
    return np.arange(max(settings.widths) * settings.dimensions) < filter_sizes


def _signed_g_statistic(
    positive: np.ndarray, negative: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the signed G statistic of each feature's positive and negative text counts against `base_rate`."""
    total = np.maximum(positive + negative, 1)
    terms = [(positive, base_rate), (negative, 1 - base_rate)]
    statistic = 2 * sum(
        count * np.log(np.maximum(count, 1) / (total * rate)) for count, rate in terms
    )
    return np.sign(positive - total * base_rate) * statistic


def _wilson_excess_rate(
    positive: np.ndarray, negative: np.ndarray, base_rate: float, z: float = 2.5
) -> np.ndarray:
    """Return how far the Wilson lower bound of each feature's positive rate exceeds `base_rate`, scaled to [0, 1]."""
    total = np.maximum(positive + negative, 1)
    lower_bound = (
        positive + z * z / 2 - z * np.sqrt(positive * negative / total + z * z / 4)
    ) / (total + z * z)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def train(
    texts: Sequence[Text], labels: np.ndarray, settings: TextCnnConfig
) -> TextCnn:
    """Train with Adam. With fewer than two classes, the model predicts the smoothed label mean for every text.

    Max pooling backpropagates only to the selected positions, so a randomly initialized model rarely finds the few
    predictive words among hundreds. The first embedding dimension is therefore initialized from each feature's
    association with label 1. A leave-one-out correction removes each training text's own contribution to that
    value to avoid target leakage.
    """
    rng = np.random.default_rng(settings.seed)
    counts = np.zeros((2, settings.buckets), np.int32)
    for text, label in zip(texts, labels):
        counts[label, np.unique(text.features[text.codes])] += 1
    counts[:, 0] = 0
    base_rate = (counts[1].sum() + 0.5) / (counts.sum() + 1)
    observed = np.flatnonzero(counts.any(axis=0))
    # Discount one negative, or negative training texts would never contain the spurious features seen at inference.
    g_statistic = _signed_g_statistic(
        counts[1, observed], np.maximum(counts[0, observed] - 1, 0), base_rate
    )
    selected_buckets = np.append(0, observed[g_statistic >= settings.min_evidence])
    negative, positive = counts[:, selected_buckets].astype(np.float64)
    model = TextCnn(
        settings,
        selected_buckets,
        _initial_weights(len(selected_buckets), labels, settings, rng),
    )
    if not 0 < labels.sum() < len(labels):
        model.weights["output"][:] = 0
        return model

    row_table = model.row_table()
    optimizer = _Adam(model.weights)
    model.weights["embedding"][:, 0] = excess_rate = _wilson_excess_rate(
        positive, negative, base_rate
    )
    leave_one_out = [
        (positive, np.maximum(negative - 1, 0)),
        (np.maximum(positive - 1, 0), negative),
    ]
    corrections = (
        np.array(
            [
                _wilson_excess_rate(*loo_counts, base_rate)
                for loo_counts in leave_one_out
            ]
        )
        - excess_rate
    )
    for step in range(settings.steps):
        batch_indices = rng.choice(len(texts), settings.batch_texts)
        rows = [row_table[texts[i].features[texts[i].codes]] for i in batch_indices]
        bounds, rows = lengths_to_offsets(
            [len(words) for words in rows]
        ), np.concatenate(rows)
        offset = corrections[
            np.repeat(labels[batch_indices], np.diff(bounds))[:, None], rows
        ].sum(axis=1)
        lr = settings.learning_rate * min(1, 2 - 2 * step / settings.steps)
        optimizer.step(model.gradients(rows, offset, bounds, labels[batch_indices]), lr)
    return model


def _initial_weights(
    n_rows: int, labels: np.ndarray, settings: TextCnnConfig, rng: np.random.Generator
) -> dict:
    mask = _filter_mask(settings)
    filters = rng.normal(0, 0.1, mask.shape)
    filters[:, :: settings.dimensions] += 1
    weights = {
        "embedding": np.zeros((n_rows, settings.dimensions)),
        "filters": filters * mask,
        "filter_bias": -rng.uniform(0, 0.5, len(mask)),
        "output": np.full((len(mask), settings.peaks), 0.2),
        "output_bias": np.log(
            [(labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)]
        ),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class _Adam:
    # Learning rate multipliers. Embeddings use a low rate to avoid overfitting to rare words.
    PACE = {"embedding": 0.02, "output": 3.0, "output_bias": 3.0}

    def __init__(self, weights: dict[str, np.ndarray]):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray], lr: float) -> None:
        self._steps += 1
        lr *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            mean, mean_square = self._moments[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            self._weights[name] -= (
                np.float32(lr * self.PACE.get(name, 1.0))
                * mean
                / (np.sqrt(mean_square) + 1e-4)
            )
