"""A convolutional text classifier in NumPy (Kim, 2014), over hashed word embeddings.

A word's embedding is the sum of the hashed embeddings of the word, its prefixes and its suffixes.
This generalises to unseen forms of a known stem and limits the impact of any one hash collision.
Filters of several widths are convolved over the words, followed by global max pooling and a
logistic output layer, so an offending phrase has the same effect regardless of text length.
"""

import io
import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerpath.llm.arrays import (
    HASH_MULTIPLIER,
    Words,
    sizes_to_offsets,
    to_binary_array,
    distinct,
    mix64,
    run_starts,
    sigmoid,
    text_bytes,
    slice_by_text_bytes,
)

# Byte lengths of the prefixes and suffixes that are hashed in addition to the full word.
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_SUFFIX_LENGTHS = (4,)

_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION)), np.uint8
)

_WINDOWS_PER_STEP = 8192


@dataclass(frozen=True)
class CnnSettings:
    """Model and training hyperparameters. Training runs for at least ``epochs`` and ``min_steps``."""

    hash_buckets: int = 2**19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0


def _embedding_indices(vocabulary: pa.Array, num_buckets: int) -> np.ndarray:
    """Return the indices of the embedding table rows to sum for each word."""
    data, offsets = text_bytes(pc.utf8_lower(vocabulary))
    start, end = offsets[:-1], offsets[1:]
    powers = np.cumprod(np.full(len(data) + 1, HASH_MULTIPLIER))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(data * powers[:-1])]
    )
    spans = [
        (start, end),
        *((start, np.minimum(start + size, end)) for size in _PREFIX_LENGTHS),
        *((np.maximum(end - size, start), end) for size in _SUFFIX_LENGTHS),
    ]
    # Multiplying by the inverse power makes a span's hash independent of its offset.
    inverses = np.cumprod(
        np.full(len(data) + 1, pow(int(HASH_MULTIPLIER), -1, 2**64), np.uint64)
    )
    hashes = [
        mix64(
            (prefix_sums[hi] - prefix_sums[lo]) * inverses[lo] * HASH_MULTIPLIER
            + np.uint64(salt)
        )
        for salt, (lo, hi) in enumerate(spans)
    ]
    return (np.stack(hashes, axis=1) % np.uint64(num_buckets)).astype(np.int32)


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts as a flat array of word codes, each preceded by -1 padding of the maximum filter width."""

    table_rows: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int, gap: int) -> Self:
        data, offsets = text_bytes(texts)
        words = Words.of(
            to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(
                pa.large_string()
            )
        )
        codes = np.insert(words.codes, np.repeat(words.bounds[:-1], gap), -1)
        return cls(
            _embedding_indices(words.vocabulary, num_buckets),
            codes,
            sizes_to_offsets(words.counts + gap),
        )

    @classmethod
    def joined(cls, chunks: list[Self]) -> Self:
        code_offsets = sizes_to_offsets(
            [len(chunk.table_rows) for chunk in chunks]
        ).astype(np.int32)
        codes = [
            chunk.codes + offset * (chunk.codes >= 0)
            for chunk, offset in zip(chunks, code_offsets)
        ]
        sizes = np.concatenate([np.diff(chunk.bounds) for chunk in chunks])
        table_rows = np.concatenate([chunk.table_rows for chunk in chunks])
        return cls(table_rows, np.concatenate(codes), sizes_to_offsets(sizes))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, indices: np.ndarray) -> Self:
        """Select the texts at ``indices`` and prune the vocabulary to the words they use."""
        texts = [self.codes[self.bounds[idx] : self.bounds[idx + 1]] for idx in indices]
        unique_codes, codes = np.unique(np.concatenate(texts), return_inverse=True)
        return type(self)(
            self.table_rows[unique_codes[1:]],
            codes - 1,
            sizes_to_offsets(list(map(len, texts))),
        )

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return the window of ``width`` word codes at each start index."""
        return self.codes.take(starts[..., None] + np.arange(width), mode="wrap")


@dataclass(frozen=True)
class TextCnn:
    """Weights and forward pass of the text CNN.

    ``filters`` has shape (filter, position, dimension). Narrower filters are zero-padded.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the weights to a compressed NumPy archive."""
        archive = io.BytesIO()
        np.savez_compressed(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> Self:
        return cls(**np.load(io.BytesIO(archive)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text. Nulls are treated as empty."""
        scores = [np.empty(0)]
        for chunk in slice_by_text_bytes(texts):
            encoded = self.coded(texts[chunk])
            scores.append(
                self.probabilities(self.max_pool(encoded, self.word_vectors(encoded)))
            )
        return np.concatenate(scores)

    def coded(self, texts: pa.Array) -> _EncodedTexts:
        return _EncodedTexts.of(texts, len(self.embeddings), gap=self.filters.shape[1])

    def word_vectors(self, texts: _EncodedTexts) -> np.ndarray:
        """Return the embedding of each word code. The last row, for padding code -1, is zero."""
        vectors = np.zeros(
            (len(texts.table_rows) + 1, self.embeddings.shape[1]), np.float32
        )
        for indices in texts.table_rows.T:
            vectors[:-1] += self.embeddings.take(indices, axis=0)
        return vectors

    def responses(
        self, texts: _EncodedTexts, vectors: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Apply each convolution filter to the window at each start index."""
        windows = vectors.take(texts.windows(starts, self.filters.shape[1]), axis=0)
        return (
            self.filters.reshape(len(self.filters), -1)
            @ windows.reshape(len(starts), -1).T
        )

    def max_pool(self, texts: _EncodedTexts, vectors: np.ndarray) -> np.ndarray:
        """Return each filter's maximum response per text, computed in chunks to bound memory."""
        pooled = np.zeros((len(texts), len(self.filters)), np.float32)
        text_ids = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
        for offset in range(0, len(text_ids), _WINDOWS_PER_STEP):
            chunk_text_ids = text_ids[offset : offset + _WINDOWS_PER_STEP]
            responses = self.responses(
                texts, vectors, offset + np.arange(len(chunk_text_ids))
            )
            text_starts = run_starts(chunk_text_ids)
            chunk_max = np.maximum.reduceat(responses, text_starts, axis=1).T
            pooled[chunk_text_ids[text_starts]] = np.maximum(
                pooled[chunk_text_ids[text_starts]], chunk_max
            )
        return pooled

    def activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_bias, 0)

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.activations(pooled).astype(np.float64) @ self.output + self.output_bias
        )


def _log_count_ratios(
    texts: _EncodedTexts, labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return a conservative log-count ratio of label 1 to label 0 texts for each hash bucket."""
    doc_counts = np.zeros((2, num_buckets))
    for idx, label in enumerate(labels):
        codes = texts.codes[texts.bounds[idx] : texts.bounds[idx + 1]]
        doc_counts[label, distinct(texts.table_rows[codes[codes >= 0]])] += 1
    odds = (doc_counts[1].sum() + 1) / (doc_counts[0].sum() + 1)
    positive_lower_bound = np.maximum(doc_counts[1] - np.sqrt(doc_counts[1]), 1e-9)
    return np.maximum(np.log(positive_lower_bound / (odds * doc_counts[0] + 1)), 0)


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters = parameters
        self._moments = [np.zeros((2, *param.shape)) for param in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for param, (mean, mean_square), gradient in zip(
            self._parameters, self._moments, gradients
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            param -= learning_rate * mean / (np.sqrt(mean_square) + 1e-8)


def _compute_gradients(
    model: TextCnn, texts: _EncodedTexts, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the mean log loss gradients for the word vectors, then for each dense parameter."""
    vectors = model.word_vectors(texts)
    responses = model.responses(texts, vectors, np.arange(len(texts.codes)))
    spans = zip(texts.bounds, texts.bounds[1:])
    max_indices = np.stack(
        [start + responses[:, start:end].argmax(axis=1) for start, end in spans]
    )
    pooled = responses[np.arange(len(responses)), max_indices]
    activations = model.activations(pooled)
    grad_logits = (model.probabilities(pooled) - labels) / len(labels)
    grad_pooled = np.outer(grad_logits, model.output) * (activations > 0)
    windows = texts.windows(max_indices, model.filters.shape[1])
    grad_vectors = np.zeros(vectors.shape)
    np.add.at(grad_vectors, windows, grad_pooled[:, :, None, None] * model.filters)
    return [
        grad_vectors[:-1],
        np.einsum("tf,tfpd->fpd", grad_pooled, vectors[windows]),
        grad_pooled.sum(axis=0),
        grad_logits @ activations,
        grad_logits.sum(keepdims=True),
    ]


def train_cnn(texts: pa.Array, labels: np.ndarray, settings: CnnSettings) -> TextCnn:
    """Fit all layers by minibatch gradient descent. With no training examples, every score is 0.5.

    Max pooling backpropagates only to a text's highest-scoring window, so a randomly initialized
    model rarely finds the few predictive words. One embedding dimension is therefore initialized
    with naive Bayes log-count ratios, and the filters start with extra weight on that dimension
    (following Li et al., 2017).
    """
    rng = np.random.default_rng(settings.seed)
    widths = np.repeat(settings.widths, settings.filters_per_width)
    width_mask = (np.arange(widths.max()) < widths[:, None])[:, :, None]
    filters = rng.normal(0, 0.05, (len(widths), widths.max(), settings.dimensions))
    filters[:, :, 0] += 0.5 / widths[:, None] ** 2
    model = TextCnn(
        embeddings=np.zeros((settings.hash_buckets, settings.dimensions), np.float32),
        filters=(filters * width_mask).astype(np.float32),
        filter_bias=np.zeros(len(widths), np.float32),
        output=np.full(len(widths), 0.1),
        output_bias=np.zeros(1),
    )
    if not len(labels):
        return model

    encoded = _EncodedTexts.joined(
        [model.coded(texts[chunk]) for chunk in slice_by_text_bytes(texts)]
    )
    model.embeddings[:, 0] = 0.25 * _log_count_ratios(
        encoded, labels, settings.hash_buckets
    )
    model.output_bias[:] = -3
    optimizer = _Adam(
        [model.filters, model.filter_bias, model.output, model.output_bias]
    )
    num_steps = max(
        settings.min_steps, settings.epochs * len(labels) // settings.batch_size
    )
    for step in range(num_steps):
        batch_indices = rng.choice(
            len(labels), min(settings.batch_size, len(labels)), replace=False
        )
        batch = encoded.take(batch_indices)
        grad_vectors, grad_filters, *other_grads = _compute_gradients(
            model, batch, labels[batch_indices]
        )
        lr_decay = 1 - step / num_steps
        optimizer.step(
            [grad_filters * width_mask, *other_grads], settings.learning_rate * lr_decay
        )
        nonzero_rows = np.flatnonzero(grad_vectors.any(axis=1))
        update = (
            settings.embedding_rate
            * lr_decay
            * grad_vectors[nonzero_rows, None].astype(np.float32)
        )
        np.subtract.at(model.embeddings, batch.table_rows[nonzero_rows], update)
    return model
