"""A convolutional text classifier in numpy (Kim, 2014), over hashed word embeddings.

Filters of several widths are convolved with a text's embeddings, max pooled, and fed to a logistic
output unit. With max pooling, a word gets a gradient only when it is in a selected window, which
seldom happens by chance for a rare word in a long text. One dimension of each embedding is therefore
initialized from the word's naive Bayes log odds (Li et al., 2017) and trained with everything else.
Dimensions are assigned to words and filters round-robin, so several informative words activate more
filters than an isolated one.

Inflected languages split one word into many rare forms. A word hash therefore encodes the stem in
its high bits and the form in its lowest `FORM_BITS`. Counts are pooled across the forms of a stem,
and a form too rare for its own embedding falls back to that of the stem, which is form 0.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 8
FORM_BITS = 9

_MAX_WIDTH = max(WIDTHS)
_WINDOWS_PER_BATCH = 2**14
_BATCH_TEXTS = 32
_MIN_STEPS = 400
_LEARNING_RATE = 0.02
_EMBEDDING_RATE = 0.1
_MIN_TEXTS_PER_WORD = 2
_TEXTS_PER_COUNT_BATCH = 1_000


class ConvNet(NamedTuple):
    """`vectors[i + 1]` embeds the sorted `buckets[i]`. Row 0, for unknown words, stays zero."""

    buckets: np.ndarray
    vectors: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return each hashed word's index into `vectors`, falling back to that of its stem."""
        indices = _embedding_indices(self.buckets, buckets)
        indices[indices == 0] = _embedding_indices(
            self.buckets, _stems(buckets[indices == 0])
        )
        return indices

    def scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class probability for texts encoded as indices into `vectors`."""
        return self._output(self._responses(self._winners(texts)))

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pooled windows, then mean log loss gradients for their vectors and later fields."""
        max_windows = self._winners(texts)
        activations = self._responses(max_windows)
        logit_grads = (self._output(activations) - labels) / len(labels)
        conv_grads = np.outer(logit_grads, self.weights) * (activations > 0)
        return (
            max_windows,
            np.einsum("tf,fsd->tfsd", conv_grads, self.filters),
            np.einsum("tf,tfsd->fsd", conv_grads, self.vectors[max_windows])
            * _filter_masks(),
            conv_grads.sum(axis=0),
            logit_grads @ activations,
            logit_grads.sum(keepdims=True),
        )

    def _winners(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        return np.array([self._strongest_windows(indices) for indices in texts])

    def _strongest_windows(self, indices: np.ndarray) -> np.ndarray:
        """Return the embedding indices of each filter's maximum-activation window in the text."""
        padding = np.zeros(_MAX_WIDTH - 1, indices.dtype)
        padded = np.concatenate([padding, indices, padding])
        windows = np.lib.stride_tricks.sliding_window_view(padded, _MAX_WIDTH)
        flat_filters = self.filters.reshape(len(self.filters), -1)
        best = windows[:0]
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            candidates = np.concatenate(
                [best, windows[start : start + _WINDOWS_PER_BATCH]]
            )
            inputs = self.vectors.take(candidates, axis=0).reshape(len(candidates), -1)
            best = candidates[(flat_filters @ inputs.T).argmax(axis=1)]
        return best

    def _responses(self, max_windows: np.ndarray) -> np.ndarray:
        conv_outputs = np.einsum(
            "tfsd,fsd->tf", self.vectors[max_windows], self.filters, dtype=np.float64
        )
        return np.maximum(conv_outputs + self.filter_bias, 0)

    def _output(self, activations: np.ndarray) -> np.ndarray:
        return (
            1 + np.tanh(((activations * self.weights).sum(axis=1) + self.bias) / 2)
        ) / 2


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, epochs: int = 3, seed: int = 0
) -> ConvNet:
    """Fit a network to texts of hashed words. If a class is missing, fit only the class prior."""
    rng = np.random.default_rng(seed)
    net = _init_network(texts, labels, rng)
    if len(set(labels)) < 2:
        return net
    texts = [net.rows_of(buckets) for buckets in texts]
    num_steps = max(_MIN_STEPS, epochs * len(texts) // _BATCH_TEXTS)
    batches = np.resize(rng.permutation(len(texts)), (num_steps, _BATCH_TEXTS))
    dense_params = [net.filters, net.filter_bias, net.weights, net.bias]
    moments = [np.zeros((2, *param.shape)) for param in dense_params]

    for step, batch in enumerate(batches, 1):
        lr_decay = 1 - (step - 1) / num_steps
        max_windows, embedding_grads, *grads = net.gradients(
            [texts[i] for i in batch], labels[batch]
        )
        np.subtract.at(
            net.vectors,
            max_windows,
            (_EMBEDDING_RATE * lr_decay * embedding_grads).astype("f4"),
        )
        net.vectors[0] = 0
        for param, grad, moment in zip(dense_params, grads, moments):
            param -= _LEARNING_RATE * lr_decay * _adam_direction(grad, moment, step)
    return net


def _stems(buckets: np.ndarray) -> np.ndarray:
    return buckets >> FORM_BITS << FORM_BITS


def _embedding_indices(vocabulary: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return each bucket's 1-based index in the sorted `vocabulary`, or 0 if it is missing."""
    indices = np.searchsorted(vocabulary, buckets, "right").astype(np.int32)
    return (
        indices * (vocabulary[indices - 1] == buckets) if len(vocabulary) else indices
    )


def _adam_direction(grad: np.ndarray, moments: np.ndarray, step: int) -> np.ndarray:
    moments[0] += 0.1 * (grad - moments[0])
    moments[1] += 0.001 * (grad**2 - moments[1])
    return (
        moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
    )


def _filter_masks() -> np.ndarray:
    """Return a mask of the positions each filter covers within the widest window."""
    return (np.arange(_MAX_WIDTH) < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None])[
        :, :, None
    ]


def _init_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> ConvNet:
    buckets, log_odds = _word_log_odds(texts, labels)
    vectors = rng.normal(0, 0.01, (len(buckets) + 1, DIMENSIONS))
    descending_order = np.argsort(-log_odds, kind="stable")
    vectors[1 + descending_order, np.arange(len(buckets)) % DIMENSIONS] = log_odds[
        descending_order
    ]
    vectors[0] = 0
    masks = _filter_masks()
    filters = rng.normal(0, 0.1, (len(masks), _MAX_WIDTH, DIMENSIONS))
    filter_ids = np.arange(len(filters))
    filters[filter_ids, :, filter_ids % DIMENSIONS] += 0.5
    filter_bias = rng.uniform(-1.5, 0.1, len(masks))
    prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
    params = [
        vectors,
        filters * masks,
        filter_bias,
        np.full(len(masks), 0.1),
        np.log([prior_odds]),
    ]
    return ConvNet(buckets, *[param.astype(np.float32) for param in params])


def _word_log_odds(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the words and stems to embed and their confidence-weighted positive log odds ratios."""
    keys, counts = np.empty(0, np.int64), np.empty(0)
    for start in range(0, len(texts), _TEXTS_PER_COUNT_BATCH):
        batch = zip(texts[start : start + _TEXTS_PER_COUNT_BATCH], labels[start:])
        keys_per_text = [
            np.union1d(text, _stems(text)).astype(np.int64) * 2 + label
            for text, label in batch
        ]
        batch_keys = np.concatenate(keys_per_text)
        keys, inverse = np.unique(np.append(keys, batch_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, np.ones(len(batch_keys))))
    buckets, word_indices = np.unique(keys // 2, return_inverse=True)
    doc_freqs = np.zeros((len(buckets), 2))
    doc_freqs[word_indices, keys % 2] = counts
    is_common = doc_freqs.sum(axis=1) >= _MIN_TEXTS_PER_WORD
    buckets = buckets[is_common].astype(np.int32)
    doc_freqs = doc_freqs[is_common]

    class_priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
    expected = doc_freqs.sum(axis=1, keepdims=True) * class_priors
    log_likelihood_ratio = (
        doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)
    ).sum(axis=1)
    log_odds = np.diff(np.log(doc_freqs / class_priors + 1), axis=1).ravel()
    # Some words look significant by chance, so the prior odds of an effect are 1 / vocabulary size.
    posterior = 1 / (1 + len(buckets) * np.exp(-log_likelihood_ratio))
    stem_posterior = posterior[np.searchsorted(buckets, _stems(buckets))]
    return buckets, np.maximum(posterior, stem_posterior) * np.maximum(log_odds, 0)
