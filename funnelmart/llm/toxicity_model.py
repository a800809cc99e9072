"""Input encoding, windowing and training for the toxicity network.

Each word is fed to the recurrent network as two vectors: its word embedding and the sum of its
character n-gram embeddings. Labels are document-level, so the network trains on the windows it
currently scores as most toxic in each document (multiple-instance learning).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelmart.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from funnelmart.llm.batches import Texts, byte_set
from funnelmart.llm.recurrent import ForwardPass, init_weights
from funnelmart.llm.training import Adam, Weights, sigmoid, softplus

_SEPARATORS = byte_set(bytes(code for code in range(128) if not chr(code).isalnum()))
_NGRAM_SIZES = (3, 4, 5, 6, 7)
_WINDOW_BATCH_SIZE = 1024
# Baseline logit for a document with no evidence of toxicity in any window.
_CLEAN_LOGIT = -5.0
# A word or n-gram is discriminative if its log-count ratio between the classes exceeds this.
_DISCRIMINATIVE_RATIO = 1.5
# In those counts, longer documents are down-weighted to the equivalent of this many words.
_FULL_WEIGHT_WORDS = 400
# Damp embedding updates from small gradients, so the model cannot memorize documents by rare words.
_VECTOR_GRADIENT_SCALE, _ADAM_EPSILON = 0.1, 1e-3


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training hyperparameters. ``window`` must be a multiple of ``stride``, in words."""

    window: int = 32
    stride: int = 16
    top_windows: int = 8
    embedding: int = 4
    hidden: int = 8
    common_words: int = 64
    telling_features: int = 8192
    passes: int = 5
    steps_per_pass: int = 32
    batch_documents: int = 24
    rate: float = 0.03
    seed: int = 0


def _extract_ngrams(words: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded n-grams of the space-padded words, and each one's word index."""
    padded = np.append(
        np.insert(words.data, words.offsets, ord(" ")), np.zeros(8, np.uint8)
    )
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1).copy()
    starts = words.offsets[:-1] + np.arange(len(words))
    ngrams, word_indices = [], []
    for size in _NGRAM_SIZES:
        counts = np.maximum(words.lengths + 3 - size, 0)
        ngrams.append(
            byte_windows[concat_ranges(starts, counts)] & np.uint64(256**size - 1)
        )
        word_indices.append(lengths_to_row_indices(counts))
    return np.concatenate(ngrams), np.concatenate(word_indices)


def _lookup_indices(values: pa.Array | np.ndarray, vocab: pa.Array) -> np.ndarray:
    return pc.index_in(values, vocab).fill_null(-1).to_numpy()


def _segment_sum(
    segment_ids: np.ndarray, values: np.ndarray, n_segments: int
) -> np.ndarray:
    sums = [np.bincount(segment_ids, column, n_segments) for column in values.T]
    return np.stack(sums, axis=1).astype(np.float32)


class TextWindows:
    """Sliding windows of ``words``, padded so every word appears in the same number of windows."""

    def __init__(self, texts: Texts, settings: NetworkSettings):
        tokens, self.n_words = texts.lower().words(_SEPARATORS)
        self.words, self.running = tokens.distinct()
        self._length = settings.window
        left_pad = settings.window - settings.stride
        self.counts = np.maximum(-(-(self.n_words + left_pad) // settings.stride), 1)
        self.offsets = lengths_to_offsets(self.counts)
        padded_offsets = lengths_to_offsets(self.counts * settings.stride + left_pad)
        self._padded = np.full(padded_offsets[-1], len(self.words), np.int32)
        self._padded[concat_ranges(padded_offsets[:-1] + left_pad, self.n_words)] = (
            self.running
        )
        self._starts = settings.stride * np.arange(
            self.offsets[-1]
        ) + left_pad * lengths_to_row_indices(self.counts)

    def read(self, window_indices: np.ndarray) -> np.ndarray:
        """Return indices into ``words``, shaped (step, window). Padding is ``len(words)``."""
        return self._padded[
            np.arange(self._length)[:, None] + self._starts[window_indices]
        ]


@dataclass(frozen=True)
class WordInputs:
    """Embedding lookups for ``count`` words, as (row indices, word indices) for each table."""

    count: int
    uses: dict[str, tuple[np.ndarray, np.ndarray]]

    def vectors(self, weights: Weights) -> np.ndarray:
        """Return the input vector for each word, followed by a row of zeros for padding."""
        embeddings = [
            _segment_sum(word_indices, weights[table][row_indices], self.count + 1)
            for table, (row_indices, word_indices) in self.uses.items()
        ]
        return np.hstack(embeddings)


@dataclass(frozen=True)
class ToxicityModel:
    """Word and n-gram vocabularies and network weights. The settings bound the model's size."""

    settings: NetworkSettings
    words: pa.Array
    grams: pa.Array
    weights: Weights

    def inputs(self, words: Texts) -> WordInputs:
        """Look up the words and their n-grams, ignoring any that are out of vocabulary."""
        ngrams, word_indices = _extract_ngrams(words)
        word_ids = _lookup_indices(words.to_arrow(), self.words)
        ngram_ids = _lookup_indices(ngrams, self.grams)
        lookups = {
            "words": (word_ids[word_ids >= 0], np.flatnonzero(word_ids >= 0)),
            "grams": (ngram_ids[ngram_ids >= 0], word_indices[ngram_ids >= 0]),
        }
        return WordInputs(len(words), lookups)

    def strongest(
        self, windows: TextWindows, inputs: WordInputs, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the given texts' top-scoring window indices, their logits and counts per text."""
        counts = windows.counts[text_indices]
        vectors = inputs.vectors(self.weights)
        window_indices = concat_ranges(windows.offsets[text_indices], counts)
        logits = np.concatenate(
            [
                ForwardPass(
                    self.weights, vectors.take(windows.read(batch), axis=0).mT
                ).logits
                for batch in np.array_split(
                    window_indices, 1 + len(window_indices) // _WINDOW_BATCH_SIZE
                )
            ]
        )
        top_counts = np.minimum(counts, self.settings.top_windows)
        top_indices = np.lexsort([-logits, lengths_to_row_indices(counts)])[
            concat_ranges(lengths_to_offsets(counts)[:-1], top_counts)
        ]
        return window_indices[top_indices], logits[top_indices], top_counts

    def score(self, texts: Texts) -> np.ndarray:
        """Return the probability that each full text is toxic."""
        windows = TextWindows(texts, self.settings)
        inputs = self.inputs(windows.words)
        _, logits, counts = self.strongest(windows, inputs, np.arange(len(texts)))
        return _pool_window_logits(logits, counts)


def _pool_window_logits(logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum non-negative window evidence into a probability, so clean text cannot dilute toxicity."""
    return sigmoid(
        _CLEAN_LOGIT + np.bincount(lengths_to_row_indices(counts), softplus(logits))
    )


def _compute_dedup_weights(windows: TextWindows) -> np.ndarray:
    """Weight each text by the inverse size of its MinHash near-duplicate group."""
    hashes = windows.running.astype(np.uint64) + np.uint64(1)
    for shift in (1, 2):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes ^ hashes >> np.uint64(29)) + np.roll(hashes, -shift)
    min_hashes = np.full(len(windows.n_words), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_hashes, lengths_to_row_indices(windows.n_words), hashes)
    _, group_ids, group_sizes = np.unique(
        min_hashes, return_inverse=True, return_counts=True
    )
    return 1 / group_sizes[group_ids]


def _init_embeddings(
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    n_frequent: int,
    settings: NetworkSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Select and embed the discriminative features and the ``n_frequent`` most frequent ones.

    Each embedding is initialized from its feature's log-count ratio (Wang and Manning, 2012), which
    lets the network learn from a few hundred documents.
    """
    log_ratio = np.log(
        (toxic_counts + 1)
        / (clean_counts * (toxic_counts.sum() + 1) / (clean_counts.sum() + 1) + 1)
    )
    top_by_ratio = np.argsort(-log_ratio, kind="stable")[: settings.telling_features]
    top_by_count = np.argsort(-toxic_counts - clean_counts, kind="stable")[:n_frequent]
    selected = np.union1d(
        top_by_ratio[log_ratio[top_by_ratio] > _DISCRIMINATIVE_RATIO], top_by_count
    )
    embeddings = np.zeros((len(selected), settings.embedding), np.float32)
    embeddings[:, 0] = np.maximum(log_ratio[selected] - _DISCRIMINATIVE_RATIO, 0) / 2
    return selected, embeddings


def _init_model(
    windows: TextWindows,
    labels: np.ndarray,
    dedup_weights: np.ndarray,
    settings: NetworkSettings,
) -> ToxicityModel:
    text_word_pairs = np.unique(
        lengths_to_row_indices(windows.n_words) << 32 | windows.running
    )
    text_indices, word_indices = np.divmod(text_word_pairs, 1 << 32)
    text_weights = (
        dedup_weights
        * _FULL_WEIGHT_WORDS
        / np.maximum(windows.n_words, _FULL_WEIGHT_WORDS)
    )
    word_counts = [
        np.bincount(
            word_indices,
            (text_weights * (labels == label))[text_indices],
            len(windows.words),
        )
        for label in (1, 0)
    ]
    ngrams, ngram_word_indices = _extract_ngrams(windows.words)
    ngrams = pa.array(ngrams).dictionary_encode()
    ngram_counts = [
        np.bincount(ngrams.indices, counts[ngram_word_indices])
        for counts in word_counts
    ]
    weights = init_weights(2 * settings.embedding, settings.hidden, settings.seed)
    selected_words, weights["words"] = _init_embeddings(
        *word_counts, settings.common_words, settings
    )
    selected_ngrams, weights["grams"] = _init_embeddings(*ngram_counts, 0, settings)
    word_vocab = windows.words.to_arrow().take(selected_words)
    return ToxicityModel(
        settings, word_vocab, ngrams.dictionary.take(selected_ngrams), weights
    )


def _compute_gradients(
    model: ToxicityModel,
    inputs: WordInputs,
    window_words: np.ndarray,
    window_counts: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    """Compute gradients of the mean document cross-entropy from each document's top windows."""
    vectors = inputs.vectors(model.weights)
    forward = ForwardPass(model.weights, vectors[window_words].mT)
    errors = (_pool_window_logits(forward.logits, window_counts) - labels) / len(labels)
    logit_grads = np.repeat(errors, window_counts) * sigmoid(forward.logits)
    gradients, input_grads = forward.gradients(logit_grads.astype(np.float32))
    word_grads = _segment_sum(
        window_words.ravel(),
        input_grads.mT.reshape(window_words.size, -1),
        len(vectors),
    )
    for (table, (row_indices, word_indices)), embedding_grads in zip(
        inputs.uses.items(), np.hsplit(word_grads, 2)
    ):
        table_grads = _segment_sum(
            row_indices, embedding_grads[word_indices], len(model.weights[table])
        )
        gradients[table] = _VECTOR_GRADIENT_SCALE * table_grads
    return gradients


def train_network(
    texts: Texts, labels: np.ndarray, settings: NetworkSettings
) -> ToxicityModel:
    """Train the network on texts labelled 1 (toxic) or 0, using class-balanced sampling.

    Each epoch first selects the top windows of its sampled documents. If there are no toxic texts,
    training is skipped and the model assigns every text the baseline score.
    """
    windows = TextWindows(texts, settings)
    rng = np.random.default_rng(settings.seed)
    dedup_weights = _compute_dedup_weights(windows)
    model = _init_model(windows, labels, dedup_weights, settings)
    if not labels.any():
        model.weights["output_bias"][:] = -np.inf
        return model
    inputs = model.inputs(windows.words)
    optimizer = Adam(model.weights, _ADAM_EPSILON)
    sampling_weights = dedup_weights / np.bincount(labels, dedup_weights)[labels]
    sample_shape = settings.steps_per_pass, settings.batch_documents
    for epoch in range(settings.passes):
        samples = rng.choice(
            len(labels), sample_shape, p=sampling_weights / sampling_weights.sum()
        )
        text_indices, batches = np.unique(samples, return_inverse=True)
        top_windows, _, top_counts = model.strongest(windows, inputs, text_indices)
        for batch in batches:
            window_words = windows.read(
                top_windows[
                    concat_ranges(
                        lengths_to_offsets(top_counts)[batch], top_counts[batch]
                    )
                ]
            )
            gradients = _compute_gradients(
                model,
                inputs,
                window_words,
                top_counts[batch],
                labels[text_indices[batch]],
            )
            optimizer.step(gradients, settings.rate * (1 - epoch / settings.passes))
    return model
