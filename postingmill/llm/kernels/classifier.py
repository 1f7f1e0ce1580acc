"""A text classifier that scores sliding windows of words and takes the maximum per text."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from postingmill.llm.kernels.arrays import iter_slices
from postingmill.llm.kernels.recurrent import (
    Adam,
    Weights,
    forward,
    initial_weights,
    sigmoid,
)
from postingmill.llm.kernels.words import Windows, WordBatch

_WINDOW_BATCH_SIZE = 512
_COUNT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    window: int = 32
    stride: int = 24
    embedding: int = 4
    hidden: int = 12
    min_texts: int = 3
    steps: int = 240
    texts_per_step: int = 16
    rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be between 1 and the window, or words are skipped"
            )


@dataclass(frozen=True)
class Embedding:
    """An embedding table with one row per known key and a final row for out-of-vocabulary keys."""

    keys: pd.Index
    vectors: np.ndarray

    @classmethod
    def seeded(
        cls,
        doc_freqs: pd.DataFrame,
        class_counts: np.ndarray,
        settings: NetworkSettings,
    ) -> Self:
        """Initialize from each key's negative (column 0) and positive (1) document frequency.

        The first dimension is a conservative estimate of the key's log-likelihood ratio for the
        positive class. Labels apply to whole texts, so this guides training to the relevant words.
        """
        doc_freqs = doc_freqs[doc_freqs.sum(axis=1) >= settings.min_texts].sort_index()
        smoothed = doc_freqs.to_numpy(np.float64) + 0.5
        log_ratio = np.diff(np.log(smoothed / (class_counts + 1)), axis=1)[:, 0]
        shape = len(doc_freqs) + 1, settings.embedding
        vectors = (
            np.random.default_rng(settings.seed)
            .normal(0, 0.02, shape)
            .astype(np.float32)
        )
        vectors[:-1, 0] += np.maximum(
            log_ratio - 2 * np.sqrt((1 / smoothed).sum(axis=1)), 0
        )
        return cls(doc_freqs.index, vectors)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the embedding vector for each key."""
        return self.vectors.take(self.keys.get_indexer(keys), axis=0)

    def move(self, keys: np.ndarray, updates: np.ndarray) -> None:
        """Add each update to its key's embedding vector in place."""
        np.add.at(self.vectors, self.keys.get_indexer(keys), updates)


def _select_and_count_features(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, list[pd.DataFrame]]:
    """Select training texts and compute per-class document frequencies of words and n-grams.

    Texts without words are skipped, as are near-duplicates of an earlier text in the same class,
    since a large duplicate cluster would make all of its words look predictive.
    """
    selected_idx, seen = [], set()
    counts = [
        [pd.Series(index=pd.Index([], np.uint64), dtype=float)] * 2 for _ in range(2)
    ]
    for batch_slice in iter_slices(texts, _COUNT_BATCH_BYTES):
        words = WordBatch.of(texts[batch_slice])
        keys = [[[], []], [[], []]]
        for text_idx, word_ids in enumerate(words.per_text(), batch_slice.start):
            if (
                len(word_ids)
                and (dedup_key := (labels[text_idx], words.signature(word_ids)))
                not in seen
            ):
                seen.add(dedup_key)
                selected_idx.append(text_idx)
                distinct_ids = pd.unique(word_ids)
                keys[0][labels[text_idx]].append(words.word_keys[distinct_ids])
                keys[1][labels[text_idx]].append(
                    pd.unique(words.grams_of(distinct_ids)[0])
                )
        for feature_type, label in np.ndindex(2, 2):
            if keys[feature_type][label]:
                batch_counts = (
                    pd.Series(np.concatenate(keys[feature_type][label]))
                    .value_counts()
                    .sort_index()
                )
                counts[feature_type][label] = counts[feature_type][label].add(
                    batch_counts, fill_value=0
                )
    doc_freqs = [
        pd.concat(by_label, axis=1, ignore_index=True).fillna(0) for by_label in counts
    ]
    return np.array(selected_idx, np.int64), doc_freqs


@dataclass(frozen=True)
class WindowClassifier:
    """A sliding-window classifier on concatenated word and max-pooled n-gram embeddings."""

    settings: NetworkSettings
    words: Embedding
    grams: Embedding
    weights: Weights

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        prior_logit: float,
        settings: NetworkSettings,
    ) -> Self:
        """Train on texts with document-level labels of 0 or 1.

        Each step samples a class-balanced batch; ``prior_logit`` restores the true class odds
        after training. If either class is missing, the model predicts only the prior.
        """
        selected_idx, doc_freqs = _select_and_count_features(texts, labels)
        class_indices = [
            selected_idx[labels[selected_idx] == label] for label in (0, 1)
        ]
        class_counts = np.array([len(indices) for indices in class_indices])
        rng = np.random.default_rng(settings.seed)
        model = cls(
            settings,
            *(Embedding.seeded(table, class_counts, settings) for table in doc_freqs),
            initial_weights(2 * settings.embedding, settings.hidden, rng),
        )
        optimizer = Adam(model.weights)
        for step in range(settings.steps if class_counts.all() else 0):
            texts_per_class = settings.texts_per_step // 2
            batch_idx = np.concatenate(
                [rng.choice(indices, texts_per_class) for indices in class_indices]
            )
            lr_scale = min(1, 2 * (1 - step / settings.steps))
            model._learn(
                WordBatch.of(texts.take(batch_idx)),
                labels[batch_idx],
                optimizer,
                lr_scale,
            )
        model.weights["output_bias"] += prior_logit
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window probability for each text, or 0 if it has no words."""
        words = WordBatch.of(texts)
        windows, logits = self._read(words, self._word_vectors(words))
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, windows.text, logits)
        return sigmoid(max_logits)

    def _word_vectors(self, words: WordBatch) -> np.ndarray:
        pooled_ngrams = np.maximum.reduceat(
            self.grams.look_up(words.gram_keys), words.gram_offsets[:-1]
        )
        return np.hstack([self.words.look_up(words.word_keys), pooled_ngrams])

    def _read(
        self, words: WordBatch, vectors: np.ndarray
    ) -> tuple[Windows, np.ndarray]:
        windows = words.windows(self.settings.window, self.settings.stride)
        logits = np.empty(len(windows))
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            padded_ids, mask = words.grid(windows[batch_slice])
            logits[batch_slice] = forward(
                self.weights, vectors.take(padded_ids, axis=0).mT.copy(), mask
            )[0]
        return windows, logits

    def _learn(
        self, words: WordBatch, labels: np.ndarray, optimizer: Adam, lr_scale: float
    ) -> None:
        """Run one training step on the cross-entropy loss of each text's highest-scoring window."""
        vectors = self._word_vectors(words)
        windows, logits = self._read(words, vectors)
        first_window_idx = np.searchsorted(windows.text, np.arange(len(labels)))
        padded_ids, mask = words.grid(
            windows[np.lexsort((-logits, windows.text))[first_window_idx]]
        )
        logits, backward = forward(self.weights, vectors[padded_ids].mT.copy(), mask)
        errors = (sigmoid(logits) - labels).astype(np.float32)
        gradients, d_inputs = backward(errors / len(labels))
        optimizer.step(gradients, lr_scale * self.settings.rate)

        word_ids = padded_ids[mask]
        updates = -lr_scale * self.settings.embedding_rate * d_inputs.mT[mask]
        word_updates, ngram_updates = np.hsplit(updates, 2)
        self.words.move(words.word_keys[word_ids], word_updates)
        ngram_keys, word_idx = words.grams_of(word_ids)
        is_max = (
            self.grams.look_up(ngram_keys)
            == np.hsplit(vectors, 2)[1][word_ids[word_idx]]
        )
        self.grams.move(ngram_keys, ngram_updates[word_idx] * is_max)
