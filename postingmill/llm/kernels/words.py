"""Batch tokenization of texts into words, character n-grams and sliding windows."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postingmill.llm.kernels.arrays import as_bytes, from_bytes, sizes_to_offsets, runs

NGRAM_SIZES = (3, 4, 5)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])


def _mix_hash(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return hashes ^ hashes >> np.uint64(29)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on non-alphanumeric ASCII and return the lowercased words and per-text offsets."""
    data, offsets = as_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_offsets = np.flatnonzero(np.append(is_word_start[in_word], True))
    words = from_bytes(data[in_word], word_offsets, pa.string())
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def _hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, the n-gram hashes, and each word's offset into the n-gram hashes.

    Each word is padded with spaces on both sides and yields one n-gram of each size per character.
    """
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    padding = max(NGRAM_SIZES) - 1
    padded = pc.binary_join_element_wise(" ", words, " " * (padding - 1), "")
    code_points = np.frombuffer(
        str(as_bytes(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    word_idx, char_idx = runs(lengths)
    starts = np.arange(len(word_idx)) + word_idx * padding

    hashes = np.zeros(len(starts), np.uint64)
    ngram_hashes = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = _mix_hash(hashes + code_points[size - 1 :][starts])
        if size in NGRAM_SIZES:
            ngram_hashes.append(hashes)
    offsets = sizes_to_offsets(lengths)
    word_hashes = np.add.reduceat(
        _mix_hash(hashes + char_idx.astype(np.uint64)), offsets[:-1]
    )
    return (
        word_hashes,
        np.stack(ngram_hashes, axis=1).ravel(),
        offsets * len(NGRAM_SIZES),
    )


@dataclass(frozen=True)
class Windows:
    """Word windows, each with a text index, a start offset in the batch and a length in words."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray

    def __len__(self) -> int:
        return len(self.text)

    def __getitem__(self, index: slice | np.ndarray) -> Self:
        return Windows(self.text[index], self.start[index], self.size[index])


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded texts: word ids in ``sequence``, with hash keys per distinct word."""

    sequence: np.ndarray
    text_offsets: np.ndarray
    word_keys: np.ndarray
    gram_keys: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build a batch from non-null texts."""
        words, text_offsets = _split_words(texts)
        encoded = words.dictionary_encode()
        return cls(
            encoded.indices.to_numpy(), text_offsets, *_hash_words(encoded.dictionary)
        )

    def per_text(self) -> list[np.ndarray]:
        """Split ``sequence`` into one array of word ids per text."""
        return [
            self.sequence[start:stop] for start, stop in pairwise(self.text_offsets)
        ]

    def grams_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' n-gram hashes and, for each hash, its word's index in ``word_ids``."""
        word_idx, ngram_idx = runs(
            self.gram_offsets[word_ids + 1] - self.gram_offsets[word_ids]
        )
        return (
            self.gram_keys[self.gram_offsets[word_ids][word_idx] + ngram_idx],
            word_idx,
        )

    def signature(self, word_ids: np.ndarray) -> int:
        """Return a MinHash of a text's three-word shingles, which near-duplicates tend to share."""
        hashes = np.append(self.word_keys[word_ids], np.zeros(2, np.uint64))
        return int(
            _mix_hash(
                _mix_hash(_mix_hash(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
            ).min()
        )

    def windows(self, size: int, stride: int) -> Windows:
        """Return sliding windows that start every ``stride`` words and cover every text."""
        lengths = np.diff(self.text_offsets)
        window_counts = -(-np.maximum(lengths - size, 0) // stride) + (lengths > 0)
        text_idx, window_idx = runs(window_counts)
        start = self.text_offsets[text_idx] + window_idx * stride
        return Windows(
            text_idx, start, np.minimum(size, self.text_offsets[text_idx + 1] - start)
        )

    def grid(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Return a padded matrix of word ids, shaped (steps, windows), and its validity mask."""
        steps = np.arange(windows.size.max())[:, None]
        mask = steps < windows.size
        return self.sequence[windows.start + steps * mask], mask
