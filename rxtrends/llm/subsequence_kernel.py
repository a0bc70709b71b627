"""Gap-weighted subsequence kernel on words (Lodhi et al., 2002), with Nystrom approximation.

Two words are similar if they share character subsequences. Each occurrence is weighted by a factor
of ``decay`` per skipped character, and pruned if it skips more than ``max_gap`` (Seewald and
Kleedorfer, 2007), which makes the cost linear in word length. Both word boundaries count as
characters. Subsequences are feature-hashed, and each word's vector is scaled so that it has unit
norm if none of its subsequences repeats.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxtrends.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from rxtrends.llm.texts import iter_shards, get_utf8_buffers

FEATURE_BITS = 22

# Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Process words in chunks small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 15
_MATMUL_BATCH_SIZE = 128
# Keeps the kernel matrix invertible when landmarks are linearly dependent.
_RIDGE = 1e-8


@dataclass(frozen=True)
class SubsequenceKernel:
    lengths: tuple[int, ...] = (3, 4)
    max_gap: int = 2
    decay: float = 0.5

    def _occurrences(self, words: pa.Array) -> tuple[np.ndarray, Iterator[tuple]]:
        """Return each character's word index and an iterator over gap patterns.

        Each pattern yields ``(features, weights)`` arrays with one entry per start position.
        """
        boundary = pa.scalar(" ", words.type)
        padded = pc.binary_join_element_wise(
            boundary, words, boundary, pa.scalar("", words.type)
        )
        offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        char_to_word = offsets_to_parent_indices(offsets)
        n_chars = offsets[-1]
        remaining_chars = (offsets[1:][char_to_word] - np.arange(n_chars)).astype(
            np.int32
        )
        text = get_utf8_buffers(padded)[0].tobytes().decode() + " " * (
            max(self.lengths) + self.max_gap
        )
        char_hashes = (
            np.frombuffer(text.encode("utf-32-le"), np.uint32) * _HASH_MULTIPLIER
        )
        char_hashes ^= char_hashes >> 15

        def extend(hashes: np.ndarray, length: int, span: int) -> Iterator[tuple]:
            if length in self.lengths:
                weight = np.float32(self.decay ** (span - length))
                yield hashes >> (32 - FEATURE_BITS), (remaining_chars >= span) * weight
            if length < max(self.lengths):
                for pos in range(span, length + self.max_gap + 1):
                    next_hashes = (
                        hashes + char_hashes[pos : pos + n_chars]
                    ) * _HASH_MULTIPLIER
                    yield from extend(next_hashes, length + 1, pos + 1)

        return char_to_word, extend(char_hashes[:n_chars] * _HASH_MULTIPLIER, 1, 1)

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the kernel's sparse feature vectors in COO format: ``(word, feature, value)``."""
        char_to_word, occurrences = self._occurrences(words)
        features, weights = map(np.array, zip(*occurrences, strict=True))
        norms = np.sqrt(np.bincount(char_to_word, (weights**2).sum(axis=0), len(words)))
        pattern_idx, char_idx = np.nonzero(weights)
        keys = char_to_word[char_idx] << FEATURE_BITS | features[pattern_idx, char_idx]
        keys, inverse = np.unique(keys, return_inverse=True)
        word_idx, feature_idx = np.divmod(keys, 1 << FEATURE_BITS)
        return (
            word_idx,
            feature_idx,
            np.bincount(inverse, weights[pattern_idx, char_idx]) / norms[word_idx],
        )

    def project(self, words: pa.Array, direction: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's feature vector with the dense ``direction``."""
        projections = [np.empty(0)]
        for chunk in iter_shards([words], _CHUNK_BYTES):
            char_to_word, occurrences = self._occurrences(chunk)
            products, squares = np.zeros((2, len(char_to_word)), np.float32)
            for features, weights in occurrences:
                products += direction.take(features) * weights
                squares += weights * weights
            norms = np.sqrt(np.bincount(char_to_word, squares))
            projections.append(
                np.bincount(char_to_word, products) / np.where(norms > 0, norms, 1)
            )
        return np.concatenate(projections)

    def matrix(self, words: pa.Array, other_words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` (rows) and ``other_words`` (columns)."""
        columns, other_features, other_values = self.features(other_words)
        order = np.argsort(other_features)
        sorted_features = other_features[order]
        blocks = []
        for start in range(0, len(words), _MATMUL_BATCH_SIZE):
            batch = words[start : start + _MATMUL_BATCH_SIZE]
            rows, features, values = self.features(batch)
            match_starts = np.searchsorted(sorted_features, features)
            match_counts = (
                np.searchsorted(sorted_features, features, "right") - match_starts
            )
            match_idx = order[concat_ranges(match_starts, match_counts)]
            flat_idx = (
                np.repeat(rows, match_counts) * len(other_words) + columns[match_idx]
            )
            products = np.repeat(values, match_counts) * other_values[match_idx]
            blocks.append(
                np.bincount(flat_idx, products, len(batch) * len(other_words))
            )
        return np.concatenate(blocks).reshape(len(words), len(other_words))


class NystromMap:
    """Dense embeddings whose dot products approximate the kernel (Williams and Seeger, 2001).

    A word's embedding is its kernel value for each landmark, multiplied by the inverse Cholesky
    factor of the landmarks' Gram matrix. The approximation is exact if either word is a landmark.
    """

    def __init__(self, kernel: SubsequenceKernel, landmarks: pa.Array):
        self._kernel, self._landmarks = kernel, landmarks
        gram_matrix = kernel.matrix(landmarks, landmarks) + _RIDGE * np.eye(
            len(landmarks)
        )
        self._whitening = np.linalg.inv(np.linalg.cholesky(gram_matrix)).T

    def embed(self, words: pa.Array) -> np.ndarray:
        return self._kernel.matrix(words, self._landmarks) @ self._whitening

    def direction(self, weights: np.ndarray) -> np.ndarray:
        """Return the feature-space vector on which a word projects to ``embed(word) @ weights``.

        Precomputing this vector makes the scoring cost independent of the number of landmarks.
        """
        landmark_idx, features, values = self._kernel.features(self._landmarks)
        weighted = values * (self._whitening @ weights)[landmark_idx]
        return np.bincount(features, weighted, 1 << FEATURE_BITS).astype(np.float32)
