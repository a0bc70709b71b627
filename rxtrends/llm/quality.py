"""Text quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by binary indicators for its word and *word shape* n-grams. Shapes, such as
``Aa,`` for ``Hello,``, let casing, symbol and repetition patterns generalise to unseen words. Each
indicator is scaled by the log-count ratio of the two classes, the vector is L2-normalised so that
long and short texts are comparable, and a linear model is fitted with hinge loss.

Feature hashing keeps the model size fixed. Scoring takes a single pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from rxtrends.llm.arrays import offsets_to_parent_indices, sorted_distinct, is_run_start
from rxtrends.llm.classifier import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    LabelledTexts,
    TextClassifier,
    collect_training_sample,
)
from rxtrends.llm.svm import fit_hinge
from rxtrends.llm.texts import iter_shards, split_words

WORD_ORDER, SHAPE_ORDER = 2, 4
FEATURE_BITS = 20

# Word shapes collapse each run of upper-case letters, other letters or digits to one symbol.
_SHAPE_RULES = [
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "9"),
]
# Sentinel shape for a word that repeats the previous word.
_REPEAT_MARKER = np.uint64(1)
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    hashes = [
        xxhash.xxh64_intdigest(value, seed) for value in encoded.dictionary.to_pylist()
    ]
    return np.array(hashes, np.uint64)[encoded.indices.to_numpy()]


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams as a flat array with per-text offsets."""
    words = split_words(texts)
    text_indices = offsets_to_parent_indices(words.bounds)
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    is_first_in_run = is_run_start(words.ids) | is_run_start(text_indices)
    token_streams = [
        (_hash_strings(words.vocabulary, 0)[words.ids], WORD_ORDER),
        (
            np.where(
                is_first_in_run, _hash_strings(shapes, 1)[words.ids], _REPEAT_MARKER
            ),
            SHAPE_ORDER,
        ),
    ]
    keys = []
    for tokens, order in token_streams:
        ngram_hashes = tokens * _HASH_MULTIPLIER
        for offset in range(order):
            row_indices = text_indices[: len(ngram_hashes)]
            features = (ngram_hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
            keys.append(
                (row_indices << FEATURE_BITS | features)[
                    row_indices == text_indices[offset:]
                ]
            )
            ngram_hashes = (ngram_hashes[:-1] ^ tokens[offset + 1 :]) * _HASH_MULTIPLIER
    keys = sorted_distinct(np.concatenate(keys))
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return (keys & (1 << FEATURE_BITS) - 1).astype(np.int32), bounds


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's log ratio of positive to negative relative document frequency.

    Smoothing is proportional to class size, so unseen features have a log ratio of 0 regardless of
    class imbalance.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for features, label in zip(rows, labels.astype(int), strict=True):
        counts[label, features] += 1
    frequencies = counts / np.bincount(labels)[:, None] + smoothing / len(labels)
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


@dataclass(frozen=True)
class NaiveBayesSvm:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, sample: LabelledTexts, cost: float, smoothing: float
    ) -> "NaiveBayesSvm":
        rows = []
        for features, bounds in map(ngram_indicators, iter_shards([sample.texts])):
            rows += np.split(features, bounds[1:-1])
        ratios = log_count_ratios(rows, sample.labels, smoothing)
        examples = [
            (row, ratios[row] / (np.linalg.norm(ratios[row]) or 1)) for row in rows
        ]
        weights, bias = fit_hinge(examples, sample.labels, len(ratios), cost)
        return cls(ratios, weights.astype(np.float32), bias)

    def margins(self, texts: pa.Array) -> np.ndarray:
        features, bounds = ngram_indicators(texts)
        text_indices = offsets_to_parent_indices(bounds)
        feature_values = self.ratios[features]
        dot_products = np.bincount(
            text_indices, feature_values * self.weights[features], len(texts)
        )
        norms = np.sqrt(
            np.bincount(text_indices, feature_values * feature_values, len(texts))
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    cost: float = 10.0,
    smoothing: float = 0.5,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> TextClassifier:
    """Train on ``documents(doc_id, text)`` and ``labels(doc_id, label)``, where 1 is high quality.

    ``max_rows`` and ``max_bytes`` limit the sample size; see :func:`collect_training_sample` for
    null and duplicate handling. Scores depend only on the text, and null or empty texts are scored
    from the bias alone. If there are no labelled documents, every score defaults to 1.
    """
    sample = collect_training_sample(documents, labels, max_rows, max_bytes)
    fit = partial(NaiveBayesSvm.fit, cost=cost, smoothing=smoothing)
    return TextClassifier.train(fit, sample, score_if_unlabelled=1.0)
