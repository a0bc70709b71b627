"""Shared text classifier utilities: bounded training samples, calibration and scoring in Spark."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from rxtrends.llm.svm import Sigmoid
from rxtrends.llm.texts import SHARD_BYTES, map_shards, iter_shards, sanitize_text
from rxtrends.session import checkpointed

MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 16 << 20

_FOLDS = 3
# Only as many folds are evaluated as it takes to cover enough minority-class examples.
_TOO_FEW_TO_CALIBRATE = 30
_ENOUGH_TO_CALIBRATE = 100
# Fallback when there are too few examples to calibrate: maps a margin of 1 to a probability of 98%.
_DEFAULT_SIGMOID = Sigmoid(4.0, 0.0)


class LabelledTexts(NamedTuple):
    """Non-null texts with boolean labels, true for the positive class."""

    texts: pa.Array
    labels: np.ndarray

    def where(self, mask: np.ndarray) -> "LabelledTexts":
        return LabelledTexts(self.texts.filter(mask), self.labels[mask])


class MarginModel(Protocol):
    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's signed margin from the decision boundary."""


def collect_training_sample(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> LabelledTexts:
    """Sample full texts from ``documents_df(doc_id, text)`` with 0/1 ``labels_df(doc_id, label)``.

    The sample is capped at ``max_rows`` texts and ``max_bytes``. Sampling is hash-based, so it is
    independent of partitioning, and IDs are sampled before any text is shuffled. Null IDs and labels
    are dropped. Texts are deduplicated using the majority label, with ties resolved as positive.
    """
    sampled_labels_df = (
        labels_df.select("doc_id", col("label").cast("int"))
        .dropna()
        .join(documents_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .distinct()
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_rows)
    )
    candidates_df = checkpointed(
        documents_df.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy(sanitize_text("text").alias("text"))
        .agg((avg("label") >= 0.5).alias("label"))
        .select("*", xxhash64("text").alias("draw"), octet_length("text").alias("size"))
        .where(col("size") <= max_bytes)
    )
    sizes = (
        candidates_df.select("draw", "size").orderBy("draw").limit(max_rows).toArrow()
    )
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    within_budget = (
        col("draw") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    sample = candidates_df.where(within_budget).toArrow().sort_by("draw")
    return LabelledTexts(
        sample["text"].combine_chunks(), sample["label"].to_numpy().astype(bool)
    )


def _fit_calibration(
    fit: Callable[[LabelledTexts], MarginModel], sample: LabelledTexts
) -> Sigmoid:
    """Fit a calibration sigmoid to out-of-fold margins (Platt scaling)."""
    labels = sample.labels
    minority_count = min(labels.sum(), (~labels).sum())
    if minority_count < _TOO_FEW_TO_CALIBRATE:
        return _DEFAULT_SIGMOID
    fold_ids = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _FOLDS
    n_folds = min(_FOLDS, math.ceil(_FOLDS * _ENOUGH_TO_CALIBRATE / minority_count))
    margins = np.empty(len(labels))
    for fold in range(n_folds):
        model, holdout = fit(sample.where(fold_ids != fold)), sample.where(
            fold_ids == fold
        )
        margins[fold_ids == fold] = np.concatenate(
            [model.margins(s) for s in iter_shards([holdout.texts])]
        )
    sigmoid = Sigmoid.fit(margins[fold_ids < n_folds], labels[fold_ids < n_folds])
    return sigmoid if sigmoid.slope > 0 else _DEFAULT_SIGMOID


@dataclass(frozen=True)
class TextClassifier:
    """A calibrated binary classifier that falls back to a constant score if no model could be trained."""

    model: MarginModel | None
    sigmoid: Sigmoid = _DEFAULT_SIGMOID
    constant: float = 0.0
    shard_bytes: int = SHARD_BYTES

    @classmethod
    def train(
        cls,
        fit: Callable[[LabelledTexts], MarginModel],
        sample: LabelledTexts,
        score_if_unlabelled: float,
        shard_bytes: int = SHARD_BYTES,
    ) -> "TextClassifier":
        """Fit and calibrate a classifier. If ``sample`` has only one class, always predict that class."""
        classes = np.unique(sample.labels)
        if len(classes) < 2:
            return cls(
                None,
                constant=float(classes[0]) if len(classes) else score_if_unlabelled,
            )
        return cls(fit(sample), _fit_calibration(fit, sample), shard_bytes=shard_bytes)

    def score(self, text: Column | str = "text") -> Column:
        """Return the positive-class probability of the full text. Null is scored as an empty string."""
        if self.model is None:
            return lit(self.constant)
        return map_shards(text, self._probabilities, "double", self.shard_bytes)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.sigmoid(self.model.margins(texts)), pa.float64())
