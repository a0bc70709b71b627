"""Binary segmentation for detecting level shifts in short integer series.

Splitting is vectorised across a batch of series using floating-point prefix sums. Exact fractions
are used only when rounding error could affect the choice of split or the threshold comparison.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, coalesce, lit, struct, zip_with

# Conservative bound on the rounding error of a prefix sum, relative to the sum of absolute values.
_ROUNDING_TOLERANCE = 1e-12


def _find_exact_split(
    values: list[int], start: int, end: int, splits: list[int], min_gain: Fraction
) -> int:
    """Return the best of ``splits`` (earliest on ties), or 0 if its gain is insufficient."""

    def score_segment(lo: int, hi: int) -> Fraction:
        return Fraction(sum(values[lo:hi]) ** 2, hi - lo)

    scores = {
        split: score_segment(start, split) + score_segment(split, end)
        for split in splits
    }
    best_split = max(scores, key=scores.get)
    threshold = min_gain * (
        sum(value * value for value in values) - score_segment(0, len(values))
    )
    return (
        best_split if scores[best_split] - score_segment(start, end) > threshold else 0
    )


def find_segment_starts(
    series: np.ndarray, min_points: int, min_gain: Fraction
) -> np.ndarray:
    """Return a boolean mask of segment starts for a matrix with one series per row.

    Each segment is split at the earliest point that minimises its sum of squared deviations and
    leaves at least ``min_points`` on each side. The split is accepted only if the reduction exceeds
    ``min_gain`` times the whole series' sum of squared deviations.
    """
    values = series.astype(float)
    length = series.shape[1]
    cumsum = np.pad(values.cumsum(axis=1), [(0, 0), (1, 0)])
    # Gains are compared as square roots, whose rounding errors are linear in the values.
    threshold = np.sqrt(float(min_gain) * length * values.var(axis=1))
    tolerance = _ROUNDING_TOLERANCE * np.abs(values).sum(axis=1)
    is_start = np.zeros(series.shape, bool)
    is_start[:, 0] = True

    row = np.flatnonzero((series != series[:, :1]).any(axis=1))
    start, end = np.zeros_like(row), np.full_like(row, length)
    while len(row):
        left_size = np.arange(length + 1) - start[:, None]
        size = (end - start)[:, None]
        prefix_sum = cumsum[row, start][:, None]
        segment_sum = (cumsum[row, end] - cumsum[row, start])[:, None]
        deviation = np.abs(cumsum[row] - prefix_sum - left_size * segment_sum / size)
        gain = deviation * np.sqrt(size / np.maximum(left_size * (size - left_size), 1))
        gain[np.minimum(left_size, size - left_size) < min_points] = -np.inf

        best_gain = gain.max(axis=1)
        is_candidate = (
            gain >= (np.maximum(best_gain, threshold[row]) - tolerance[row])[:, None]
        )
        split = np.where(is_candidate.any(axis=1), gain.argmax(axis=1), 0)
        is_ambiguous = (is_candidate.sum(axis=1) > 1) | (
            np.abs(best_gain - threshold[row]) <= tolerance[row]
        )
        for i in np.flatnonzero(is_ambiguous & (split > 0)):
            row_values = series[row[i]].tolist()
            candidates = np.flatnonzero(is_candidate[i]).tolist()
            split[i] = _find_exact_split(
                row_values, int(start[i]), int(end[i]), candidates, min_gain
            )

        row, start, end, split = (
            array[split > 0] for array in (row, start, end, split)
        )
        is_start[row, split] = True
        row, start, end = (
            np.tile(row, 2),
            np.append(start, split),
            np.append(split, end),
        )
    return is_start


def segment_series(series_col: str, min_points: int, min_gain: Fraction) -> Column:
    """Return ``(start, points, mean)`` per segment of an array column. Array lengths must match."""

    @arrow_udf("array<int>")
    def find_starts(arrays: pa.Array) -> pa.Array:
        matrix = arrays.flatten().to_numpy().reshape(len(arrays), -1)
        row, start = np.nonzero(find_segment_starts(matrix, min_points, min_gain))
        offsets = np.searchsorted(row, np.arange(len(arrays) + 1))
        return pa.ListArray.from_arrays(offsets, start.astype(np.int32))

    def summarise_segment(start: Column, next_start: Column) -> Column:
        n_points = coalesce(next_start, F.size(series_col)) - start
        values = F.slice(series_col, start + 1, n_points)
        total = aggregate(values, lit(0).cast("decimal(38, 0)"), lambda acc, x: acc + x)
        mean = total.cast("double") / n_points
        return struct(
            start.alias("start"), n_points.alias("points"), mean.alias("mean")
        )

    starts = find_starts(series_col)
    return zip_with(starts, F.slice(starts, 2, F.size(series_col)), summarise_segment)
