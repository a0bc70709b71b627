"""Exponential smoothing with additive seasonality for large numbers of short series.

Each step depends on the previous result, which window functions cannot express. Each batch of
series is therefore converted to a matrix, and the recurrence is vectorised across its rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

_RESULT_SCHEMA = "id string, step int, value long, forecast double, level double"


def smooth(
    values: np.ma.MaskedArray, period: int, level_gain: float, season_gain: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast and updated level for each cell of ``values`` (one series per row).

    The first ``period`` steps initialise the level and seasonal components, and are NaN in both
    outputs. Each later forecast error updates both components; masked values leave them unchanged.
    """
    level = values[:, :period].mean(axis=1).filled()
    seasonal = (values[:, :period] - level[:, None]).filled(0)
    forecasts, levels = np.full((2, *values.shape), np.nan)
    for step in range(period, values.shape[1]):
        forecasts[:, step] = level + seasonal[:, step % period]
        error = (values[:, step] - forecasts[:, step]).filled(0)
        seasonal[:, step % period] += season_gain * error
        levels[:, step] = level = level + level_gain * error
    return forecasts, levels


def _to_masked_matrix(batch: pa.RecordBatch) -> np.ma.MaskedArray:
    """Build a matrix with one row per series, starting at its first step, with gaps masked."""
    row_idx = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["steps"]).to_numpy()
    )
    col_idx = (
        pc.list_flatten(batch["steps"]).to_numpy() - batch["first"].to_numpy()[row_idx]
    )
    matrix = np.ma.array(np.zeros((len(batch), col_idx.max() + 1), np.int64), mask=True)
    matrix[row_idx, col_idx] = pc.list_flatten(batch["values"]).to_numpy()
    return matrix


def seasonal_smoothing(
    points: DataFrame, period: int, level_gain: float, season_gain: float
) -> DataFrame:
    """Apply :func:`smooth` to series given as non-null ``(id, step, value)`` rows.

    Returns ``(id, step, value, forecast, level)`` for every step from a series' second period to
    its last point. ``value`` is null for steps missing from the input.
    """

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _to_masked_matrix(batch)
            forecasts, levels = smooth(values, period, level_gain, season_gain)
            first = batch["first"].to_numpy()[:, None]
            last = batch["last"].to_numpy()[:, None]
            steps = first + np.arange(values.shape[1], dtype=np.int32)
            output_mask = (steps >= first + period) & (steps <= last)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(output_mask.nonzero()[0]),
                    "step": steps[output_mask],
                    "value": values[output_mask],
                    "forecast": forecasts[output_mask],
                    "level": levels[output_mask],
                }
            )

    return (
        points.repartition("id")
        .groupBy("id")
        .agg(
            F.min("step").alias("first"),
            F.max("step").alias("last"),
            collect_list(struct("step", "value")).alias("points"),
        )
        .withColumns({"steps": col("points.step"), "values": col("points.value")})
        .drop("points")
        .mapInArrow(smooth_batches, _RESULT_SCHEMA)
    )
