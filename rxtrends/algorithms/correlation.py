"""Pairwise lagged correlations, computed by block matrix multiplication.

Series are hash-partitioned into blocks, and each task multiplies a block of leaders by a block of
followers. Series are shuffled once per block instead of once per pair, and no task holds more than
two blocks.
"""

from collections.abc import Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

BLOCK_SIZE = 128

_RESULT_SCHEMA = (
    "leader string, follower string, lag int, pairs int, correlation double"
)
# Decimal places used to compare correlations, and the columns that break ties.
_DIGITS, _TIES = 12, ("follower", "lag")

Alignments = Mapping[int, Sequence[tuple[int, int]]]


def _standardise_rows(values: np.ndarray) -> np.ndarray:
    """Centre rows and scale them to unit norm. Constant rows, detected exactly, become NaN."""
    if not values.shape[1]:
        return np.full((len(values), 1), np.nan)
    shifted = values - values[:, :1]
    centred = shifted - shifted.mean(axis=1, keepdims=True)
    norm = np.linalg.norm(centred, axis=1, keepdims=True)
    return centred / np.where(norm > 0, norm, np.nan)


def _select_top_followers(pairs: pa.Table, top_n: int) -> pa.Table:
    """Return the ``top_n`` followers per leader, keeping only the best lag for each pair."""
    pdf = pairs.drop_null().to_pandas()
    sorted_pdf = pdf.assign(order=-pdf.correlation.round(_DIGITS)).sort_values(
        ["order", *_TIES]
    )
    top_pdf = (
        sorted_pdf.drop_duplicates(["leader", "follower"]).groupby("leader").head(top_n)
    )
    return pa.Table.from_pandas(top_pdf, pairs.schema, preserve_index=False)


def _correlate_tile(tile: pa.Table, alignments: Alignments) -> pa.Table:
    """Correlate the leader series in block ``row`` with the follower series in block ``col``."""
    values = np.stack(tile["series"].to_numpy())
    block = tile["block"].to_numpy()
    leaders = np.flatnonzero(block == tile["row"].to_numpy())
    followers = np.flatnonzero(block == tile["col"].to_numpy())
    leader_idx, follower_idx = np.nonzero(leaders[:, None] != followers)
    lag_tables = []
    for lag, positions in alignments.items():
        leader_pos, follower_pos = np.array(positions, dtype=int).reshape(-1, 2).T
        leader_values = _standardise_rows(values[leaders][:, leader_pos])
        follower_values = _standardise_rows(values[followers][:, follower_pos])
        correlations = (leader_values @ follower_values.T)[
            leader_idx, follower_idx
        ].clip(-1, 1)
        columns = {
            "leader": tile["id"].take(leaders[leader_idx]),
            "follower": tile["id"].take(followers[follower_idx]),
            "lag": np.full(len(leader_idx), lag, np.int32),
            "pairs": np.full(len(leader_idx), len(positions), np.int32),
            "correlation": pa.array(correlations, mask=np.isnan(correlations)),
        }
        lag_tables.append(pa.table(columns))
    return pa.concat_tables(lag_tables)


def _group_into_tiles(series: DataFrame, block_size: int) -> GroupedData:
    n_blocks = max(ceil(series.count() / block_size), 1)
    block = col("block")
    other_block = col("other")
    leader_tile = struct(block.alias("row"), other_block.alias("col"))
    follower_tile = struct(other_block.alias("row"), block.alias("col"))
    tiles = array_distinct(array(leader_tile, follower_tile))
    return (
        series.withColumn("block", pmod(F.hash("id"), lit(n_blocks)))
        .withColumn("other", explode(sequence(lit(0), lit(n_blocks - 1))))
        .select("id", "series", "block", inline(tiles))
        .repartition(n_blocks * n_blocks, "row", "col")
        .groupBy("row", "col")
    )


def lagged_correlations(
    series: DataFrame, alignments: Alignments, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute lagged correlations between all pairs of distinct ``(id, series)`` rows.

    Returns ``(leader, follower, lag, pairs, correlation)``. ``alignments`` maps each lag to its
    (leader position, follower position) pairs. The Pearson correlation is null if either side is
    constant. ``series`` is read twice.
    """
    tiles = _group_into_tiles(series, block_size)
    return tiles.applyInArrow(
        lambda tile: _correlate_tile(tile, alignments), _RESULT_SCHEMA
    )


def top_lagged_correlations(
    series: DataFrame, alignments: Alignments, top_n: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each leader's ``top_n`` followers by :func:`lagged_correlations`, with a ``rank``.

    Each follower appears once, at its best lag. Tiles emit only their local top results, so the
    full set of pairs is never written out. Ties are broken by smaller follower, then shorter lag.
    """
    candidates = _group_into_tiles(series, block_size).applyInArrow(
        lambda tile: _select_top_followers(_correlate_tile(tile, alignments), top_n),
        _RESULT_SCHEMA,
    )
    window = Window.partitionBy("leader").orderBy(
        F.round("correlation", _DIGITS).desc(), *_TIES
    )
    return candidates.withColumn("rank", row_number().over(window)).where(
        col("rank") <= top_n
    )
