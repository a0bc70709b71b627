"""Approximate nearest neighbours by cosine similarity, at a fixed cost per vector and round.

Each round compares vectors within two kinds of small candidate group:

- *runs*: consecutive vectors when sorted by a locality-sensitive hash (LSH) of their direction from
  the mean. Centring is needed because count vectors all point in similar directions;
- *neighbourhoods*: a vector's current nearest neighbours and its reverse neighbours. This is
  NN-Descent (Dong, Charikar and Li, 2011), and repeats only where a neighbour list has changed.

Each round hashes with a new seed, so its runs are independent of earlier ones. The search stops
when nearly all the top matches they find are already known. Reported similarities are always exact.

Vectors are sparse, unit-length ``(id, features, weights)`` rows with hashed features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    desc,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from rxtrends.session import broadcast_if_small, checkpointed

GROUP_SIZE = 128
FIRST_TABLES, LATER_TABLES = 16, 4
# Candidates kept per vector beyond the top k, to help reach closer neighbours in later rounds.
EXTRA_CANDIDATES = 8
# The search has converged once at most this fraction of a round's top LSH matches are new.
CONVERGENCE_THRESHOLD = 0.03

_SKETCH_WIDTH, _CODE_BITS = 512, 32
_ROWS_PER_TASK = 20_000
_VECTOR_COLUMNS = ("id", "features", "weights")
_MATCH_SCHEMA = "id string, neighbour string, similarity double"


def _to_coo_arrays(
    features: pa.Array, weights: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten sparse vectors into COO arrays of row indices, features and weights."""
    row_idx = np.repeat(
        np.arange(len(features)), pc.list_value_length(features).to_numpy()
    )
    return (
        row_idx,
        pc.list_flatten(features).to_numpy(),
        pc.list_flatten(weights).to_numpy(),
    )


def _compute_mean_sketch(vectors: DataFrame, n_vectors: int) -> np.ndarray:
    """Compute the mean vector, with features hashed into a fixed number of buckets."""
    entries = vectors.select(inline(arrays_zip("features", "weights")))
    mean = np.zeros(_SKETCH_WIDTH)
    for bucket, total in (
        entries.groupBy(pmod("features", _SKETCH_WIDTH)).sum("weights").collect()
    ):
        mean[bucket] = round(total / n_vectors, 9)
    return mean


@dataclass(frozen=True)
class _Matcher:
    """Finds the top ``keep`` matches for each vector within a group."""

    keep: int
    group_size: int
    comparisons: Accumulator | None

    def in_group(self, group: pa.Table) -> pa.Table:
        """Return each vector's top matches with a similarity above its ``floor``.

        Other matches cannot improve its neighbour list.
        """
        size = len(group)
        row_idx, features, weights = _to_coo_arrays(group["features"], group["weights"])
        unique_features, col_idx = np.unique(features, return_inverse=True)
        matrix = np.zeros((size, len(unique_features)))
        matrix[row_idx, col_idx] = weights
        similarity = matrix @ matrix.T
        np.fill_diagonal(similarity, -np.inf)
        if self.comparisons is not None:
            self.comparisons.add(size * (size - 1) // 2)
        top_idx = np.argsort(-similarity, axis=1)[:, : self.keep]
        thresholds = group["floor"].to_numpy()[:, None]
        row, rank = np.nonzero(
            np.take_along_axis(similarity, top_idx, axis=1) > thresholds
        )
        ids = {
            "id": group["id"].take(row),
            "neighbour": group["id"].take(top_idx[row, rank]),
        }
        return pa.table({**ids, "similarity": similarity[row, top_idx[row, rank]]})

    def in_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table_id in batch["table"].unique():
                rows = pa.table(batch.filter(pc.equal(batch["table"], table_id)))
                for run in np.array_split(
                    range(len(rows)), max(len(rows) // self.group_size, 1)
                ):
                    yield from self.in_group(rows.slice(run[0], len(run))).to_batches()


def _compute_lsh_codes(
    vectors: DataFrame, mean: np.ndarray, n_tables: int, seed: int
) -> DataFrame:
    """Return one row per vector and hash ``table``, with its random-hyperplane LSH ``code``."""

    @arrow_udf("array<long>")
    def hash_vectors(features: pa.Array, weights: pa.Array) -> pa.Array:
        planes = np.random.default_rng(seed).normal(
            size=(_SKETCH_WIDTH, n_tables * _CODE_BITS)
        )
        row_idx, hashes, values = _to_coo_arrays(features, weights)
        centred = np.tile(-mean, (len(features), 1))
        np.add.at(centred, (row_idx, hashes % _SKETCH_WIDTH), values)
        sign_bits = (centred @ planes > 0).reshape(-1, n_tables, _CODE_BITS)
        return pa.array(
            list(sign_bits @ (1 << np.arange(_CODE_BITS))), pa.list_(pa.int64())
        )

    hashed = checkpointed(
        vectors.withColumn("codes", hash_vectors("features", "weights"))
    )
    return hashed.select(*_VECTOR_COLUMNS, posexplode("codes").alias("table", "code"))


def _find_lsh_matches(hashed: DataFrame, n_rows: int, matcher: _Matcher) -> DataFrame:
    """Find matches within runs of vectors sorted by LSH code.

    Runs have a fixed length, so even a large set of identical vectors does not cause skew.
    """
    sort_keys = "table", "code", xxhash64("id", "table")
    return (
        hashed.repartitionByRange(ceil(n_rows / _ROWS_PER_TASK) or 1, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("floor", lit(-2.0))
        .mapInArrow(matcher.in_runs, _MATCH_SCHEMA)
    )


def _find_neighbourhood_matches(
    vectors: DataFrame, neighbours: DataFrame, last_round: int, matcher: _Matcher
) -> DataFrame:
    """Run one NN-Descent step over the neighbourhoods that changed in ``last_round``.

    A high-degree vector's reverse neighbours are salted into bands, and each band is compared with
    that vector's forward neighbours.
    """
    is_new = col("round") == last_round
    is_last_rank = col("rank") == matcher.keep
    states = neighbours.groupBy("id").agg(
        F.max(is_new).alias("has_changed"),
        coalesce(F.max(when(is_last_rank, col("similarity"))), lit(-2.0)).alias(
            "floor"
        ),
    )
    reverse_edges = (
        neighbours.select(col("neighbour").alias("centre"), "id", "round")
        .join(states.select(col("id").alias("centre"), "has_changed"), "centre")
        .where(is_new | col("has_changed"))
    )
    band_counts = reverse_edges.groupBy("centre").agg(
        F.ceil(F.count("*") / matcher.group_size).alias("n")
    )
    reverse_edges = checkpointed(
        reverse_edges.join(
            broadcast_if_small(band_counts.where("n > 1")), "centre", "left"
        ).select("centre", zeroifnull(pmod(xxhash64("id"), "n")).alias("band"), "id")
    )
    forward_edges = neighbours.select(
        col("id").alias("centre"), col("neighbour").alias("id")
    )
    members = reverse_edges.unionByName(
        reverse_edges.drop("id").distinct().join(forward_edges, "centre")
    )
    return (
        members.distinct()
        .join(checkpointed(vectors.join(states.select("id", "floor"), "id")), "id")
        .groupBy("centre", "band")
        .applyInArrow(lambda group: matcher.in_group(group), _MATCH_SCHEMA)
    )


def _select_top_matches(matches: DataFrame, top_n: int) -> DataFrame:
    """Keep each vector's ``top_n`` matches. Ties favour earlier rounds so the search converges."""
    rounded_similarity = F.round("similarity", 12)
    window = Window.partitionBy("id").orderBy(
        rounded_similarity.desc(), "round", "neighbour"
    )
    return checkpointed(
        matches.groupBy("id", "neighbour")
        .agg(
            F.max("similarity").alias("similarity"),
            F.min("round").alias("round"),
            F.max("in_run").alias("in_run"),
        )
        .withColumn("rank", row_number().over(window))
        .where(col("rank") <= top_n)
    )


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    group_size: int = GROUP_SIZE,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per vector, or all other vectors if fewer exist.

    Returns ``(id, rank, neighbour, similarity)``. The number of pairs compared is added to the
    ``comparisons`` accumulator, if provided.
    """
    vectors = checkpointed(vectors.select(*_VECTOR_COLUMNS))
    n_vectors = vectors.count()
    mean = _compute_mean_sketch(vectors, n_vectors)
    matcher = _Matcher(k + EXTRA_CANDIDATES, max(group_size, k + 1), comparisons)
    neighbours = None
    for round_idx in count():
        n_tables = LATER_TABLES if round_idx else FIRST_TABLES
        hashed = _compute_lsh_codes(vectors, mean, n_tables, seed=round_idx)
        matches = _find_lsh_matches(hashed, n_vectors * n_tables, matcher).withColumn(
            "in_run", lit(1)
        )
        if neighbours is not None:
            for candidates in (
                _find_neighbourhood_matches(
                    vectors, neighbours, round_idx - 1, matcher
                ),
                neighbours,
            ):
                matches = matches.unionByName(
                    candidates.drop("in_run"), allowMissingColumns=True
                )
        discovery_round = coalesce("round", lit(round_idx)) if round_idx else lit(0)
        neighbours = _select_top_matches(
            matches.withColumn("round", discovery_round), matcher.keep
        )

        top_k = neighbours.where(col("rank") <= k)
        new_lsh_match = when(col("round") == round_idx, col("in_run"))
        n_matches, n_lsh, n_new_lsh = top_k.agg(
            *map(F.count, ("*", "in_run", new_lsh_match))
        ).first()
        has_converged = (
            n_new_lsh <= CONVERGENCE_THRESHOLD * n_lsh or n_vectors <= group_size
        )
        if has_converged and n_matches == n_vectors * min(k, n_vectors - 1):
            break
    rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("similarity"), "neighbour")
    )
    return top_k.select("id", rank.alias("rank"), "neighbour", "similarity")
