"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and pivot filtering.

A *pivot* is a fixed reference fingerprint. By the triangle inequality, the difference between two
fingerprints' distances to any pivot is a lower bound on their Hamming distance. Each task computes
the distances to all pivots, prunes pairs whose lower bound exceeds the threshold, and computes the
exact Hamming distance only for the remaining candidates.

Pivot distances do not provide a partition key, so the distinct fingerprints are first assigned to
*buckets*. If the bits are split into ``max_distance + 1`` bands, two near duplicates must match on
at least one whole band, and each bucket holds the fingerprints that match on one band. A bucket
that is oversized, due to corpus size or skew from many near duplicates, is split recursively on the
bits that still vary within it. No matching pair is missed, and every bucket has a bounded size.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    bit_and,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

from rxtrends.algorithms.components import connected_components
from rxtrends.llm.arrays import is_run_start
from rxtrends.llm.texts import map_shards
from rxtrends.session import broadcast_if_small, checkpointed

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
N_PIVOTS = 32
MAX_BUCKET_SIZE = 2048

_HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_BUCKET_KEYS = ["mask", "bits"]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint as the bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Text shorter than a shingle is
    treated as one shingle. Null text and text without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_shards(text, compute_fingerprints, "long")


def pivot_table(fingerprints: np.ndarray, n_pivots: int = N_PIVOTS) -> np.ndarray:
    """Return the Hamming distance from each unsigned fingerprint (rows) to each pivot (columns)."""
    pivots = np.array(
        [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(n_pivots)], np.uint64
    )
    return np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)


def generate_candidate_pairs(
    bucket_ids: np.ndarray, distances: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that share a bucket and pass the pivot filter.

    Rows are sorted by distance to the first pivot, so pairs it would prune are never generated.
    """
    sort_keys = bucket_ids * 256 + distances[:, 0]
    order = np.argsort(sort_keys, kind="stable")
    sort_keys = sort_keys[order]
    distances = distances[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    rows, offset = np.arange(len(order)), 1
    while len(rows := rows[rows + offset < window_ends[rows]]):
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        yield order[candidates], order[candidates + offset]
        offset += 1


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place, compressing paths to each set's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(bucket_ids, fingerprints)`` for whole buckets. Input must be sorted by bucket."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        bucket_ids = np.cumsum(is_run_start(buffer[0]) | is_run_start(buffer[1]))
        is_complete = bucket_ids < bucket_ids.max(initial=0)
        yield bucket_ids[is_complete], buffer[2, is_complete]
        buffer = buffer[:, ~is_complete]
    yield np.zeros(buffer.shape[1], np.int64), buffer[2]


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int, n_pivots: int
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the smallest in its local component, at most one edge per row."""
    for bucket_ids, fingerprints in _rebatch_by_bucket(batches):
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        bits = fingerprints.view(np.uint64)
        for left, right in generate_candidate_pairs(
            bucket_ids, pivot_table(bits, n_pivots), max_distance
        ):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            _union_sets(roots, nodes[left[is_match]], nodes[right[is_match]])
        has_parent = roots != np.arange(len(roots))
        yield pa.record_batch(
            [distinct[has_parent], distinct[roots[has_parent]]], ["node", "parent"]
        )


def _split_mask(mask: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_bands`` masks."""
    one = lit(1).cast("long")
    zero = lit(0).cast("long")
    single_bit_masks = transform(
        sequence(lit(0), lit(63)), lambda pos: call_function("shiftleft", one, pos)
    )
    return aggregate(
        F.filter(single_bit_masks, lambda bit: mask.bitwiseAND(bit) != 0),
        array_repeat(zero, n_bands),
        lambda masks, bit: array_append(
            F.slice(masks, 2, n_bands), masks[0].bitwiseOR(bit)
        ),
    )


def _explode_by_masks(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select(explode(masks).alias("mask"), "fingerprint")
    bits = col("fingerprint").bitwiseAND(col("mask"))
    return exploded.select("mask", bits.alias("bits"), "fingerprint")


def _assign_buckets(
    fingerprints: DataFrame, n_bands: int, max_cell_size: int
) -> DataFrame:
    """Return ``(mask, bits, fingerprint)`` bucket assignments, with ``bits = fingerprint & mask``."""
    initial_masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    signed_masks = np.array(initial_masks, np.uint64).view(np.int64).tolist()
    bucketed = _explode_by_masks(fingerprints, lit(signed_masks).cast("array<long>"))
    shared_mask = bitwise_not("free")
    refined_masks = transform(
        _split_mask(col("free"), n_bands), lambda m: m.bitwiseOR(shared_mask)
    )
    finalised = []
    while True:
        bucket_stats = bucketed.groupBy(*_BUCKET_KEYS).agg(
            count("*").alias("size"),
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("free"),
        )
        # A bucket larger than 2 ** n_bands has enough varying bits to give each band at least one.
        oversized = bucket_stats.where(col("size") > max(max_cell_size, 2**n_bands))
        oversized = broadcast_if_small(
            oversized.select(*_BUCKET_KEYS, refined_masks.alias("masks"))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalised, bucketed)
        finalised.append(bucketed.join(oversized, _BUCKET_KEYS, "left_anti"))
        bucketed = checkpointed(
            _explode_by_masks(
                bucketed.join(oversized, _BUCKET_KEYS), col("masks")
            ).distinct()
        )


def find_connected_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_pivots: int = N_PIVOTS,
    max_cell_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``(fingerprint, root)`` for each fingerprint transitively connected to a smaller one.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``, and
    ``root`` is the smallest fingerprint in the component. ``n_pivots`` and ``max_cell_size`` (the
    bucket size limit) affect performance but not the result.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must lie between 0 and 15")
    distinct = checkpointed(fingerprints.select("fingerprint").dropna().distinct())
    edges = (
        _assign_buckets(distinct, max_distance + 1, max_cell_size)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS, "fingerprint")
        .mapInArrow(
            partial(_link_within_buckets, max_distance=max_distance, n_pivots=n_pivots),
            "node long, parent long",
        )
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _with_component_roots(df: DataFrame, max_distance: int) -> DataFrame:
    """Add the component ``root`` of each ``fingerprint``. Intended for narrow DataFrames.

    Both sides of the join are checkpointed first so that Spark can split skewed join keys.
    """
    df = checkpointed(df)
    joined = df.join(find_connected_components(df, max_distance), "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, component_size)`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own.
    Null and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved and counted separately. Rows with a null ID are also matched, but ``component_id`` is
    null only if all IDs in the component are. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = checkpointed(_with_component_roots(fingerprints, max_distance))
    components = fingerprints.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("component_size")
    )
    joined = fingerprints.join(checkpointed(components), "root")
    return joined.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by text
    hash, then arbitrarily.
    """
    dedup_key = struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    ).alias("identity")
    fingerprints = documents.select(
        dedup_key, simhash("text", shingle_words).alias("fingerprint")
    )
    keys_to_keep = (
        _with_component_roots(fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("identity").alias("identity"))
    )
    distinct = documents.select(dedup_key, struct("*").alias("row")).dropDuplicates(
        ["identity"]
    )
    return distinct.join(keys_to_keep, "identity", "left_semi").select("row.*")
