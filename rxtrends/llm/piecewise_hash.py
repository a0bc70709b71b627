"""Context-triggered piecewise hashing (Kornblum, 2006): fuzzy hashes robust to local edits.

The input is split into chunks wherever a rolling hash of the last seven bytes is a multiple of the
*block size*, and each chunk contributes one character to a signature. Boundaries depend only on the
preceding bytes, so an edit changes only the characters of the affected chunks.

Fingerprints have the format ``block size:signature:signature at twice the block size``. They are
compared by the edit distance between their signatures at a shared block size, if there is one.
"""

import string
import zlib
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rxtrends.llm.texts import map_shards

WINDOW_BYTES = 7
MIN_PIECES, MAX_PIECES = 48, 512
# Require a common substring of this length to filter out chance matches between signatures.
MIN_COMMON_SUBSTRING_LENGTH = 7

_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def rolling_hashes(data: bytes) -> np.ndarray:
    """Return a 32-bit hash of the window ending at each byte, read as a base-256 integer."""
    windows = np.ndarray(len(data), "<u8", bytes(7) + data, strides=(1,)) >> 8 * (
        8 - WINDOW_BYTES
    )
    mixed = windows * _HASH_MULTIPLIER
    return ((mixed ^ mixed >> 32) * _HASH_MULTIPLIER >> 32).astype(np.uint32)


def _compute_signature(data: bytes, hashes: np.ndarray, block_size: int) -> str:
    """Hash each chunk to one character, collapsing consecutive duplicate chunks.

    Repetitive text can trigger far more boundaries than its length suggests. The last chunk then
    holds all remaining bytes, so the signature stays short and still covers the whole input.
    """
    ends = np.flatnonzero(hashes[:-1] & (block_size - 1) == 0)[: MAX_PIECES - 1] + 1
    chunks = (
        data[start:end] for start, end in pairwise([0, *ends.tolist(), len(data)])
    )
    return "".join(
        _BASE64_ALPHABET[zlib.crc32(chunk) % 64]
        for chunk, _ in groupby(chunks)
        if chunk
    )


def fingerprint_of(data: bytes) -> str:
    """Fingerprint at the largest power-of-two block size giving ``MIN_PIECES`` chunks, or at 1."""
    hashes = rolling_hashes(data)
    block_size = 1 << (len(data) // MIN_PIECES).bit_length()
    coarse, fine = (
        _compute_signature(data, hashes, size) for size in (2 * block_size, block_size)
    )
    while len(fine) < MIN_PIECES and block_size > 1:
        block_size //= 2
        coarse = fine
        fine = _compute_signature(data, hashes, block_size)
    return f"{block_size}:{fine}:{coarse}"


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance using the bit-parallel algorithm (Myers, 1999)."""
    char_masks = {}
    for index, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    mask = (1 << len(left)) - 1
    v_pos, v_neg = mask, 0
    for char in right:
        matches = char_masks.get(char, 0) | v_neg
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        v_pos = ((v_pos & diag_zero) << 1 | ~(diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def _signature_similarity(left: str, right: str) -> float:
    min_length = min(MIN_COMMON_SUBSTRING_LENGTH, 1 + min(len(left), len(right)) // 6)
    if not any(
        left[i : i + min_length] in right for i in range(len(left) - min_length + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / max(len(left), len(right))


def _parse_fingerprint(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def compare_fingerprints(left: str, right: str) -> float:
    """Return 1 minus the normalised edit distance at the smallest shared block size."""
    if left == right:
        return 1.0
    left_sigs = _parse_fingerprint(left)
    right_sigs = _parse_fingerprint(right)
    block_size = min(left_sigs.keys() & right_sigs.keys(), default=None)
    return (
        _signature_similarity(left_sigs[block_size], right_sigs[block_size])
        if block_size
        else 0.0
    )


def piecewise_hash(text: Column | str) -> Column:
    """Fingerprint the full text's UTF-8 bytes. Null is treated as empty and gives ``1::``.

    The result depends only on the text, so identical texts and duplicate rows share a fingerprint.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(fingerprint_of, texts.cast(pa.large_binary()).to_pylist()), pa.string()
        )

    return map_shards(text, compute_fingerprints, "string")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints in [0, 1], or null if either is null.

    Identical fingerprints score 1. Unrelated texts score 0, as do texts whose block sizes differ by
    more than a factor of two.
    """

    @arrow_udf("double")
    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist(), strict=True)
        return pa.array(
            [None if None in p else compare_fingerprints(*p) for p in pairs],
            pa.float64(),
        )

    return compare(left, right)
