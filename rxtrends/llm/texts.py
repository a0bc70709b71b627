"""Utilities to pass text from Spark to NumPy in size-bounded shards and split it into words."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from rxtrends.llm.arrays import lengths_to_offsets, is_run_start

SHARD_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def compute_shard_slices(
    texts: pa.Array, shard_bytes: int = SHARD_BYTES
) -> list[slice]:
    """Return slices that group consecutive texts into shards of about ``shard_bytes``.

    Texts are never split, so a shard can exceed the target by less than the size of its last text.
    """
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    shard_starts = np.flatnonzero(is_run_start(byte_offsets // shard_bytes)).tolist()
    return [slice(start, end) for start, end in pairwise([*shard_starts, len(texts)])]


def iter_shards(
    batches: Iterable[pa.Array], shard_bytes: int = SHARD_BYTES
) -> Iterator[pa.Array]:
    """Split each batch of texts into shards using :func:`compute_shard_slices`."""
    for texts in batches:
        for shard_slice in compute_shard_slices(texts, shard_bytes):
            yield texts[shard_slice]


def map_shards(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Apply ``func`` to a text column in an Arrow UDF, one shard of whole texts at a time.

    Only the text column leaves the JVM, and worker memory scales with shard size rather than
    partition size.
    """

    @arrow_udf(result_type)
    def apply_to_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_shards(batches, shard_bytes))

    return apply_to_shards(sanitize_text(text))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Replace ASCII characters in each text using a ``bytes.translate`` table."""
    data, offsets = get_utf8_buffers(texts)
    translated = pa.py_buffer(data.tobytes().translate(table))
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), translated
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` has the word IDs ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode the words.

    This lets callers run expensive operations once per distinct word.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if not is_nonempty.all():
        words = words.filter(is_nonempty)
        offsets -= np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
