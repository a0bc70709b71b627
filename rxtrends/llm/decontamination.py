"""Detect and remove benchmark contamination using one FM-index per shard of documents.

Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. A *window* is
an n-gram of ``window_words`` words from a benchmark item, or the whole item if it is shorter. Each
task indexes its documents shard by shard, runs a backward search for all windows, locates the
matches and merges them into spans. Documents are never shuffled.

The benchmark's size is computed before it is sent to the tasks. If it exceeds ``max_block_bytes``,
it is split into blocks of about that size, with one pass over the documents per block. Shard and
block sizes affect performance but not the result.
"""

import math
import re
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from rxtrends.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sorted_distinct,
)
from rxtrends.llm.fm_index import NO_SYMBOL, FmIndex
from rxtrends.llm.texts import (
    TokenizedTexts,
    map_shards,
    split_words,
    translate_bytes,
    sanitize_text,
)
from rxtrends.session import checkpointed

WINDOW_WORDS = 10
INDEX_SHARD_BYTES = 2 << 20
MAX_BLOCK_BYTES = 8 << 20

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALISATION_TABLE = bytes(
    b if _WORD_PATTERN.match(chr(b)) else ord(" ") for b in range(256)
).lower()

# Index symbols: a document terminator, which prevents cross-document matches, then the word ids.
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
# A passage holds a span's word offsets followed by its character offsets.
_OFFSET_FIELDS = ("start_word", "end_word", "start", "end")
_PASSAGES_TYPE = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _OFFSET_FIELDS)}>>"
)
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in _OFFSET_FIELDS])
)
_SEARCH_RESULT_TYPE = (
    f"struct<n_words: bigint, passages: {_PASSAGES_TYPE}, item_ids: array<string>>"
)


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(translate_bytes(texts, _NORMALISATION_TABLE))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(sorted_distinct(left.astype(np.int64) << 32 | right), 1 << 32)


class _WindowMatches(NamedTuple):
    """Window matches sorted by position. ``start`` and ``end`` are word offsets in the shard."""

    window: np.ndarray
    document: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def word_spans(self, words: TokenizedTexts) -> list[list[tuple[int, int]]]:
        """Return each document's matched word spans, merging overlapping or adjacent ones."""
        spans = [[] for _ in words.bounds[1:]]
        max_end = np.maximum.accumulate(self.end)
        is_start = np.ones(len(max_end), bool)
        is_start[1:] = (self.start[1:] > max_end[:-1]) | (np.diff(self.document) > 0)
        document = self.document[is_start]
        offsets = (
            np.stack([self.start[is_start], max_end[np.roll(is_start, -1)]])
            - words.bounds[document]
        )
        for row, start, end in zip(document.tolist(), *offsets.tolist(), strict=True):
            spans[row].append((start, end))
        return spans


def _to_character_spans(
    text: pa.Scalar, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    offsets = (
        [word.span() for word in _WORD_PATTERN.finditer(text.as_py())]
        if word_spans
        else []
    )
    return [(offsets[start][0], offsets[end - 1][1]) for start, end in word_spans]


def _build_passages(
    text: pa.Scalar, word_spans: list[tuple[int, int]]
) -> list[tuple[int, ...]]:
    span_pairs = zip(word_spans, _to_character_spans(text, word_spans), strict=True)
    return [(*word_span, *char_span) for word_span, char_span in span_pairs]


@dataclass(frozen=True)
class _Windows:
    """The distinct windows of a benchmark block, stored as rows of indices into ``vocabulary``."""

    vocabulary: pa.Array
    phrases: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> "_Windows":
        if window_words < 1:
            raise ValueError("A window needs at least one word")
        words = _words(block["text"].combine_chunks())
        n_words = np.diff(words.bounds)
        n_windows = np.maximum(n_words - window_words + 1, np.minimum(n_words, 1))
        row = offsets_to_parent_indices(lengths_to_offsets(n_windows))
        last_word_pos = concat_ranges(words.bounds[1:] - n_windows, n_windows)
        phrases = np.full((len(last_word_pos), window_words), NO_SYMBOL, np.int32)
        for offset in range(window_words):
            in_bounds = offset < n_words[row]
            phrases[in_bounds, -1 - offset] = words.ids[
                last_word_pos[in_bounds] - offset
            ]
        phrases, window = np.unique(phrases, axis=0, return_inverse=True)
        item_ids = block["item_id"].combine_chunks().dictionary_encode()
        window, items = _distinct_pairs(
            window.ravel(), item_ids.indices.to_numpy()[row]
        )
        item_bounds = lengths_to_offsets(np.bincount(window))
        return cls(words.vocabulary, phrases, item_ids.dictionary, items, item_bounds)

    def occurrences(self, words: TokenizedTexts) -> _WindowMatches:
        """Index a shard and find all matches, skipping windows with out-of-vocabulary words."""
        index = FmIndex(
            np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _END_OF_DOCUMENT)
        )
        shard_word_ids = pc.index_in(self.vocabulary, words.vocabulary)
        symbols = np.append(pc.add(shard_word_ids, _FIRST_WORD).fill_null(0), NO_SYMBOL)
        phrases = symbols.astype(np.int32)[self.phrases]
        candidates = np.flatnonzero(phrases.all(axis=1))
        matched_rows, positions = index.find(phrases[candidates])

        sort_order = np.argsort(positions)
        window = candidates[matched_rows[sort_order]]
        positions = positions[sort_order]
        document_offsets = words.bounds + np.arange(len(words.bounds))
        document = np.searchsorted(document_offsets, positions, "right") - 1
        start = positions - document
        length = (self.phrases[window] != NO_SYMBOL).sum(axis=1)
        return _WindowMatches(window, document, start, start + length)

    def findings(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        matches = self.occurrences(words)
        word_spans = matches.word_spans(words)
        document, window = _distinct_pairs(matches.document, matches.window)
        n_items = np.diff(self.item_bounds)[window]
        items = self.items[concat_ranges(self.item_bounds[window], n_items)]
        document, items = _distinct_pairs(np.repeat(document, n_items), items)
        item_bounds = lengths_to_offsets(np.bincount(document, minlength=len(texts)))
        return pa.StructArray.from_arrays(
            [
                np.diff(words.bounds),
                pa.array(map(_build_passages, texts, word_spans), _PASSAGES_ARROW_TYPE),
                pa.ListArray.from_arrays(item_bounds, self.item_ids.take(items)),
            ],
            ["n_words", "passages", "item_ids"],
        )

    def cut(self, texts: pa.Array) -> pa.Array:
        """Return each text with its matched spans removed, or null if it has no matches."""
        cleaned_texts = [None] * len(texts)
        rows = range(len(texts))
        while rows:
            words = _words(texts)
            word_spans = self.occurrences(words).word_spans(words)
            for row, text, spans in zip(rows, texts, word_spans, strict=True):
                if spans:
                    cleaned_texts[row] = _remove_spans(
                        text.as_py(), _to_character_spans(text, spans)
                    )
            rows = [row for row, spans in zip(rows, word_spans, strict=True) if spans]
            texts = pa.array([cleaned_texts[row] for row in rows], pa.string())
        return pa.array(cleaned_texts, pa.string())


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )


def _split_benchmark(benchmark: DataFrame, max_block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        [sanitize_text(name).alias(name) for name in ("item_id", "text")]
    )
    n_bytes = items.agg(
        F.sum(octet_length("item_id") + octet_length("text") + 1)
    ).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / max_block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), n_blocks)
    return [items.where(block_id == i).distinct() for i in range(n_blocks)]


def _merge_passages(left: Column, right: Column) -> Column:
    """Combine two arrays of disjoint passages, merging overlapping or adjacent ones."""

    def merge_or_append(acc: Column, passage: Column) -> Column:
        last = extended = try_element_at(acc, lit(-1))
        for end_field in ("end_word", "end"):
            extended = extended.withField(
                end_field, greatest(last[end_field], passage[end_field])
            )
        updated_acc = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        should_merge = passage["start_word"] <= last["end_word"]
        return when(should_merge, updated_acc).otherwise(array_append(acc, passage))

    merged = aggregate(
        array_sort(concat(left, right)), array().cast(_PASSAGES_TYPE), merge_or_append
    )
    return when(size(left) == 0, right).otherwise(merged)


def _search_benchmark_blocks(
    documents: DataFrame,
    text: str,
    blocks: list[DataFrame],
    window_words: int,
    shard_bytes: int,
) -> DataFrame:
    """Add ``n_words``, ``item_ids`` and ``spans`` (the matched passages, merged across blocks)."""
    result_df = documents.withColumns(
        {
            "spans": array().cast(_PASSAGES_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    for block_index, block in enumerate(blocks):
        windows = _Windows.of(block.toArrow(), window_words)
        matches = map_shards(text, windows.findings, _SEARCH_RESULT_TYPE, shard_bytes)
        result_df = (checkpointed(result_df) if block_index else result_df).withColumns(
            {
                "n_words": matches["n_words"],
                "spans": _merge_passages(col("spans"), matches["passages"]),
                "item_ids": sort_array(array_union("item_ids", matches["item_ids"])),
            }
        )
    return result_df


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = INDEX_SHARD_BYTES,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Annotate every document with the matches of ``benchmark(item_id, text)`` in its ``text``.

    Adds or replaces these columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``word_spans`` and ``spans``: the merged matches as zero-based ``[start, end)`` word and
      character offsets;
    - ``item_ids``: the ids of the matched benchmark items, as sorted, distinct strings.

    A null or empty document or item text has no words. Items that share an id count as one item,
    and a null id is treated as ``""``. Duplicate documents each keep their row, and an empty
    benchmark matches nothing. A document larger than ``shard_bytes`` is indexed without splitting.
    """

    def project_spans(start_field: str, end_field: str) -> Column:
        return transform(
            "spans", lambda passage: struct(passage[start_field], passage[end_field])
        )

    blocks = _split_benchmark(benchmark, max_block_bytes)
    annotated_df = _search_benchmark_blocks(
        documents, "text", blocks, window_words, shard_bytes
    ).withColumns(
        {
            "word_spans": project_spans("start_word", "end_word").cast(_SPANS_TYPE),
            "spans": project_spans("start", "end").cast(_SPANS_TYPE),
        }
    )
    n_hit = aggregate(
        "word_spans", lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]
    )
    return annotated_df.withColumn("n_hit", n_hit)


def _apply_cleaned_text(df: DataFrame, cleaned_text: Column) -> DataFrame:
    """Update ``text`` and ``n_chars`` in the ``row`` struct where ``cleaned_text`` is not null."""
    row = col("row")
    for name, value in {
        "text": cleaned_text,
        "n_chars": F.length(cleaned_text),
    }.items():
        if name in df.schema["row"].dataType.names:
            row = row.withField(name, coalesce(value, col("row")[name]))
    return df.select(row.alias("row"))


def _remove_spans_iteratively(
    df: DataFrame, blocks: list[DataFrame], window_words: int, shard_bytes: int
) -> DataFrame:
    """Remove matched spans repeatedly until no matches remain.

    Each pass searches all blocks first, since removing one block's match could hide part of
    another's.
    """

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, passages: pa.Array) -> pa.Array:
        spans = (
            [(p["start"], p["end"]) for p in doc_passages]
            for doc_passages in passages.to_pylist()
        )
        return pa.array(map(_remove_spans, texts.to_pylist(), spans), pa.string())

    clean_dfs = []
    while True:
        annotated_df = checkpointed(
            _search_benchmark_blocks(df, "row.text", blocks, window_words, shard_bytes)
        )
        clean_dfs.append(annotated_df.where(size("spans") == 0).select("row"))
        contaminated_df = annotated_df.where(size("spans") > 0)
        if contaminated_df.isEmpty():
            return reduce(DataFrame.unionByName, clean_dfs)
        df = _apply_cleaned_text(
            contaminated_df, remove_spans_udf(sanitize_text("row.text"), "spans")
        )


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = INDEX_SHARD_BYTES,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans detected by :func:`find_contamination` from each document's ``text``.

    Removing a span can create a new match from the text on either side, so modified texts are
    searched again until no window matches: within the task for a single-block benchmark, otherwise
    in additional jobs. Their ``n_chars`` is updated if that column exists. No rows are dropped, and
    rows with clean or null text are unchanged.
    """
    df = documents.select(struct("*").alias("row"))
    blocks = _split_benchmark(benchmark, max_block_bytes)
    if len(blocks) > 1:
        return _remove_spans_iteratively(df, blocks, window_words, shard_bytes).select(
            "row.*"
        )
    remove_matches = _Windows.of(blocks[0].toArrow(), window_words).cut
    return _apply_cleaned_text(
        df, map_shards("row.text", remove_matches, "string", shard_bytes)
    ).select("row.*")
