"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A *profile* lists the top n-grams of a text or language in descending order of frequency. The
*out-of-place distance* sums the rank differences between a text profile and a language profile,
with the maximum penalty for missing n-grams. The language with the smallest distance is predicted.

N-grams are sequences of up to four bytes of lower-cased letters, with a space around each word.
Each is encoded as a big-endian integer, so frequency ties are broken in favour of shorter n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc,
    floor,
    lit,
    log2,
    row_number,
)

from rxtrends.llm.arrays import lengths_to_offsets, concat_ranges, is_run_start
from rxtrends.llm.texts import (
    map_shards,
    iter_shards,
    translate_bytes,
    get_utf8_buffers,
    sanitize_text,
)
from rxtrends.session import checkpointed

LONGEST_NGRAM = 4
LANGUAGE_PROFILE_SIZE = 3000
TEXT_PROFILE_SIZE = 400
MAX_LANGUAGES = 2000
UNDETERMINED = "und"

# Process texts in blocks to limit the n-gram counts to a few megabytes of memory.
_BLOCK_BYTES = 1 << 17

_SPACE = ord(" ")
_ASCII_NORMALISATION_TABLE = bytes(
    ord(chr(byte).lower()) if chr(byte).isalpha() else _SPACE for byte in range(128)
) + bytes(range(128, 256))
_COUNT_SCHEMA = pa.schema(
    [("lang", pa.string()), ("ngram", pa.int64()), ("count", pa.int64())]
)


class _NgramCounts(NamedTuple):
    """Distinct n-grams and their counts. Segment ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    ngrams: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def _offsets_after_filter(bounds: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return bounds - np.searchsorted(np.flatnonzero(~mask), bounds)


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lower-case texts and replace non-letters with spaces.

    ASCII is handled by a lookup table, so the expensive regex sees fewer texts and far fewer matches.
    """
    normalised = translate_bytes(texts, _ASCII_NORMALISATION_TABLE)
    is_non_ascii = pc.invert(pc.string_is_ascii(normalised))
    non_ascii_texts = pc.replace_substring_regex(
        normalised.filter(is_non_ascii), r"[^\pL ]+", " "
    )
    return pc.replace_with_mask(
        normalised, is_non_ascii, pc.utf8_lower(non_ascii_texts)
    )


def _to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of normalised texts, with single spaces around each word."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, bounds = get_utf8_buffers(
        pc.binary_join_element_wise(space, texts, space, empty)
    )
    mask = is_run_start(data) | (data != _SPACE)
    mask[bounds[:-1]] = True
    return data[mask], _offsets_after_filter(bounds, mask)


def _extract_longest_ngrams(text_bytes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the longest n-gram starting at each byte, zero-padded at the end of each text."""
    ngrams = text_bytes.astype(np.uint32)
    next_bytes = text_bytes
    for _ in range(1, LONGEST_NGRAM):
        next_bytes = np.roll(next_bytes, -1)
        next_bytes[bounds[1:] - 1] = 0
        ngrams <<= 8
        ngrams |= next_bytes
    return ngrams


def _counted(ngrams: np.ndarray, bounds: np.ndarray) -> Iterator[_NgramCounts]:
    """Yield per-segment counts for each n-gram length, from :func:`_extract_longest_ngrams` output.

    Only the longest n-grams are sorted, in place. Shorter n-grams are their prefixes, so they are
    already in order.
    """
    for start, end in pairwise(bounds.tolist()):
        ngrams[start:end].sort()
    total, positions = len(ngrams), None
    for _ in range(LONGEST_NGRAM):
        is_first = is_run_start(ngrams)
        is_first[bounds[:-1]] = True
        run_starts = np.flatnonzero(is_first)
        ngrams = ngrams[run_starts]
        bounds = np.searchsorted(run_starts, bounds)
        positions = run_starts if positions is None else positions[run_starts]
        counts = np.diff(positions, append=total)
        is_complete = (ngrams & 0xFF) != 0
        yield _NgramCounts(
            ngrams[is_complete],
            counts[is_complete],
            _offsets_after_filter(bounds, is_complete),
        )
        ngrams >>= 8


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in iter_shards(
                [batch["text"].filter(pc.equal(batch["lang"], language))]
            ):
                longest = _extract_longest_ngrams(
                    *_to_padded_bytes(_normalise_texts(texts))
                )
                for ngrams, counts, _ in _counted(
                    longest, lengths_to_offsets([len(longest)])
                ):
                    columns = [
                        pa.repeat(language, len(ngrams)),
                        ngrams.astype(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, schema=_COUNT_SCHEMA)


def _build_text_profiles(
    text_bytes: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text profiles, of up to ``size`` n-grams each, and their lengths."""
    keys_by_length = []
    for ngrams, counts, offsets in _counted(
        _extract_longest_ngrams(text_bytes, bounds), bounds
    ):
        sort_keys = -counts << 32 | ngrams
        keys_by_length.append(
            [sort_keys[start:end] for start, end in pairwise(offsets.tolist())]
        )
    keys_by_text = map(np.concatenate, zip(*keys_by_length, strict=True))
    profiles = [
        np.sort(sort_keys)[:size].astype(np.uint32) for sort_keys in keys_by_text
    ]
    return np.concatenate(profiles), np.array([len(profile) for profile in profiles])


def build_language_profiles(
    labelled_df: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> DataFrame:
    """Return ``(lang, ngram, rank)`` for the top ``size`` n-grams per language, ranked from 0.

    Uses the full ``text`` of every row with a non-null ``lang``, including duplicates. Counts are
    pre-aggregated before the shuffle. A histogram of the counts gives a minimum frequency per
    language, so ranking does not move all of a language's n-grams into one partition.
    """
    counts_df = checkpointed(
        labelled_df.where(col("lang").isNotNull())
        .select(
            sanitize_text("lang").alias("lang"), sanitize_text("text").alias("text")
        )
        .mapInArrow(_count_ngrams_by_language, "lang string, ngram long, count long")
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    histogram_df = counts_df.groupBy("lang", floor(8 * log2("count"))).agg(
        F.min("count").alias("least"), count("*").alias("ngrams")
    )
    lang_window = Window.partitionBy("lang")
    n_more_frequent = F.sum("ngrams").over(lang_window.orderBy(desc("least"))) - col(
        "ngrams"
    )
    thresholds = (
        histogram_df.withColumn("ahead", n_more_frequent)
        .where(col("ahead") < size)
        .groupBy("lang")
        .agg(F.min("least"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    threshold_map = create_map(*(lit(value) for row in thresholds for value in row))
    rank = row_number().over(lang_window.orderBy(desc("count"), "ngram"))
    return (
        counts_df.where(
            col("count") >= threshold_map.cast("map<string, long>")[col("lang")]
        )
        .withColumn("rank", rank)
        .where(col("rank") <= size)
        .select("lang", "ngram", (col("rank") - 1).alias("rank"))
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier that stores each profile as indices into shared, sorted ``ngrams``."""

    languages: list[str]
    ngrams: np.ndarray
    profiles: list[np.ndarray]
    penalty: int
    text_profile_size: int

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` columns, keeping all rows.

        The score is ``1 - best_distance / second_best_distance``, using the maximum possible
        distance if there is no second language. Ties resolve to the first language in order, with
        score 0. Null texts and texts without letters get ``und`` with score 0, as do all texts if
        the model has no languages.
        """
        prediction = map_shards(
            "text", self._predictions, "struct<lang_pred: string, score: double>"
        )
        return documents.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def _positions(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's index in ``self.ngrams``, or ``len(self.ngrams)`` if missing."""
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = np.searchsorted(self.ngrams, distinct)
        indices[self.ngrams.take(indices, mode="clip") != distinct] = len(self.ngrams)
        return indices.take(encoded.indices.to_numpy())

    def _distances(
        self, text_bytes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the texts' out-of-place distances to each language, normalised to [0, 1]."""
        ngrams, sizes = _build_text_profiles(text_bytes, bounds, self.text_profile_size)
        starts = lengths_to_offsets(sizes)[:-1]
        text_ranks = concat_ranges(0, sizes).astype(np.int32)
        indices = self._positions(ngrams)
        # Use a sentinel rank large enough that missing n-grams get the full penalty.
        missing_rank = 2 * self.penalty
        ranks = np.full(len(self.ngrams) + 1, missing_rank, np.int32)
        for profile in self.profiles:
            ranks[profile] = np.arange(len(profile))
            similarities = np.maximum(
                self.penalty - np.abs(ranks[indices] - text_ranks), 0
            )
            ranks[profile] = missing_rank
            yield 1 - np.add.reduceat(similarities, starts) / (self.penalty * sizes)

    def _prediction(self, text_bytes: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Return the predicted language and score for each text in a block."""
        best_indices = np.zeros(len(bounds) - 1, int)
        best = second_best = np.ones(len(best_indices))
        for lang_index, distances in enumerate(self._distances(text_bytes, bounds)):
            best_indices[distances < best] = lang_index
            second_best = np.minimum(second_best, np.maximum(best, distances))
            best = np.minimum(best, distances)
        labels = pa.array(self.languages).take(best_indices)
        scores = 1 - np.divide(
            best, second_best, out=np.ones(len(best_indices)), where=second_best > 0
        )
        has_letters = np.diff(bounds) > 1
        columns = [
            pc.if_else(has_letters, labels, UNDETERMINED),
            np.where(has_letters, scores, 0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _predictions(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return pa.array([{"lang_pred": UNDETERMINED, "score": 0.0}] * len(texts))
        blocks = iter_shards([_normalise_texts(texts)], _BLOCK_BYTES)
        return pa.concat_arrays(
            [self._prediction(*_to_padded_bytes(block)) for block in blocks]
        )


def train_language_identifier(
    labelled_df: DataFrame,
    profile_size: int = LANGUAGE_PROFILE_SIZE,
    text_profile_size: int = TEXT_PROFILE_SIZE,
) -> LanguageIdentifier:
    """Train an identifier on ``labelled_df(text, lang)`` using :func:`build_language_profiles`."""
    profiles = build_language_profiles(labelled_df, profile_size).toArrow()
    profiles = profiles.sort_by([("lang", "ascending"), ("rank", "ascending")])
    profile_starts = np.flatnonzero(profiles["rank"].to_numpy() == 0)
    ngrams, indices = np.unique(profiles["ngram"].to_numpy(), return_inverse=True)
    return LanguageIdentifier(
        profiles["lang"].take(profile_starts).to_pylist(),
        ngrams.astype(np.uint32),
        np.split(indices, profile_starts)[1:],
        max(profile_size, text_profile_size),
        text_profile_size,
    )
