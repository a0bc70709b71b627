"""Encode text as token IDs using a vocabulary file from the ``tokenizers`` library."""

import string
import struct
import unicodedata
from collections.abc import Callable
from dataclasses import astuple, dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rxtrends.llm.texts import split_words, translate_bytes, get_utf8_buffers

# Token IDs are stored as little-endian unsigned 32-bit integers.
ID_BYTES = 4

Encoder = Callable[[pa.Array], pa.Array]

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 32
_PUNCTUATION = string.punctuation.encode()
_NON_LETTER_MARKER = " "
# The Latin, Greek and Cyrillic code points, whose letters never combine with each other.
_ALPHABET_CODE_POINTS = range(0x530)


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return pack_token_ids(tokenizer.encode(text.decode(), add_special_tokens=False).ids)


def _encode_each(encode: Callable[[bytes], bytes], texts: pa.Array) -> pa.Array:
    utf8_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return pa.array(list(map(encode, utf8_texts)), pa.large_binary())


def _concat_token_ids(
    ids: pa.Array, indices: np.ndarray, group_offsets: np.ndarray | slice
) -> pa.Array:
    """Take ``ids`` at ``indices`` and concatenate each group delimited by ``group_offsets``."""
    _, offsets_buffer, data = ids.take(indices).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(indices) + 1)[
        group_offsets
    ].copy()
    return pa.Array.from_buffers(
        ids.type, len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )


class _CharTranslationTable(dict):
    """Lazy ``str.translate`` table mapping each letter to its normalised, pre-tokenized form."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, code_point: int) -> str:
        normalised = self._tokenizer.normalizer.normalize_str(f"a{chr(code_point)}a")
        words = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        self[code_point] = (
            words[0][0][1:-1]
            if chr(code_point).isalpha() and len(words) == 1
            else _NON_LETTER_MARKER
        )
        return self[code_point]


class _WordTokenCache(dict):
    """Cache of token IDs by word.

    Stores short words until full and never evicts, since frequent words tend to appear early.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._spellings = _CharTranslationTable(tokenizer)
        self._apply_model = tokenizer.model.tokenize
        letters = "".join(
            chr(c)
            for c in _ALPHABET_CODE_POINTS
            if _NON_LETTER_MARKER not in self._spellings[c]
        )
        self._plain_word = f"^[{letters}]+[[:punct:]]*$"
        uppercase = string.ascii_uppercase
        folds_case = uppercase.translate(self._spellings) == uppercase.lower()
        self._folding = bytes(range(256)).lower() if folds_case else bytes(range(256))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts by looking up distinct word parts in Python and concatenating IDs in Arrow."""
        words = split_words(texts.cast(pa.large_string()))
        parts = self._parts(words.vocabulary).dictionary_encode()
        part_ids = _encode_each(self.__getitem__, parts.dictionary)
        word_ids = _concat_token_ids(
            part_ids, parts.indices.to_numpy(), slice(None, None, 2)
        )
        return _concat_token_ids(word_ids, words.ids, words.bounds)

    def _parts(self, words: pa.Array) -> pa.Array:
        """Split each word into two entries: its letters and its trailing punctuation.

        A word that does not match this pattern is returned whole, followed by an empty string.
        """
        is_plain = pc.match_substring_regex(words, self._plain_word)
        words = pc.if_else(is_plain, translate_bytes(words, self._folding), words)
        stems = pc.if_else(is_plain, pc.ascii_rtrim(words, string.punctuation), words)
        data, word_offsets = get_utf8_buffers(words)
        part_offsets = np.repeat(word_offsets, 2)[:-1]
        part_offsets[1::2] += pc.binary_length(stems).to_numpy()
        return pa.LargeStringArray.from_buffers(
            2 * len(words), *map(pa.py_buffer, (part_offsets, data))
        )

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        stem_text = stem.decode()
        normalised = stem_text.translate(self._spellings)
        if (
            not stem
            or _NON_LETTER_MARKER in normalised
            or not unicodedata.is_normalized("NFC", stem_text)
        ):
            ids = _encode(self._tokenizer, word)
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = pack_token_ids([token.id for token in self._apply_model(normalised)])
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition serialised with the job, so executors do not need access to its file.

    Set ``by_word`` only if the tokenizer drops whitespace, normalises each letter independently, and
    passes each run of letters to its model separately. Tasks then tokenize each distinct word once
    and call the model directly for alphabetic words, producing the same IDs many times faster.
    """

    definition: str = field(repr=False)
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str | Path, by_word: bool = False) -> "Vocabulary":
        return cls(Path(path).read_text("utf-8"), by_word)

    def encoder(self) -> Encoder:
        """Return a function that encodes texts as token IDs without adding special tokens."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.by_word:
            return _WordTokenCache(tokenizer).encode
        return partial(_encode_each, partial(_encode, tokenizer))

    def encoder_per_worker(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Return a function that gets or creates the current Python worker's :meth:`encoder`.

        The definition, a single file of a few megabytes, is broadcast. Workers cache broadcast
        values across tasks, so the encoder and its word cache are reused too.
        """
        broadcast_state = spark.sparkContext.broadcast({"vocabulary": astuple(self)})

        def get_or_create_encoder() -> Encoder:
            worker_state = broadcast_state.value
            if "encoder" not in worker_state:
                worker_state["encoder"] = Vocabulary(
                    *worker_state["vocabulary"]
                ).encoder()
            return worker_state["encoder"]

        return get_or_create_encoder
