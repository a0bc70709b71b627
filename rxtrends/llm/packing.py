"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

A histogram tracks the number of open (partially filled) windows at each fill level. Each document
is assigned to the fill level, or new window, that minimises the sum of squared counts. This keeps a
few windows open at many levels, so most documents fill one exactly.

Each partition is tokenized and packed in a single pass with no shuffle, keeping only its open
windows in memory.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxtrends.llm.texts import iter_shards, sanitize_text
from rxtrends.llm.tokens import ID_BYTES, Encoder, Vocabulary, pack_token_ids

SEQUENCE_LENGTH = 2048
MAX_PADDING = 0.001
MAX_OPEN_WINDOWS = 8192

_SHARD_BYTES = 8 << 20
_PIECES_PER_BATCH = 1024
_PIECE_COLUMNS = "start long, length long, doc_tokens long, token_ids binary, sequence_id long, offset long"


class Piece(NamedTuple):
    """A slice of ``length`` tokens at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: Any
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes

    def part(self, start: int, end: int) -> "Piece":
        ids = self.token_ids[start * ID_BYTES : end * ID_BYTES]
        return self._replace(
            start=self.start + start, length=len(ids) // ID_BYTES, token_ids=ids
        )


def _count_window_tokens(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)


def choose_fill_level(counts: np.ndarray, length: int) -> int:
    """Return the fill level at which adding ``length`` tokens minimises the sum of squares.

    ``counts[level]`` is the number of open windows. Level 0 represents a new window and the last
    level a full one; both are excluded from the sum. Ties resolve to the highest level.
    """
    deltas = 2 * (counts[length:] - counts[:-length]) + 2
    deltas[0] -= 1
    deltas[-1] -= 1
    deltas[1:][counts[1:-length] == 0] = np.iinfo(deltas.dtype).max
    return len(deltas) - 1 - int(deltas[::-1].argmin())


def _close_windows(
    windows: list[list[Piece]], capacity: int, allowed_padding: float
) -> Iterator[list[Piece]]:
    """Flush windows, splitting the emptiest across the next emptiest to reduce excess padding."""
    pending = deque(sorted(windows, key=_count_window_tokens))
    padding = sum(capacity - _count_window_tokens(window) for window in windows)
    while padding > allowed_padding and padding >= capacity:
        for piece in pending.popleft():
            while piece.length:
                free_slots = capacity - _count_window_tokens(pending[0])
                pending[0].append(piece.part(0, free_slots))
                if piece.length >= free_slots:
                    yield pending.popleft()
                piece = piece.part(free_slots, piece.length)
        padding -= capacity
    yield from pending


def pack_windows(
    documents: Iterable[Piece],
    capacity: int,
    max_padding: float = MAX_PADDING,
    max_open_windows: int = MAX_OPEN_WINDOWS,
) -> Iterator[list[Piece]]:
    """Pack documents into windows of at most ``capacity`` tokens, yielding each once it is full.

    Long documents are split into full windows, and the remainder is packed like a short document.
    Short documents are split only when the open windows are flushed, at the end of the input or at
    ``max_open_windows``, and only as needed to keep padding within the ``max_padding`` fraction or
    below one window.
    """
    pieces = (
        document.part(start, start + capacity)
        for document in documents
        for start in range(0, document.length, capacity)
    )
    for first_piece in pieces:
        counts = np.zeros(capacity + 1, np.int32)
        windows_by_level = defaultdict(list)
        n_open = n_tokens = 0
        for piece in chain([first_piece], pieces):
            level = choose_fill_level(counts, piece.length)
            window = windows_by_level[level].pop() if level else []
            window.append(piece)
            n_tokens += piece.length
            if level:
                counts[level] -= 1
                n_open -= 1
            if (level := level + piece.length) == capacity:
                yield window
                continue
            windows_by_level[level].append(window)
            counts[level] += 1
            if (n_open := n_open + 1) == max_open_windows:
                break
        open_windows = list(chain.from_iterable(windows_by_level.values()))
        yield from _close_windows(open_windows, capacity, max_padding * n_tokens)


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    end_id: int,
    capacity: int,
    max_padding: float,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    first_batch = next((batch for batch in batches if batch.num_rows), None)
    if first_batch is None:
        return
    encode = encoder()
    end_bytes = pack_token_ids([end_id])

    def tokenize_documents() -> Iterator[Piece]:
        for batch in chain([first_batch], batches):
            encoded = chain.from_iterable(
                map(encode, iter_shards([batch["text"]], _SHARD_BYTES))
            )
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                ids = text_ids.as_py() + end_bytes
                yield Piece(doc_id, 0, len(ids) // ID_BYTES, len(ids) // ID_BYTES, ids)

    def iter_rows() -> Iterator[tuple]:
        windows = pack_windows(tokenize_documents(), capacity, max_padding)
        for sequence_id, window in enumerate(
            windows, first_batch["partition"][0].as_py() << 32
        ):
            offset = 0
            for piece in window:
                yield *piece, sequence_id, offset
                offset += piece.length

    rows = iter_rows()
    while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch_rows, strict=True))), schema=schema
        )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and pack the tokens into sequences.

    Returns one row per document piece. ``token_ids`` (little-endian uint32) holds ``length`` of the
    document's ``doc_tokens`` tokens from index ``start``, placed at ``offset`` in ``sequence_id``.
    Pieces are contiguous from offset 0, sequence ids need not be consecutive, and each token
    belongs to exactly one piece.

    Null or empty texts produce only ``end_id``. Duplicate rows and null document ids are packed as
    usual, other columns are ignored, and empty input gives no rows. Rows are sorted within each
    partition first, so task retries are deterministic.
    """
    if sequence_length < 1:
        raise ValueError("A sequence needs room for at least one id")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"doc_id {id_type}, {_PIECE_COLUMNS}")
    pack = partial(
        _pack_partition,
        encoder=vocabulary.encoder_per_worker(documents.sparkSession),
        end_id=end_id,
        capacity=sequence_length,
        max_padding=max_padding,
        schema=to_arrow_schema(schema),
    )
    return (
        documents.select("doc_id", sanitize_text("text").cast("binary").alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", spark_partition_id())
        .mapInArrow(pack, schema)
    )
