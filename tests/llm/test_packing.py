import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rxtrends.llm.packing import Piece, choose_fill_level, pack_documents, pack_windows
from rxtrends.llm.queries import TOKENIZER_FILE, packed_pieces, read_table
from rxtrends.llm.tokens import Vocabulary, pack_token_ids
from tests.llm.corpus import make_documents_df, get_physical_plan, prose


def load_vocabulary(filename, by_word=False):
    return Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename), by_word
    )


def make_whole_text_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_pieces(lengths):
    return [
        Piece(n, 0, size, size, pack_token_ids(range(size)))
        for n, size in enumerate(lengths)
    ]


def get_sequence_lengths(rows):
    """Return each sequence's token count, asserting its pieces are contiguous from offset 0."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] and row.length > 0
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


@given(st.lists(st.integers(0, 4), min_size=9, max_size=9), st.integers(1, 10))
def test_chosen_fill_level_minimises_sum_of_squares(open_windows, length):
    counts = np.array([0, *open_windows, 0])

    def compute_placement_cost(level):
        updated_counts = counts.copy()
        updated_counts[level] -= 1
        updated_counts[level + length] += 1
        return (updated_counts[1:-1] ** 2).sum(), -level

    levels = [level for level in range(11 - length) if level == 0 or counts[level]]
    assert choose_fill_level(counts, length) == min(levels, key=compute_placement_cost)


def test_prefers_frequent_fill_level_over_best_fit():
    windows = pack_windows(make_pieces([60, 60, 60, 70, 25]), 100, max_padding=1)
    assert sorted([p.length for p in w] for w in windows) == [
        [60],
        [60],
        [60, 25],
        [70],
    ]


@given(
    st.lists(st.integers(1, 70)),
    st.sampled_from([0, 0.1, 100]),
    st.sampled_from([3, 1000]),
)
def test_every_token_is_packed_into_exactly_one_window(lengths, max_padding, max_open):
    documents = make_pieces(lengths)
    windows = list(pack_windows(documents, 32, max_padding, max_open))
    assert all(0 < sum(piece.length for piece in window) <= 32 for window in windows)
    rebuilt = [b""] * len(lengths)
    for piece in sorted(piece for window in windows for piece in window):
        assert 4 * piece.start == len(rebuilt[piece.doc_id]) and piece.length > 0
        rebuilt[piece.doc_id] += piece.token_ids
    assert rebuilt == [document.token_ids for document in documents]
    if max_padding == 0 and max_open == 1000:
        assert len(windows) == -(-sum(lengths) // 32)
    if max_padding == 100:
        assert sum(map(len, windows)) == sum(-(-length // 32) for length in lengths)


def test_per_word_encoding_matches_whole_text_encoding():
    vocabulary = load_vocabulary(TOKENIZER_FILE, by_word=True)
    encode_by_word = vocabulary.encoder()
    encode_whole_text = make_whole_text_encoder(vocabulary)
    edge_cases = [
        *" \t\n\x0b\x0c\r\x1c\x85\xa0\u0301\u3000\u1100\u1161\u212beΣİé'12!.",
        "'s",
        "word",
    ]
    edge_cases += ["<|endoftext|>", "<|ENDOFTEXT|>", "WORD"]
    letters = (chr(code) for code in range(0x3400) if chr(code).isalpha())
    all_letters_text = " ".join(f"{letter}x{letter}," for letter in letters)
    assert encode_by_word(pa.array([all_letters_text])).to_pylist() == [
        pack_token_ids(encode_whole_text(all_letters_text))
    ]

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(edge_cases) | st.text(max_size=3)).map("".join)
        )
    )
    def assert_encodings_match(texts):
        expected = [pack_token_ids(encode_whole_text(text)) for text in texts]
        assert encode_by_word(pa.array(texts, pa.string())).to_pylist() == expected

    assert_encodings_match()


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_packing_preserves_tokens_of_edge_case_rows(spark, name, by_word):
    rng = random.Random(5)
    vocabulary = load_vocabulary(name, by_word)
    texts = [None, "", " \n", prose(rng, 30_000), *(prose(rng, n) for n in range(80))]
    rows = [*enumerate(texts), (None, "no id"), (500, "twice"), (500, "twice")]
    pieces = pack_documents(
        make_documents_df(spark, rows), vocabulary, 1, 64, max_padding=1
    ).collect()
    assert max(get_sequence_lengths(pieces)) == 64
    rebuilt = defaultdict(bytes)
    expected = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        rebuilt[piece.doc_id] += piece.token_ids
    encode = make_whole_text_encoder(vocabulary)
    for doc_id, text in rows:
        expected[doc_id] += pack_token_ids([*encode(text), 1])
    assert rebuilt == expected


def test_packing_is_independent_of_row_order(spark):
    rng = random.Random(6)
    vocabulary = load_vocabulary(TOKENIZER_FILE, True)
    rows = [(n, prose(rng, rng.randint(1, 40))) for n in range(100)]
    forward, backward = (
        pack_documents(
            make_documents_df(spark, ordered_rows).coalesce(1), vocabulary, 1, 64
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward == backward


def test_empty_table(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), load_vocabulary(TOKENIZER_FILE), 1
        ).collect()
        == []
    )


def test_sample_corpus_packs_with_low_padding_and_no_shuffle(spark, sample_dir):
    encode = make_whole_text_encoder(load_vocabulary(TOKENIZER_FILE))
    documents = read_table(spark, sample_dir, "documents").collect()
    tokens_by_doc = {
        document.doc_id: [*encode(document.text), 1] for document in documents
    }
    result = packed_pieces(spark, sample_dir)
    pieces = result.collect()
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        token_ids = tokens_by_doc[piece.doc_id][
            piece.start : packed_counts[piece.doc_id]
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4").tobytes())
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    sequence_lengths = get_sequence_lengths(pieces)
    assert max(sequence_lengths) == 2048 and sum(sequence_lengths) > 0.995 * 2048 * len(
        sequence_lengths
    )
    assert "Exchange" not in get_physical_plan(result)
