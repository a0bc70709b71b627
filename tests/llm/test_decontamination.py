import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rxtrends.llm.decontamination import find_contamination, remove_contamination
from rxtrends.llm.fm_index import NO_SYMBOL, FmIndex, suffix_array
from rxtrends.llm.queries import benchmark_overlap, read_table
from rxtrends.session import create_local_dataframe
from tests.llm.corpus import make_documents_df, get_physical_plan

SYMBOLS = st.lists(st.integers(1, 4), min_size=1, max_size=150)


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def words_of(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def find_overlaps_brute_force(texts, items, ngram_size):
    """Yield ``(n_words, n_hit, item_ids)`` for each text by looking up every word n-gram."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := words_of(text):
            for start in range(max(len(words) - ngram_size + 1, 1)):
                ngram_index[words[start : start + ngram_size]].add(
                    "" if item_id is None else str(item_id)
                )
    lengths = set(map(len, ngram_index))
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield len(words), len(hit_positions), sorted(item_ids)


@given(SYMBOLS)
def test_suffix_array_sorts_suffixes(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(SYMBOLS, st.lists(SYMBOLS.map(lambda s: s[:4]), min_size=1), st.integers(1, 9))
def test_index_locates_every_occurrence(symbols, patterns, sample_interval):
    symbols = [*symbols, 4]
    padded = np.array(
        [[NO_SYMBOL] * (4 - len(pattern)) + pattern for pattern in patterns]
    )
    matches = FmIndex(np.array(symbols), sample_interval).find(padded)
    assert sorted(zip(*matches, strict=True)) == [
        (row, start)
        for row, pattern in enumerate(patterns)
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]


def test_finds_expected_spans(spark):
    benchmark = make_benchmark_df(spark, [(10, "one two three four"), (9, "Été 7")])
    texts = ["é ONE, two-three four! x two three; Été 7", "one two", "three ÉTÉ 7"]
    first, second, third = find_contamination(
        make_documents_df(spark, texts), benchmark, 3
    ).collect()
    assert (first.n_words, first.n_hit, first.item_ids) == (10, 6, ["10", "9"])
    assert [texts[0][start:end] for start, end in first.spans] == [
        "ONE, two-three four",
        "Été 7",
    ]
    assert second.n_hit == third.n_hit == 0


@pytest.mark.parametrize("shard_bytes, block_bytes", [(1 << 20, 1 << 20), (300, 120)])
def test_edge_case_rows_match_brute_force(spark, shard_bytes, block_bytes):
    rng = random.Random(1)

    def generate_text(n_words):
        return "".join(
            rng.choice("abCé7") + rng.choice(" ,\n_") for _ in range(n_words)
        )

    items = [(n, generate_text(rng.randint(2, 12))) for n in range(15)]
    items += [items[0], (1, generate_text(6)), (None, generate_text(5))]
    items += [(90, None), (91, " - "), (92, items[2][1])]
    texts = [
        None,
        "",
        " ,",
        "a " * 3000,
        generate_text(20_000),
        *(generate_text(n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (7, texts[7])]
    actual = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        4,
        shard_bytes,
        block_bytes,
    ).collect()
    assert len(actual) == len(rows)
    expected = list(find_overlaps_brute_force([row.text for row in actual], items, 4))
    assert [(row.n_words, row.n_hit, row.item_ids) for row in actual] == expected
    for row in actual:
        assert (
            sum(len(words_of(row.text[start:end])) for start, end in row.spans)
            == row.n_hit
        )


def test_removes_matches_created_by_earlier_removal(spark):
    benchmark = make_benchmark_df(spark, [(1, "a b c d"), (2, "p q r s")])
    documents = make_documents_df(
        spark, ["Keep a b P q r s c d this.", "Clean  a b c.", None, ""]
    )
    cleaned = remove_contamination(documents, benchmark, 4)
    assert cleaned.columns == documents.columns
    assert [row.text for row in cleaned.collect()] == [
        "Keep  this.",
        "Clean  a b c.",
        None,
        "",
    ]
    assert get_physical_plan(cleaned).count("by_shard(") == 1


@pytest.mark.parametrize("block_bytes", [1 << 20, 14])
def test_benchmark_block_size_does_not_affect_spans_or_removal(spark, block_bytes):
    benchmark = make_benchmark_df(
        spark, enumerate(["a b c d", "c d e f", "e f g h", "p q r s"])
    )
    texts = [
        "Keep a b c d e f g h!",
        "a b c d, p q r s.",
        "<p q a b p q r s c d r s>",
        "a b",
        None,
    ]
    documents = make_documents_df(spark, texts).withColumn(
        "n_chars", lit(99).cast("long")
    )
    overlaps = find_contamination(documents, benchmark, 4, max_block_bytes=block_bytes)
    spans = [
        list(map(tuple, row.spans)) for row in overlaps.orderBy("doc_id").collect()
    ]
    assert spans == [[(5, 20)], [(0, 16)], [(9, 16)], [], []]
    cleaned = remove_contamination(documents, benchmark, 4, max_block_bytes=block_bytes)
    assert cleaned.dtypes == documents.dtypes
    actual = [
        (row.text, row.n_chars, row.spans)
        for row in cleaned.orderBy("doc_id").collect()
    ]
    expected = [("Keep !", 6), (".", 1), ("<>", 2), ("a b", 99), (None, 99)]
    assert actual == [(*pair, "spans") for pair in expected]


def test_empty_tables(spark):
    benchmark = make_benchmark_df(spark, [(1, "a")])
    assert find_contamination(make_documents_df(spark, []), benchmark).collect() == []
    assert remove_contamination(make_documents_df(spark, []), benchmark).collect() == []
    row = find_contamination(
        make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.spans, row.item_ids) == (2, 0, [], [])


def test_sample_corpus_matches_brute_force_without_shuffle(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    result = benchmark_overlap(spark, sample_dir)
    rows = result.collect()
    items = read_table(spark, sample_dir, "benchmark").collect()
    assert [row[1:6] for row in rows] == [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in find_overlaps_brute_force(
            [texts[row.doc_id] for row in rows], items, 10
        )
    ]
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    plan = get_physical_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
