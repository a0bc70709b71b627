import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rxtrends.llm.piecewise_hash import (
    MAX_PIECES,
    edit_distance,
    fingerprint_of,
    fingerprint_similarity,
    compare_fingerprints,
    piecewise_hash,
    rolling_hashes,
)
from tests.llm.corpus import make_documents_df, prose


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for n, b in enumerate(right):
            row.append(min(prev_row[n] + (a != b), prev_row[n + 1] + 1, row[n] + 1))
    return row[-1]


def compute_text_similarity(left, right):
    return compare_fingerprints(
        fingerprint_of(left.encode()), fingerprint_of(right.encode())
    )


@given(st.text("abc", max_size=90), st.text("abc", max_size=90))
def test_edit_distance_matches_reference(left, right):
    assert edit_distance(left, right) == reference_edit_distance(left, right)


@given(st.binary(), st.binary(), st.binary(min_size=7, max_size=7))
def test_rolling_hash_depends_only_on_its_window(prefix_a, prefix_b, window):
    assert (
        rolling_hashes(prefix_a + window)[-1] == rolling_hashes(prefix_b + window)[-1]
    )


@given(st.text(), st.text())
def test_similarity_is_symmetric_and_between_0_and_1(left, right):
    assert (
        0
        <= compute_text_similarity(left, right)
        == compute_text_similarity(right, left)
        <= 1
    )


def test_only_compatible_block_sizes_are_compared():
    assert compare_fingerprints("4:abcdefgh:ABCD", "4:abcdefgX:WXYZ") == 7 / 8
    assert compare_fingerprints("4:abcdefgh:ABCD", "8:ABCX:xy") == 3 / 4
    assert compare_fingerprints("4:abcd:abcd", "16:abcd:abcd") == 0


def test_similarity_is_high_for_edited_texts_and_low_for_unrelated_texts():
    rng = random.Random(12)
    for n_words in (40, 300, 5000, 200_000):
        text = prose(rng, n_words)
        unrelated = prose(rng, n_words)
        half, tenth = len(text) // 2, len(text) // 10
        for edited in (
            f"New {text}",
            f"{text[:half]} new {text[half:]}",
            text[:-tenth],
        ):
            assert compute_text_similarity(text, edited) > 0.7
        assert compute_text_similarity(text, unrelated) < 0.2
        assert compute_text_similarity(text, f"{text[:-1]}!") < 1


def test_repetitive_text_fingerprints_are_bounded_and_suffix_sensitive():
    for pattern in ("\0", "a", "ab", "one two three "):
        fingerprints = {
            fingerprint_of(f"{pattern * 20_000}{suffix}".encode())
            for suffix in ("", "x", "yz")
        }
        assert (
            len(fingerprints) > 1 and max(map(len, fingerprints)) < 2 * MAX_PIECES + 10
        )


def test_column_functions_handle_edge_case_rows(spark):
    text = prose(random.Random(13), 500)
    texts = [None, "", "é", text, text]
    hashed = make_documents_df(spark, texts).withColumn(
        "fingerprint", piecewise_hash("text")
    )
    reference_col = lit(fingerprint_of(text.encode()))
    null_col = lit(None).cast("string")
    result = hashed.select(
        "fingerprint",
        *(
            fingerprint_similarity("fingerprint", other)
            for other in (reference_col, null_col)
        ),
    )
    assert list(map(tuple, result.collect())) == [
        (fingerprint_of((doc_text or "").encode()), float(doc_text == text), None)
        for doc_text in texts
    ]
    assert fingerprint_of(b"") == "1::"
    assert make_documents_df(spark, []).select(piecewise_hash("text")).collect() == []
