"""Tests for the toxicity classifier. The insults and their obfuscated variants are synthetic."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rxtrends.llm.classifier import LabelledTexts
from rxtrends.llm.queries import read_table, toxicity_scores
from rxtrends.llm.subsequence_kernel import NystromMap, SubsequenceKernel
from rxtrends.llm.toxicity import (
    derive_sentence_labels,
    normalize_words,
    train_toxicity_classifier,
)
from tests.llm.corpus import make_documents_df, make_labels_df, prose, score_texts

INSULTS = ["dunderhead", "nitwit", "lackbrain"]
WORDS = pa.array(["nitwit", "nitxwit", "witnit", "a", "banana", "naïveté", "nit"])


def compute_subsequence_weights(word, kernel):
    """Compute the normalized weights of a word's subsequences by brute-force enumeration."""
    padded, weights, sum_of_squares = f" {word} ", Counter(), 0
    for length in kernel.lengths:
        for indices in combinations(range(len(padded)), length):
            if (gap := indices[-1] - indices[0] + 1 - length) <= kernel.max_gap:
                weights["".join(padded[index] for index in indices)] += (
                    kernel.decay**gap
                )
                sum_of_squares += kernel.decay ** (2 * gap)
    return Counter(
        {
            subsequence: weight / sum_of_squares**0.5
            for subsequence, weight in weights.items()
        }
    )


def insert_words(rng, text, extra_words):
    words = text.split()
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(10, 80)) for _ in range(150)]
    texts[:25] = [
        insert_words(rng, text, rng.choices(INSULTS, k=2)) for text in texts[:25]
    ]
    labels_df = make_labels_df(spark, [(n, int(n < 25)) for n in range(150)])
    return train_toxicity_classifier(
        make_documents_df(spark, texts), labels_df, n_landmarks=128
    )


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel((2,), 5, 0.8)]
)
def test_kernel_matches_brute_force(kernel):
    vectors = [compute_subsequence_weights(word, kernel) for word in WORDS.to_pylist()]
    expected = [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    assert kernel.matrix(WORDS, WORDS) == pytest.approx(np.array(expected), abs=1e-6)


def test_nystrom_embeddings_match_kernel_matrix_and_projection():
    kernel = SubsequenceKernel()
    nystrom = NystromMap(kernel, WORDS[:3])
    vectors = nystrom.embed(WORDS)
    weights = np.array([1.0, -2.0, 0.5])
    assert vectors @ vectors[:3].T == pytest.approx(
        kernel.matrix(WORDS, WORDS[:3]), abs=1e-6
    )
    projections = kernel.project(WORDS, nystrom.direction(weights))
    assert projections == pytest.approx(vectors @ weights, abs=1e-5)


def test_normalize_words_strips_non_letters_and_joins_spaced_letters():
    words = normalize_words(
        pa.array(["Ni.t-W1it, é a", "b c", "n - i t w i t. Ok", "", "42"])
    )
    actual = pa.ListArray.from_arrays(
        words.bounds, words.vocabulary.take(words.ids)
    ).to_pylist()
    assert actual == [
        ["nitwit", "é", "a"],
        ["b", "c"],
        ["nitwit", *"itwit", "ok"],
        [],
        [],
    ]


def test_long_word_is_split_into_overlapping_chunks():
    long_word = "".join(random.Random(0).choices("abcdé", k=500))
    chunks = normalize_words(pa.array([long_word])).vocabulary.to_pylist()
    assert max(map(len, chunks)) <= 72
    assert all(
        any(long_word[n : n + 24] in chunk for chunk in chunks) for n in range(500)
    )


def test_only_offending_sentences_are_labelled_toxic():
    texts = [
        "Good day. You nitwit. Good night",
        "Nitwit day\nGood night",
        "Good day. You night",
    ]
    texts += [f"good {word} you night day" for word in "ab cd ef gh ij".split()]
    sentences = derive_sentence_labels(LabelledTexts(pa.array(texts), np.arange(8) < 2))
    assert sentences.where(sentences.labels).texts.to_pylist() == [
        "You nitwit",
        "Nitwit day",
    ]
    assert "Good day" in sentences.texts.to_pylist()
    assert "Good night" not in sentences.texts.to_pylist()


def test_detects_obfuscated_insults(spark, classifier):
    rng = random.Random(9)
    obfuscated_insults = [
        "NITWIT",
        "nitxwit",
        "niitwit",
        "n i t w i t",
        "lack.brain",
        "dunnderheaad",
    ]
    texts = [
        insert_words(rng, prose(rng, 30), [word])
        for word in [*obfuscated_insults, "lackbra1in"]
    ]
    assert min(score_texts(spark, classifier, texts)) > 0.3


def test_scores_edge_cases_and_detects_insult_at_end_of_long_text(spark, classifier):
    long_text = prose(random.Random(10), 100_000)
    texts = [None, "", "42 !", "x" * 99_999, long_text, f"{long_text} nitwit"]
    *clean_scores, toxic_score = score_texts(spark, classifier, texts)
    assert (
        0 <= clean_scores[0] == clean_scores[1] == clean_scores[2]
        and max(clean_scores) < 0.3 < toxic_score <= 1
    )
    assert score_texts(spark, classifier, []) == []


@pytest.mark.parametrize(
    "texts",
    [
        ["", "fine"],
        ["nitwit", None],
        ["1", "2"],
        ["no", "No"],
        ["x" * 10**6, "xy" * 10**6],
        [],
    ],
)
def test_degenerate_training_data_yields_valid_probabilities(spark, texts):
    labels_df = make_labels_df(spark, [(0, 1), (1, 0)])
    model = train_toxicity_classifier(make_documents_df(spark, texts), labels_df)
    assert all(
        0 <= score <= 1 for score in score_texts(spark, model, ["fine", "nitwit", None])
    )


def test_held_out_accuracy_on_the_sample_corpus(spark, sample_dir):
    scores_df = toxicity_scores(spark, sample_dir).where("held_out")
    rows = scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.8
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.08


def test_low_false_positive_rate_when_clean_texts_contain_insults(spark, caplog):
    larger_sample_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = toxicity_scores(spark, larger_sample_dir).where("held_out")
    rows = scores_df.join(
        read_table(spark, larger_sample_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.02
    assert "not settled" not in caplog.text and "not converged" not in caplog.text
