import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from rxtrends.llm.classifier import collect_training_sample
from rxtrends.llm.quality import (
    log_count_ratios,
    ngram_indicators,
    train_quality_classifier,
)
from rxtrends.llm.queries import is_held_out, quality_scores, read_table
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    get_physical_plan,
    prose,
    score_texts,
)


def corrupt_text(rng, text):
    """Generate synthetic low-quality text using uppercase, added symbols or repeated words."""
    corrupt_word = rng.choice(
        [lambda w: f"{w.upper()}?!", lambda w: f"~{w}~", lambda w: f"{w} {w} {w}"]
    )
    return " ".join(map(corrupt_word, text.split()))


def test_ngram_indicators_are_deduplicated_and_respect_document_boundaries():
    batch_features, offsets = ngram_indicators(pa.array(["x Y x Y x Y", "", "x Y"]))
    single_doc_features, _ = ngram_indicators(pa.array(["x Y"]))
    # First text: 2 n-grams per order (2 word, 4 shape). Last: 2 + 1 word and 2 + 1 shape n-grams.
    assert np.diff(offsets).tolist() == [12, 0, 6]
    assert batch_features[12:].tolist() == single_doc_features.tolist()


def test_log_count_ratios_match_expected_values():
    rows = [np.array(row) for row in ([0, 1], [0, 1], [0], [0, 2])]
    ratios = log_count_ratios(rows, np.array([True, True, True, False]), smoothing=1)
    assert ratios[:4] == pytest.approx(
        [0, np.log((2 / 3 + 0.25) / 0.25), np.log(0.25 / 1.25), 0]
    )


def test_detects_low_quality_text_with_unseen_vocabulary_at_any_length(spark):
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(3, 120)) for _ in range(200)]
    texts = [text if n % 4 else corrupt_text(rng, text) for n, text in enumerate(texts)]
    labels = make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    classifier = train_quality_classifier(make_documents_df(spark, texts), labels)
    clean = [prose(rng, n, "wy xa zo qi".split()) for n in (20, 60, 200, 50_000)]
    low_quality = [corrupt_text(rng, text) for text in clean]
    scores = score_texts(spark, classifier, [*clean, *low_quality, None, "", " "])
    assert min(scores[:4]) > 0.7 and max(scores[4:8]) < 0.3
    assert 0 <= scores[8] == scores[9] == scores[10] <= 1


def test_training_sample_handles_edge_case_rows(spark):
    documents = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (3, "a"),
        (4, None),
        (None, "b"),
        (5, "c"),
        (6, "d"),
    ]
    labels = [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
        (4, 0),
        (None, 1),
        (5, None),
        (6, 0),
        (6, 1),
        (7, 1),
    ]
    sample = collect_training_sample(
        make_documents_df(spark, documents), make_labels_df(spark, labels)
    )
    actual = sorted(zip(sample.texts.to_pylist(), sample.labels, strict=True))
    assert actual == [("", False), ("a", True), ("d", True)]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    documents = make_documents_df(spark, [f"text {n:05}" for n in range(300)])
    labels = make_labels_df(spark, [(n, n % 2) for n in range(300)])
    assert len(collect_training_sample(documents, labels, max_rows=20).texts) == 20
    sampled_texts = collect_training_sample(documents, labels, max_bytes=75).texts
    assert len(sampled_texts) == 7
    assert (
        sampled_texts
        == collect_training_sample(documents.repartition(5), labels, max_bytes=75).texts
    )


@pytest.mark.parametrize(
    "labels, score", [([], 1), ([(0, 1)], 1), ([(0, 0), (9, 1)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    classifier = train_quality_classifier(
        make_documents_df(spark, ["a"]), make_labels_df(spark, labels)
    )
    assert score_texts(spark, classifier, ["b", None]) == [score, score]


def test_tiny_and_empty_tables(spark):
    labels = make_labels_df(spark, [(0, 0), (1, 1)])
    classifier = train_quality_classifier(
        make_documents_df(spark, [None, "Fine."]), labels
    )
    empty_score, clean_score = score_texts(spark, classifier, ["", "Fine."])
    assert empty_score < 0.5 < clean_score
    assert score_texts(spark, classifier, []) == []
    assert (
        score_texts(
            spark, train_quality_classifier(make_documents_df(spark, []), labels), []
        )
        == []
    )


def test_held_out_accuracy_on_sample_corpus_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_table(spark, sample_dir, "labels")
    scores = quality_scores(spark, sample_dir)
    rows = scores.collect()
    true_labels = dict(labels.select("doc_id", "quality").collect())
    is_correct = [
        r.predicted == true_labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert np.mean(is_correct) > 0.96
    plan = get_physical_plan(scores)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1

    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == sorted(rows)
