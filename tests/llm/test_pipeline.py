"""Corpus pipeline tests. The low-quality text, benchmark item and email address are synthetic."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from rxtrends.llm.queries import pack_for_training, read_table
from rxtrends.session import create_local_dataframe
from tests.llm.corpus import make_documents_df, prose

BENCHMARK_ITEM = "which of these twelve words comes last in the question that is asked"
EMAIL_ADDRESS = "jo.doe@example.com"


def write_corpus(spark, directory, rows, labels):
    documents = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    tables = {
        "documents": documents,
        "labels": create_local_dataframe(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_dataframe(
            spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(17)
    clean = [prose(rng, rng.randint(20, 150)) for _ in range(40)] + [
        prose(rng, 30_000),
        None,
    ]
    low_quality = [
        " ".join(f"#{word}#" for word in prose(rng, 40).split()) for _ in range(20)
    ]
    rows = [*enumerate(clean), *enumerate(low_quality, 100)]
    rows += [(200, f"{clean[40]} end"), (201, ""), (3, clean[3])]
    rows += [
        (300, f"{prose(rng, 90)} {BENCHMARK_ITEM.upper()}? Yes."),
        (None, f"{prose(rng, 90)} {EMAIL_ADDRESS}"),
    ]
    labels = [(n, 1) for n in (*range(42), 201)] + [(n, 0) for n in range(100, 115)]
    labels.append((None, None))
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels), dict(
        rows
    )


def test_stages_change_only_targeted_rows_and_match_end_to_end_run(spark, corpus):
    directory, texts = corpus
    docs = read_table(spark, directory, "documents")
    expected_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, directory).toArrow())
        rows = docs.collect()
        assert docs.dtypes == expected_dtypes
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        stage_outputs[name] = [(row.doc_id, row.text) for row in rows]

    high_quality = {
        doc_id: text for doc_id, text in texts.items() if doc_id not in range(100, 120)
    }
    assert dict(stage_outputs["quality"]) == high_quality
    deduplicated = {
        doc_id: text
        for doc_id, text in high_quality.items()
        if doc_id not in (200, 201)
    }
    assert sorted(stage_outputs["near_duplicates"], key=str) == sorted(
        deduplicated.items(), key=str
    )
    decontaminated = deduplicated | {
        300: texts[300].replace(BENCHMARK_ITEM.upper(), "")
    }
    assert dict(stage_outputs["decontamination"]) == decontaminated
    redacted = dict(stage_outputs["pii"])
    assert (
        redacted | {None: texts[None]} == decontaminated
        and EMAIL_ADDRESS not in redacted[None]
    )

    def count_tokens_by_document(pieces):
        return dict(pieces.groupBy("doc_id").sum("length").collect())

    packed = corpus_pipeline.run(spark, directory)
    assert count_tokens_by_document(packed) == count_tokens_by_document(
        pack_for_training(docs)
    )


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
