import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from rxtrends.llm import language
from rxtrends.llm.language import build_language_profiles, train_language_identifier
from rxtrends.llm.queries import language_predictions, read_table
from tests.llm.corpus import make_documents_df, prose, make_df_with_conflicting_columns

SYLLABLES = {
    "aa": "ba ce di fo".split(),
    "bb": "ба цé di fo".split(),
    "cc": "语 言 ce 7".split(),
}


def make_labelled_df(spark, rows):
    return make_df_with_conflicting_columns(spark, rows, "text string, lang string")


def build_reference_profile(texts, size):
    counts = Counter()
    for text in texts:
        words = "".join(c if c.isalpha() else " " for c in text or "").lower().split()
        data = " ".join(["", *words, ""]).encode()
        counts.update(
            data[i : i + n] for n in range(1, 5) for i in range(len(data) - n + 1)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_profiles_and_predictions_match_brute_force(spark):
    rng = random.Random(11)
    rows = [
        (prose(rng, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(5)
    ]
    rows += [rows[0], (None, "aa"), ("", "bb"), ("zzz zzz", None)]
    labelled = make_labelled_df(spark, rows)
    profiles = {
        k: build_reference_profile([text for text, lang in rows if lang == k], 60)
        for k in SYLLABLES
    }
    assert sorted(
        map(tuple, build_language_profiles(labelled, 60).collect())
    ) == sorted(
        (lang, int.from_bytes(ngram, "big"), rank)
        for lang, profile in profiles.items()
        for rank, ngram in enumerate(profile)
    )

    texts = [
        f"Ba {prose(rng, n, syllables)}"
        for syllables in SYLLABLES.values()
        for n in (1, 5, 30_000)
    ]
    identifier = train_language_identifier(labelled, 60, 25)
    for row in identifier.identify(make_documents_df(spark, texts)).collect():
        doc_profile = build_reference_profile([row.text], 25)
        (best_distance, lang), (second_distance, _), _ = sorted(
            (
                sum(
                    abs(p.index(n) - rank) if n in p else 60
                    for rank, n in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, p in profiles.items()
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - best_distance / second_distance),
        )


def test_non_alphabetic_texts_and_tie_breaking(spark):
    identifier = train_language_identifier(
        make_labelled_df(spark, [("same", "zz"), ("same", "yy")])
    )
    documents = make_documents_df(spark, [None, "", " 12, _ ²!", "same", "same", "ж"])
    predictions = identifier.identify(documents)
    assert predictions.columns == documents.columns
    assert [(r.lang_pred, r.score) for r in predictions.collect()] == [
        ("und", 0)
    ] * 3 + [("yy", 0)] * 3
    assert identifier.identify(make_documents_df(spark, [])).collect() == []


def test_edge_case_predictions_are_independent_of_adjacent_rows(spark):
    # Synthetic inputs: control characters, non-ASCII punctuation and very short texts.
    texts = [
        None,
        "a",
        "",
        "B",
        "ba\0ce\x7f",
        " ",
        "«ЦÉ»—di\xa0FO…",
        "é",
        "语。言",
        "\n",
        "a b",
        "7",
    ]
    rows = [
        (text, lang) for lang, start in (("aa", 0), ("bb", 5)) for text in texts[start:]
    ]
    profiles = {
        k: build_reference_profile([text for text, lang in rows if lang == k], 50)
        for _, k in rows
    }
    identifier = train_language_identifier(
        make_labelled_df(spark, rows).coalesce(1), 50, 20
    )
    documents = make_documents_df(
        spark, [(7, text) for text in texts + texts[::-1]]
    ).coalesce(1)
    predictions = identifier.identify(documents).collect()
    assert [row.text for row in predictions] == texts + texts[::-1]
    for row in predictions:
        doc_profile = build_reference_profile([row.text], 20)
        (best_distance, lang), (second_distance, _) = sorted(
            (
                sum(
                    abs(p.index(n) - rank) if n in p else 50
                    for rank, n in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, p in profiles.items()
        )
        expected = (
            ("und", 0)
            if doc_profile == [b" "]
            else (lang, pytest.approx(1 - best_distance / second_distance))
        )
        assert (row.lang_pred, row.score) == expected


def test_counts_batch_in_one_call_with_one_ngram_per_byte(spark, monkeypatch):
    identifier = train_language_identifier(
        make_labelled_df(spark, [("ba ce", "aa"), ("di fo", "bb")])
    )
    count_spy = Mock(wraps=language._counted)
    monkeypatch.setattr(language, "_counted", count_spy)
    predictions = identifier._predictions(pa.array(["ce ba", "fo di"] * 100))
    assert predictions.field("lang_pred").to_pylist() == ["aa", "bb"] * 100
    (call,) = count_spy.call_args_list
    assert len(call.args[0]) == 200 * len(" ce ba ")


def test_empty_training_set_predicts_undetermined(spark):
    identifier = train_language_identifier(make_labelled_df(spark, []))
    assert (
        identifier.identify(make_documents_df(spark, ["words"])).first().lang_pred
        == "und"
    )


def test_rejects_too_many_distinct_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        build_language_profiles(
            make_labelled_df(spark, [("text", lang) for lang in "abc"])
        )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = language_predictions(spark, sample_dir).where("held_out")
    rows = predictions.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.96
    assert all(0 <= row.score <= 1 for row in rows)
