"""Helpers for building small document tables. All text is synthetic."""

import random

from rxtrends.session import create_local_dataframe

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
# Column names the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "label lang_pred score size draw row root identity fingerprint mask bits node spans word_spans "
    "n_hit n_words item_ids start length offset partition pii_kinds host path paths a.b"
).split()


def prose(rng: random.Random, n_words: int, syllables=SYLLABLES) -> str:
    """Generate sentences of synthetic words in which shorter words repeat more often."""
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = [" ".join(words[start : start + 9]) for start in range(0, n_words, 9)]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_df_with_conflicting_columns(spark, rows, schema):
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return create_local_dataframe(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
        f"{schema}, {extra_schema}",
    )


def make_documents_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` rows or plain texts, adding conflicting columns."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return make_df_with_conflicting_columns(spark, rows, "doc_id long, text string")


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )


def make_labels_df(spark, rows):
    rows_with_conflict = [(*row, "clash") for row in rows]
    return create_local_dataframe(
        spark, rows_with_conflict, "doc_id long, label int, text string"
    )


def score_texts(spark, classifier, texts) -> list[float]:
    return [
        row[0]
        for row in make_documents_df(spark, texts).select(classifier.score()).collect()
    ]
