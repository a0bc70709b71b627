"""Text classifier that identifies oral liquids, trained on manually labelled descriptions.

The rule-based liquid filter wrongly matches eye drops and injections, and misses syrups and
uppercase descriptions. A model using word features can handle these cases.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from rxtrends.functions.bnf import is_liquid
from rxtrends.functions.numbers import sum_or_zero
from rxtrends.functions.text import ascii_lower
from rxtrends.operators.cohorts import ALL_FORMS, Cohort
from rxtrends.operators.series import items_by_cohort
from rxtrends.session import checkpointed

NUM_HASH_FEATURES = 1 << 15

# Strong enough to avoid overfitting to a mislabelled example through its drug name.
REGULARISATION = 0.002


def _with_features(descriptions: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram features, with all numbers normalized to 0."""
    text = regexp_replace(ascii_lower("bnf_description"), "[0-9][0-9.]*", "0")
    words = regexp_extract_all(text, lit(r"[\p{L}0/%]+"), 0)
    bigrams = transform(
        "words", lambda word, i: concat_ws(" ", word, get("words", i + 1))
    )
    terms_df = descriptions.withColumn("words", words).withColumn(
        "terms", concat("words", bigrams)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    return hashing_tf.setBinary(True).transform(terms_df)


def train(labels: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression, excluding holdout rows and null descriptions or labels."""
    training_df = labels.where(~col("holdout")).dropna(
        subset=["bnf_description", "oral_liquid"]
    )
    if training_df.isEmpty():
        raise ValueError("There are no labelled descriptions to learn from")
    estimator = LogisticRegression(
        family="binomial",
        regParam=REGULARISATION,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    label = col("oral_liquid").cast("double").alias("label")
    return estimator.fit(_with_features(training_df).select("features", label))


def classify(model: LogisticRegressionModel, descriptions: DataFrame) -> DataFrame:
    """Return ``(bnf_description, probability, predicted_liquid)`` for each distinct description."""
    distinct_descriptions = descriptions.select("bnf_description").dropna().distinct()
    return (
        model.transform(_with_features(distinct_descriptions))
        .select(
            "bnf_description",
            vector_to_array(col("probability"))[1].alias("probability"),
        )
        .withColumn("predicted_liquid", col("probability") >= 0.5)
    )


def compare_liquid_series(
    model: LogisticRegressionModel, df: DataFrame, cohorts: Sequence[Cohort] = ALL_FORMS
) -> DataFrame:
    """Sum each cohort's monthly items: total, and liquid according to the filter, model and both.

    This shows how sensitive findings about children are to the choice of filter.
    """
    described_df = df.withColumn("bnf_description", col("bnf_name"))
    totals = checkpointed(
        items_by_cohort(described_df, cohorts, by=("month", "bnf_description"))
    )
    matches_filter = is_liquid("bnf_description")
    predicted_liquid = col("predicted_liquid")
    return (
        totals.join(classify(model, totals), "bnf_description", "left")
        .groupBy("cohort", "month")
        .agg(
            sum_or_zero("items").alias("items"),
            sum_or_zero("items", where=matches_filter).alias("filter_items"),
            sum_or_zero("items", where=predicted_liquid).alias("model_items"),
            sum_or_zero("items", where=matches_filter & predicted_liquid).alias(
                "agreed_items"
            ),
        )
    )
