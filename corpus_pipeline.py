"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves the input columns,
and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from rxtrends.llm import queries
from rxtrends.llm.decontamination import remove_contamination
from rxtrends.llm.pseudonyms import pseudonymise_text
from rxtrends.llm.quality import train_quality_classifier
from rxtrends.llm.simhash import drop_near_duplicates
from rxtrends.session import new_scratch_path
from rxtrends.sources.files import FileSystem, escape_glob_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled subset and drop low-scoring documents.

    Null text is scored as an empty string. If no documents are labelled, all are kept.
    """
    classifier = train_quality_classifier(
        docs, queries.read_training_labels(spark, sf_dir, "quality")
    )
    return docs.where(classifier.score("text") >= queries.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the text and update ``n_chars`` for modified documents."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return remove_contamination(docs, benchmark)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length. Null text stays null."""
    return docs.withColumn(
        "text", pseudonymise_text("text", queries.get_pseudonym_key(spark))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in the packed sequences."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet to the session's shared scratch directory and read
    back, so losing an executor only recomputes part of the current stage. Intermediate output is
    deleted once the next stage completes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    fs = FileSystem(spark, scratch_dir)
    stale_paths = []
    for name, stage in STAGES:
        path = f"{scratch_dir}/{fs.new_name(f'{name}-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        fs.remove_own(stale_paths)
        docs = spark.read.parquet(escape_glob_path(path))
        stale_paths = [path]
    return docs
