"""Operators configured with production settings, exposed as ``(spark, data_dir)`` queries."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from rxtrends.llm.decontamination import find_contamination
from rxtrends.llm.extraction import extract_main_text
from rxtrends.llm.language import train_language_identifier
from rxtrends.llm.packing import pack_documents
from rxtrends.llm.pseudonyms import pseudonymise
from rxtrends.llm.quality import train_quality_classifier
from rxtrends.llm.simhash import find_near_duplicate_groups
from rxtrends.llm.tokens import Vocabulary
from rxtrends.llm.toxicity import train_toxicity_classifier
from rxtrends.sources.files import escape_glob_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
# Spark redacts config values from its logs when the key contains "secret".
KEY_SETTING = "spark.rxtrends.pseudonyms.secret"
TRIAL_KEY = "public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{name}.parquet"))


def is_held_out() -> Column:
    """Flag rows in the 25% of document IDs held out from training as the test set."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read one label column as ``(doc_id, label)``, excluding held-out rows."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key, or warn and fall back to the public trial key."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    logging.getLogger(__name__).warning(
        "Anyone can undo pseudonyms until %s is set", KEY_SETTING
    )
    return TRIAL_KEY


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences, returning chunks with token IDs and a checksum.

    ``tokenizer_dir`` defaults to $TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    vocabulary = Vocabulary.from_file(path, by_word=True)
    chunks = pack_documents(documents, vocabulary, END_OF_DOCUMENT_ID)
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _predictions(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select("doc_id", is_held_out(), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    documents = read_table(spark, data_dir, "documents")
    classifier = train_quality_classifier(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    return _predictions(documents, classifier.score("text"), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    documents = read_table(spark, data_dir, "documents")
    classifier = train_toxicity_classifier(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    return _predictions(documents, classifier.score("text"), TOXICITY_THRESHOLD)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles built from the training split."""
    documents = read_table(spark, data_dir, "documents")
    identifier = train_language_identifier(documents.where(~is_held_out()))
    return identifier.identify(documents).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and the path where it was found."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "path")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap, matched items and spans to remove."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the 2,048-token training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("token_ids")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms and report the count and kinds replaced."""
    pseudonymised = pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", size("pii_kinds").alias("n_replaced"), "pii_kinds"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")
