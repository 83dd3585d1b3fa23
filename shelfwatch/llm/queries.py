"""Queries that run the corpus operators with production parameters on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from shelfwatch.llm.documents import (
    is_held_out,
    read_table,
    repartition_for_parallelism,
)
from shelfwatch.llm.language import identify_languages, train_language_automata
from shelfwatch.llm.lines import find_repeated_lines
from shelfwatch.llm.lm_scoring import score_documents
from shelfwatch.llm.mixing import select_mixture
from shelfwatch.llm.packing import pack_documents
from shelfwatch.llm.quality import assess_quality
from shelfwatch.llm.recipes import TRAINING_MIXTURE
from shelfwatch.llm.search import quantize, top_k_search
from shelfwatch.llm.simhash import find_near_duplicates
from shelfwatch.llm.token_counts import count_tokens
from shelfwatch.llm.toxicity import score_toxicity, train_toxicity

TOXIC_SCORE = 0.7
TOKEN_LIMIT = 512


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and if it is kept."""
    return assess_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (col("too_short") | col("repeats_words")).alias("base_failed"),
        "kept",
        col("failed").alias("rules_failed"),
        "host_failure_rate",
        "host_blocked",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(3))
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    scores = score_toxicity(docs, train_toxicity(docs, labels))
    return scores.select("doc_id", is_held_out(3), "score", predicted)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line passages that occur earlier in the corpus from each document."""
    return find_repeated_lines(read_table(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches by inner product for each vector whose id is divisible by 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k_search(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, holding out a fifth of the documents from training."""
    return score_documents(read_table(spark, data_dir), training=~is_held_out(5))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_automata(docs.where(~is_held_out(3)))
    )
    return predictions.select(
        "doc_id", is_held_out(3), "lang_pred", "score", "bits_per_byte"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch."""
    return select_mixture(read_table(spark, data_dir), TRAINING_MIXTURE)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, and return each piece's position and checksum."""
    return pack_documents(
        repartition_for_parallelism(read_table(spark, data_dir))
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicates(read_table(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, if it exceeds the token limit, and how many characters fit."""
    return count_tokens(
        repartition_for_parallelism(read_table(spark, data_dir)), budgets=[TOKEN_LIMIT]
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        col("fitting_chars")[0].alias("fitting_chars"),
    )
