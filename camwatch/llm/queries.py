"""One job per operator over a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camwatch.llm import (decontamination, embedding_copies, language_model, line_dedup, mixture, ngram_jaccard, quality,
                          repeated_passages, repeated_text, secrets, token_counts)

VOCABULARY = "byte_bpe_50k.json"
LEAST_QUALITY = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: str = "doc_id") -> Column:
    """One of five parts, numbered from 0, into which documents fall by their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return ngram_jaccard.near_copy_groups(table(spark, data_dir, "documents"), words=4, percent=85)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, how many an earlier document holds, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under models learnt from four fifths of them."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", fold() == 1)
    return language_model.score_texts(docs)


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with how alike they are and where they start."""
    return decontamination.find_benchmark_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_counts.count_tokens(table(spark, data_dir, "documents"), path)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by fixed pattern, their digest, and the places of all found."""
    found = secrets.scan_secrets(table(spark, data_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s["kind"] != "guess")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(written(fixed), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model fitted on labels of four fifths of them."""
    docs = table(spark, data_dir, "documents")
    model = quality.train(docs, table(spark, data_dir, "labels").where(fold() != 0))
    return (docs.select("doc_id", (fold() == 0).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embedding vectors linked by a cosine of at least 0.95."""
    return embedding_copies.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes that strings of 200 repeated bytes cover, and a digest of the rest."""
    return (repeated_text.remove_repeated_text(table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that sources weigh as the square roots of their sizes."""
    return mixture.mix_sources(table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that windows of 35 repeated words cover, and a digest of the rest."""
    return (repeated_passages.remove_repeated_passages(table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
