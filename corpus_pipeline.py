"""Turn raw documents into a training corpus, stage by stage.

Each stage takes (spark, docs, data_dir) and returns documents. ``run`` writes every stage's
result as Parquet and gives it to the next one, so a lost executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from camwatch.llm import decontamination, line_dedup, mixture, ngram_jaccard, quality
from camwatch.llm.common import stored
from camwatch.llm.queries import LEAST_QUALITY, table


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches 0.3, by a model fitted on all labelled ones."""
    model = quality.train(docs, table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= LEAST_QUALITY)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds; n_chars follows the text."""
    return (line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(docs.columns))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return ngram_jaccard.keep_one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark_items(docs, table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated to their sources' target rates, in random order."""
    return mixture.mix_sources(docs)


STAGES = [
    ("quality", good_texts),
    ("line dedup", new_lines),
    ("near copies", one_of_near_copies),
    ("decontamination", without_benchmarks),
    ("mixture", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus made from the folder's documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
