"""Clean a corpus and encode it: quality rules, near and shared-passage duplicates, benchmark leaks, token ids.

``run(spark, data_dir)`` applies ``STAGES`` to the ``documents`` table. Every stage works
on all documents that the one before kept, and stores its result in the cluster's shared
folder, so a lost executor costs no finished stage. All stages but the last return the
columns of ``documents``; the last one returns the token ids of what is left, which decode to its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe, decontaminate, rule_forest, simhash, substring_dedup
from larder.llm.files import new_folder
from larder.storage import keep


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break the fixed rules or that the isolation forest rejects."""
    stats = keep(rule_forest.rule_statistics(docs))
    forest = rule_forest.fit_forest(stats, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return rule_forest.keep_good(docs, forest)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave each passage that documents share in one of them."""
    cleaned = substring_dedup.remove_shared_passages(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return bpe.encode(docs, bpe.tokenizer_text())


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_duplicates),
    ("substring dedup", shared_passages),
    ("benchmark decontamination", benchmark_leaks),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
