"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before kept. The first four return the columns of documents. Rows without a
doc_id are documents of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import free_name, new_folder, read_table, stored, with_keys
from courtside.llm.decontaminate import find_items
from courtside.llm.jaccard import similar_groups
from courtside.llm.packing import pack
from courtside.llm.quality import judge_quality
from courtside.llm.secret_scan import redact


def by_key(keyed: DataFrame, key: str) -> DataFrame:
    return keyed.select(F.col(key).alias("doc_id"), "text")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that neither the fixed limits nor the learnt rules reject."""
    key = free_name(docs, "_key")
    keyed = with_keys(docs, key)
    kept = judge_quality(by_key(keyed, key), read_table(spark, sf_dir, "labels")).where("kept").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(kept, key, "left_semi").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id. Of rows that repeat its
    id and text one is kept."""
    key = free_name(docs, "_key")
    keyed = with_keys(docs, key)
    first = similar_groups(by_key(keyed, key)).where("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    kept = keyed.join(first, key, "left_semi")
    repeated = stored(keyed.groupBy(key).count().where("count > 1").select(key), "repeated")
    once = kept.join(repeated, key, "left_semi").dropDuplicates([key, "text"])
    return kept.join(repeated, key, "left_anti").unionByName(once).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    key = free_name(docs, "_key")
    keyed = with_keys(docs, key)
    leaks = find_items(by_key(keyed, key), read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(leaks, key, "left_anti").select(docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every row, repeated ones too, with its secrets replaced by a mark. Null and empty texts stay as they
    are, and an empty table gives an empty one."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in the training sequences. A null text counts as empty, repeated rows are
    packed as often as they occur, and an empty table gives an empty one."""
    return pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_folder(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
