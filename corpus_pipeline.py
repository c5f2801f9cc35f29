"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the rows its predecessor kept. ``run`` stores every stage's result as
Parquet in the session's shared folder and reads it back for the next, so a lost executor
costs one stage at most and every intermediate corpus can be inspected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.jaccard_join import near_duplicates
from skyledger.llm.mixing import mix_sources
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import ACCEPT, fit_quality, score_quality
from skyledger.llm.secrets import mask_secrets, scan_secrets
from skyledger.sources.workspace import new_run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that the quality network accepts; it learns from the ``labels`` table."""
    network = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, network).where(F.col("score") >= ACCEPT).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Of rows that share an id one stays. Rows without an id can't be told apart; all of them stay.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document, with credentials in its text masked."""
    masked = mask_secrets(docs, scan_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its target size."""
    mixed, _ = mix_sources(docs)
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return mixed.where("copies > 0").select(*docs.columns, copies.alias("_copy")).drop("_copy")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of the training window, as pieces of documents."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", remove_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
