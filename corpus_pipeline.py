"""From raw documents to packed training sequences, in five stages.

Each stage is (name, function of (spark, docs, folder)).  It works on all that the
stage before it kept.  ``run`` writes each result as Parquet and reads it
again for the next stage, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.decontamination import find_leaks
from candlewick.llm.jaccard_join import one_of_each_group
from candlewick.llm.packing import pack_documents
from candlewick.llm.quality import judge_quality
from candlewick.llm.secrets import redact_secrets
from candlewick.plans.tables import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return judge_quality(docs).where("kept").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where(F.size("leak_items") == 0).select(docs.columns)


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = redact_secrets(docs, work_dir(spark, "secret_ledger"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of text its place in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("secret scans", redacted_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
