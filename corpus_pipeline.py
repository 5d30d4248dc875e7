"""Turn raw documents into packed training sequences.

Every stage gets the documents that the stages before it kept and decides on all of them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from issueloom.llm.exactdups import drop_exact_duplicates
from issueloom.llm.mixing import mixed_documents
from issueloom.llm.ngramjoin import drop_similar
from issueloom.llm.packing import pack_documents
from issueloom.llm.quality import keep_good
from issueloom.llm.saved import shared_folder
from issueloom.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, which learn from the labelled documents."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"), read_table(spark, sf_dir, "documents", ["doc_id", "text"]))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_duplicates(docs)


def similar_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_similar(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some repeatedly, so that each source has its share, in training order."""
    return mixed_documents(docs, position="position")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences, in the stages of training that the mix gives them."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), position="position")


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("n-gram jaccard join", similar_dedup),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the landed documents. Each result is written to the shared checkpoint
    folder and read again, so a later failure repeats one stage at most."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
