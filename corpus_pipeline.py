"""Corpus pipeline: raw documents to packed training sequences, in four stages.

Each stage gets all documents that the one before kept.  Their results are
written as Parquet below the session's checkpoint folder, so a later failure
never repeats an earlier stage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landkeep.llm.language import keep_known_languages
from landkeep.llm.packing import pack_documents
from landkeep.llm.quality_rules import keep_good_quality
from landkeep.llm.simhash import drop_near_duplicates


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any of the labelled languages."""
    return keep_known_languages(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_quality(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every remaining document in byte sequences of the permitted lengths."""
    return pack_documents(docs, F.octet_length("text"))


STAGES = [
    ("language", identify_languages),
    ("quality", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def _work_folder(spark: SparkSession) -> str:
    """A new folder below spark.checkpoint.dir, or a temporary one if a local session names none."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if shared is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="pipeline-")
    return f"{shared}/pipeline-{uuid.uuid4().hex}"


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result says where each kept document lies."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), _work_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
