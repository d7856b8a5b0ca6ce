"""Prepares the document table for training: from raw documents to token ids on disk.

Each stage takes the documents its predecessor kept and works on all of them.
All but the last return the columns of the document table; the last writes the
token store and reports where each document lies in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paygrid.llm.decontamination import decontaminate
from paygrid.llm.quality_rules import apply_quality_rules
from paygrid.llm.simhash_dedup import drop_near_duplicates
from paygrid.llm.source_mixing import sample_mixture
from paygrid.llm.text import stored
from paygrid.llm.token_store import store_documents


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor documents, and boilerplate lines from the others."""
    return apply_quality_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote the benchmark."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target weights."""
    return sample_mixture(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids as compressed planes and report every document's place."""
    return store_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the document table; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
