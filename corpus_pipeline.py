"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import near_duplicates, packing, quality_classifier, quality_rules, secret_scan
from tessera.llm.common import read_table, store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or unusual among their peers."""
    return quality_rules.keep_good_documents(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones, as they were before any stage, takes for bad."""
    unfiltered = read_table(spark, tables_dir, "documents")
    return quality_classifier.keep_good_documents(docs, unfiltered, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the tokenised documents out in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
