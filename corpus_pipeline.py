"""Builds a training mix from the stored documents.

Each stage takes the documents its predecessor kept and works on all of them:
toxic texts, exact copies, near copies and texts with benchmark passages go,
and the rest is mixed to the sources' target weights. Stages are written as
Parquet in between, so a later one never repeats an earlier one's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.decontamination import drop_contaminated
from shoplens.llm.exact_dedup import drop_copies
from shoplens.llm.frames import read_corpus, stored
from shoplens.llm.mixing import mixed_documents
from shoplens.llm.simhash_dedup import drop_near_copies
from shoplens.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a classifier of the labelled ones finds toxic."""
    return drop_toxic(docs, read_corpus(spark, base_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return drop_near_copies(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, base_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and drop documents so that each source meets its target weight."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("benchmark decontamination", benchmark_passages),
    ("source mix", source_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix of the documents under ``base_dir``."""
    docs = read_corpus(spark, base_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
