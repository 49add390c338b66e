"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, documents, tables_dir). Its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.llm.mixing import mixed_documents
from rentlens.llm.near_duplicates import keep_one_of_each
from rentlens.llm.packing import pack
from rentlens.llm.quality import drop_rejected
from rentlens.llm.repeated_lines import without_repeated_lines
from rentlens.llm.tokens import tokenizer_file
from rentlens.session import materialize
from rentlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that are their site's own."""
    return drop_rejected(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that later documents repeat."""
    return without_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources in their target shares; a document repeats once per epoch of its source."""
    return mixed_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
