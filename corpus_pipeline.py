"""Corpus preparation: keep good documents, drop near copies, mask secrets, pack into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.near_duplicates import keep_one_of_each_group
from salesmart.llm.packing import packed_pieces
from salesmart.llm.quality import keep_good_documents
from salesmart.llm.secrets import mask_documents
from salesmart.runtime import stored
from salesmart.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    return keep_good_documents(spark, docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(spark, docs)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return mask_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of all documents."""
    return packed_pieces(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result, from which the next one starts."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name)
    return docs
