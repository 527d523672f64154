"""Prepare documents for training: filter, de-duplicate, decontaminate and encode them.

``run(spark, tables_dir)`` applies the stages to the table ``documents``.  Each
stage's result is written to the checkpoint folder and read again by the next,
so a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sockmetrics.llm import byte_bpe, decontamination, quality, queries, simhash, toxicity
from sockmetrics.session import work_path


def kept(docs: DataFrame, mark: Callable[[DataFrame], DataFrame], keep: Column) -> DataFrame:
    """The rows for which ``mark``, given their texts, makes ``keep`` true, with all of their own columns as they were."""
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"))
    return mark(rows).where(keep).select("__row.*")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit(docs)
    return kept(docs, lambda rows: quality.with_quality(rows, model), F.col("accepted"))


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.fit(queries.labelled(spark, tables_dir, docs))
    return kept(docs, lambda rows: toxicity.with_toxicity(rows, model), ~F.col("toxic"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that benchmark items do not contaminate."""
    benchmark = queries.read(spark, tables_dir, "benchmark")
    return kept(docs, lambda rows: decontamination.with_contamination(rows, benchmark), ~F.col("contaminated"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    return byte_bpe.with_tokens(docs.select("doc_id", "lang", "source", "text"), queries.ranks()).drop("text")


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", not_in_benchmark),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = queries.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
