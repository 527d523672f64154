"""The text operators applied to whole tables in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sockmetrics.llm import byte_bpe, decontamination, html_text, language_id, licenses, packing, phrases, quality, samples, simhash, toxicity, url_filter, winnowing, workers
from sockmetrics.session import checkpoint_root

RANKS = "byte_bpe_multi_50k.tiktoken"
#: The ranks of the tokenizer byte_bpe_50k.json, whose ids sequences are packed with.
PACKING_RANKS = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    workers.send_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """The merge ranks in a folder of tokenizers, by default the one named by TOKENIZER_DIR."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def labelled(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of the documents that toxicity is learned from.

    The labels are sampled first, so that their bounded number, under 1 MB, can
    be sent to the documents and no text is shuffled.
    """
    labels = read(spark, tables_dir, "labels").select("doc_id", "toxic").where("toxic is not null")
    return docs.select("doc_id", "text").join(F.broadcast(samples.about(labels, toxicity.TRAINING_DOCS)), "doc_id")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return byte_bpe.with_tokens(docs, ranks(), keep_ids=False).drop("text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_text.with_main_text(read(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.with_toxicity(docs, toxicity.fit(labelled(spark, tables_dir, docs))).drop("text")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licenses.scan(read(spark, tables_dir, "documents"))


def half_edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return winnowing.with_half_edits(read(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash.near_duplicates(read(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return decontamination.with_contamination(docs, read(spark, tables_dir, "benchmark")).drop("text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted languages; a quarter of the documents, by a hash of their id, is held out of the training."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.with_language(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")), model).drop("text")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return url_filter.with_verdict(read(spark, tables_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.with_quality(docs, quality.fit(docs)).drop("text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.packed(docs, ranks(name=PACKING_RANKS), keep_ids=False)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phrases.collocations(read(spark, tables_dir, "documents").select("text", "lang"))
