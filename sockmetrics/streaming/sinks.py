"""Idempotent micro-batch sinks for keyed result tables and append-only outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sockmetrics.sources.dealt_table import upsert_dealt
from sockmetrics.sources.stored_table import replace_stored


def keyed_upsert(path: str, key: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch into a keyed table; read it with ``read_dealt``.

    A replayed micro-batch carries the same rows, so replaying is harmless.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        upsert_dealt(batch.sparkSession, batch, path, key)

    return run


def replace_table(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for complete-mode output: the batch is the whole table."""

    def run(batch: DataFrame, batch_id: int) -> None:
        replace_stored(batch.sparkSession, batch, path)

    return run


def batch_append(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each micro-batch under its own
    ``batch_id`` folder, replacing that folder if the batch is replayed."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return run


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by ``batch_append`` (without the batch folder column)."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.drop("batch_id")
