"""Keyed Parquet tables of which an update rewrites only the parts it changes.

Rows are dealt by a hash of their key into a fixed number of folders
(``key_part=<n>``).  An upsert writes the new content of the changed folders
beside the table first, then replaces those folders alone.  If that stops
halfway, readers take the changed folders from beside the table, and the next
update finishes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sockmetrics.sources.stored_table import PART, exists, finish_write, read_stored, replace_stored

#: Folders of a table.
PARTS = 32


def part_of(key: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int")


def _changed(path: str) -> str:
    return f"{path.rstrip('/')}.changed"


def _applied(path: str) -> str:
    return f"{_changed(path)}/_APPLIED"


def _half_applied(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{_changed(path)}/_SUCCESS") and not exists(spark, _applied(path))


def _apply(spark: SparkSession, path: str) -> None:
    """Replace the folders of the table that stand changed beside it."""
    spark.read.parquet(_changed(path)).repartition(PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)
    _mark_applied(spark, path)


def _mark_applied(spark: SparkSession, path: str) -> None:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_applied(path))
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def _parts(rows: DataFrame) -> list[int]:
    return [r[0] for r in rows.select(PART).distinct().collect()]  # at most the fixed number of folders


def read_dealt(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's rows; None if it was never written."""
    table = read_stored(spark, path)
    if table is not None and PART in table.columns and _half_applied(spark, path):
        changed = spark.read.parquet(_changed(path))
        table = table.where(~F.col(PART).isin(_parts(changed))).unionByName(changed)
    return table if table is None else table.drop(PART)


def deal(spark: SparkSession, table: DataFrame, path: str, key: Sequence[str], parts: int = PARTS) -> None:
    """Make ``table`` the whole content of the dealt table at ``path``."""
    replace_stored(spark, table.withColumn(PART, part_of(key, parts)), path)
    if _half_applied(spark, path):  # of the content that was replaced
        _mark_applied(spark, path)


def upsert_dealt(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str], parts: int = PARTS, null_keys_match: bool = True) -> None:
    """Put ``rows``, one for each key, in place of the table's rows with the same key.

    A table that isn't dealt yet, or doesn't exist, is dealt as a whole.  Give
    the same ``key`` and ``parts`` for all updates of a table.
    """
    rows = rows.persist()  # used up to three times
    try:
        finish_write(spark, path)
        stored = read_stored(spark, path)
        if stored is None:
            return deal(spark, rows, path, key, parts)
        dealt = PART in stored.columns
        if dealt and _half_applied(spark, path):
            _apply(spark, path)
        if dealt:
            rows = rows.withColumn(PART, part_of(key, parts))
            changed = _parts(rows)
            if not changed:
                return None
            stored = spark.read.parquet(path).where(F.col(PART).isin(changed))
        same = [stored[k].eqNullSafe(rows[k]) if null_keys_match else stored[k] == rows[k] for k in key]
        merged = stored.join(rows.select(*key), same, "left_anti").unionByName(rows.select(*stored.columns))
        if not dealt:
            return deal(spark, merged, path, key, parts)
        merged.repartition(PART).write.mode("overwrite").partitionBy(PART).parquet(_changed(path))
        return _apply(spark, path)
    finally:
        rows.unpersist()
