"""Parquet tables that are replaced in place and survive an interrupted write.

A new version is first written whole beside the table, then into it.  Spark
marks a folder as complete only after its last file, so at any moment at least
one of the two is complete, and readers take that one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Tables with this column are stored in a folder for each of its values (see ``dealt_table``).
PART = "key_part"


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _beside(path: str) -> str:
    return f"{path.rstrip('/')}.next"


def _interrupted(spark: SparkSession, path: str) -> bool:
    """Whether a write into the table itself has not ended."""
    return not exists(spark, f"{path.rstrip('/')}/_SUCCESS") and exists(spark, f"{_beside(path)}/_SUCCESS")


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's newest complete version; None if it was never written."""
    if _interrupted(spark, path):
        return spark.read.parquet(_beside(path))
    return spark.read.parquet(path) if exists(spark, path) else None


def finish_write(spark: SparkSession, path: str) -> None:
    """Complete a write that was interrupted; call it before computing the next version from the table."""
    if _interrupted(spark, path):
        _write_whole(spark.read.parquet(_beside(path)), path)


def _write_whole(table: DataFrame, path: str) -> None:
    folders = [PART] if PART in table.columns else []
    dealt = table.repartition(PART) if folders else table
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*folders).parquet(path)


def replace_stored(spark: SparkSession, table: DataFrame, path: str) -> None:
    """Make ``table``, which may be computed from the stored one, its new content."""
    table.write.mode("overwrite").parquet(_beside(path))
    _write_whole(spark.read.parquet(_beside(path)), path)
