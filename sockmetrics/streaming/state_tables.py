"""Versioned state tables for ``foreachBatch`` jobs.

Micro-batch ``n`` reads the newest complete version below ``n`` of each state
table and writes version ``n`` (``<root>/<name>/v=<n>``).  Spark replays a
micro-batch with the same id after a failure, so a replay recomputes and
overwrites the same version from the same input: the state never counts a
record twice.  Of the versions that a run has written, the newest ``KEPT`` stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


KEPT = 3
#: Version folders that this process has written, by state table, oldest first.
_written: dict[str, list[str]] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, path: str) -> list[int]:
    """Complete versions (with a success marker) stored under ``path``."""
    jvm, hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        leaf = status.getPath().getName()
        if leaf.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(leaf[2:]))
    return sorted(out)


class StateTables:
    """The state tables of one micro-batch."""

    def __init__(self, spark: SparkSession, root: str, batch_id: int):
        self.spark, self.root, self.batch_id = spark, root.rstrip("/"), batch_id

    def previous(self, name: str, schema: str) -> DataFrame:
        older = [v for v in versions(self.spark, f"{self.root}/{name}") if v < self.batch_id]
        if not older:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/{name}/v={older[-1]}")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}/v={self.batch_id}"
        df.write.mode("overwrite").parquet(path)
        mine = _written.setdefault(f"{self.root}/{name}", [])
        if path not in mine:
            mine.append(path)
        while len(mine) > KEPT:
            _, old, fs = _fs(self.spark, mine.pop(0))
            fs.delete(old, True)
        return self.spark.read.parquet(path)


def latest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest complete version of a state table."""
    found = versions(spark, f"{root.rstrip('/')}/{name}")
    if not found:
        raise FileNotFoundError(f"no complete version of {name} under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}/v={found[-1]}")
