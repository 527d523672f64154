"""The results table: upserts by key into a Parquet table folder.

The table holds ``requirement_id, result_key, result, updated_at``.  An upsert
replaces the rows whose key appears in the update and keeps every other row
unchanged (a null ``result_key`` matches nothing).  Replaying an update gives
the same rows (``updated_at`` aside), so a replayed micro-batch is harmless.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sockmetrics.sources.dealt_table import read_dealt
from sockmetrics.sources.stored_table import finish_write, replace_stored

TABLE_COLUMNS = ["requirement_id", "result_key", "result", "updated_at"]
KEY = ("requirement_id", "result_key")


def stamped(updates: DataFrame, updated_at: dt.datetime | None = None) -> DataFrame:
    """Results as rows of the table, written now or at ``updated_at``."""
    stamp = F.lit(updated_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    return updates.select(
        F.col("requirement_id").cast("int").alias("requirement_id"),
        F.col("result_key").cast("string").alias("result_key"),
        F.col("result").cast("string").alias("result"),
        stamp.alias("updated_at"),
    )


def changed_results(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """The updates that are new or differ from the table, each with the text it replaces.

    A key that the table has more than once counts as changed, so that one row of it is left.
    """
    held = existing.where("result_key IS NOT NULL").groupBy(*KEY).agg(
        F.count("*").alias("rows"), F.max(F.struct("updated_at", "result"))["result"].alias("old_result"))
    joined = updates.select(*KEY, "result").join(held, list(KEY), "left")
    same = (F.col("rows") == 1) & F.col("old_result").eqNullSafe(F.col("result"))
    return joined.where(F.col("rows").isNull() | ~same).select(*KEY, "old_result", "result")


def merged_table(
    existing: DataFrame,
    updates: DataFrame,
    key: Sequence[str] = KEY,
    updated_at: dt.datetime | None = None,
) -> DataFrame:
    """Rows of ``existing`` whose key is not updated, plus the updates stamped ``updated_at``."""
    new_rows = stamped(updates, updated_at)
    keys = new_rows.select(*key).distinct()
    cond = [existing[k] == keys[k] for k in key]
    kept = existing.join(keys, cond, "left_anti").select(*TABLE_COLUMNS)
    return kept.unionByName(new_rows)


def upsert_results(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: Sequence[str] = KEY,
    updated_at: dt.datetime | None = None,
) -> DataFrame:
    """Upsert ``updates`` (requirement_id, result_key, result; one row per key) into
    the table at ``path`` and return the table as it now stands."""
    finish_write(spark, path)
    existing = read_dealt(spark, path).select(*TABLE_COLUMNS)
    replace_stored(spark, merged_table(existing, updates, key, updated_at), path)
    return spark.read.parquet(path)


def copy_table(spark: SparkSession, source: DataFrame, path: str) -> str:
    """Create a results table at ``path`` holding ``source``'s rows."""
    source.select(*TABLE_COLUMNS).write.mode("errorifexists").parquet(path)
    return path


MERGE_RESULTS_SQL = """
MERGE INTO {table} AS t
USING {staging} AS s
ON t.requirement_id = s.requirement_id AND t.result_key = s.result_key
WHEN MATCHED THEN UPDATE SET result = s.result, updated_at = s.updated_at
WHEN NOT MATCHED THEN INSERT (requirement_id, result_key, result, updated_at)
  VALUES (s.requirement_id, s.result_key, s.result, s.updated_at)
"""


def upsert_results_jdbc(
    spark: SparkSession,
    updates: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    staging_table: str | None = None,
    updated_at: dt.datetime | None = None,
) -> None:
    """Upsert into an existing database table: the executors write the update
    rows to a staging table with Spark's JDBC writer, then one ``MERGE`` runs in
    the database.  The rows never pass through the Spark driver; replaying the
    same update leaves the same rows.  Needs the database's JDBC driver on the
    classpath and a database that supports ``MERGE``.
    """
    staging = staging_table or f"{table}_staging"
    stamp = F.lit(updated_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    rows = updates.select(
        F.col("requirement_id").cast("int"), F.col("result_key").cast("string"),
        F.col("result").cast("string"), stamp.alias("updated_at"),
    )
    rows.write.jdbc(url, staging, mode="overwrite", properties=properties)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        statement = conn.createStatement()
        statement.executeUpdate(MERGE_RESULTS_SQL.format(table=table, staging=staging))
        statement.close()
    finally:
        conn.close()


def read_products_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read the whole product table over JDBC (one poll of the catalog)."""
    return spark.read.jdbc(url, table, properties=properties)
