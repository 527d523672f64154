"""Publish records to topics: a folder of landed rows, or Kafka.

A landed topic folder holds rows shaped like the raw logs (key, value, topic,
kafka_partition, kafka_offset, ts), so anything this package publishes can be
read back with ``sources.logs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sockmetrics.sources.logs import RAW_LOG_COLUMNS, RAW_LOG_SCHEMA
from sockmetrics.sources.stored_table import exists

#: Topics that events and results are published to.
EVENT_TOPICS = {"sale": "sales", "purchase": "purchases"}
RESULTS_TOPIC = "results"


def purchase_value() -> Column:
    """A purchase's columns as the JSON text of its record."""
    return F.to_json(
        F.struct(
            F.col("item_id").alias("sockId"),
            F.col("unit_price").alias("purchasePrice"),
            F.col("quantity").alias("quantity"),
            F.col("supplier_id").alias("supplierId"),
            F.col("item_type").alias("type"),
        ),
        {"ignoreNullFields": "false"},
    )


def encode_events(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Typed sales and purchases as keyed JSON records in the raw logs' shape.

    Prices are written as JSON numbers (shortest text that reads back as the
    same double) and counts as integers, so decoding the records again gives
    the input rows back exactly.
    """
    opts = {"ignoreNullFields": "false"}
    sale_value = F.to_json(
        F.struct(
            F.col("item_id").alias("sockId"),
            F.col("unit_price").alias("pricePerPair"),
            F.col("quantity").alias("numPairs"),
            F.col("supplier_id").alias("supplierId"),
            F.col("buyer_id").alias("buyerId"),
            F.col("item_type").alias("type"),
        ),
        opts,
    )
    s = sales.select(
        F.lit("sale").alias("kind"), "kafka_partition", "seq", "ts", F.col("item_id").alias("key"), sale_value.alias("value")
    )
    p = purchases.select(
        F.lit("purchase").alias("kind"), "kafka_partition", "seq", "ts", F.col("item_id").alias("key"),
        purchase_value().alias("value"),
    )
    return s.unionByName(p)


def as_log_rows(records: DataFrame, topic: str, partition: Column, offset: Column, ts: Column) -> DataFrame:
    """Shape (key, value) records as landed topic rows."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.lit(topic).alias("topic"),
        partition.cast("int").alias("kafka_partition"),
        offset.cast("bigint").alias("kafka_offset"),
        ts.cast("timestamp").alias("ts"),
    ).select(*RAW_LOG_COLUMNS)


def append_to_folder(rows: DataFrame, path: str) -> None:
    """Append landed topic rows to a topic folder."""
    rows.select(*RAW_LOG_COLUMNS).write.mode("append").parquet(path)


def numbered(records: DataFrame, folder: str, partitions: int = 4) -> DataFrame:
    """Give (key, value) records a partition by key, offsets beyond those in the topic folder, and the current time."""
    spark = records.sparkSession
    held = spark.read.schema(RAW_LOG_SCHEMA).parquet(folder).agg(F.max("kafka_offset")).first()[0] if exists(spark, folder) else None
    return records.withColumns({
        "kafka_partition": F.pmod(F.hash(F.coalesce("key", "value")), F.lit(partitions)),
        "kafka_offset": F.monotonically_increasing_id() + F.lit(0 if held is None else held + 1),
        "ts": F.current_timestamp(),
    })


def publish(rows: DataFrame, topic: str, folder: str) -> DataFrame:
    """Append records to a topic folder as one new part of it, and return them as written.

    Columns that a log does not have are kept beside its own; readers of the log ignore them.
    """
    part = f"{folder.rstrip('/')}/part={uuid.uuid4().hex}"
    rows.withColumn("topic", F.lit(topic)).write.parquet(part)
    return rows.sparkSession.read.parquet(part)


def write_to_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Send (key, value) records to a Kafka topic (needs the Kafka connector)."""
    (
        records.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )

