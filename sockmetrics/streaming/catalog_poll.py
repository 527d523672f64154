"""Publish the product table to the catalog topic on a fixed poll interval.

The shop's catalog source re-reads the whole product table on every poll and
appends each row as one envelope record.  Here a ``rate`` stream only drives
the clock: every micro-batch re-reads the table through ``read_products``
(for example ``spark.read.jdbc`` or a Parquet folder), encodes the rows and
writes them under the micro-batch's own folder of the topic, so a replayed
poll rewrites the same folder instead of appending twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sockmetrics.sources.catalog import catalog_publish
from sockmetrics.sources.topics import as_log_rows

CATALOG_TOPIC = "DBInfo"

# Offsets of one poll start at poll_number * OFFSET_STRIDE within each partition.
OFFSET_STRIDE = 1 << 32


def poll_records(products: DataFrame, poll: int, partitions: int = 4) -> DataFrame:
    """One poll's catalog records as landed topic rows (key null, spread over partitions)."""
    records = catalog_publish(products)
    part = F.pmod(F.hash(F.col("sockid")), F.lit(partitions))
    numbered = records.withColumn("_part", part).withColumn(
        "_n", F.row_number().over(Window.partitionBy("_part").orderBy("sockid")) - 1
    )
    return as_log_rows(
        numbered.withColumn("key", F.lit(None).cast("string")),
        CATALOG_TOPIC,
        F.col("_part"),
        F.lit(poll) * F.lit(OFFSET_STRIDE) + F.col("_n"),
        F.current_timestamp(),
    )


def start_catalog_publisher(
    spark: SparkSession,
    read_products: Callable[[], DataFrame],
    topic_path: str,
    checkpoint: str,
    interval: str = "10 seconds",
    partitions: int = 4,
) -> StreamingQuery:
    """Start polling: every ``interval`` the whole table is published again."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()

    def publish(batch: DataFrame, batch_id: int) -> None:
        poll_records(read_products(), batch_id, partitions).write.mode("overwrite").parquet(
            f"{topic_path.rstrip('/')}/poll={batch_id}"
        )

    return (
        ticks.writeStream.queryName("catalog_publisher")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
