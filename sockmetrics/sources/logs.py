"""Read the raw message logs (sales, purchases, catalog) in batch or as streams.

The logs are landed broker records: one row per record with its key and JSON
text as sent.  They are always read with an explicit schema, never inferred,
so a bad file cannot change the column types of a running job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a landed topic row (the Kafka source's key/value/topic/partition/
# offset/timestamp, with key and value as text).
RAW_LOG_SCHEMA = (
    "key string, value string, topic string, kafka_partition int, "
    "kafka_offset bigint, ts timestamp"
)

RAW_LOG_COLUMNS = ["key", "value", "topic", "kafka_partition", "kafka_offset", "ts"]

# The columns that name a record; rows equal in them are copies of one record.
RECORD_ID = ["topic", "kafka_partition", "kafka_offset"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


#: A log with fewer scan splits, about 2 GB, is spread before it is decoded.
SMALL_LOG_SPLITS = 16


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed log with the fixed raw schema.

    JSON decoding is the costliest step per record, and a small log may lie in
    one or two Parquet row groups, so that as few tasks would decode it.  It is
    spread round-robin first.  A larger log scans in many splits and is never
    shuffled undecoded, whatever the size of the cluster.
    """
    df = spark.read.schema(RAW_LOG_SCHEMA).parquet(path).select(*RAW_LOG_COLUMNS)
    return df.repartition(SMALL_LOG_SPLITS) if _input_splits(df) < SMALL_LOG_SPLITS else df


def _input_splits(df: DataFrame) -> int:
    """Number of scan splits; a large number when it cannot be known (remote sessions)."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return 1 << 30


def read_log_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a landed log from its earliest file.

    ``path`` is a folder of Parquet files that grows as new records land, or a
    single Parquet file.  Files are taken in modification-time order, so a
    restart from a checkpoint resumes after the last committed file.
    """
    reader = spark.readStream.schema(RAW_LOG_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stripped = path.rstrip("/")
    if stripped.endswith(".parquet"):
        parent, _, name = stripped.rpartition("/")
        reader = reader.option("basePath", parent or "/")
        source = f"{parent}/{{{name}}}"
    else:
        source = stripped
    return reader.parquet(source).select(*RAW_LOG_COLUMNS)


def from_kafka(df: DataFrame) -> DataFrame:
    """Shape rows of Spark's Kafka source like landed log rows.

    Use with ``spark.readStream.format("kafka").option("subscribe", topic)``
    (the Kafka connector must be on the classpath).
    """
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp").alias("ts"),
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))
