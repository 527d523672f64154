"""Decoded event streams from the landed logs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sockmetrics.operators import decode as D
from sockmetrics.operators import ledger as L
from sockmetrics.session import configure
from sockmetrics.sources import catalog as C
from sockmetrics.sources.logs import RAW_LOG_COLUMNS, RECORD_ID, from_kafka, read_log_stream


@dataclass(frozen=True)
class StreamOptions:
    """Where the logs are and how to read them.

    By default ``sales_path`` and ``purchases_path`` are folders of landed log
    files.  With ``kafka_servers`` set they are Kafka topic names, read from
    their earliest offsets (the Kafka connector must be on the classpath);
    ``max_files_per_trigger`` then bounds the offsets taken per micro-batch.
    """

    sales_path: str
    purchases_path: str
    max_files_per_trigger: int | None = None
    kafka_servers: str | None = None


def raw_stream(spark: SparkSession, path: str, opts: StreamOptions) -> DataFrame:
    """Raw log rows of one log as a stream, from landed files or from Kafka."""
    if not opts.kafka_servers:
        return read_log_stream(spark, path, opts.max_files_per_trigger)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", opts.kafka_servers)
        .option("subscribe", path)
        .option("startingOffsets", "earliest")
    )
    if opts.max_files_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(opts.max_files_per_trigger))
    return from_kafka(reader.load())


def decoded_stream(spark: SparkSession, path: str, spec: D.EventSpec, opts: StreamOptions) -> DataFrame:
    """Every record of one log, decoded with its ``valid`` flag, each record name once.

    However late a record or its copy arrives, it is neither lost nor counted
    twice: the names seen stay in the state store (on disk, by RocksDB).
    """
    return D.decode_records(raw_stream(spark, path, opts), spec).dropDuplicates(RECORD_ID)


def event_stream(spark: SparkSession, path: str, spec: D.EventSpec, opts: StreamOptions) -> DataFrame:
    """Typed valid events of one log, each record once."""
    return D.valid_events(decoded_stream(spark, path, spec, opts), spec, dedupe=False)


def rejected_stream(spark: SparkSession, path: str, spec: D.EventSpec, opts: StreamOptions) -> DataFrame:
    """Invalid records of one log with their reason, each record once."""
    return D.rejected_records(decoded_stream(spark, path, spec, opts), spec, dedupe=False)


def ledger_stream(spark: SparkSession, opts: StreamOptions) -> DataFrame:
    """The ledger as a stream: decoded sales and purchases in one stream."""
    configure(spark)
    return L.build_ledger(
        event_stream(spark, opts.sales_path, D.SALE, opts),
        event_stream(spark, opts.purchases_path, D.PURCHASE, opts),
    )


def record_stream(spark: SparkSession, opts: StreamOptions) -> DataFrame:
    """Every landed row of both logs in one stream, typed, copies included.

    ``value`` and ``reason`` are kept for invalid records only, so that what
    follows moves narrow rows.
    """
    configure(spark)

    def one(path: str, spec: D.EventSpec) -> DataFrame:
        buyer = F.col("buyer_id") if spec is D.SALE else F.lit(None).cast("string")
        bad = ~F.col("valid")
        return D.decode_records(raw_stream(spark, path, opts), spec).select(
            "key", F.when(bad, F.col("value")).alias("value"), *RAW_LOG_COLUMNS[2:], F.lit(spec.kind).alias("kind"),
            "unit_price", "quantity", "item_type", "supplier_id", buyer.alias("buyer_id"), "valid",
            F.when(bad, D.reason_text(spec)).alias("reason"))

    return one(opts.sales_path, D.SALE).unionByName(one(opts.purchases_path, D.PURCHASE))


def catalog_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Product rows of the catalog feed as a stream, from its earliest record."""
    configure(spark)
    return C.unwrap(read_log_stream(spark, path, max_files_per_trigger))
