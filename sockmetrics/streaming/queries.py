"""Streaming metric queries.

Each ``start_*`` function starts one query writing to ``out`` with its
progress and state under ``checkpoint``; ``trigger`` is passed to
``DataStreamWriter.trigger`` (``{"availableNow": True}`` processes everything
available and stops, ``{"processingTime": "1 minute"}`` runs continuously).
``read_*`` functions read the query's current result table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sockmetrics.operators import decode as D
from sockmetrics.operators.ledger import expense, kind_rank, order_key, revenue
from sockmetrics.plans.hourly import window_end, window_start
from sockmetrics.plans.temporal import LATEST_COLUMNS
from sockmetrics.session import configure
from sockmetrics.sources.logs import RECORD_ID
from sockmetrics.streaming import sinks
from sockmetrics.streaming import as_run as AR
from sockmetrics.streaming.inputs import StreamOptions, catalog_stream, event_stream, ledger_stream, record_stream
from sockmetrics.streaming.record_batches import Step
from sockmetrics.streaming.record_batches import start as start_batches
from sockmetrics.streaming.state_tables import StateTables
from sockmetrics.streaming.state_tables import latest as latest_state

AVAILABLE_NOW = {"availableNow": True}


def _start(df: DataFrame, batch_fn, checkpoint: str, trigger: dict, mode: str, name: str) -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Metrics 5 and 6 as events arrive.


def event_values(spark: SparkSession, opts: StreamOptions) -> DataFrame:
    sales = event_stream(spark, opts.sales_path, D.SALE, opts).select(
        F.lit(5).alias("requirement_id"), "kafka_partition", "seq", "ts", "item_id", F.col("amount").alias("value")
    )
    purchases = event_stream(spark, opts.purchases_path, D.PURCHASE, opts).select(
        F.lit(6).alias("requirement_id"), "kafka_partition", "seq", "ts", "item_id", F.col("amount").alias("value")
    )
    return sales.unionByName(purchases)


def start_event_values(spark, opts: StreamOptions, out: str, checkpoint: str, trigger=AVAILABLE_NOW):
    """Append the value of each sale (metric 5) and purchase (metric 6)."""
    return _start(event_values(spark, opts), sinks.batch_append(out), checkpoint, trigger, "append", "event_values")


def read_event_values(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_appended(spark, out).select(
        "requirement_id", "kafka_partition", "seq", "ts", "item_id", "value"
    )


# Metrics 8 to 13 from one per-type aggregate.


def type_totals(spark: SparkSession, opts: StreamOptions) -> DataFrame:
    book = ledger_stream(spark, opts).groupBy("item_type").agg(
        F.count(revenue()).alias("sales"),
        F.count(expense()).alias("purchases"),
        F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(expense()), F.lit(0.0)).alias("expenses"),
    )
    return book.select(
        "item_type", "sales", "purchases", "revenue", "expenses",
        (F.col("revenue") - F.col("expenses")).alias("profit"),
        F.when(F.col("purchases") > 0, F.col("expenses") / F.col("purchases")).alias("avg_purchase"),
    )


def start_type_totals(spark, opts: StreamOptions, out: str, checkpoint: str, trigger=AVAILABLE_NOW):
    """Keep one row per product type current (complete mode: the type table is small)."""
    return _start(type_totals(spark, opts), sinks.replace_table(out), checkpoint, trigger, "complete", "type_totals")


# Metrics 14 to 16 from one per-hour aggregate.


def hourly_totals(spark: SparkSession, opts: StreamOptions) -> DataFrame:
    rows = ledger_stream(spark, opts).withColumn("window_start", window_start(F.col("ts")))
    book = rows.groupBy("window_start").agg(
        F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(expense()), F.lit(0.0)).alias("expenses"),
    )
    return book.select(
        "window_start", window_end(F.col("window_start")).alias("window_end"), "revenue", "expenses",
        (F.col("revenue") - F.col("expenses")).alias("profit"),
    )


def start_hourly_totals(spark, opts: StreamOptions, out: str, checkpoint: str, trigger=AVAILABLE_NOW):
    """Keep each hour's revenue, expenses and profit current; late rows are accepted
    (no watermark on the hour), changed hours are upserted."""
    return _start(
        hourly_totals(spark, opts), sinks.keyed_upsert(out, ["window_start"]), checkpoint, trigger, "update",
        "hourly_totals",
    )


# Latest sale and purchase per product, by ledger order.


def latest_items(spark: SparkSession, opts: StreamOptions) -> DataFrame:
    latest = ledger_stream(spark, opts).groupBy("item_id", "kind").agg(
        F.max(
            F.struct(
                order_key().alias("o"),
                *[F.col(c) for c in ("kafka_partition", "seq", "ts", "item_type", "unit_price", "quantity", "amount")],
            )
        ).alias("r")
    )
    return latest.select("item_id", "kind", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS[2:]])


def start_latest_items(spark, opts: StreamOptions, out: str, checkpoint: str, trigger=AVAILABLE_NOW):
    """Upsert the latest row per (product, kind); arrival order does not matter."""
    return _start(
        latest_items(spark, opts), sinks.keyed_upsert(out, ["item_id", "kind"]), checkpoint, trigger, "update",
        "latest_items",
    )


# A metric of the user's own.


def start_custom_metric(
    spark, opts: StreamOptions, metric: Callable[[DataFrame, DataFrame], DataFrame], key: Sequence[str], out: str, checkpoint: str,
    trigger=AVAILABLE_NOW,
):
    """Keep ``metric(sales, purchases)`` current as a table with one row per ``key``; it may leave either stream unused."""
    configure(spark)
    sales = event_stream(spark, opts.sales_path, D.SALE, opts)
    purchases = event_stream(spark, opts.purchases_path, D.PURCHASE, opts)
    return _start(metric(sales, purchases), sinks.keyed_upsert(out, key), checkpoint, trigger, "update", "custom_metric")


# Catalog snapshot.


def catalog_latest(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    rows = catalog_stream(spark, path, max_files_per_trigger).where(F.col("sock_id") != F.lit(""))
    latest = rows.groupBy("sock_id").agg(
        F.max(
            F.struct(
                F.col("ts").alias("ts"),
                F.col("kafka_partition").alias("p"),
                F.col("kafka_offset").alias("o"),
                "item_type", "price", "supplier_id",
            )
        ).alias("r")
    )
    return latest.select(
        "sock_id", F.col("r.item_type").alias("item_type"), F.col("r.price").alias("price"),
        F.col("r.supplier_id").alias("supplier_id"), F.col("r.ts").alias("as_of"),
    )


def start_catalog_snapshot(spark, path: str, out: str, checkpoint: str, trigger=AVAILABLE_NOW,
                           max_files_per_trigger: int | None = None):
    """Keep the current product table from the catalog feed (records without payload skipped)."""
    return _start(
        catalog_latest(spark, path, max_files_per_trigger), sinks.keyed_upsert(out, ["sock_id"]), checkpoint,
        trigger, "update", "catalog_snapshot",
    )


# Hourly revenue with a zero-delay watermark (Spark's own late-row rule).


def watermarked_hourly_revenue(spark: SparkSession, opts: StreamOptions) -> DataFrame:
    sales = event_stream(spark, opts.sales_path, D.SALE, opts).withWatermark("ts", "0 seconds")
    book = sales.groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("sales")
    )
    return book.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "revenue", "sales"
    )


def start_watermarked_hourly_revenue(spark, opts: StreamOptions, out: str, checkpoint: str, trigger=AVAILABLE_NOW):
    """Hourly revenue where rows behind the watermark (max event time seen in
    earlier micro-batches) are dropped; the cut depends on batch boundaries."""
    return _start(
        watermarked_hourly_revenue(spark, opts), sinks.keyed_upsert(out, ["window_start"]), checkpoint, trigger,
        "update", "watermarked_hourly_revenue",
    )


# Metrics as the shop's processors run them (arrival order across micro-batches).


def _start_as_run(spark, opts: StreamOptions, step: Step, out: str, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    """Run ``step`` over the valid events of each micro-batch, each record once.

    Records are told apart by their offsets (``streaming.seen``), which deals them
    into as many partitions as they need; Spark's own de-duplication of streams
    keeps the same few, however many rows a micro-batch has.
    """
    records = record_stream(spark, opts).select(
        *RECORD_ID, "ts", "kind", F.col("key").alias("item_id"), "item_type",
        (F.col("unit_price") * F.col("quantity")).alias("amount"), "valid",
    )

    def run(new: DataFrame, state: StateTables) -> None:
        step(new.where("valid").select(
            "kind", "kafka_partition", F.col("kafka_offset").alias("seq"), "ts", kind_rank().alias("kr"), "item_id", "item_type", "amount",
        ), state)

    return start_batches(records, run, out, checkpoint, trigger, name)


def start_profit_per_sale_as_run(spark, opts: StreamOptions, out: str, checkpoint: str, trigger=AVAILABLE_NOW):
    """Each sale's profit against the latest purchase lot seen for its product when
    the sale arrives (rows of one micro-batch are taken in ledger order)."""
    def step(rows: DataFrame, state: StateTables) -> None:
        AR.lot_profit_batch(rows, state, f"{out.rstrip('/')}/rows")

    return _start_as_run(spark, opts, step, out, checkpoint, trigger, "profit_per_sale_as_run")


def read_profit_per_sale_as_run(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_appended(spark, f"{out.rstrip('/')}/rows")


def start_total_profit_changelog(spark, opts: StreamOptions, out: str, checkpoint: str, trigger=AVAILABLE_NOW):
    """Per product, the running sum of every latest-pair profit update; the total is
    the sum of the per-product subtotals."""
    return _start_as_run(spark, opts, AR.pair_changelog_batch, out, checkpoint, trigger, "total_profit_changelog")


def read_total_profit_changelog(spark: SparkSession, out: str) -> DataFrame:
    agg = latest_state(spark, f"{out.rstrip('/')}/state", "changelog").agg(
        F.sum("subtotal").alias("total_profit_changelog"), F.sum("updates").alias("_n")
    )
    return agg.where(F.col("_n") > 0).select("total_profit_changelog")


def start_peak_profit_type(spark, opts: StreamOptions, out: str, checkpoint: str, trigger=AVAILABLE_NOW):
    """Per type, the highest running profit ever reached; the answer is the top row."""
    return _start_as_run(spark, opts, AR.type_peak_batch, out, checkpoint, trigger, "peak_profit_type")


def read_peak_profit_type(spark: SparkSession, out: str) -> DataFrame:
    return (
        latest_state(spark, f"{out.rstrip('/')}/state", "peaks")
        .where(F.col("peak").isNotNull())
        .orderBy(F.col("peak").desc(), "peak_o")
        .limit(1)
        .select("item_type", F.col("peak").alias("profit"))
    )
