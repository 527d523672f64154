"""The shop metrics service: both logs as streams, all twelve metrics kept current.

One streaming query reads the sales and purchases logs from their first
record and decodes them with explicit schemas.  Each micro-batch then, in
``foreachBatch``, drops records that an earlier one had, by the offset ranges
read so far, and:

1. writes the batch's invalid records to the quarantine folder;
2. merges the batch into small state tables: sums and counts per type and
   per hour, the latest sale and purchase per product, and per product the
   lot state for metric 7 (latest sale, the latest purchase at or before it,
   and purchases after it that a late sale could still need);
3. derives the results of the keys the batch changed, appends them to the
   results topic folder, and upserts them into the results table by
   (requirement_id, result_key).

State tables are versioned by micro-batch id (``v=<id>``): batch ``n`` reads
the newest version below ``n`` and writes ``v=n``.  A batch replayed after a
restart therefore rewrites the same version and the same results, and no
record counts twice.  The work per batch grows with the state (types, hours,
products) and the batch, not with the history.
"""

from __future__ import annotations

import logging
import signal
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sockmetrics.functions.formatting import hour_key, two_decimals
from sockmetrics.operators.decode import REJECTED_COLUMNS
from sockmetrics.operators.ledger import kind_rank
from sockmetrics.plans.hourly import window_start
from sockmetrics.plans.results import encode_results
from sockmetrics.session import configure
from sockmetrics.sources.dealt_table import upsert_dealt
from sockmetrics.sources.results_table import KEY, stamped
from sockmetrics.sources.topics import RESULTS_TOPIC, as_log_rows
from sockmetrics.streaming.inputs import StreamOptions, record_stream
from sockmetrics.streaming.record_batches import ledger_rows
from sockmetrics.streaming.seen import new_records
from sockmetrics.streaming.state_tables import StateTables

#: Partitions of the results topic; a key's results always go to the same one.
RESULT_PARTITIONS = 16
#: Metrics with a single value, which are reported after each micro-batch.
SINGLE_VALUES = (8, 9, 10, 12, 13)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ServicePaths:
    """Folders the service owns: state, quarantine, results topic; and the results table it updates."""

    state: str
    quarantine: str
    results_topic: str
    results_table: str


def _order(prefix: str = "") -> Column:
    return F.struct(
        F.col(f"{prefix}ts").alias("ts"), F.col(f"{prefix}kr").alias("k"),
        F.col(f"{prefix}kafka_partition").alias("p"), F.col(f"{prefix}seq").alias("s"),
    )


TYPE_SCHEMA = "item_type string, sales bigint, purchases bigint, revenue double, expenses double"
HOUR_SCHEMA = "window_start timestamp, sales bigint, purchases bigint, revenue double, expenses double"
LATEST_SCHEMA = (
    "item_id string, kind string, o struct<ts:timestamp,k:int,p:int,s:bigint>, amount double"
)
LOT_SCHEMA = (
    "item_id string, sale_o struct<ts:timestamp,k:int,p:int,s:bigint>, sale_amount double, "
    "lot_o struct<ts:timestamp,k:int,p:int,s:bigint>, lot_amount double"
)
PENDING_SCHEMA = "item_id string, o struct<ts:timestamp,k:int,p:int,s:bigint>, amount double"


def _sum_merge(prev: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    both = prev.unionByName(delta)
    return both.groupBy(key).agg(
        F.sum("sales").alias("sales"), F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"), F.sum("expenses").alias("expenses"),
    )


def _book(rows: DataFrame, key: str) -> DataFrame:
    sale = F.col("kind") == F.lit("sale")
    return rows.groupBy(key).agg(
        F.count(F.when(sale, 1)).alias("sales"),
        F.count(F.when(~sale, 1)).alias("purchases"),
        F.coalesce(F.sum(F.when(sale, F.col("amount"))), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(~sale, F.col("amount"))), F.lit(0.0)).alias("expenses"),
    )


def process_batch(batch: DataFrame, batch_id: int, paths: ServicePaths) -> None:
    """Merge one micro-batch into the state and publish the results it changes."""
    spark = batch.sparkSession
    state = StateTables(spark, paths.state, batch_id)
    with ExitStack() as kept:
        records = _keep(new_records(_keep(batch, kept), state), kept)
        _process(spark, records, state, batch_id, paths, kept)


def _keep(table: DataFrame, kept: ExitStack) -> DataFrame:
    """The table, computed once for all its uses until ``kept`` is closed."""
    kept.callback(table.unpersist)
    return table.persist()


def _process(spark: SparkSession, batch: DataFrame, state: StateTables, batch_id: int, paths: ServicePaths, kept: ExitStack) -> None:
    # 1. Quarantine.
    batch.where(~F.col("valid")).select(*REJECTED_COLUMNS).write.mode("overwrite").parquet(
        f"{paths.quarantine.rstrip('/')}/batch_id={batch_id}"
    )
    rows = ledger_rows(batch).withColumn("kr", kind_rank())

    # 2. State merges.
    types = state.save("types", _sum_merge(state.previous("types", TYPE_SCHEMA), _book(rows, "item_type"), "item_type"))
    hour_delta = _keep(_book(rows.withColumn("window_start", window_start(F.col("ts"))), "window_start"), kept)
    hours = state.save("hours", _sum_merge(state.previous("hours", HOUR_SCHEMA), hour_delta, "window_start"))
    latest_delta = _keep(_newest(rows.select("item_id", "kind", _order().alias("o"), "amount")), kept)
    latest_prev = state.previous("latest", LATEST_SCHEMA)
    latest = _keep(state.save("latest", _newest(latest_prev.unionByName(latest_delta))), kept)
    lots = _merge_lots(state, rows, latest)

    # 3. Results of changed keys.
    changed_items = latest_delta.select("item_id").distinct()
    changed_hours = hour_delta.select("window_start")
    per_item = latest.join(changed_items, "item_id", "left_semi").select(
        F.when(F.col("kind") == "sale", F.lit(5)).otherwise(F.lit(6)).alias("requirement_id"),
        F.col("item_id").alias("result_key"), F.col("amount").alias("value"),
    )
    lot_rows = lots.join(changed_items, "item_id", "left_semi").where(F.col("lot_amount").isNotNull()).select(
        F.lit(7).alias("requirement_id"), F.col("item_id").alias("result_key"),
        (F.col("sale_amount") - F.col("lot_amount")).alias("value"),
    )
    totals = types.agg(
        F.sum("sales").alias("ns"), F.sum("purchases").alias("np"),
        F.sum("revenue").alias("rev"), F.sum("expenses").alias("exp"),
    )
    total_rows = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit(8).alias("requirement_id"), F.when(F.col("ns") > 0, F.col("rev")).alias("value")),
                F.struct(F.lit(9).alias("requirement_id"), F.when(F.col("np") > 0, F.col("exp")).alias("value")),
                F.struct(
                    F.lit(10).alias("requirement_id"),
                    F.when(F.col("ns") + F.col("np") > 0, F.col("rev") - F.col("exp")).alias("value"),
                ),
                F.struct(
                    F.lit(12).alias("requirement_id"),
                    F.when(F.col("np") > 0, F.col("exp") / F.col("np")).alias("value"),
                ),
            )
        ).alias("r")
    ).select(F.col("r.requirement_id").alias("requirement_id"), F.lit("total").alias("result_key"),
             F.col("r.value").alias("value")).where(F.col("value").isNotNull())
    type_rows = types.where(F.col("purchases") > 0).select(
        F.lit(11).alias("requirement_id"), F.col("item_type").alias("result_key"),
        (F.col("expenses") / F.col("purchases")).alias("value"),
    )
    hour_state = hours.join(changed_hours, "window_start", "left_semi")
    hour_rows = hour_state.select(
        F.explode(
            F.array(
                F.struct(F.lit(14).alias("requirement_id"), F.when(F.col("sales") > 0, F.col("revenue")).alias("value")),
                F.struct(F.lit(15).alias("requirement_id"), F.when(F.col("purchases") > 0, F.col("expenses")).alias("value")),
                F.struct(
                    F.lit(16).alias("requirement_id"),
                    F.when((F.col("sales") > 0) & (F.col("purchases") > 0), F.col("revenue") - F.col("expenses")).alias("value"),
                ),
            )
        ).alias("r"),
        hour_key(F.col("window_start")).alias("result_key"),
    ).select(F.col("r.requirement_id").alias("requirement_id"), "result_key",
             F.col("r.value").alias("value")).where(F.col("value").isNotNull())
    numeric = per_item.unionByName(lot_rows).unionByName(total_rows).unionByName(type_rows).unionByName(hour_rows)
    published = numeric.select("requirement_id", "result_key", "value", two_decimals(F.col("value")).alias("result"))
    top = (
        types.where((F.col("sales") > 0) & (F.col("purchases") > 0))
        .orderBy((F.col("revenue") - F.col("expenses")).desc(), F.col("item_type").asc())
        .limit(1)
        .select(F.lit(13).alias("requirement_id"), F.lit("maxProfit").alias("result_key"),
                F.lit(None).cast("double").alias("value"), F.col("item_type").alias("result"))
    )
    results = published.unionByName(top).withColumn("requirement_id", F.col("requirement_id").cast("int"))
    results = results.persist()
    try:
        feed = results.select(
            "requirement_id", "result_key", "value", "result",
            F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("int").alias("kafka_partition"),
            F.lit(None).cast("bigint").alias("seq"),
        )
        _topic_rows(encode_results(feed), batch_id).write.mode("overwrite").parquet(
            f"{paths.results_topic.rstrip('/')}/batch_id={batch_id}"
        )
        upsert_dealt(spark, stamped(results), paths.results_table, KEY, null_keys_match=False)
        for row in results.where(F.col("requirement_id").isin(*SINGLE_VALUES)).orderBy("requirement_id").collect():
            log.info("batch %d: metric %d is %s", batch_id, row["requirement_id"], row["result"])
    finally:
        results.unpersist()


def _newest(events: DataFrame) -> DataFrame:
    """The latest event of each product and kind."""
    return events.groupBy("item_id", "kind").agg(F.max(F.struct("o", "amount")).alias("r")).select(
        "item_id", "kind", F.col("r.o").alias("o"), F.col("r.amount").alias("amount")
    )


def _topic_rows(records: DataFrame, batch_id: int) -> DataFrame:
    """Encoded results as rows of the results topic; each micro-batch has its own range of 2^33 offsets."""
    dealt = records.select(F.col("record_key").alias("key"), F.col("record_value").alias("value")).repartition(RESULT_PARTITIONS, "key")
    row_of_task = F.monotonically_increasing_id() % F.lit(1 << 33)
    return as_log_rows(dealt, RESULTS_TOPIC, F.spark_partition_id(), F.lit(batch_id * (1 << 33)) + row_of_task, F.current_timestamp())


def _merge_lots(state: StateTables, rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Per product: latest sale, the latest purchase at or before it, and purchases after it.

    A sale may arrive at any time after it was made, so every purchase newer
    than the product's latest sale is kept: it can still become the lot.
    ``latest`` has the latest sale and purchase of every product so far.
    """
    prev = state.previous("lots", LOT_SCHEMA)
    pending_prev = state.previous("pending", PENDING_SCHEMA)
    purchases = rows.where(F.col("kind") == "purchase").select("item_id", _order().alias("o"), "amount")
    old_lots = prev.where(F.col("lot_o").isNotNull()).select(
        "item_id", F.col("lot_o").alias("o"), F.col("lot_amount").alias("amount")
    )
    candidates = old_lots.unionByName(pending_prev).unionByName(purchases)
    latest_sale = latest.where(F.col("kind") == "sale").select("item_id", F.struct("o", "amount").alias("s"))
    joined = candidates.join(latest_sale, "item_id", "left")
    before = joined.where(F.col("s").isNotNull() & (F.col("o") <= F.col("s.o")))
    lot = before.groupBy("item_id").agg(F.max(F.struct("o", "amount")).alias("l"))
    pending = joined.where(F.col("s").isNull() | (F.col("o") > F.col("s.o"))).select("item_id", "o", "amount")
    state.save("pending", pending)
    items = latest.select("item_id").distinct()
    merged = items.join(latest_sale, "item_id", "left").join(lot, "item_id", "left").select(
        "item_id", F.col("s.o").alias("sale_o"), F.col("s.amount").alias("sale_amount"),
        F.col("l.o").alias("lot_o"), F.col("l.amount").alias("lot_amount"),
    )
    return state.save("lots", merged)


def start_service(
    spark: SparkSession,
    opts: StreamOptions,
    paths: ServicePaths,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the service; ``trigger`` defaults to processing everything available and stopping."""
    configure(spark)
    return (
        record_stream(spark, opts).writeStream.queryName("shop_metrics_service")
        .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, paths))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def stop_on_signal(query: StreamingQuery) -> None:
    """Stop the query cleanly on SIGTERM or SIGINT (the current micro-batch
    either commits or is replayed on the next start)."""

    def handler(signum, frame):
        query.stop()

    signal.signal(signal.SIGTERM, handler)
    signal.signal(signal.SIGINT, handler)
