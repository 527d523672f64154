"""Live values of every event, where a late event changes those after it.

Both keep the events themselves, in folders by day, and look only at the days
and products that a micro-batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sockmetrics.operators.ledger import PURCHASE, SALE, expense, order_key, revenue
from sockmetrics.operators.running import partitions_for
from sockmetrics.plans.temporal import profit_per_sale, running_metrics
from sockmetrics.sources.stored_table import exists
from sockmetrics.streaming.record_batches import Step, ledger_rows
from sockmetrics.streaming.state_tables import StateTables, latest

EVENTS = ["kind", "kafka_partition", "seq", "ts", "item_id", "unit_price", "amount"]
_EVENT_TYPES = "kind string, kafka_partition int, seq bigint, ts timestamp, item_id string, unit_price double, amount double, day date, batch_id bigint"


def _events(spark: SparkSession, out: str) -> DataFrame:
    if not exists(spark, f"{out}/events"):
        return spark.createDataFrame([], _EVENT_TYPES).where(F.lit(False))  # so that joins with it are left out
    return spark.read.schema(_EVENT_TYPES).option("basePath", f"{out}/events").parquet(f"{out}/events")


def _append_events(rows: DataFrame, out: str, batch_id: int) -> None:
    # By time, so that a day with many events has many files and a quiet one has one.
    dealt = rows.select(*EVENTS).withColumn("day", F.to_date("ts")).repartitionByRange(partitions_for(rows), "ts", "seq")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(f"{out}/events/batch_id={batch_id}")


# The running totals after each event.

SLICES = "slice timestamp, revenue double, expenses double, purchase_count bigint"


def _sums(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("revenue"), F.coalesce(F.sum(expense()), F.lit(0.0)).alias("expenses"),
        F.count(expense()).alias("purchase_count"))


def running_totals_step(out: str) -> Step:
    """Store the events, and the sums of each hour.

    A late event changes one hour's sums; the totals after all later events
    follow from them, so none of those is written again.
    """

    def step(records: DataFrame, state: StateTables) -> None:
        rows = ledger_rows(records)
        _append_events(rows, out, state.batch_id)
        slices = state.previous("slices", SLICES).unionByName(_sums(rows, F.date_trunc("hour", "ts").alias("slice")))
        state.save("slices", slices.groupBy("slice").agg(*[F.sum(c).alias(c) for c in ("revenue", "expenses", "purchase_count")]))

    return step


def _with_means(totals: DataFrame, *columns: str) -> DataFrame:
    return totals.select(
        *columns, "revenue", "expenses", (F.col("revenue") - F.col("expenses")).alias("profit"), "purchase_count",
        F.when(F.col("purchase_count") > 0, F.col("expenses") / F.col("purchase_count")).alias("avg_purchase"))


def totals_after(spark: SparkSession, out: str, kind: str, kafka_partition: int, seq: int, ts) -> DataFrame:
    """The running totals after one event: the sums of the hours before its own, and its own hour's events up to it."""
    at = F.lit(ts).cast("timestamp")
    hour = F.date_trunc("hour", at)
    place = F.struct(at.alias("ts"), F.lit(int(kind == SALE)).alias("k"), F.lit(kafka_partition).alias("p"), F.lit(seq).cast("bigint").alias("s"))
    before = latest(spark, f"{out}/state", "slices").where(F.col("slice") < hour).drop("slice")
    same = _events(spark, out).where((F.col("day") == F.to_date(at)) & (F.col("ts") >= hour) & (order_key() <= place))
    both = before.unionByName(_sums(same))
    return _with_means(both.agg(*[F.sum(c).alias(c) for c in ("revenue", "expenses", "purchase_count")]))


def read_running_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals after every event read so far."""
    return running_metrics(_events(spark, out))


# The profit of each sale.

_PROFITS = "kafka_partition int, seq bigint, ts timestamp, item_id string, revenue double, lot_expense double, profit double"


def sale_profits_step(out: str) -> Step:
    """Send each sale's profit against its product's latest purchase lot, and again whenever a late purchase changes it.

    Only the span of a product's events that the new ones can change is looked
    at: from the purchase before the earliest of them to the one after the latest.
    """

    def step(records: DataFrame, state: StateTables) -> None:
        spark = state.spark
        new = ledger_rows(records).select(*EVENTS)
        old = _events(spark, out).where(F.col("batch_id") < state.batch_id).select(*EVENTS)
        touched = new.groupBy("item_id").agg(F.min(order_key()).alias("first"), F.max(order_key()).alias("last"))
        lots = old.where(F.col("kind") == PURCHASE).withColumn("o", order_key()).join(touched, "item_id")
        ends = lots.groupBy("item_id").agg(
            F.max(F.when(F.col("o") < F.col("first"), F.col("o"))).alias("lot_before"), F.min(F.when(F.col("o") > F.col("last"), F.col("o"))).alias("lot_after"))
        spans = touched.join(ends, "item_id", "left").select("item_id", F.coalesce("lot_before", "first").alias("begin"), "lot_after")
        place = order_key()
        again = old.join(spans, "item_id").where((place >= F.col("begin")) & (F.col("lot_after").isNull() | (place < F.col("lot_after")))).select(*EVENTS)
        found = profit_per_sale(again.unionByName(new).checkpoint())
        sent = read_sale_profits(spark, out, before=state.batch_id).select("kafka_partition", "seq", F.col("lot_expense").alias("sent"))
        changed = found.join(sent, ["kafka_partition", "seq"], "left").where("sent IS NULL OR sent <> lot_expense").drop("sent")
        changed.write.mode("overwrite").parquet(f"{out}/profits/batch_id={state.batch_id}")
        _append_events(new, out, state.batch_id)

    return step


def read_sale_profits(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """What was sent last of each sale."""
    if not exists(spark, f"{out}/profits"):
        return spark.createDataFrame([], _PROFITS).where(F.lit(False))
    sent = spark.read.schema(f"{_PROFITS}, batch_id bigint").option("basePath", f"{out}/profits").parquet(f"{out}/profits")
    sent = sent if before is None else sent.where(F.col("batch_id") < before)
    columns = [c for c in sent.columns if c not in ("batch_id", "kafka_partition", "seq")]
    if sent.select("batch_id").distinct().count() < 2:  # only a later micro-batch sends a sale again
        return sent.select("kafka_partition", "seq", *columns)
    last = sent.repartition(partitions_for(sent), "kafka_partition", "seq").groupBy("kafka_partition", "seq").agg(F.max_by(F.struct(*columns), "batch_id").alias("r"))
    return last.select("kafka_partition", "seq", "r.*")
