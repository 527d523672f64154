"""Live values that keep up with late records and with rows that change.

Each ``*_step`` processes the new records of one micro-batch and saves what the
next one needs; each ``read_*`` gives the values as they now stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sockmetrics.operators.ledger import SALE, is_purchase, is_sale, order_key
from sockmetrics.plans.hourly import window_end, with_stream_time
from sockmetrics.sources.topics import EVENT_TOPICS
from sockmetrics.streaming.record_batches import ledger_rows
from sockmetrics.streaming.seen import coverage
from sockmetrics.streaming.sinks import read_appended
from sockmetrics.streaming.state_tables import StateTables, latest

# Which records have landed.


def coverage_step(records: DataFrame, state: StateTables) -> None:
    """Nothing to add: the ranges that tell new records from old ones are the result."""


def read_coverage(spark: SparkSession, out: str) -> DataFrame:
    return coverage(latest(spark, f"{out}/state", "seen"))


# A total over a table whose rows change.

_EVENT = "struct<o: struct<ts: timestamp, k: int, p: int, s: bigint>, amount: double>"
PAIRS = f"item_id string, sale {_EVENT}, purchase {_EVENT}"
_MONEY = "decimal(38,9)"
TOTAL = f"products bigint, total_profit {_MONEY}"


def _change(function, old: Column, new: Column) -> Column:
    """An aggregate of the new values with the old ones taken back; nulls are values not in the table."""
    zero = F.lit(0)
    return F.coalesce(function(new), zero) - F.coalesce(function(old), zero)


def pair_total_step(records: DataFrame, state: StateTables) -> None:
    """Latest sale minus latest purchase of each product, and their sum.

    Each changed product gives one update with its old and its new pair.  Sums
    are exact decimals, so what enters the total leaves it without a trace.
    """
    def newest(kind: Column) -> Column:
        return F.max(F.when(kind, F.struct(order_key().alias("o"), "amount")))

    pairs = state.previous("pairs", PAIRS)
    news = ledger_rows(records).groupBy("item_id").agg(newest(is_sale()).alias("new_sale"), newest(is_purchase()).alias("new_purchase"))
    updates = state.save("updates", news.join(pairs, "item_id", "left").select(
        "item_id", F.struct("sale", "purchase").alias("old"),
        F.struct(F.greatest("sale", "new_sale").alias("sale"), F.greatest("purchase", "new_purchase").alias("purchase")).alias("new")))
    state.save("pairs", pairs.join(updates, "item_id", "left_anti").unionByName(updates.select("item_id", "new.sale", "new.purchase")))
    old, new = (F.col(f"{c}.sale.amount").cast(_MONEY) - F.col(f"{c}.purchase.amount").cast(_MONEY) for c in ("old", "new"))
    change = updates.agg(_change(F.count, old, new).alias("products"), _change(F.sum, old, new).cast(_MONEY).alias("total_profit"))
    both = state.previous("total", TOTAL).unionByName(change)
    state.save("total", both.agg(F.sum("products").alias("products"), F.sum("total_profit").cast(_MONEY).alias("total_profit")))


def read_pair_total(spark: SparkSession, out: str) -> DataFrame:
    return latest(spark, f"{out}/state", "total").where("products > 0").select("products", F.col("total_profit").cast("double").alias("total_profit"))


# Hours under the zero-grace rule.

STREAM_TIME = "kind string, kafka_partition int, latest timestamp"
HOURS = "kind string, window_start timestamp, amount double, events bigint"


def no_grace_step(records: DataFrame, state: StateTables) -> None:
    """Hourly sums without the records that came after their log had passed their hour's end.

    The latest time seen in each log partition is carried from one micro-batch
    to the next, so where the batches are cut makes no difference as long as
    records land in the order of their offsets.
    """
    rows = ledger_rows(records).select("kind", "kafka_partition", "seq", "ts", "amount")
    before = state.previous("stream_time", STREAM_TIME)
    marked = with_stream_time(rows).join(F.broadcast(before), ["kind", "kafka_partition"], "left")  # one row per log partition
    kept = marked.where(F.col("on_time") & (F.col("latest").isNull() | (window_end(F.col("window_start")) > F.col("latest"))))
    sums = kept.groupBy("kind", "window_start").agg(F.sum("amount").alias("amount"), F.count("*").alias("events"))
    hours = state.previous("hours", HOURS).unionByName(sums)
    state.save("hours", hours.groupBy("kind", "window_start").agg(F.sum("amount").alias("amount"), F.sum("events").alias("events")))
    times = before.unionByName(rows.select("kind", "kafka_partition", F.col("ts").alias("latest")))
    state.save("stream_time", times.groupBy("kind", "kafka_partition").agg(F.max("latest").alias("latest")))


def read_no_grace_revenue(spark: SparkSession, out: str) -> DataFrame:
    return latest(spark, f"{out}/state", "hours").where(F.col("kind") == SALE).select(
        "window_start", window_end(F.col("window_start")).alias("window_end"), F.col("amount").alias("revenue"), F.col("events").alias("sales"))


# Values observed while records pass.


def monitor_step(out: str):
    """Append each micro-batch's records to ``out/records`` and what was observed of them to ``out/values``.

    The values are collected by the tasks that write the records, without a job of their own.
    """

    def step(records: DataFrame, state: StateTables) -> None:
        seen, values = Observation(f"records {state.batch_id}"), []
        for kind, topic in EVENT_TOPICS.items():
            here, good = F.col("kind") == kind, F.col("valid")
            values += [
                F.count_if(here).alias(f"{topic}_records"), F.count_if(here & ~good).alias(f"{topic}_rejected"),
                F.coalesce(F.sum(F.when(here & good, F.col("unit_price") * F.col("quantity"))), F.lit(0.0)).alias(f"{topic}_amount"),
                F.max(F.when(here, F.unix_micros("ts"))).alias(f"{topic}_latest")]
        records.observe(seen, *values).write.mode("overwrite").parquet(f"{out}/records/batch_id={state.batch_id}")
        found = seen.get
        rows = [(t, *(found[f"{t}_{v}"] for v in ("records", "rejected", "amount", "latest"))) for t in EVENT_TOPICS.values() if found[f"{t}_records"]]
        table = state.spark.createDataFrame(rows, "topic string, records bigint, rejected bigint, amount double, latest bigint")
        table.select(*table.columns[:-1], F.timestamp_micros("latest").alias("latest_ts")).write.mode("overwrite").parquet(f"{out}/values/batch_id={state.batch_id}")

    return step


def read_monitor(spark: SparkSession, out: str) -> DataFrame:
    """The values of all micro-batches together; ``out/values`` has them one by one."""
    return read_appended(spark, f"{out}/values").groupBy("topic").agg(
        F.sum("records").alias("records"), F.sum("rejected").alias("rejected"), F.sum("amount").alias("amount"), F.max("latest_ts").alias("latest_ts"))
