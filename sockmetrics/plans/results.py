"""The twelve published metrics as one tagged feed, its record encoding, and
the reduction to what the results table must hold.

Metric numbers follow the shop's numbering:

====  ==============================  ==========================
id    metric                          result_key
====  ==============================  ==========================
5     revenue of each sale            product id
6     expense of each purchase        product id
7     profit of each sale (lot)       product id
8     total revenue                   total
9     total expenses                  total
10    total profit                    total
11    mean purchase per type          product type
12    mean purchase                   total
13    most profitable type            maxProfit (result: type)
14    hourly revenue                  hour start, ISO UTC
15    hourly expenses                 hour start, ISO UTC
16    hourly profit                   hour start, ISO UTC
====  ==============================  ==========================

All twelve branches read the same ledger; within one plan Spark reuses the
identical de-duplication shuffles of the two logs, so each log is scanned and
decoded once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockmetrics.functions.formatting import hour_key, two_decimals
from sockmetrics.operators.ledger import is_purchase, is_sale
from sockmetrics.plans import hourly as H
from sockmetrics.plans import metrics as M
from sockmetrics.plans import temporal as T
from sockmetrics.session import checkpoint_root

FEED_COLUMNS = ["requirement_id", "result_key", "value", "result", "ts", "kafka_partition", "seq"]
RESULT_COLUMNS = ["requirement_id", "result_key", "result"]
TABLE_COLUMNS = ["requirement_id", "result_key", "result", "updated_at"]

# Record keys the shop writes to the results topic, per metric.
RECORD_KEYS = {
    8: "total", 9: "total", 10: "total", 12: "total",
    13: "maxProfit",
    14: "TotalRevenue", 15: "TotalExpenses", 16: "Total",
}


def _event_rows(df: DataFrame, rid: int, value: str) -> DataFrame:
    return df.select(
        F.lit(rid).alias("requirement_id"),
        F.col("item_id").alias("result_key"),
        F.col(value).cast("double").alias("value"),
        "ts", "kafka_partition", "seq",
    )


def numeric_feed(ledger: DataFrame) -> DataFrame:
    """Every published value before formatting: (requirement_id, result_key,
    value, ts, kafka_partition, seq, label).  ``label`` is the published text of
    metric 13 (a type name); the other metrics publish their value.
    """
    return _feed(
        ledger,
        _event_rows(M.revenue_per_sale(ledger), 5, "revenue"),
        _event_rows(M.expense_per_purchase(ledger), 6, "expense"),
        _event_rows(T.profit_per_sale(ledger), 7, "profit"),
    )


def newest_feed(ledger: DataFrame) -> DataFrame:
    """``numeric_feed`` with only the newest event of each product in metrics 5 to 7."""
    latest = T.latest_per_item(ledger)
    return _feed(
        ledger,
        _event_rows(latest.where(is_sale()), 5, "amount"),
        _event_rows(latest.where(is_purchase()), 6, "amount"),
        _event_rows(T.latest_sale_profit(ledger), 7, "profit"),
    )


def _feed(ledger: DataFrame, *events: DataFrame) -> DataFrame:
    """The given rows of metrics 5 to 7 with those of all other metrics.

    Metrics 8 to 13 come from one per-type book and 14 to 16 from one per-hour
    book, so the ledger is aggregated twice rather than once per metric.  The
    books are tiny (one row per type or hour); they are checkpointed so every
    metric reads the same computed book.
    """
    checkpoint_root(ledger.sparkSession)
    types = M.group_book(ledger, "item_type").checkpoint(eager=True)
    hours = H.window_book(ledger).checkpoint(eager=True)
    no_event = [
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("seq"),
    ]

    def keyed(df, rid, key, value):
        return df.select(F.lit(rid).alias("requirement_id"), key.alias("result_key"),
                         value.cast("double").alias("value"), *no_event)

    totals = types.agg(
        F.sum("sales").alias("ns"), F.sum("purchases").alias("np"),
        F.sum("revenue").alias("rev"), F.sum("expenses").alias("exp"),
    )
    total = F.lit("total")
    hour = hour_key(F.col("window_start"))
    parts = [
        *events,
        keyed(totals.where(F.col("ns") > 0), 8, total, F.col("rev")),
        keyed(totals.where(F.col("np") > 0), 9, total, F.col("exp")),
        keyed(totals.where(F.col("ns") + F.col("np") > 0), 10, total, F.col("rev") - F.col("exp")),
        keyed(types.where(F.col("purchases") > 0), 11, F.col("item_type"), F.col("expenses") / F.col("purchases")),
        keyed(totals.where(F.col("np") > 0), 12, total, F.col("exp") / F.col("np")),
        keyed(hours.where(F.col("_sales") > 0), 14, hour, F.col("revenue")),
        keyed(hours.where(F.col("_purchases") > 0), 15, hour, F.col("expenses")),
        keyed(hours.where((F.col("_sales") > 0) & (F.col("_purchases") > 0)), 16, hour,
              F.col("revenue") - F.col("expenses")),
    ]
    feed = parts[0]
    for part in parts[1:]:
        feed = feed.unionByName(part)
    feed = feed.withColumn("label", F.lit(None).cast("string"))
    top = (
        types.where((F.col("sales") > 0) & (F.col("purchases") > 0))
        .orderBy((F.col("revenue") - F.col("expenses")).desc(), F.col("item_type").asc())
        .limit(1)
        .select(
            F.lit(13).alias("requirement_id"), F.lit("maxProfit").alias("result_key"),
            F.lit(None).cast("double").alias("value"), *no_event, F.col("item_type").alias("label"),
        )
    )
    return feed.unionByName(top)


def _published(value, label):
    return F.coalesce(label, two_decimals(value))


def results_feed(ledger: DataFrame) -> DataFrame:
    """Every published value with its metric id, key, number and text."""
    feed = numeric_feed(ledger)
    return feed.select(
        "requirement_id", "result_key", "value", _published(F.col("value"), F.col("label")).alias("result"),
        "ts", "kafka_partition", "seq",
    )


def encode_results(feed: DataFrame) -> DataFrame:
    """Each feed row as the keyed JSON record of the results topic."""
    record_key = F.coalesce(
        *[F.when(F.col("requirement_id") == F.lit(rid), F.lit(key)) for rid, key in RECORD_KEYS.items()],
        F.when(F.col("requirement_id") == F.lit(11), F.col("result_key")),
        F.col("result_key"),
    )
    value = F.to_json(
        F.struct(
            F.col("requirement_id").cast("int").alias("requirement_id"),
            F.col("result").alias("result"),
            F.col("result_key").alias("result_key"),
        ),
        {"ignoreNullFields": "false"},
    )
    return feed.select(
        "requirement_id", "result_key", record_key.alias("record_key"), value.alias("record_value")
    )


def latest_values(feed: DataFrame) -> DataFrame:
    """Newest value per (metric, key): for per-event metrics the latest event in
    ledger order (one metric holds one kind, so (ts, partition, seq) orders it).

    Works on the numeric feed and on the formatted feed; reducing before
    formatting builds one result text per key instead of one per event.
    """
    carried = [c for c in ("value", "label", "result") if c in feed.columns]
    newest = feed.groupBy("requirement_id", "result_key").agg(
        F.max(
            F.struct(
                F.col("ts").alias("ts"),
                F.col("kafka_partition").alias("p"),
                F.col("seq").alias("s"),
                *[F.col(c).alias(c) for c in carried],
            )
        ).alias("r")
    )
    return newest.select("requirement_id", "result_key", *[F.col(f"r.{c}").alias(c) for c in carried])


def latest_results(feed: DataFrame) -> DataFrame:
    """What the results table holds after a run: the newest result per (metric, key)."""
    newest = latest_values(feed)
    if "result" in newest.columns:
        return newest.select("requirement_id", "result_key", "result")
    return newest.select(
        "requirement_id", "result_key", _published(F.col("value"), F.col("label")).alias("result")
    )


def metrics_as_of(ledger: DataFrame, as_of) -> DataFrame:
    """The results table as it would have stood at ``as_of``: latest results over
    the ledger rows with ts at or before it."""
    cut = F.lit(as_of).cast("timestamp")
    return latest_results(newest_feed(ledger.where(F.col("ts") <= cut)))


def legacy_results(feed: DataFrame) -> DataFrame:
    """The one row per metric that a sink keyed by requirement_id alone keeps:
    the last value written, in feed order (event order for per-event metrics,
    hour order for hourly ones, key order otherwise)."""
    last = feed.groupBy("requirement_id").agg(
        F.max(
            F.struct(
                F.col("ts").alias("ts"),
                F.col("kafka_partition").alias("p"),
                F.col("seq").alias("s"),
                F.col("result_key").alias("result_key"),
                F.col("result").alias("result"),
            )
        ).alias("r")
    )
    return last.select("requirement_id", F.col("r.result_key").alias("result_key"), F.col("r.result").alias("result"))
