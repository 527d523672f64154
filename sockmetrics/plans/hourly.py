"""Revenue, expenses and profit per tumbling event-time window.

Windows are UTC, half-open and aligned to the epoch: a row at 11:00:00 falls
in the 11:00 hour and one at 10:59:59.999 in the 10:00 hour.  The window start
is computed arithmetically from the timestamp, so the aggregation is a plain
hash aggregate on one column (no window-struct expansion) with map-side
partial sums.

The "no grace" forms replay the shop's stream-processor rule exactly: a record
is dropped as late once an earlier record of its own log partition (smaller
offset) has a timestamp at or past the end of the record's window.  Where that
time itself is wanted, the running maximum is computed per log partition in
offset buckets, so a log partition never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sockmetrics.operators.ledger import expense, is_purchase, is_sale, revenue
from sockmetrics.operators.running import DEFAULT_OFFSET_BUCKET, running_max_before

HOUR_MINUTES = 60


def window_start(ts: Column, minutes: int = HOUR_MINUTES) -> Column:
    """Start of the epoch-aligned tumbling window of ``minutes`` holding ``ts``."""
    width = F.lit(int(minutes) * 60 * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def window_end(start: Column, minutes: int = HOUR_MINUTES) -> Column:
    return start + F.make_interval(mins=F.lit(int(minutes)))


def _with_window(df: DataFrame, minutes: int = HOUR_MINUTES) -> DataFrame:
    return df.withColumn("window_start", window_start(F.col("ts"), minutes))


def _hourly_kind(ledger: DataFrame, kind_filter: Column, value: str, count: str | None, keys: list[str]) -> DataFrame:
    rows = _with_window(ledger.where(kind_filter))
    aggs = [F.sum("amount").alias(value)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    out = rows.groupBy(*keys, "window_start").agg(*aggs)
    return out.select(*keys, "window_start", window_end(F.col("window_start")).alias("window_end"), value,
                      *([count] if count else []))


def hourly_revenue(ledger: DataFrame) -> DataFrame:
    """Sale revenue and count per clock hour, late rows included (metric 14)."""
    return _hourly_kind(ledger, is_sale(), "revenue", "sales", [])


def hourly_expenses(ledger: DataFrame) -> DataFrame:
    """Purchase expenses and count per clock hour, late rows included (metric 15)."""
    return _hourly_kind(ledger, is_purchase(), "expenses", "purchases", [])


def hourly_revenue_per_item(ledger: DataFrame) -> DataFrame:
    """Hourly revenue per product."""
    return _hourly_kind(ledger, is_sale(), "revenue", None, ["item_id"])


def hourly_expenses_per_item(ledger: DataFrame) -> DataFrame:
    """Hourly expenses per product."""
    return _hourly_kind(ledger, is_purchase(), "expenses", None, ["item_id"])


def hourly_revenue_by_type(ledger: DataFrame) -> DataFrame:
    """Hourly revenue per product type."""
    return _hourly_kind(ledger, is_sale(), "revenue", None, ["item_type"])


def window_book(ledger: DataFrame, minutes: int = HOUR_MINUTES) -> DataFrame:
    """Per window: (window_start, _sales, _purchases, revenue, expenses) in one aggregation."""
    rows = _with_window(ledger, minutes)
    return rows.groupBy("window_start").agg(
        F.count(revenue()).alias("_sales"),
        F.count(expense()).alias("_purchases"),
        F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(expense()), F.lit(0.0)).alias("expenses"),
    )


def windowed_totals(ledger: DataFrame, minutes: int = HOUR_MINUTES) -> DataFrame:
    """Revenue, expenses and profit per window of ``minutes`` (a divisor of a day)."""
    if minutes <= 0 or (24 * 60) % minutes:
        raise ValueError("window length must be a whole number of minutes dividing a day")
    book = window_book(ledger, minutes)
    return book.select(
        "window_start",
        window_end(F.col("window_start"), minutes).alias("window_end"),
        "revenue", "expenses",
        (F.col("revenue") - F.col("expenses")).alias("profit"),
    )


def hourly_profit_full(ledger: DataFrame) -> DataFrame:
    """Hourly profit for every hour with any row, a missing kind counting zero."""
    return windowed_totals(ledger, HOUR_MINUTES)


def hourly_profit(ledger: DataFrame) -> DataFrame:
    """Hourly revenue minus expenses for hours with both kinds (metric 16)."""
    book = window_book(ledger, HOUR_MINUTES)
    return book.where((F.col("_sales") > 0) & (F.col("_purchases") > 0)).select(
        "window_start",
        window_end(F.col("window_start")).alias("window_end"),
        "revenue", "expenses",
        (F.col("revenue") - F.col("expenses")).alias("profit"),
    )


# Zero-grace lateness.


def with_stream_time(ledger: DataFrame, bucket_size: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Add ``stream_time`` (greatest ts among earlier records of the same log
    partition in the ledger), ``window_start`` and the ``on_time`` flag.

    A log is one kind's topic, so (kind, kafka_partition) names a log partition.
    """
    marked = running_max_before(
        ledger, ["kind", "kafka_partition"], "seq", F.col("ts"), "stream_time", bucket_size
    )
    marked = _with_window(marked)
    end = window_end(F.col("window_start"))
    return marked.withColumn(
        "on_time", F.col("stream_time").isNull() | (end > F.col("stream_time"))
    )


def on_time_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows the zero-grace rule keeps.

    A log partition has moved past an hour's end at its first record of any
    later hour.  That offset follows from the first offset of each hour, so no
    record is shuffled or sorted.
    """
    rows = _with_window(ledger)
    later = Window.partitionBy("kind", "kafka_partition").orderBy(F.desc("window_start")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("kind", "kafka_partition", "window_start").agg(F.min("seq").alias("first"))
    passed = firsts.select(
        F.col("kind").alias("_k"), F.col("kafka_partition").alias("_p"), F.col("window_start").alias("_w"), F.min("first").over(later).alias("_passed"))
    same = (F.col("kind") == F.col("_k")) & F.col("kafka_partition").eqNullSafe(F.col("_p")) & F.col("window_start").eqNullSafe(F.col("_w"))
    marked = rows.join(F.broadcast(passed), same)  # one row per log partition and hour
    return marked.where("_passed IS NULL OR seq < _passed").select(*ledger.columns)


def late_records(ledger: DataFrame, bucket_size: int = DEFAULT_OFFSET_BUCKET) -> DataFrame:
    """Rows the zero-grace rule drops, with their stream time and lateness in seconds."""
    marked = with_stream_time(ledger, bucket_size).where(~F.col("on_time"))
    end = window_end(F.col("window_start"))
    lateness = (F.unix_micros(F.col("stream_time")) - F.unix_micros(end)) / F.lit(1_000_000.0)
    return marked.select(
        "kind", "kafka_partition", "seq", "ts", "amount", "window_start", "stream_time",
        lateness.alias("lateness"),
    )


def hourly_revenue_no_grace(ledger: DataFrame) -> DataFrame:
    """Hourly revenue over on-time sales only."""
    return hourly_revenue(on_time_rows(ledger.where(is_sale())))


def hourly_expenses_no_grace(ledger: DataFrame) -> DataFrame:
    """Hourly expenses over on-time purchases only."""
    return hourly_expenses(on_time_rows(ledger.where(is_purchase())))


def hourly_profit_no_grace(ledger: DataFrame) -> DataFrame:
    """Hourly profit over on-time rows, for hours with both kinds on time."""
    return hourly_profit(on_time_rows(ledger))
