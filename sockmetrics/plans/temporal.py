"""Metrics that depend on ledger order: latest values, as-of lookups, running totals.

These replay what the shop's stream processors compute event by event, as
batch jobs over the whole history:

* latest sale and purchase of each product (a keyed "latest value" table);
* the profit of each sale against the product's latest purchase lot at that
  moment (a stream-table as-of join);
* the totals after each event (the result changelogs);
* the all-time peak of a type's running profit, and the total built by adding
  every successive per-product latest-pair profit.

Latest-per-key tables are aggregations (max of an order struct) with map-side
partial aggregation, so a hot product costs nothing extra.  Running values use
the bucketed two-level operators in ``operators.running``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockmetrics.operators.ledger import (
    expense,
    is_purchase,
    is_sale,
    kind_rank,
    order_columns,
    order_key,
    revenue,
)
from sockmetrics.operators.running import (
    DEFAULT_BUCKET_SECONDS,
    forward_fill,
    running_sums,
    with_ledger_buckets,
)
from sockmetrics.plans.metrics import item_book

_LB = "_ledger_bucket"


def _bucketed(ledger: DataFrame, keys: list[str], bucket_seconds: int) -> DataFrame:
    """The ledger with its kind rank and a ledger-order bucket per key."""
    return with_ledger_buckets(ledger.withColumn("kr", kind_rank()), keys, _LB, bucket_seconds)


LATEST_COLUMNS = [
    "item_id", "kind", "kafka_partition", "seq", "ts", "item_type", "unit_price", "quantity", "amount",
]


def latest_per_item(ledger: DataFrame) -> DataFrame:
    """Latest row of each (product, kind) in ledger order."""
    latest = ledger.groupBy("item_id", "kind").agg(
        F.max(
            F.struct(
                order_key().alias("o"),
                *[F.col(c) for c in ("kafka_partition", "seq", "ts", "item_type", "unit_price", "quantity", "amount")],
            )
        ).alias("r")
    )
    return latest.select("item_id", "kind", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS[2:]])


def latest_pair_profit(ledger: DataFrame) -> DataFrame:
    """Per product with both kinds: latest sale amount minus latest purchase amount."""
    pairs = ledger.groupBy("item_id").agg(
        F.max(F.when(is_sale(), F.struct(order_key().alias("o"), F.col("amount").alias("a")))).alias("s"),
        F.max(F.when(is_purchase(), F.struct(order_key().alias("o"), F.col("amount").alias("a")))).alias("p"),
    )
    return pairs.where(F.col("s").isNotNull() & F.col("p").isNotNull()).select(
        "item_id",
        F.col("s.a").alias("latest_revenue"),
        F.col("p.a").alias("latest_expense"),
        (F.col("s.a") - F.col("p.a")).alias("profit"),
    )


def _with_latest_lot(ledger: DataFrame, bucket_seconds: int) -> DataFrame:
    """Each ledger row with the product's latest purchase (amount, unit price) at or before it."""
    lot = F.when(is_purchase(), F.struct(F.col("amount").alias("amount"), F.col("unit_price").alias("unit_price")))
    return forward_fill(
        _bucketed(ledger, ["item_id"], bucket_seconds),
        ["item_id"],
        order_columns(),
        order_key(),
        F.col(_LB),
        {"_lot": lot},
    )


def profit_per_sale(ledger: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each sale's revenue minus the whole amount of its product's latest purchase lot.

    Sales with no earlier purchase of their product are left out (metric 7).
    """
    filled = _with_latest_lot(ledger, bucket_seconds)
    sales = filled.where(is_sale() & F.col("_lot").isNotNull())
    return sales.select(
        "kafka_partition", "seq", "ts", "item_id",
        F.col("amount").alias("revenue"),
        F.col("_lot.amount").alias("lot_expense"),
        (F.col("amount") - F.col("_lot.amount")).alias("profit"),
    )


def latest_sale_profit(ledger: DataFrame) -> DataFrame:
    """``profit_per_sale`` of each product's latest sale alone, without visiting every sale.

    A product whose latest sale has no earlier purchase has no such sale at all.
    """
    amount = F.struct(order_key().alias("o"), F.col("amount").alias("amount"))
    sales = ledger.where(is_sale()).groupBy("item_id").agg(F.max(amount).alias("sale"))
    lots = (
        ledger.where(is_purchase()).join(sales, "item_id").where(order_key() < F.col("sale.o"))
        .groupBy("item_id").agg(F.max(amount).alias("lot"), F.max("sale").alias("sale"))
    )
    return lots.select(
        F.col("sale.o.p").alias("kafka_partition"), F.col("sale.o.s").alias("seq"), F.col("sale.o.ts").alias("ts"), "item_id",
        (F.col("sale.amount") - F.col("lot.amount")).alias("profit"),
    )


def profit_per_sale_unit_cost(ledger: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each sale's revenue minus the units sold at the latest purchase's unit price."""
    filled = _with_latest_lot(ledger, bucket_seconds)
    sales = filled.where(is_sale() & F.col("_lot").isNotNull())
    return sales.select(
        "kafka_partition", "seq", "ts", "item_id",
        F.col("amount").alias("revenue"),
        F.col("_lot.unit_price").alias("unit_cost"),
        (F.col("amount") - F.col("_lot.unit_price") * F.col("quantity")).alias("profit"),
    )


def total_profit_changelog(ledger: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sum, over every ledger row, of its product's latest-sale minus latest-purchase
    amount once the product has both kinds (the total as the shop's code adds it)."""
    filled = forward_fill(
        _bucketed(ledger, ["item_id"], bucket_seconds),
        ["item_id"],
        order_columns(),
        order_key(),
        F.col(_LB),
        {"_ls": revenue(), "_lp": expense()},
    )
    step = F.col("_ls") - F.col("_lp")
    agg = filled.agg(F.sum(step).alias("total_profit_changelog"), F.count(step).alias("_n"))
    return agg.where(F.col("_n") > 0).select("total_profit_changelog")


def running_metrics(ledger: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Running revenue, expenses, profit, purchase count and mean purchase after each row."""
    run = running_sums(
        _bucketed(ledger, [], bucket_seconds),
        [],
        order_columns(),
        F.col(_LB),
        {
            "revenue": revenue(),
            "expenses": expense(),
            "purchase_count": F.when(is_purchase(), F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
        },
    )
    return run.select(
        "kind", "kafka_partition", "seq", "ts",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("expenses").cast("double").alias("expenses"),
        (F.col("revenue") - F.col("expenses")).cast("double").alias("profit"),
        F.col("purchase_count").cast("bigint").alias("purchase_count"),
        F.when(F.col("purchase_count") > 0, F.col("expenses") / F.col("purchase_count")).alias("avg_purchase"),
    )


def type_running_profit(ledger: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each row with its type's running profit, null until the type has both kinds."""
    run = running_sums(
        _bucketed(ledger, ["item_type"], bucket_seconds),
        ["item_type"],
        order_columns(),
        F.col(_LB),
        {
            "_rev": revenue(),
            "_exp": expense(),
            "_ns": F.when(is_sale(), F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
            "_np": F.when(is_purchase(), F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
        },
    )
    return run.withColumn(
        "type_profit",
        F.when((F.col("_ns") > 0) & (F.col("_np") > 0), F.col("_rev") - F.col("_exp")),
    ).drop("_rev", "_exp", "_ns", "_np", _LB, "kr")


def peak_profit_type(ledger: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The type whose running profit reached the highest value at any moment.

    A later fall does not unseat it; on a tie the earlier moment wins (metric 13
    as the shop's code keeps it).  A distributed top-1, no global sort.
    """
    run = type_running_profit(ledger, bucket_seconds).where(F.col("type_profit").isNotNull())
    return (
        run.orderBy(F.col("type_profit").desc(), *order_columns())
        .limit(1)
        .select("item_type", F.col("type_profit").alias("profit"))
    )


def item_profit_report(ledger: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per product: counts, sums and profit, with the lot-based and latest-pair profits."""
    book = item_book(ledger)
    lots = profit_per_sale(ledger, bucket_seconds).groupBy("item_id").agg(F.sum("profit").alias("lot_profit"))
    pairs = latest_pair_profit(ledger).select("item_id", F.col("profit").alias("latest_pair_profit"))
    return (
        book.join(lots, "item_id", "left")
        .join(pairs, "item_id", "left")
        .select(
            "item_id", "sales", "purchases", "revenue", "expenses", "profit",
            "lot_profit", "latest_pair_profit",
        )
    )

