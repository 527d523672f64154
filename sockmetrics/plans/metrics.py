"""Per-event values, totals and per-group sums of the ledger.

Each function takes the ledger (see ``operators.ledger``) and returns a small
DataFrame.  Group sums are one hash aggregation with map-side partial
aggregation, so a hot product or type is pre-summed in every task before the
shuffle.  Sales and purchases of one group are summed in the same pass with
conditional sums instead of joining two aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockmetrics.operators.ledger import expense, is_sale, purchases_of, revenue, sales_of

# Metric 5 and 6: value of each event.


def revenue_per_sale(ledger: DataFrame) -> DataFrame:
    """Revenue of each sale: price per pair times pairs sold."""
    return sales_of(ledger).select(
        "kafka_partition", "seq", "ts", "item_id", F.col("amount").alias("revenue")
    )


def expense_per_purchase(ledger: DataFrame) -> DataFrame:
    """Expense of each purchase: purchase price times quantity bought."""
    return purchases_of(ledger).select(
        "kafka_partition", "seq", "ts", "item_id", F.col("amount").alias("expense")
    )


# Metrics 8, 9, 10, 12 and the purchase count: one-row totals.


def total_revenue(ledger: DataFrame) -> DataFrame:
    """Sum of all sale amounts; no row when there are no sales."""
    agg = sales_of(ledger).agg(F.sum("amount").alias("total_revenue"), F.count(F.lit(1)).alias("_n"))
    return agg.where(F.col("_n") > 0).select("total_revenue")


def total_expenses(ledger: DataFrame) -> DataFrame:
    """Sum of all purchase amounts; no row when there are no purchases."""
    agg = purchases_of(ledger).agg(F.sum("amount").alias("total_expenses"), F.count(F.lit(1)).alias("_n"))
    return agg.where(F.col("_n") > 0).select("total_expenses")


def total_profit(ledger: DataFrame) -> DataFrame:
    """Total revenue minus total expenses; no row for an empty ledger."""
    agg = ledger.agg(
        F.sum(F.when(is_sale(), F.col("amount")).otherwise(-F.col("amount"))).alias("total_profit"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.where(F.col("_n") > 0).select("total_profit")


def avg_purchase(ledger: DataFrame) -> DataFrame:
    """Mean amount per purchase (not per unit); no row when there are no purchases."""
    agg = purchases_of(ledger).agg(F.avg("amount").alias("avg_purchase"), F.count(F.lit(1)).alias("_n"))
    return agg.where(F.col("_n") > 0).select("avg_purchase")


def purchase_count(ledger: DataFrame) -> DataFrame:
    """Number of purchases (0 when none)."""
    return purchases_of(ledger).agg(F.count(F.lit(1)).alias("purchase_count"))


# Per-type and per-supplier sums.  Groups compare exactly (case, spaces, Unicode form).


def revenue_by_type(ledger: DataFrame) -> DataFrame:
    return sales_of(ledger).groupBy("item_type").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("sales")
    )


def expenses_by_type(ledger: DataFrame) -> DataFrame:
    return purchases_of(ledger).groupBy("item_type").agg(
        F.sum("amount").alias("expenses"), F.count(F.lit(1)).alias("purchases")
    )


def avg_purchase_by_type(ledger: DataFrame) -> DataFrame:
    """Mean amount per purchase for each type with purchases (metric 11)."""
    return purchases_of(ledger).groupBy("item_type").agg(
        F.avg("amount").alias("avg_purchase"), F.count(F.lit(1)).alias("purchases")
    )


def revenue_by_supplier(ledger: DataFrame) -> DataFrame:
    """Revenue per supplier named in each sale; a null supplier is a group of its own."""
    return sales_of(ledger).groupBy("supplier_id").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("sales")
    )


def expenses_by_supplier(ledger: DataFrame) -> DataFrame:
    return purchases_of(ledger).groupBy("supplier_id").agg(
        F.sum("amount").alias("expenses"), F.count(F.lit(1)).alias("purchases")
    )


def group_book(ledger: DataFrame, key: str) -> DataFrame:
    """Counts and sums of both kinds per group, in one aggregation:
    (key, sales, purchases, revenue, expenses), sums 0 when a kind is missing."""
    return ledger.groupBy(key).agg(
        F.count(revenue()).alias("sales"),
        F.count(expense()).alias("purchases"),
        F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(expense()), F.lit(0.0)).alias("expenses"),
    )


def profit_by_type(ledger: DataFrame) -> DataFrame:
    """Revenue minus expenses per type, for types with both sales and purchases."""
    book = group_book(ledger, "item_type")
    return book.where((F.col("sales") > 0) & (F.col("purchases") > 0)).select(
        "item_type", "revenue", "expenses", (F.col("revenue") - F.col("expenses")).alias("profit")
    )


def profit_by_type_full(ledger: DataFrame) -> DataFrame:
    """Revenue minus expenses for every type, a missing kind counting zero."""
    book = group_book(ledger, "item_type")
    return book.select(
        "item_type", "revenue", "expenses", (F.col("revenue") - F.col("expenses")).alias("profit")
    )


def profit_by_supplier(ledger: DataFrame) -> DataFrame:
    """Revenue minus expenses per supplier with both kinds; null is a group of its own."""
    book = group_book(ledger, "supplier_id")
    return book.where((F.col("sales") > 0) & (F.col("purchases") > 0)).select(
        "supplier_id", "revenue", "expenses", (F.col("revenue") - F.col("expenses")).alias("profit")
    )


def type_dashboard(ledger: DataFrame) -> DataFrame:
    """One row per type: counts, sums, profit and mean purchase, in one pass."""
    book = group_book(ledger, "item_type")
    return book.select(
        "item_type", "sales", "purchases", "revenue", "expenses",
        (F.col("revenue") - F.col("expenses")).alias("profit"),
        F.when(F.col("purchases") > 0, F.col("expenses") / F.col("purchases")).alias("avg_purchase"),
    )


def top_profit_type(ledger: DataFrame) -> DataFrame:
    """The type with the highest profit now (ties: smallest type in code point order)."""
    return (
        profit_by_type(ledger)
        .orderBy(F.col("profit").desc(), F.col("item_type").asc())
        .limit(1)
        .select("item_type", "profit")
    )


def top_profit_supplier(ledger: DataFrame, suppliers: DataFrame) -> DataFrame:
    """The supplier with the highest profit, with its name from the supplier table.

    The winner is one row, so the name lookup joins a single row against the
    supplier table; ties go to the smallest supplier id.
    """
    best = (
        profit_by_supplier(ledger)
        .where(F.col("supplier_id").isNotNull())
        .orderBy(F.col("profit").desc(), F.col("supplier_id").asc())
        .limit(1)
    )
    names = suppliers.select(F.col("supplierid").alias("supplier_id"), F.col("name"))
    return best.join(names, "supplier_id", "left").select("supplier_id", "name", "profit")


def item_book(ledger: DataFrame) -> DataFrame:
    """Per product: counts and sums of both kinds and plain profit."""
    book = group_book(ledger, "item_id")
    return book.select(
        "item_id", "sales", "purchases", "revenue", "expenses",
        (F.col("revenue") - F.col("expenses")).alias("profit"),
    )

