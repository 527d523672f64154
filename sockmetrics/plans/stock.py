"""Stock of each product from its purchases and sales, and the orders that fill what is short."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sockmetrics.operators.ledger import is_purchase, is_sale, kind_rank, order_columns
from sockmetrics.operators.running import DEFAULT_BUCKET_SECONDS, running_sums, with_ledger_buckets


def _total(quantity: Column) -> Column:
    return F.coalesce(F.sum(quantity), F.lit(0)).cast("bigint")


def stock_totals(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Units bought, sold and left of each product; works on batches and on streams alike."""
    none = F.lit(0).cast("bigint")
    moved = F.col("quantity").cast("bigint")
    moves = purchases.select("item_id", moved.alias("bought"), none.alias("sold")).unionByName(
        sales.select("item_id", none.alias("bought"), moved.alias("sold"))
    )
    return moves.groupBy("item_id").agg(
        _total(F.col("bought")).alias("units_bought"), _total(F.col("sold")).alias("units_sold"),
        _total(F.col("bought") - F.col("sold")).alias("stock"),
    )


def stock_levels(ledger: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``stock_totals`` with the lowest level after any event and the time when stock first fell below 0.

    Opening stock is not known and counts as 0.
    """
    quantity = F.col("quantity").cast("bigint")
    rows = with_ledger_buckets(ledger.withColumn("kr", kind_rank()), ["item_id"], "_ledger_bucket", bucket_seconds)
    run = running_sums(
        rows, ["item_id"], order_columns(), F.col("_ledger_bucket"), {"level": F.when(is_purchase(), quantity).otherwise(-quantity)},
    )
    return run.groupBy("item_id").agg(
        _total(F.when(is_purchase(), quantity)).alias("units_bought"), _total(F.when(is_sale(), quantity)).alias("units_sold"),
        F.min("level").alias("lowest_stock"), F.min(F.when(F.col("level") < 0, F.col("ts"))).alias("first_short_at"),
    ).select(
        "item_id", "units_bought", "units_sold", (F.col("units_bought") - F.col("units_sold")).alias("stock"), "lowest_stock", "first_short_at",
    )


def restock_orders(stock: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One order for each listed product with stock below 0, of as many units as are missing, from its supplier."""
    short = stock.where(F.col("stock") < 0).select("item_id", (-F.col("stock")).alias("quantity"))
    price = F.coalesce(F.col("price"), F.lit(0.0))
    return (
        short.join(products, F.col("item_id") == F.col("sockid"))
        .join(suppliers.select(F.col("supplierid").alias("_supplier"), "name", "contact_info"), F.col("supplierid") == F.col("_supplier"), "left")
        .select(
            "item_id", "quantity", price.alias("unit_price"), (price * F.col("quantity")).alias("amount"),
            F.coalesce("supplierid", F.lit("")).alias("supplier_id"), F.coalesce("type", F.lit("")).alias("item_type"),
            F.col("name").alias("supplier_name"), "contact_info",
        )
    )
