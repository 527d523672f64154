"""The ledger: typed sales and purchases in one table with a fixed order.

Every metric reads the ledger.  Its order is (ts, purchases before sales,
kafka_partition, seq); "earlier", "latest" and "running" all follow it.
Because sales and purchases share one set of columns, joins between a sales
aggregate and a purchases aggregate become conditional sums in one pass, and
a filter on ``kind`` prunes the other log's scan entirely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_COLUMNS = [
    "kind", "kafka_partition", "seq", "ts", "item_id", "item_type",
    "supplier_id", "buyer_id", "unit_price", "quantity", "amount",
]

SALE = "sale"
PURCHASE = "purchase"


def build_ledger(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union decoded sales and purchases into ledger rows (buyer null on purchases)."""
    s = sales.select(F.lit(SALE).alias("kind"), *[c for c in LEDGER_COLUMNS if c != "kind"])
    p = purchases.select(
        F.lit(PURCHASE).alias("kind"),
        *[F.lit(None).cast("string").alias(c) if c == "buyer_id" else F.col(c)
          for c in LEDGER_COLUMNS if c != "kind"],
    )
    return s.unionByName(p)


def kind_rank(kind: Column | None = None) -> Column:
    """0 for a purchase, 1 for a sale: at equal times a purchase comes first."""
    k = F.col("kind") if kind is None else kind
    return F.when(k == F.lit(PURCHASE), F.lit(0)).otherwise(F.lit(1))


def order_columns() -> list[Column]:
    """Ledger order as sort columns."""
    return [F.col("ts"), kind_rank(), F.col("kafka_partition"), F.col("seq")]


def order_key() -> Column:
    """Ledger order as one comparable struct (for max_by / min_by)."""
    return F.struct(
        F.col("ts").alias("ts"),
        kind_rank().alias("k"),
        F.col("kafka_partition").alias("p"),
        F.col("seq").alias("s"),
    )


def is_sale() -> Column:
    return F.col("kind") == F.lit(SALE)


def is_purchase() -> Column:
    return F.col("kind") == F.lit(PURCHASE)


def revenue() -> Column:
    """Sale amount; null on purchases."""
    return F.when(is_sale(), F.col("amount"))


def expense() -> Column:
    """Purchase amount; null on sales."""
    return F.when(is_purchase(), F.col("amount"))


def sales_of(ledger: DataFrame) -> DataFrame:
    return ledger.where(is_sale())


def purchases_of(ledger: DataFrame) -> DataFrame:
    return ledger.where(is_purchase())
