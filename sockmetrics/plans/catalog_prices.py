"""Sales beside the catalog entry that was in force when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enriched_sales(sales: DataFrame, history: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every sale with its product's catalog type, price and supplier at that time, and its markup over that price.

    A product's versions do not overlap, so a sale meets one at most.  The join
    is on the product alone, which lets adaptive execution split a hot product.
    """
    versions = history.select(
        "sock_id", "valid_from", "valid_to", F.col("item_type").alias("catalog_type"), F.col("price").alias("catalog_price"),
        F.col("supplier_id").alias("catalog_supplier_id"),
    )
    in_force = (
        (F.col("item_id") == F.col("sock_id")) & (F.col("valid_from") <= F.col("ts"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("ts")))
    )
    names = suppliers.select(F.col("supplierid"), F.col("name").alias("supplier_name"))
    return (
        sales.join(versions, in_force, "left").join(names, F.col("supplier_id") == F.col("supplierid"), "left")
        .select(
            "kafka_partition", "seq", "ts", "item_id", "supplier_id", "unit_price", "quantity", "amount",
            "catalog_type", "catalog_price", "catalog_supplier_id", (F.col("unit_price") - F.col("catalog_price")).alias("markup"), "supplier_name",
        )
    )
