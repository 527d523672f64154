"""Which purchase lot each pair sold came from, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockmetrics.operators.ledger import is_purchase, is_sale, kind_rank, order_columns
from sockmetrics.operators.running import DEFAULT_BUCKET_SECONDS, forward_fill, partitions_for, running_sums, with_ledger_buckets

#: Units of a product that are matched in one task.
UNITS_AT_ONCE = 250_000


def lot_allocation(ledger: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, units_at_once: int = UNITS_AT_ONCE) -> DataFrame:
    """One row per sale and purchase that share units, with the units' cost, revenue and profit.

    A product's n-th unit sold is its n-th unit bought, even if that was bought
    later.  Each row of the ledger covers a range of its product's units.  Where
    a range ends, the purchase and the sale around that unit are the first ones
    that end there or later, so every pair is found from the end of one of its
    two ranges, and no sale is compared with every lot.
    """
    rows = ledger.where("quantity > 0").withColumn("kr", kind_rank())
    keys = ["item_id", "kind"]
    numbered = running_sums(
        with_ledger_buckets(rows, keys, "bucket", bucket_seconds), keys, order_columns(), F.col("bucket"), {"last": F.col("quantity").cast("bigint")})
    row = F.struct("kafka_partition", "seq", "unit_price", (F.col("last") - F.col("quantity")).alias("before"))
    ends = numbered.repartition(partitions_for(rows), "item_id", "last").groupBy("item_id", "last").agg(
        F.max(F.when(is_purchase(), row)).alias("bought"), F.max(F.when(is_sale(), row)).alias("sold")).checkpoint()
    backwards = -F.col("last")
    around = forward_fill(
        ends, ["item_id"], [backwards], F.struct(backwards.alias("place")), F.floor(backwards / units_at_once), {"purchase": F.col("bought"), "sale": F.col("sold")})
    units = F.col("last") - F.greatest("purchase.before", "sale.before")
    cost, revenue = (F.col("units") * F.col(f"{side}.unit_price") for side in ("purchase", "sale"))
    return around.where("purchase IS NOT NULL AND sale IS NOT NULL").withColumn("units", units).select(
        "item_id", F.col("sale.kafka_partition").alias("sale_partition"), F.col("sale.seq").alias("sale_seq"),
        F.col("purchase.kafka_partition").alias("purchase_partition"), F.col("purchase.seq").alias("purchase_seq"), "units",
        cost.alias("cost"), revenue.alias("revenue"), (revenue - cost).alias("profit"))
