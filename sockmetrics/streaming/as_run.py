"""Metrics as the shop's stream processors run them: state carried across
micro-batches in arrival order, rows inside a micro-batch in ledger order.

* lot profit of each sale against the latest purchase lot seen so far;
* the total that adds every per-product latest-pair profit update;
* the all-time peak of each type's running profit.

Each micro-batch is processed with the same bucketed DataFrame operators as
the batch jobs, seeded with the state of earlier batches: the state enters as
one synthetic row per key placed before every real row.  No key's batch rows
are gathered into one task, so a hot product or a large type stays balanced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockmetrics.operators.running import DEFAULT_BUCKET_SECONDS, forward_fill, running_sums, with_ledger_buckets
from sockmetrics.streaming.state_tables import StateTables

# Order position of the synthetic state rows: before any real event.
STATE_TS = dt.datetime(1, 1, 1)

ORDER_COLS = ["ts", "kr", "kafka_partition", "seq"]
ORDER_T = "struct<ts:timestamp,kr:int,kafka_partition:int,seq:bigint>"


def _order():
    return [F.col(c) for c in ORDER_COLS]


def _order_key():
    return F.struct(*[F.col(c).alias(c) for c in ORDER_COLS])


def _state_rows(state: DataFrame, key: str, values: dict) -> DataFrame:
    return state.select(
        key,
        F.lit(STATE_TS).cast("timestamp").alias("ts"), F.lit(-1).alias("kr"),
        F.lit(-1).alias("kafka_partition"), F.lit(-1).cast("bigint").alias("seq"),
        *[expr.alias(name) for name, expr in values.items()],
        F.lit(False).alias("_real"),
    )


LOT_STATE = "item_id string, lot double"


def lot_profit_batch(
    batch: DataFrame, state: StateTables, out: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> None:
    """Append the batch's sales with their profit against the latest lot seen so far
    to ``out/batch_id=<id>`` and save the lot state."""
    prev = state.previous("lots", LOT_STATE)
    real = batch.select(
        "item_id", *ORDER_COLS, F.col("kind"), F.col("amount"),
        F.when(F.col("kind") == "purchase", F.col("amount")).alias("_p"), F.lit(True).alias("_real"),
    )
    seeded = _state_rows(prev, "item_id", {"kind": F.lit("state"), "amount": F.lit(None).cast("double"),
                                          "_p": F.col("lot")})
    rows = with_ledger_buckets(real.unionByName(seeded), ["item_id"], "_lb", bucket_seconds)
    filled = forward_fill(rows, ["item_id"], _order(), _order_key(), F.col("_lb"), {"_lot": F.col("_p")}).persist()
    try:
        sales = filled.where(F.col("_real") & (F.col("kind") == "sale") & F.col("_lot").isNotNull())
        sales.select(
            "kafka_partition", "seq", "ts", "item_id", F.col("amount").alias("revenue"),
            F.col("_lot").alias("lot_expense"), (F.col("amount") - F.col("_lot")).alias("profit"),
        ).write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={state.batch_id}")
        lots = filled.groupBy("item_id").agg(
            F.max(F.struct(_order_key().alias("o"), F.col("_lot").alias("v"))).alias("m")
        )
        state.save("lots", lots.where(F.col("m.v").isNotNull()).select("item_id", F.col("m.v").alias("lot")))
    finally:
        filled.unpersist()


CHANGELOG_STATE = "item_id string, latest_sale double, latest_purchase double, subtotal double, updates bigint"


def pair_changelog_batch(batch: DataFrame, state: StateTables, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per product: add latest sale minus latest purchase after every event; saves the state."""
    prev = state.previous("changelog", CHANGELOG_STATE)
    real = batch.select(
        "item_id", *ORDER_COLS,
        F.when(F.col("kind") == "sale", F.col("amount")).alias("_s"),
        F.when(F.col("kind") == "purchase", F.col("amount")).alias("_p"),
        F.lit(True).alias("_real"),
    )
    seeded = _state_rows(prev, "item_id", {"_s": F.col("latest_sale"), "_p": F.col("latest_purchase")})
    rows = with_ledger_buckets(real.unionByName(seeded), ["item_id"], "_lb", bucket_seconds)
    filled = forward_fill(rows, ["item_id"], _order(), _order_key(), F.col("_lb"),
                          {"_ls": F.col("_s"), "_lp": F.col("_p")})
    step = F.when(F.col("_real"), F.col("_ls") - F.col("_lp"))
    per_item = filled.groupBy("item_id").agg(
        F.coalesce(F.sum(step), F.lit(0.0)).alias("_sum"),
        F.count(step).alias("_n"),
        F.max(F.struct(_order_key().alias("o"), F.col("_ls").alias("ls"), F.col("_lp").alias("lp"))).alias("_last"),
    )
    merged = per_item.join(prev, "item_id", "left").select(
        "item_id",
        F.col("_last.ls").alias("latest_sale"),
        F.col("_last.lp").alias("latest_purchase"),
        (F.coalesce(F.col("subtotal"), F.lit(0.0)) + F.col("_sum")).alias("subtotal"),
        (F.coalesce(F.col("updates"), F.lit(0)) + F.col("_n")).alias("updates"),
    )
    return state.save("changelog", merged)


PEAK_STATE = (
    "item_type string, revenue double, expenses double, sales bigint, purchases bigint, "
    f"peak double, peak_o {ORDER_T}"
)


def type_peak_batch(batch: DataFrame, state: StateTables, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per type: running totals and the highest running profit ever reached; saves the state."""
    prev = state.previous("peaks", PEAK_STATE)
    sale, purchase = F.col("kind") == "sale", F.col("kind") == "purchase"
    real = batch.select(
        "item_type", *ORDER_COLS, F.when(sale, F.col("amount")).alias("_s"), F.when(purchase, F.col("amount")).alias("_p"),
        sale.cast("bigint").alias("_ns"), purchase.cast("bigint").alias("_np"), F.lit(True).alias("_real"),
    )
    seeded = _state_rows(prev, "item_type", {"_s": F.col("revenue"), "_p": F.col("expenses"), "_ns": F.col("sales"), "_np": F.col("purchases")})
    tot = running_sums(
        with_ledger_buckets(real.unionByName(seeded), ["item_type"], "_lb", bucket_seconds), ["item_type"], _order(), F.col("_lb"),
        {"rev": F.col("_s"), "exp": F.col("_p"), "ns": F.col("_ns"), "np": F.col("_np")},
    ).withColumn("o", _order_key())
    profit = F.when(F.col("_real") & (F.col("ns") > 0) & (F.col("np") > 0), F.col("rev") - F.col("exp"))
    per_type = tot.groupBy("item_type").agg(
        # Highest profit, earliest order on a tie: the smallest (-profit, order).
        F.min(F.when(profit.isNotNull(), F.struct((-profit).alias("neg"), F.col("o").alias("o")))).alias("best"),
        F.max(F.struct(F.col("o").alias("o"), "rev", "exp", "ns", "np")).alias("last"),
    )
    merged = per_type.join(prev.select("item_type", "peak", "peak_o"), "item_type", "left").select(
        "item_type",
        F.col("last.rev").alias("revenue"), F.col("last.exp").alias("expenses"),
        F.col("last.ns").alias("sales"), F.col("last.np").alias("purchases"),
        F.when(F.col("peak").isNull() | (-F.col("best.neg") > F.col("peak")), -F.col("best.neg"))
        .otherwise(F.col("peak")).alias("peak"),
        F.when(F.col("peak").isNull() | (-F.col("best.neg") > F.col("peak")), F.col("best.o"))
        .otherwise(F.col("peak_o")).alias("peak_o"),
    )
    return state.save("peaks", merged)
