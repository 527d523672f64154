"""The product catalog: ingest the polled catalog feed, keep a current snapshot,
and publish the product table in the feed's envelope.

The catalog feed carries the product table re-sent in full on every poll, as
records ``{"schema": {...}, "payload": {"sockid", "type", "price",
"supplierid"}}``.  Records without an object ``payload`` (bare products,
supplier records, broken text) are skipped; missing payload fields take the
shop's defaults: empty text, price 0.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sockmetrics.functions import json_fields as J
from sockmetrics.operators.running import offset_bucket, running_max_before, running_sums

INGEST_COLUMNS = ["kafka_partition", "kafka_offset", "ts", "sock_id", "item_type", "price", "supplier_id"]
SNAPSHOT_COLUMNS = ["sock_id", "item_type", "price", "supplier_id", "as_of"]

# The record schema a database source connector attaches to each product row
# (JSON converter with schemas enabled): sockid required, the rest optional.
ENVELOPE_SCHEMA = (
    '{"type":"struct","fields":['
    '{"type":"string","optional":false,"field":"sockid"},'
    '{"type":"string","optional":true,"field":"type"},'
    '{"type":"double","optional":true,"field":"price"},'
    '{"type":"string","optional":true,"field":"supplierid"}'
    '],"optional":false,"name":"socks"}'
)


def _products(raw: DataFrame) -> DataFrame:
    """Every record's product fields, and in ``_kept`` whether it carries an object payload."""
    parsed = raw.select("kafka_partition", "kafka_offset", "ts", J.parse(F.col("value")).alias("_doc"))
    doc, p = F.col("_doc"), F.col("_p")
    with_payload = parsed.select(
        "kafka_partition", "kafka_offset", "ts", F.when(J.is_record(doc), J.record_field(doc, "payload")).alias("_p")
    )

    def text(name: str):
        return F.coalesce(J.any_as_text(J.field(p, name)), F.lit(""))

    return with_payload.select(
        "kafka_partition", "kafka_offset", "ts", J.is_object(p).alias("_kept"),
        text("sockid").alias("sock_id"),
        text("type").alias("item_type"),
        F.coalesce(J.numeric(J.field(p, "price")), F.lit(0.0)).alias("price"),
        text("supplierid").alias("supplier_id"),
    )


def unwrap(raw: DataFrame) -> DataFrame:
    """Product rows of the records that carry an object payload (no de-duplication;
    works on streams)."""
    return _products(raw).where("_kept").drop("_kept")


def catalog_ingest(raw: DataFrame) -> DataFrame:
    """One product row per distinct catalog record (kafka_partition, kafka_offset).

    Copies go before the filter, which could otherwise move below the parse and
    parse every record again.
    """
    return _products(raw).dropDuplicates(["kafka_partition", "kafka_offset"]).where("_kept").select(*INGEST_COLUMNS)


def catalog_snapshot(ingested: DataFrame) -> DataFrame:
    """Latest entry per product id in (ts, kafka_partition, kafka_offset) order.

    A product missing from later polls keeps its last entry.  One aggregation
    with partial aggregation; repeated polls of a product collapse map-side.
    """
    latest = ingested.where(F.col("sock_id") != F.lit("")).groupBy("sock_id").agg(
        F.max(
            F.struct(
                F.col("ts").alias("ts"),
                F.col("kafka_partition").alias("p"),
                F.col("kafka_offset").alias("o"),
                F.col("item_type").alias("item_type"),
                F.col("price").alias("price"),
                F.col("supplier_id").alias("supplier_id"),
            )
        ).alias("r")
    )
    return latest.select(
        "sock_id",
        F.col("r.item_type").alias("item_type"),
        F.col("r.price").alias("price"),
        F.col("r.supplier_id").alias("supplier_id"),
        F.col("r.ts").alias("as_of"),
    )


def catalog_history(ingested: DataFrame) -> DataFrame:
    """Each product's versions, with the time that each held (``valid_to`` is null for the current one).

    Polls that repeat a version are dropped before the next version's start is looked up.
    """
    version = F.struct("item_type", "price", "supplier_id")
    polls = ingested.where(F.col("sock_id") != F.lit("")).groupBy("sock_id", "ts").agg(
        F.max_by(version, F.struct("kafka_partition", "kafka_offset")).alias("version")
    )
    in_time = Window.partitionBy("sock_id").orderBy("ts")
    changes = polls.withColumn("before", F.lag("version").over(in_time)).where(~F.col("version").eqNullSafe(F.col("before")))
    return changes.select("sock_id", "version.*", F.col("ts").alias("valid_from"), F.lead("ts").over(in_time).alias("valid_to"))


#: Half of the time between two polls of the product table.
POLL_GAP_SECONDS = 5


def with_polls(products: DataFrame, gap_seconds: int = POLL_GAP_SECONDS) -> DataFrame:
    """(sock_id, poll, first_ts, last_ts, poll_start): when each poll had each product.

    A record over ``gap_seconds`` after the one before it starts a new poll.
    Records within one slot of that length can't be so far apart, so polls are
    told apart by the slots' first and last times alone.
    """
    slot = F.floor(F.unix_micros("ts") / F.lit(gap_seconds * 1_000_000))
    seen = products.withColumn("slot", slot).groupBy("sock_id", "slot").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).checkpoint()
    slots = seen.groupBy("slot").agg(F.min("first_ts").alias("begin"), F.max("last_ts").alias("end"))
    before = running_max_before(slots, [], "slot", F.col("end"), "before")
    begins = F.col("before").isNull() | (F.unix_micros("begin") - F.unix_micros("before") > gap_seconds * 1_000_000)
    starts = before.withColumn("poll_start", F.when(begins, F.col("begin"))).withColumn("starts", begins.cast("bigint"))
    polls = running_sums(starts, [], [F.col("slot")], offset_bucket(F.col("slot")), {"poll": F.col("starts")})
    named = polls.groupBy("poll").agg(F.min("poll_start").alias("poll_start"), F.collect_list("slot").alias("slots")).select("poll", "poll_start", F.explode("slots").alias("slot"))
    return seen.join(named, "slot").groupBy("sock_id", "poll").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.min("poll_start").alias("poll_start"))


def delisted_products(ingested: DataFrame, gap_seconds: int = POLL_GAP_SECONDS) -> DataFrame:
    """Each unbroken run of polls that lack a product after one that has it.

    The feed never reports a deletion: a product just stops being sent, and may
    come back, at ``returned_at``.
    """
    found = with_polls(ingested.where(F.col("sock_id") != F.lit("")), gap_seconds).checkpoint()
    polls = found.groupBy("poll").agg(F.min("poll_start").alias("missing_since"))
    last = found.agg(F.max("poll")).first()[0]
    in_time = Window.partitionBy("sock_id").orderBy("poll")
    runs = found.select(
        "sock_id", F.col("last_ts").alias("last_seen"), (F.col("poll") + 1).alias("poll"), F.lead("poll").over(in_time).alias("next"),
        F.lead("first_ts").over(in_time).alias("returned_at"))
    runs = runs.withColumn("polls_missed", F.coalesce("next", F.lit(last).cast("bigint") + 1) - F.col("poll")).where("polls_missed > 0")
    return runs.join(polls, "poll").select("sock_id", "last_seen", "missing_since", "polls_missed", "returned_at")


def catalog_publish(socks: DataFrame) -> DataFrame:
    """One catalog record per product row: (sockid, envelope JSON text)."""
    payload = F.to_json(
        F.struct(
            F.col("sockid").alias("sockid"),
            F.col("type").alias("type"),
            F.col("price").cast("double").alias("price"),
            F.col("supplierid").alias("supplierid"),
        ),
        {"ignoreNullFields": "false"},
    )
    value = F.concat(F.lit('{"schema":'), F.lit(ENVELOPE_SCHEMA), F.lit(',"payload":'), payload, F.lit("}"))
    return socks.select("sockid", value.alias("value"))
