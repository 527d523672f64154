"""Decode raw sale and purchase records into typed rows, quarantining bad ones.

Validation follows what the shop's producers send and what its processors
read: the record key is the product id; the value must be one JSON object with
a numeric price, a numeric count (truncated toward zero) and a string type,
matched by exact, case-sensitive field names.  Extra fields, a missing buyer
or supplier, and zero or negative counts are accepted.  Anything else sends
the record to the quarantine with a reason instead of stopping the job.

Records are named by (topic, kafka_partition, kafka_offset); a row landed
twice under the same name counts once, while equal records at different
offsets all count.  De-duplication runs after decoding, so the shuffle carries
only the narrow typed columns, never the raw JSON (which may hold kilobytes
of free text per record).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sockmetrics.functions import json_fields as J
from sockmetrics.sources.logs import RAW_LOG_COLUMNS, RECORD_ID


@dataclass(frozen=True)
class EventSpec:
    """Field names of one event kind in its JSON record."""

    kind: str
    price_field: str
    count_field: str
    string_fields: tuple[tuple[str, str], ...]  # (json name, column name)


SALE = EventSpec(
    kind="sale",
    price_field="pricePerPair",
    count_field="numPairs",
    string_fields=(("supplierId", "supplier_id"), ("buyerId", "buyer_id")),
)

PURCHASE = EventSpec(
    kind="purchase",
    price_field="purchasePrice",
    count_field="quantity",
    string_fields=(("supplierId", "supplier_id"),),
)

TYPE_FIELD = "type"

SALE_COLUMNS = [
    "kafka_partition", "seq", "ts", "item_id", "item_type",
    "supplier_id", "buyer_id", "unit_price", "quantity", "amount",
]
PURCHASE_COLUMNS = [c for c in SALE_COLUMNS if c != "buyer_id"]
REJECTED_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "key", "value", "ts", "reason"]


def reason_text(spec: EventSpec) -> Column:
    """The first validation failure of a decoded record, as text (null when valid)."""
    doc = F.col("_doc")
    return (
        F.when(F.col("key").isNull(), F.lit("null key"))
        .when(F.col("value").isNull(), F.lit("null value"))
        .when(doc.isNull() | ~J.is_whole(doc), F.lit("value is not valid JSON"))
        .when(~J.is_record(doc), F.lit("value is not a JSON object"))
        .otherwise(
            F.coalesce(
                J.field_problem(spec.price_field, F.col("_price_k"), F.col("unit_price"), "a number"),
                J.field_problem(spec.count_field, F.col("_count_k"), F.col("quantity"), "an int-range number"),
                J.field_problem(TYPE_FIELD, F.col("_type_k"), F.col("item_type"), "a string"),
            )
        )
    )


def decode_records(raw: DataFrame, spec: EventSpec) -> DataFrame:
    """Every raw row with its typed fields and a ``valid`` flag.

    The JSON text is parsed once per row; each field's variant, kind and text
    are computed once in their own projection.  Works on batch and streaming
    DataFrames alike; nothing here shuffles.
    """
    strings = [(name, col) for name, col in spec.string_fields]
    fields = {"price": spec.price_field, "count": spec.count_field, "type": TYPE_FIELD}
    fields.update({col: name for name, col in strings})
    parsed = raw.select(*RAW_LOG_COLUMNS, J.parse(F.col("value")).alias("_doc"))
    doc = F.col("_doc")
    with_fields = parsed.select(
        *RAW_LOG_COLUMNS, "_doc", *[J.record_field(doc, name).alias(f"_{tag}_v") for tag, name in fields.items()]
    )
    with_kinds = with_fields.select(
        *RAW_LOG_COLUMNS,
        "_doc",
        *[f"_{tag}_v" for tag in fields],
        *[J.kind(F.col(f"_{tag}_v")).alias(f"_{tag}_k") for tag in fields],
    )

    def number(tag):
        # The text of a numeric field is read only when the field is a JSON string.
        return J.numeric_value(F.col(f"_{tag}_v"), F.col(f"_{tag}_k"), J.text_of(F.col(f"_{tag}_v")))

    def text(tag):
        return J.string_value(F.col(f"_{tag}_k"), J.text_of(F.col(f"_{tag}_v")))

    typed = with_kinds.select(
        *RAW_LOG_COLUMNS,
        "_doc", "_price_k", "_count_k", "_type_k",
        number("price").alias("unit_price"),
        number("count").try_cast("int").alias("quantity"),
        text("type").alias("item_type"),
        *[text(col).alias(col) for _, col in strings],
    )
    valid = (
        F.col("key").isNotNull()
        & J.is_whole(F.col("_doc"))
        & F.col("unit_price").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("item_type").isNotNull()
    )
    return typed.withColumn("valid", valid)


def valid_events(decoded: DataFrame, spec: EventSpec, dedupe: bool = True) -> DataFrame:
    """Typed rows of the valid records, one per record name.

    De-duplication runs before the validity filter: the aggregate keeps the
    filter from being pushed under the parse (which would parse twice), and
    its shuffle carries only narrow typed columns.
    """
    cols = PURCHASE_COLUMNS if spec.kind == "purchase" else SALE_COLUMNS
    rows = decoded.select(
        "topic",
        "kafka_partition",
        F.col("kafka_offset").alias("seq"),
        "ts",
        F.col("key").alias("item_id"),
        "item_type",
        *[col for _, col in spec.string_fields],
        "unit_price",
        "quantity",
        "valid",
    )
    if dedupe:
        rows = rows.dropDuplicates(["topic", "kafka_partition", "seq"])
    return rows.where(F.col("valid")).select(
        *[(F.col("unit_price") * F.col("quantity")).alias("amount") if c == "amount" else F.col(c) for c in cols]
    )


def rejected_records(decoded: DataFrame, spec: EventSpec, dedupe: bool = True) -> DataFrame:
    """Raw content and reason of every invalid record, one per record name.

    The decoded row passes through a one-row generator before the validity
    filter.  A filter cannot move below a generator's output, so the JSON is
    parsed once per record instead of once in the filter and again in the
    projection above it.  Invalid records are few, so the de-duplication
    shuffle after the filter is small even though it carries the raw text.
    """
    barrier = decoded.select(F.inline(F.array(F.struct(*decoded.columns))))
    rows = barrier.where(~F.col("valid")).select(*REJECTED_COLUMNS[:-1], reason_text(spec).alias("reason"))
    if dedupe:
        rows = rows.dropDuplicates(RECORD_ID)
    return rows


def resent_records(raw: DataFrame, spec: EventSpec) -> DataFrame:
    """Valid records that a producer sent before: same partition, key, time and text at a smaller offset.

    Texts are compared by their SHA-256 digests, so that none is shuffled.  The
    window keeps one value however many times a record was sent.
    """
    rows = decode_records(raw, spec).select(
        "topic", "kafka_partition", F.col("kafka_offset").alias("seq"), "ts", F.col("key").alias("item_id"),
        (F.col("unit_price") * F.col("quantity")).alias("amount"), F.sha2("value", 256).alias("digest"), "valid",
    )
    same = Window.partitionBy("kafka_partition", "item_id", "ts", "digest").orderBy("seq")
    return (
        rows.dropDuplicates(["topic", "kafka_partition", "seq"]).where("valid")
        .withColumn("first_seq", F.first("seq").over(same)).where(F.col("seq") > F.col("first_seq"))
        .select(F.lit(spec.kind).alias("kind"), "kafka_partition", "seq", "first_seq", "ts", "item_id", "amount")
    )


def decode_sales(raw_sales: DataFrame) -> DataFrame:
    """Valid sales: one typed row per distinct sale record."""
    return valid_events(decode_records(raw_sales, SALE), SALE)


def decode_purchases(raw_purchases: DataFrame) -> DataFrame:
    """Valid purchases: one typed row per distinct purchase record."""
    return valid_events(decode_records(raw_purchases, PURCHASE), PURCHASE)


def rejected_events(raw_sales: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """Quarantine of both logs: every distinct invalid record with its reason."""
    return rejected_records(decode_records(raw_sales, SALE), SALE).unionByName(
        rejected_records(decode_records(raw_purchases, PURCHASE), PURCHASE)
    )
