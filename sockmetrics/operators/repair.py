"""Repairs quarantined records whose amount needs no guess."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sockmetrics.functions import json_fields as J
from sockmetrics.operators.decode import TYPE_FIELD, EventSpec, decode_records, rejected_records, valid_events
from sockmetrics.sources.logs import RAW_LOG_COLUMNS


def _field(doc: Column, names: Column, name: str) -> Column:
    """A field by its exact name or, where that is absent, by the only name that differs from it in case alone."""
    alike = F.filter(names, lambda n: F.lower(n) == F.lit(name.lower()))
    other = F.when(F.size(alike) == 1, F.variant_get(doc, F.concat(F.lit("$[1]['"), F.get(alike, F.lit(0)), F.lit("']")), "variant"))
    return F.coalesce(J.record_field(doc, name), other)


def repaired_events(raw: DataFrame, spec: EventSpec, products: DataFrame) -> DataFrame:
    """The rejected records of one log that are valid once repaired, as typed events.

    * A null key becomes the record's ``sockId``.
    * A required field may be named in another case.
    * A type that isn't text becomes that of the product in ``products`` (sock_id, item_type).

    Prices and counts are never made up.
    """
    rejected = rejected_records(decode_records(raw, spec), spec)
    parsed = rejected.withColumns({"doc": J.parse(F.col("value")), "names": F.json_object_keys("value")}).where(J.is_record(F.col("doc")))
    doc, names = F.col("doc"), F.col("names")
    fields = parsed.select(
        *RAW_LOG_COLUMNS, J.record_field(doc, "sockId").alias("sock"), _field(doc, names, spec.price_field).alias("price"),
        _field(doc, names, spec.count_field).alias("count"), _field(doc, names, TYPE_FIELD).alias("type"),
        *[J.record_field(doc, name).alias(column) for name, column in spec.string_fields])

    def string(name: str) -> Column:
        return J.string_value(J.kind(F.col(name)), J.text_of(F.col(name)))

    keyed = fields.withColumns({"key": F.coalesce("key", string("sock")), "type": string("type")})
    named = keyed.join(products.where("item_type <> ''").select(F.col("sock_id").alias("key"), "item_type"), "key", "left")
    record = F.to_json(F.struct(
        F.col("price").alias(spec.price_field), F.col("count").alias(spec.count_field), F.coalesce("type", "item_type").alias(TYPE_FIELD),
        *[F.col(column).alias(name) for name, column in spec.string_fields]))
    return valid_events(decode_records(named.withColumn("value", record).select(*RAW_LOG_COLUMNS), spec), spec, dedupe=False)
