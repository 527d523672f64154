"""Lots first in, first out, and records that are repaired after all.  All records are made up."""

import datetime as dt
import json

from pyspark.sql import functions as F

from sockmetrics import jobs
from sockmetrics.operators import running
from sockmetrics.plans.lots import lot_allocation
from sockmetrics.sources.logs import RAW_LOG_SCHEMA
from tests.ledger_rows import at


def test_units_come_from_the_lots_in_order(spark):
    rows = [("purchase", 0, 1, at(9, 0), "A", 2.0, 3), ("sale", 0, 1, at(10, 0), "A", 5.0, 2), ("sale", 0, 2, at(11, 0), "A", 6.0, 4),
            ("purchase", 0, 2, at(12, 0), "A", 3.0, 2), ("sale", 0, 3, at(13, 0), "A", 7.0, 0), ("sale", 0, 4, at(14, 0), "B", 7.0, 1)]
    ledger = spark.createDataFrame(rows, "kind string, kafka_partition int, seq bigint, ts timestamp, item_id string, unit_price double, quantity int")
    expected = {("A", 1, 1, 2, 4.0, 10.0, 6.0), ("A", 2, 1, 1, 2.0, 6.0, 4.0), ("A", 2, 2, 2, 6.0, 12.0, 6.0)}
    for units_at_once in (1, 1000):
        found = lot_allocation(ledger, units_at_once=units_at_once).select("item_id", "sale_seq", "purchase_seq", "units", "cost", "revenue", "profit")
        assert {tuple(r) for r in found.collect()} == expected


def test_more_rows_of_a_product_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_PARTITION", 100)
    kept = []
    checkpoint = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda self, *a, **b: kept.append(checkpoint(self, *a, **b)) or kept[-1])
    ledger = spark.range(4000).selectExpr(
        "IF(id % 2 = 0, 'purchase', 'sale') AS kind", "0 AS kafka_partition", "id AS seq", "timestamp_seconds(id) AS ts", "CAST(id % 1 AS string) AS item_id", "1.0D AS unit_price", "1 AS quantity")
    assert lot_allocation(ledger).count() == 2000
    assert max(len(part) for part in kept[-1].rdd.glom().collect()) <= 500


def test_only_what_needs_no_guess_is_repaired(spark, tmp_path):
    good = {"sockId": "s1", "pricePerPair": 2.5, "numPairs": 2, "type": "low cut", "supplierId": "a", "buyerId": "b"}

    def but(without=(), **fields):
        return json.dumps({k: v for k, v in good.items() if k not in without} | fields)

    cases = [  # key, value, the repaired item and type
        ("s1", but(), None),  # valid already
        (None, but(), ("s1", "low cut")),
        (None, but(["sockId"]), None), (None, but(sockId=5), None),
        ("s1", but(["pricePerPair"], PricePerPair="2.5"), ("s1", "low cut")),
        ("s1", but(["pricePerPair"], PricePerPair=2.5, pricePERpair=2.5), None),  # which one?
        ("s1", but(pricePerPair=None, PricePerPair=2.5), None),  # the exact name is there
        ("s1", but(["pricePerPair"]), None), ("s1", but(numPairs="n/a"), None),
        ("s1", but(["type"]), ("s1", "invisible")), ("s1", but(type=7), ("s1", "invisible")), ("s1", but(["type"], Type="x"), ("s1", "x")),
        ("s2", but(["type"]), None), ("s3", but(["type"]), None),  # no type in the catalog, not in the catalog
        ("s1", but() + ',"x":1', None), ("s1", "[1]", None), ("s1", None, None),
    ]
    sales = [(key, value, "sales", 0, i, at(10, 0)) for i, (key, value, _) in enumerate(cases)]
    products = [(None, json.dumps({"payload": {"sockid": s, "type": t, "price": 1}}), "DBInfo", 0, i, at(9, 0)) for i, (s, t) in enumerate([("s1", "invisible"), ("s2", "")])]
    for name, rows in (("sale_events", [*sales, sales[1]]), ("purchase_events", []), ("catalog_feed", products)):
        spark.createDataFrame(rows, RAW_LOG_SCHEMA).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = jobs.replay_rejected(spark, str(tmp_path), str(tmp_path / "quarantine"))
    assert found.columns == jobs.build_ledger(spark, str(tmp_path)).columns
    assert sorted((r["seq"], (r["item_id"], r["item_type"])) for r in found.collect()) == [(i, c[2]) for i, c in enumerate(cases) if c[2]]
    assert {(r["unit_price"], r["quantity"], r["amount"], r["supplier_id"], r["buyer_id"]) for r in found.collect()} == {(2.5, 2, 5.0, "a", "b")}
    left = {r["kafka_offset"] for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()}
    assert left == {i for i, c in enumerate(cases) if i and not c[2]}
    assert isinstance(found.first()["ts"], dt.datetime)
