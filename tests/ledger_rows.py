"""Small hand-built log rows for tests.  All records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from sockmetrics.sources.logs import RAW_LOG_SCHEMA

DAY = dt.datetime(2024, 1, 1)


def at(hh: int, mm: int, ss: int = 0, ms: int = 0) -> dt.datetime:
    return DAY.replace(hour=hh, minute=mm, second=ss, microsecond=ms * 1000)


# (offset, time, kind, item, type, supplier, unit price, quantity)
GOLDEN = [
    (1, at(10, 0), "sale", "A", "invisible", "s1", 12.00, 2),
    (2, at(10, 5), "purchase", "A", "invisible", "s1", 10.00, 1),
    (3, at(10, 10), "sale", "A", "invisible", "s1", 15.00, 4),
    (4, at(10, 20), "purchase", "B", "low cut", "s2", 5.00, 2),
    (5, at(10, 59, 59, 999), "sale", "B", "low cut", "s2", 8.50, 3),
    (6, at(11, 0), "sale", "A", "invisible", "s1", 11.00, 1),
    (7, at(11, 0), "purchase", "A", "invisible", "s1", 10.00, 8),
    (8, at(12, 15), "sale", "B", "low cut", "s2", 9.25, 2),
    (9, at(12, 30), "sale", "C", "over the calf", "s3", 20.00, 5),
    (10, at(13, 0), "purchase", "D", "low cut", "s2", 6.01, 1),
]


def sale_json(item, typ, supplier, price, qty, buyer="buyer1"):
    return json.dumps({"sockId": item, "pricePerPair": price, "numPairs": qty, "supplierId": supplier,
                       "buyerId": buyer, "type": typ})


def purchase_json(item, typ, supplier, price, qty):
    return json.dumps({"sockId": item, "purchasePrice": price, "quantity": qty, "supplierId": supplier,
                       "type": typ})


def golden_logs(spark):
    sales, purchases = [], []
    for off, ts, kind, item, typ, sup, price, qty in GOLDEN:
        if kind == "sale":
            sales.append((item, sale_json(item, typ, sup, price, qty), "sales", 0, off, ts))
        else:
            purchases.append((item, purchase_json(item, typ, sup, price, qty), "purchases", 0, off, ts))
    return spark.createDataFrame(sales, RAW_LOG_SCHEMA), spark.createDataFrame(purchases, RAW_LOG_SCHEMA)


def raw(spark, rows, topic="sales"):
    """Raw log rows from (key, value, offset, ts) tuples, all in partition 0."""
    return spark.createDataFrame([(k, v, topic, 0, o, t) for k, v, o, t in rows], RAW_LOG_SCHEMA)
