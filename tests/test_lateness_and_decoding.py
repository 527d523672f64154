"""Zero-grace lateness, malformed records and result formatting."""

import json

import pytest
from pyspark.sql import functions as F

from sockmetrics.functions.formatting import two_decimals
from sockmetrics.operators import decode as D
from sockmetrics.operators.ledger import build_ledger
from sockmetrics.plans import hourly as H
from tests.ledger_rows import at, raw, sale_json


def test_zero_grace_drops_rows_behind_stream_time(spark):
    # Arrival order (offset) differs from time order: 11:05 arrives before three 10:xx sales.
    rows = [("A", sale_json("A", "t", "s", 1.0, 1), 0, at(10, 10)),
            ("A", sale_json("A", "t", "s", 2.0, 1), 1, at(11, 5)),
            ("A", sale_json("A", "t", "s", 4.0, 1), 2, at(10, 20)),
            ("A", sale_json("A", "t", "s", 8.0, 1), 3, at(10, 30)),
            ("A", sale_json("A", "t", "s", 16.0, 1), 4, at(10, 40))]
    sales = D.decode_sales(raw(spark, rows))
    empty = D.decode_purchases(raw(spark, [], "purchases"))
    ledger = build_ledger(sales, empty)
    kept = {r.window_start: r.revenue for r in H.hourly_revenue_no_grace(ledger).collect()}
    assert kept == {at(10, 0): 1.0, at(11, 0): 2.0}
    every = {r.window_start: r.revenue for r in H.hourly_revenue(ledger).collect()}
    assert every == {at(10, 0): 29.0, at(11, 0): 2.0}
    late = H.late_records(ledger).orderBy("seq").collect()
    assert [r.seq for r in late] == [2, 3, 4]
    assert late[0].stream_time == at(11, 5) and late[0].lateness == pytest.approx(300.0)


def test_offset_buckets_carry_stream_time(spark):
    # The running maximum must cross offset-bucket boundaries.
    rows = [("A", sale_json("A", "t", "s", 1.0, 1), 0, at(12, 0)),
            ("A", sale_json("A", "t", "s", 2.0, 1), 70000, at(10, 0))]
    ledger = build_ledger(D.decode_sales(raw(spark, rows)), D.decode_purchases(raw(spark, [], "purchases")))
    marked = H.with_stream_time(ledger, bucket_size=1000).where(F.col("seq") == 70000).first()
    assert marked.stream_time == at(12, 0) and not marked.on_time


# Made-up raw sale values, one changed thing each.
CASES = [
    ('{"sockId":"A","pricePerPair":"1.5","numPairs":2,"type":"t"}', (1.5, 2)),
    ('{"sockId":"A","pricePerPair":1.5,"numPairs":2.7,"type":"t"}', (1.5, 2)),
    ('{"sockId":"A","pricePerPair":1.5,"numPairs":-2.7,"type":"t"}', (1.5, -2)),
    ('{"sockId":"A","pricePerPair":1.5,"numPairs":"3","type":"t","note":"x"}', (1.5, 3)),
    ('{"numPairs":0,"type":"t","pricePerPair":2}', (2.0, 0)),
    ('{"sockId":"A","pricePerPair":"n/a","numPairs":2,"type":"t"}', None),
    ('{"sockId":"A","pricePerPair":null,"numPairs":2,"type":"t"}', None),
    ('{"sockId":"A","PricePerPair":1.5,"numPairs":2,"type":"t"}', None),
    ('{"sockId":"A","pricePerPair":1.5,"numpairs":2,"type":"t"}', None),
    ('{"sockId":"A","pricePerPair":1.5,"numPairs":2}', None),
    ('{"sockId":"A","pricePerPair":1.5,"numPairs":2,"type":5}', None),
    ('{"sockId":"A","pricePerPair":true,"numPairs":2,"type":"t"}', None),
    ('{"sockId":"A","pricePerPair":1.5,"numPairs":2,"type":"t"', None),
    ('{bad', None),
    ('[1, 2]', None),
    (None, None),
]


def test_malformed_records(spark):
    rows = [("A", value, i, at(10, 0)) for i, (value, _) in enumerate(CASES)]
    rows.append((None, json.dumps({"pricePerPair": 1.0, "numPairs": 1, "type": "t"}), len(CASES), at(10, 0)))
    rows.append(rows[0])  # a re-landed copy of offset 0
    logs = raw(spark, rows)
    good = {r.seq: (r.unit_price, r.quantity) for r in D.decode_sales(logs).collect()}
    bad = {r.kafka_offset: r.reason for r in D.rejected_events(logs, raw(spark, [], "purchases")).collect()}
    for i, (_, expected) in enumerate(CASES):
        if expected is None:
            assert i in bad and bad[i] and i not in good, i
        else:
            assert good[i] == expected and i not in bad, i
    assert bad[len(CASES)] == "null key"
    assert len(good) + len(bad) == len(CASES) + 1


@pytest.mark.parametrize(
    "value, text",
    [(1.005, "1.01"), (-0.001, "-0.00"), (0.0, "0.00"), (2.675, "2.68"), (-1.005, "-1.01"),
     (1234567.891, "1234567.89"), (1e-7, "0.00"), (12.0, "12.00"), (None, None)],
)
def test_two_decimals(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(two_decimals(F.col("x"))).first()[0] == text
