"""The ten-event ledger: every metric against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sockmetrics.operators import decode as D
from sockmetrics.operators.ledger import build_ledger
from sockmetrics.plans import hourly as H
from sockmetrics.plans import metrics as M
from sockmetrics.plans import results as R
from sockmetrics.plans import temporal as T
from tests.ledger_rows import at, golden_logs


@pytest.fixture(scope="module")
def ledger(spark):
    sales, purchases = golden_logs(spark)
    return build_ledger(D.decode_sales(sales), D.decode_purchases(purchases)).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def by(df, key, value):
    return {r[key]: round(r[value], 6) for r in df.collect()}


def test_per_event(ledger):
    assert by(M.revenue_per_sale(ledger), "seq", "revenue") == {1: 24.0, 3: 60.0, 5: 25.5, 6: 11.0, 8: 18.5, 9: 100.0}
    assert by(M.expense_per_purchase(ledger), "seq", "expense") == {2: 10.0, 4: 10.0, 7: 80.0, 10: 6.01}


def test_totals(ledger):
    assert one(M.total_revenue(ledger)) == pytest.approx(239.0)
    assert one(M.total_expenses(ledger)) == pytest.approx(106.01)
    assert one(M.total_profit(ledger)) == pytest.approx(132.99)
    assert one(M.avg_purchase(ledger)) == pytest.approx(26.5025)
    assert one(M.purchase_count(ledger)) == 4


def test_groups(ledger):
    assert by(M.avg_purchase_by_type(ledger), "item_type", "avg_purchase") == {"invisible": 45.0, "low cut": 8.005}
    assert by(M.revenue_by_type(ledger), "item_type", "revenue") == {
        "invisible": 95.0, "low cut": 44.0, "over the calf": 100.0}
    assert by(M.expenses_by_type(ledger), "item_type", "expenses") == {"invisible": 90.0, "low cut": 16.01}
    assert by(M.profit_by_type(ledger), "item_type", "profit") == {"invisible": 5.0, "low cut": 27.99}
    assert by(M.profit_by_type_full(ledger), "item_type", "profit") == {
        "invisible": 5.0, "low cut": 27.99, "over the calf": 100.0}
    top = M.top_profit_type(ledger).collect()[0]
    assert (top.item_type, round(top.profit, 2)) == ("low cut", 27.99)
    suppliers = M.profit_by_supplier(ledger)
    assert by(suppliers, "supplier_id", "profit") == {"s1": 5.0, "s2": 27.99}


def test_top_supplier_with_name(spark, ledger):
    names = spark.createDataFrame([("s1", "One"), ("s2", "Two")], "supplierid string, name string")
    row = M.top_profit_supplier(ledger, names).collect()[0]
    assert (row.supplier_id, row.name, round(row.profit, 2)) == ("s2", "Two", 27.99)


def test_as_of_profit(ledger):
    assert by(T.profit_per_sale(ledger), "seq", "profit") == {3: 50.0, 5: 15.5, 6: -69.0, 8: 8.5}
    assert sum(by(T.profit_per_sale_unit_cost(ledger), "seq", "profit").values()) == pytest.approx(40.0)


def test_latest(ledger):
    latest = {(r.item_id, r.kind): r.seq for r in T.latest_per_item(ledger).collect()}
    assert sorted(s for (i, k), s in latest.items() if k == "sale") == [6, 8, 9]
    assert sorted(s for (i, k), s in latest.items() if k == "purchase") == [4, 7, 10]
    assert by(T.latest_pair_profit(ledger), "item_id", "profit") == {"A": -69.0, "B": 8.5}


def test_changelog_and_peak(ledger):
    assert one(T.total_profit_changelog(ledger)) == pytest.approx(-1.0)
    peak = T.peak_profit_type(ledger).collect()[0]
    assert (peak.item_type, round(peak.profit, 2)) == ("invisible", 74.0)


def test_running(ledger):
    run = T.running_metrics(ledger).where(F.col("kind") == "sale").orderBy("ts", "seq").collect()
    assert [round(r.revenue, 2) for r in run] == [24.0, 84.0, 109.5, 120.5, 139.0, 239.0]
    last = T.running_metrics(ledger).orderBy(F.col("ts").desc(), F.col("seq").desc()).first()
    assert last.purchase_count == 4 and last.avg_purchase == pytest.approx(26.5025)


def test_hourly(ledger):
    assert by(H.hourly_revenue(ledger), "window_start", "revenue") == {at(10, 0): 109.5, at(11, 0): 11.0, at(12, 0): 118.5}
    assert by(H.hourly_expenses(ledger), "window_start", "expenses") == {at(10, 0): 20.0, at(11, 0): 80.0, at(13, 0): 6.01}
    assert by(H.hourly_profit(ledger), "window_start", "profit") == {at(10, 0): 89.5, at(11, 0): -69.0}
    assert by(H.hourly_profit_full(ledger), "window_start", "profit") == {
        at(10, 0): 89.5, at(11, 0): -69.0, at(12, 0): 118.5, at(13, 0): -6.01}
    quarter = by(H.windowed_totals(ledger, 15), "window_start", "revenue")
    assert quarter[at(10, 0)] == 84.0 and quarter[at(10, 45)] == 25.5


def test_results_text(ledger):
    feed = R.results_feed(ledger)
    latest = {(r.requirement_id, r.result_key): r.result for r in R.latest_results(feed).collect()}
    assert latest[(8, "total")] == "239.00"
    # The mean of 10.00 and 6.01 in doubles is 8.004999999999999, whose text rounds down.
    assert (10.0 + 6.01) / 2 == 8.004999999999999
    assert latest[(11, "low cut")] == "8.00"
    assert latest[(13, "maxProfit")] == "low cut"
    assert latest[(16, "2024-01-01T11:00:00Z")] == "-69.00"
    assert latest[(7, "A")] == "-69.00"
    assert latest[(5, "A")] == "11.00"


def test_metrics_as_of(ledger):
    early = {(r.requirement_id, r.result_key): r.result for r in R.metrics_as_of(ledger, dt.datetime(2024, 1, 1, 10, 30)).collect()}
    assert early[(8, "total")] == "84.00"
    assert (7, "B") not in early
    late = R.metrics_as_of(ledger, dt.datetime(2030, 1, 1)).collect()
    assert sorted(late) == sorted(R.latest_results(R.results_feed(ledger)).collect())
