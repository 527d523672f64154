"""Orders fill what is short, published records add up in their topics, and streams run a user's metric."""

import os

from pyspark.sql import functions as F

from sockmetrics.sources.dealt_table import read_dealt
from sockmetrics import jobs
from sockmetrics.operators import decode as D
from sockmetrics.plans.stock import stock_totals
from sockmetrics.sources.logs import RECORD_ID, read_log
from sockmetrics.streaming import queries as Q
from sockmetrics.streaming.inputs import StreamOptions
from tests.ledger_rows import at, purchase_json, raw, sale_json


def test_arrived_orders_leave_no_listed_product_short(spark, data_root, tmp_path):
    tables, topic = os.path.join(data_root, "sf0.001"), str(tmp_path / "topic")
    orders = jobs.restock_orders(spark, tables, topic)
    assert orders.count() > 0
    arrived = D.decode_purchases(read_log(spark, topic)).select("item_id", "quantity")
    bought = jobs.decode_purchases(spark, tables).select("item_id", "quantity").unionByName(arrived)
    listed = spark.read.parquet(f"{tables}/socks.parquet").select(F.col("sockid").alias("item_id"))
    after = stock_totals(jobs.decode_sales(spark, tables), bought).join(listed, "item_id")
    assert after.where("stock < 0").count() == 0


def test_repeated_publishing_appends_new_records(spark, data_root, tmp_path):
    tables, topic = os.path.join(data_root, "sf0.001"), str(tmp_path / "catalog")
    products = jobs.catalog_publish(spark, tables, topic).count()
    jobs.catalog_publish(spark, tables, topic)
    log = read_log(spark, topic)
    assert log.count() == log.select(*RECORD_ID).distinct().count() == 2 * products


def _land(rows, folder, name):
    rows.coalesce(1).write.parquet(f"{folder}/{name}")


def test_custom_metric_of_one_stream_resumes(spark, tmp_path):
    sales, purchases, out, checkpoint = (str(tmp_path / n) for n in ("sales", "purchases", "out", "checkpoint"))
    opts = StreamOptions(f"{sales}/*", f"{purchases}/*")

    def sold(sales, purchases):
        return sales.groupBy("item_id").agg(F.sum("quantity").alias("sold"))

    def run():
        Q.run_until_done(Q.start_custom_metric(spark, opts, sold, ["item_id"], out, checkpoint))
        return {r["item_id"]: r["sold"] for r in read_dealt(spark, out).collect()}

    _land(raw(spark, [("B", purchase_json("B", "t", "s", 1.0, 9), 0, at(9, 0))], "purchases"), purchases, "1")
    first = [("A", sale_json("A", "t", "s", 2.0, 3), 0, at(10, 0)), ("B", sale_json("B", "t", "s", 2.0, 1), 1, at(10, 1))]
    _land(raw(spark, first), sales, "1")
    assert run() == {"A": 3, "B": 1}
    _land(raw(spark, [first[0], ("A", sale_json("A", "t", "s", 2.0, 4), 2, at(9, 0))]), sales, "2")  # a copy and a late sale
    assert run() == {"A": 7, "B": 1}


def test_watermark_keeps_late_sales_of_an_open_hour(spark, tmp_path):
    sales, out, checkpoint = (str(tmp_path / n) for n in ("sales", "out", "checkpoint"))
    opts = StreamOptions(f"{sales}/*", f"{sales}/*")
    for offset, time in enumerate([at(10, 50), at(10, 40), at(11, 5), at(10, 59)]):  # the last comes after its hour has ended
        _land(raw(spark, [("A", sale_json("A", "t", "s", 2.0, 1), offset, time)]), sales, str(offset))
        Q.run_until_done(Q.start_watermarked_hourly_revenue(spark, opts, out, checkpoint))
    assert sorted(r["revenue"] for r in read_dealt(spark, out).collect()) == [2.0, 4.0]
