"""Records that arrive days late, table writes that stop halfway, and values that are not one JSON object."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from sockmetrics import jobs
from sockmetrics.functions import json_fields as J
from sockmetrics.sources.dealt_table import read_dealt
from sockmetrics.sources.logs import RECORD_ID, read_log
from sockmetrics.sources.stored_table import finish_write, read_stored, replace_stored
from sockmetrics.streaming import queries as SQ
from sockmetrics.streaming import service as SV
from sockmetrics.streaming.inputs import StreamOptions
from sockmetrics.streaming.state_tables import KEPT

RAW = "key string, value string, topic string, kafka_partition int, kafka_offset bigint, ts timestamp"
SALE = '{"sockId":"s1","pricePerPair":3.0,"numPairs":1,"supplierId":"a","buyerId":"b","type":"low cut"}'
PURCHASE = '{"sockId":"s1","purchasePrice":1.0,"quantity":2,"supplierId":"a","type":"low cut"}'


def land(spark, folder, topic, value, records):
    """One file for each record, so that each is a micro-batch of its own."""
    for offset, ts in records:
        row = [("s1", value, topic, 0, offset, ts)]
        spark.createDataFrame(row, RAW).coalesce(1).write.mode("append").parquet(str(folder))


@pytest.fixture
def logs(spark, tmp_path):
    day = dt.datetime(2026, 3, 25, 12, 10)
    late = [(0, day), (1, day + dt.timedelta(days=1)), (2, day - dt.timedelta(days=20)), (2, day - dt.timedelta(days=20)), (3, day)]
    land(spark, tmp_path / "sales", "sales", SALE, late)
    land(spark, tmp_path / "purchases", "purchases", PURCHASE, late[:3])
    return StreamOptions(str(tmp_path / "sales"), str(tmp_path / "purchases"), max_files_per_trigger=1)


def test_service_counts_records_that_arrive_weeks_late_once(spark, logs, tmp_path, caplog):
    caplog.set_level("INFO", "sockmetrics")
    paths = SV.ServicePaths(**{name: str(tmp_path / name) for name in ("state", "quarantine", "results_topic", "results_table")})
    empty = spark.createDataFrame([], "requirement_id int, result_key string, result string, updated_at timestamp")
    empty.write.parquet(paths.results_table)
    SV.start_service(spark, logs, paths, str(tmp_path / "checkpoint")).awaitTermination()
    found = {r["requirement_id"]: r["result"] for r in read_dealt(spark, paths.results_table).where("result_key = 'total'").collect()}
    assert (found[8], found[9], found[10]) == ("12.00", "6.00", "6.00")
    assert caplog.messages[-5:-2] == [f"batch 4: metric {n} is {found[n]}" for n in (8, 9, 10)]
    topic = read_log(spark, paths.results_topic)
    assert topic.count() == topic.select(*RECORD_ID).distinct().count() > 0
    assert topic.groupBy("key").agg(F.countDistinct("kafka_partition").alias("n")).where("n > 1").count() == 0
    assert [len(list(table.glob("v=*"))) for table in (tmp_path / "state").iterdir()] == [KEPT] * len(list((tmp_path / "state").iterdir()))


def test_zero_delay_watermark_keeps_late_rows_of_an_open_hour(spark, tmp_path):
    hour = dt.datetime(2026, 3, 25, 10)
    land(spark, tmp_path / "sales", "sales", SALE, [(i, hour + dt.timedelta(minutes=m)) for i, m in enumerate([50, 51, 40])])
    opts = StreamOptions(str(tmp_path / "sales"), str(tmp_path / "none"), max_files_per_trigger=1)
    SQ.start_watermarked_hourly_revenue(spark, opts, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    assert [(r["revenue"], r["sales"]) for r in read_stored(spark, str(tmp_path / "out")).collect()] == [(9.0, 3)]


def test_interrupted_write_loses_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_stored(spark, path) is None
    replace_stored(spark, spark.range(5), path)
    broken = spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) AS id")
    with pytest.raises(Exception, match="stop"):
        replace_stored(spark, broken, path)
    assert read_stored(spark, path).count() == 5
    replace_stored(spark, spark.range(7), path)
    (tmp_path / "table" / "_SUCCESS").rename(tmp_path / "unfinished")  # as if it had stopped while writing into the table
    next(iter((tmp_path / "table").glob("part-*"))).rename(tmp_path / "lost")
    assert read_stored(spark, path).count() == 7
    finish_write(spark, path)
    assert spark.read.parquet(path).count() == 7


def test_only_one_whole_object_is_a_record(spark):
    cases = {
        '{"a":1}': True, ' {"a":"}"} \n': True, "{}": True, '{"a":1} junk': False, '{"a":1}{"a":2}': False, '{"a":1}}': False,
        '{"a":1},{"a":2}': False, '{"a":1},"a":1': False, '{"a":1},"ended":true} junk': False, '{"a":1},"x"]': False, "[1]": False, "5": False, "{bad": False, "": False,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    found = {r["text"]: bool(r["ok"]) for r in rows.select("text", J.is_record(J.parse(rows["text"])).alias("ok")).collect()}
    assert found == cases
    numbers = spark.createDataFrame([("5",), ("5\n",), ("1e3",)], "text string")
    assert [r[0] for r in numbers.select(numbers["text"].rlike(J.DECIMAL_TEXT)).collect()] == [True, False, False]


def test_text_behind_an_object_sends_its_record_to_the_quarantine(spark, tmp_path):
    tails = [',"x":1', ',"a":1', ',"ended":true} junk', '"]', ""]
    at = dt.datetime(2026, 3, 1)
    products = [(None, '{"payload":{"sockid":"s1","price":1}}' + t, "DBInfo", 0, i, at) for i, t in enumerate(tails)]
    for name, topic, value in (("sale_events", "sales", SALE), ("purchase_events", "purchases", PURCHASE)):
        rows = [("s1", value + t, topic, 0, i, at) for i, t in enumerate(tails)]
        spark.createDataFrame(rows, RAW).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame(products, RAW).write.parquet(str(tmp_path / "catalog_feed.parquet"))
    tables = str(tmp_path)
    assert [r["seq"] for job in (jobs.decode_sales, jobs.decode_purchases) for r in job(spark, tables).collect()] == [4, 4]
    assert [r["kafka_offset"] for r in jobs.catalog_ingest(spark, tables).collect()] == [4]
    rejected = jobs.rejected_events(spark, tables).collect()
    assert sorted((r["topic"], r["kafka_offset"]) for r in rejected) == [(t, i) for t in ("purchases", "sales") for i in range(4)]
    assert {r["reason"] for r in rejected} == {"value is not valid JSON"}
