"""The service reads the records of a micro-batch a few times only, and its state gives the batch job's results.

All records here are made up for the tests.
"""

import datetime as dt
from contextlib import ExitStack

from pyspark.sql import functions as F

from sockmetrics import jobs
from sockmetrics.sources.dealt_table import read_dealt
from sockmetrics.sources.logs import RAW_LOG_SCHEMA
from sockmetrics.streaming import service as SV
from sockmetrics.streaming.inputs import StreamOptions
from sockmetrics.streaming.state_tables import StateTables
from tests.ledger_rows import GOLDEN, purchase_json, sale_json

RESULTS = "requirement_id int, result_key string, result string, updated_at timestamp"
RECORDS = (
    "key string, value string, topic string, kafka_partition int, kafka_offset bigint, ts timestamp, kind string, "
    "unit_price double, quantity int, item_type string, supplier_id string, buyer_id string, valid boolean, reason string"
)


def service_paths(tmp_path):
    return SV.ServicePaths(**{name: str(tmp_path / name) for name in ("state", "quarantine", "results_topic", "results_table")})


def test_service_reads_the_new_records_a_few_times(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(_):
        read.add(1)
        return True

    rows = [(item, None, kind, 0, offset, ts, kind, price, n, type_, supplier, None, True, None)
            for offset, ts, kind, item, type_, supplier, price, n in GOLDEN]
    records = spark.createDataFrame(rows, RECORDS).where(F.udf(count, "boolean").asNondeterministic()("kafka_offset"))
    paths = service_paths(tmp_path)
    with ExitStack() as kept:
        SV._process(spark, records, StateTables(spark, paths.state, 0), 0, paths, kept)
    # For the quarantine, types, hours, latest events, pending purchases and lots.
    assert read.value == 6 * len(GOLDEN)


def test_service_equals_the_batch_job_whatever_lands_late_twice_or_broken(spark, tmp_path):
    def at(day):
        return dt.datetime(2026, 3, day)

    def sale(offset, day, item="A", price=9.0):
        return item, sale_json("A", "crew", "s1", price, 1), "sales", 0, offset, at(day)

    def purchase(offset, day, item="A", price=2.0):
        return item, purchase_json("A", "crew", "s1", price, 1), "purchases", 0, offset, at(day)

    landed = [
        ([sale(0, 9), sale(1, 3, "B")], [purchase(0, 5), purchase(1, 12, price=3.0), purchase(2, 4, "B")]),
        ([sale(2, 14), sale(0, 9), sale(3, 1, None)], [purchase(3, 8, price=4.0), ("C", None, "purchases", 0, 4, at(2))]),  # a later sale takes a purchase that was kept for it
        ([sale(0, 9)], [purchase(0, 5)]),  # nothing new
        ([sale(4, 6, "B"), ("", "{bad", "sales", 0, 5, at(1))], [purchase(5, 13, price=5.0), purchase(6, 1, "")]),
    ]
    spark.createDataFrame([(5, "Z", "1.00", at(1)), (8, "total", "1.00", at(1))], RESULTS).write.parquet(f"{tmp_path}/metric_results.parquet")
    paths = service_paths(tmp_path)
    spark.read.parquet(f"{tmp_path}/metric_results.parquet").write.parquet(paths.results_table)
    opts = StreamOptions(f"{tmp_path}/sale_events.parquet/*", f"{tmp_path}/purchase_events.parquet/*")
    for logs in landed:
        for name, rows in zip(("sale_events", "purchase_events"), logs, strict=True):
            spark.createDataFrame(rows, RAW_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        SV.start_service(spark, opts, paths, str(tmp_path / "checkpoint")).awaitTermination()
        expected = jobs.upsert_results_table(spark, str(tmp_path)).drop("updated_at")
        assert sorted(read_dealt(spark, paths.results_table).select(*expected.columns).collect(), key=str) == sorted(expected.collect(), key=str)
