"""Streaming queries end in the same state as their batch counterparts, also
when the logs arrive in several files and the query is stopped and restarted."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from sockmetrics import jobs
from sockmetrics.sources.dealt_table import read_dealt
from sockmetrics.streaming import queries as SQ
from sockmetrics.streaming.as_run import type_peak_batch
from sockmetrics.streaming.inputs import StreamOptions
from sockmetrics.streaming.state_tables import StateTables
from tests.compare import assert_same


def _pd(df, order):
    return df.toPandas().sort_values(order).reset_index(drop=True)


@pytest.fixture(scope="module")
def split_logs(spark, data_root):
    """The odd tables' logs re-landed as several files per log, in arrival order."""
    src = os.path.join(data_root, "odd")
    root = tempfile.mkdtemp(prefix="sockmetrics-split-")
    for name in ("sale_events", "purchase_events"):
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        bucket = F.floor(F.dayofmonth("ts") / 8)
        for b in sorted(r[0] for r in df.select(bucket.alias("b")).distinct().collect()):
            part = df.where(bucket == b)
            part.coalesce(1).write.mode("append").parquet(os.path.join(root, name))
    return StreamOptions(os.path.join(root, "sale_events"), os.path.join(root, "purchase_events"), 1), src


def _run(query):
    SQ.run_until_done(query)


def test_hourly_totals_stream_equals_batch(spark, split_logs):
    opts, src = split_logs
    base = tempfile.mkdtemp(prefix="sockmetrics-st-")
    _run(SQ.start_hourly_totals(spark, opts, f"{base}/out", f"{base}/ck"))
    actual = read_dealt(spark, f"{base}/out")
    expected = jobs.hourly_profit_full(spark, src)
    assert_same(_pd(actual.select(*expected.columns), ["window_start"]), _pd(expected, ["window_start"]))


def test_type_totals_stream_equals_batch(spark, split_logs):
    opts, src = split_logs
    base = tempfile.mkdtemp(prefix="sockmetrics-st-")
    _run(SQ.start_type_totals(spark, opts, f"{base}/out", f"{base}/ck"))
    actual = spark.read.parquet(f"{base}/out")
    expected = jobs.type_dashboard(spark, src)
    assert_same(_pd(actual.select(*expected.columns), ["item_type"]), _pd(expected, ["item_type"]))


def test_latest_items_stream_equals_batch_across_restart(spark, split_logs):
    opts, src = split_logs
    base = tempfile.mkdtemp(prefix="sockmetrics-st-")
    once = StreamOptions(opts.sales_path, opts.purchases_path, 1)
    query = SQ.start_latest_items(spark, once, f"{base}/out", f"{base}/ck", trigger={"processingTime": "0 seconds"})
    # Stop after the first micro-batches, then resume from the checkpoint.
    while query.lastProgress is None:
        time.sleep(0.2)
    query.stop()
    _run(SQ.start_latest_items(spark, once, f"{base}/out", f"{base}/ck"))
    actual = read_dealt(spark, f"{base}/out")
    expected = jobs.latest_per_item(spark, src)
    assert_same(_pd(actual.select(*expected.columns), ["item_id", "kind"]), _pd(expected, ["item_id", "kind"]))


def test_event_values_once_each(spark, split_logs):
    opts, src = split_logs
    base = tempfile.mkdtemp(prefix="sockmetrics-st-")
    _run(SQ.start_event_values(spark, opts, f"{base}/out", f"{base}/ck"))
    actual = SQ.read_event_values(spark, f"{base}/out")
    sales = jobs.revenue_per_sale(spark, src).select(
        F.lit(5).alias("requirement_id"), "kafka_partition", "seq", "ts", "item_id", F.col("revenue").alias("value"))
    purchases = jobs.expense_per_purchase(spark, src).select(
        F.lit(6).alias("requirement_id"), "kafka_partition", "seq", "ts", "item_id", F.col("expense").alias("value"))
    expected = sales.unionByName(purchases)
    keys = ["requirement_id", "kafka_partition", "seq"]
    assert_same(_pd(actual, keys), _pd(expected, keys))


def test_catalog_stream_snapshot_equals_batch(spark, data_root):
    tables = os.path.join(data_root, "odd")
    actual = jobs.catalog_stream_snapshot(spark, tables)
    expected = jobs.catalog_snapshot(spark, tables)
    assert_same(_pd(actual.select(*expected.columns), ["sock_id"]), _pd(expected, ["sock_id"]))


def test_stateful_streams_match_batch_on_single_batch(spark, data_root):
    tables = os.path.join(data_root, "odd")
    a = jobs.stream_total_profit_changelog(spark, tables).toPandas()
    e = jobs.total_profit_changelog(spark, tables).toPandas()
    assert_same(a, e)
    a = jobs.stream_peak_profit_type(spark, tables).toPandas()
    e = jobs.peak_profit_type(spark, tables).toPandas()
    assert_same(a, e)
    a = jobs.stream_profit_per_sale(spark, tables)
    e = jobs.profit_per_sale(spark, tables)
    keys = ["kafka_partition", "seq"]
    assert_same(_pd(a.select(*e.columns), keys), _pd(e, keys))


def test_service_equals_batch_upsert_across_restart(spark, split_logs, data_root):
    from sockmetrics.sources import results_table as RT
    from sockmetrics.streaming import service as SV
    opts, src = split_logs
    base = tempfile.mkdtemp(prefix="sockmetrics-svc-")
    table = RT.copy_table(spark, spark.read.parquet(os.path.join(src, "metric_results.parquet")), f"{base}/table")
    paths = SV.ServicePaths(f"{base}/state", f"{base}/quarantine", f"{base}/topic", table)
    query = SV.start_service(spark, opts, paths, f"{base}/ck", {"processingTime": "0 seconds"})
    while query.lastProgress is None:
        time.sleep(0.2)
    query.stop()
    SQ.run_until_done(SV.start_service(spark, opts, paths, f"{base}/ck"))
    actual = read_dealt(spark, table).drop("updated_at")
    expected = jobs.upsert_results_table(spark, src).drop("updated_at")
    keys = ["requirement_id", "result_key", "result"]
    assert_same(_pd(actual, keys), _pd(expected, keys))


def test_as_run_streams_over_time_ordered_batches_equal_batch(spark, split_logs):
    # The split files hold consecutive time ranges, so arrival order across
    # micro-batches agrees with the ledger order and the as-run state must give
    # the batch answers.
    opts, src = split_logs
    base = tempfile.mkdtemp(prefix="sockmetrics-asrun-")
    _run(SQ.start_total_profit_changelog(spark, opts, f"{base}/c", f"{base}/ck-c"))
    assert_same(SQ.read_total_profit_changelog(spark, f"{base}/c").toPandas(),
                jobs.total_profit_changelog(spark, src).toPandas())
    _run(SQ.start_peak_profit_type(spark, opts, f"{base}/p", f"{base}/ck-p"))
    assert_same(SQ.read_peak_profit_type(spark, f"{base}/p").toPandas(), jobs.peak_profit_type(spark, src).toPandas())
    _run(SQ.start_profit_per_sale_as_run(spark, opts, f"{base}/l", f"{base}/ck-l"))
    expected = jobs.profit_per_sale(spark, src)
    actual = SQ.read_profit_per_sale_as_run(spark, f"{base}/l").select(*expected.columns)
    keys = ["kafka_partition", "seq"]
    assert_same(_pd(actual, keys), _pd(expected, keys))


def test_history_backfill_twice_leaves_the_same_rows(spark, data_root):
    from sockmetrics.sources import results_table as RT

    tables = os.path.join(data_root, "odd")
    base = tempfile.mkdtemp(prefix="sockmetrics-backfill-")
    table = RT.copy_table(spark, spark.read.parquet(os.path.join(tables, "metric_results.parquet")), f"{base}/t")
    first = jobs.history_backfill(spark, tables, table_path=table).drop("updated_at")
    first = sorted(first.collect(), key=str)
    second = sorted(jobs.history_backfill(spark, tables, table_path=table).drop("updated_at").collect(), key=str)
    assert first == second
    expected = sorted(jobs.upsert_results_table(spark, tables).drop("updated_at").collect(), key=str)
    assert [tuple(r) for r in first] == [tuple(r) for r in expected]


def test_type_peak_carries_totals_and_peak_to_the_next_batch(spark, tmp_path):
    columns = "item_type string, ts timestamp, kr int, kafka_partition int, seq bigint, kind string, amount double"
    def at(day):
        return dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
    batches = [
        [("crew", at(1), 0, 0, 0, "purchase", 10.0), ("crew", at(2), 1, 0, 0, "sale", 50.0), ("ankle", at(2), 1, 0, 1, "sale", 5.0)],
        [("crew", at(3), 0, 0, 1, "purchase", 30.0), ("crew", at(4), 1, 0, 2, "sale", 20.0)],
        [("ankle", at(5), 0, 0, 2, "purchase", 1.0)],
    ]
    for number, rows in enumerate(batches):
        saved = type_peak_batch(spark.createDataFrame(rows, columns), StateTables(spark, str(tmp_path), number))
    found = {r["item_type"]: (r["revenue"], r["expenses"], r["sales"], r["purchases"], r["peak"], r["peak_o"]["seq"]) for r in saved.collect()}
    assert found == {"crew": (70.0, 40.0, 2, 2, 40.0, 0), "ankle": (5.0, 1.0, 1, 1, 4.0, 2)}
