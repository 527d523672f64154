"""Laws: encode then decode is lossless; published catalog records ingest back;
the results-table upsert is idempotent; bucketed running values equal plain windows."""

import datetime as dt
import os
import random
import re
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from sockmetrics import jobs
from sockmetrics.operators import decode as D
from sockmetrics.operators import running
from sockmetrics.operators.ledger import kind_rank
from sockmetrics.operators.running import (
    forward_fill,
    running_max_before,
    running_sums,
    time_bucket,
    with_ledger_buckets,
)
from sockmetrics.sources import catalog as C
from sockmetrics.sources import results_table as RT
from sockmetrics.sources.logs import read_log
from sockmetrics.sources.topics import as_log_rows
from tests.compare import assert_same


def _pd(df, order):
    return df.toPandas().sort_values(order).reset_index(drop=True)


def test_encode_then_decode_is_lossless(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    sales = jobs.decode_sales(spark, tables)
    purchases = jobs.decode_purchases(spark, tables)
    sent = jobs.encode_events(spark, tables, str(tmp_path))
    assert sent.count() == sales.count() + purchases.count()
    again_sales = D.decode_sales(read_log(spark, f"{tmp_path}/sales"))
    again_purchases = D.decode_purchases(read_log(spark, f"{tmp_path}/purchases"))
    keys = ["kafka_partition", "seq"]
    assert _pd(again_sales, keys).equals(_pd(sales, keys))
    assert _pd(again_purchases, keys).equals(_pd(purchases, keys))


def test_published_catalog_ingests_back(spark, data_root):
    socks = spark.read.parquet(os.path.join(data_root, "odd", "socks.parquet"))
    records = C.catalog_publish(socks)
    rows = as_log_rows(records.withColumn("key", F.lit(None).cast("string")), "DBInfo",
                       F.lit(0), F.monotonically_increasing_id(), F.current_timestamp())
    back = C.catalog_ingest(rows).select(
        F.col("sock_id").alias("sockid"), F.col("item_type").alias("type"), "price", F.col("supplier_id").alias("supplierid"))
    expected = socks.select(
        "sockid", F.coalesce("type", F.lit("")).alias("type"), F.coalesce("price", F.lit(0.0)).alias("price"),
        F.coalesce("supplierid", F.lit("")).alias("supplierid"))
    assert_same(_pd(back, ["sockid"]), _pd(expected, ["sockid"]))


def test_upsert_is_idempotent_and_keeps_other_rows(spark):
    base = tempfile.mkdtemp(prefix="sockmetrics-upsert-")
    t0 = dt.datetime(2026, 2, 1)
    old = spark.createDataFrame(
        [(5, "A", "1.00", t0), (5, "B", "2.00", t0), (8, None, "9.99", t0), (8, "total", "3.00", t0)],
        "requirement_id int, result_key string, result string, updated_at timestamp")
    path = RT.copy_table(spark, old, f"{base}/table")
    updates = spark.createDataFrame([(5, "A", "7.00"), (8, "total", "4.00"), (9, "total", "1.00")],
                                    "requirement_id int, result_key string, result string")
    first = RT.upsert_results(spark, updates, path).drop("updated_at").collect()
    second = RT.upsert_results(spark, updates, path).drop("updated_at").collect()
    assert sorted(first, key=str) == sorted(second, key=str)
    got = {(r.requirement_id, r.result_key): r.result for r in second}
    assert got == {(5, "A"): "7.00", (5, "B"): "2.00", (8, None): "9.99", (8, "total"): "4.00", (9, "total"): "1.00"}


def _random_log(spark, n=3000, seed=7):
    rng = random.Random(seed)
    start = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(n):
        item = "hot" if rng.random() < 0.4 else f"i{rng.randrange(20)}"
        kind = "sale" if rng.random() < 0.6 else "purchase"
        ts = start + dt.timedelta(seconds=rng.randrange(0, 6 * 3600))
        amount = None if rng.random() < 0.2 else round(rng.uniform(1, 100), 2)
        rows.append((item, kind, ts, 1 if kind == "sale" else 0, rng.randrange(3), i, amount))
    return spark.createDataFrame(rows, "item_id string, kind string, ts timestamp, kr int, kafka_partition int, seq bigint, amount double")


def test_bucketed_operators_equal_plain_windows(spark):
    df = _random_log(spark)
    order = [F.col("ts"), F.col("kr"), F.col("kafka_partition"), F.col("seq")]
    okey = F.struct("ts", "kr", "kafka_partition", "seq")
    small = time_bucket(F.col("ts"), 60)
    filled = forward_fill(df, ["item_id"], order, okey, small, {"f": F.col("amount")})
    plain_w = Window.partitionBy("item_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("f", F.last("amount", ignorenulls=True).over(plain_w))
    keys = ["seq"]
    assert_same(_pd(filled.select("seq", "f"), keys), _pd(plain.select("seq", "f"), keys))
    sums = running_sums(df, ["item_id"], order, small, {"s": F.col("amount")})
    plain_s = df.withColumn("s", F.coalesce(F.sum(F.coalesce("amount", F.lit(0.0))).over(plain_w), F.lit(0.0)))
    assert_same(_pd(sums.select("seq", "s"), keys), _pd(plain_s.select("seq", "s"), keys))
    glob = running_sums(df, [], order, small, {"s": F.col("amount")})
    plain_g = df.withColumn("s", F.sum(F.coalesce("amount", F.lit(0.0))).over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    assert_same(_pd(glob.select("seq", "s"), keys), _pd(plain_g.select("seq", "s"), keys))
    mx = running_max_before(df, ["kafka_partition"], "seq", F.col("ts"), "m", bucket_size=100)
    plain_m = df.withColumn("m", F.max("ts").over(
        Window.partitionBy("kafka_partition").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)))
    assert_same(_pd(mx.select("seq", "m"), keys), _pd(plain_m.select("seq", "m"), keys))


def test_hot_slices_split_exactly(spark):
    # Many rows share a few timestamps: every such slice is over the row bound.
    df = _random_log(spark, n=2000, seed=11).withColumn(
        "ts", F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 7200) * 7200))
    order = [F.col("ts"), F.col("kr"), F.col("kafka_partition"), F.col("seq")]
    okey = F.struct("ts", "kr", "kafka_partition", "seq")
    d = with_ledger_buckets(df, ["item_id"], "_lb", seconds=60, max_rows=5)
    assert d.where(F.col("_lb.sub").isNotNull()).count() > 0
    filled = forward_fill(d, ["item_id"], order, okey, F.col("_lb"), {"f": F.col("amount")})
    plain_w = Window.partitionBy("item_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("f", F.last("amount", ignorenulls=True).over(plain_w))
    assert_same(_pd(filled.select("seq", "f"), ["seq"]), _pd(plain.select("seq", "f"), ["seq"]))
    g = with_ledger_buckets(df, [], "_lb", seconds=60, max_rows=5)
    sums = running_sums(g, [], order, F.col("_lb"), {"s": F.col("amount")})
    plain_g = df.withColumn("s", F.sum(F.coalesce("amount", F.lit(0.0))).over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    assert_same(_pd(sums.select("seq", "s"), ["seq"]), _pd(plain_g.select("seq", "s"), ["seq"]))


def test_bucket_count_follows_the_row_bound(spark):
    # Every row has its own millisecond, all in one busy slice of a hot product.
    rows = spark.range(3000).select(
        F.col("id").alias("seq"), F.timestamp_millis(F.col("id") * 7).alias("ts"), F.lit("sock7").alias("item_id"),
        F.lit(0).alias("kr"), F.lit(0).alias("kafka_partition"))
    for keys in ([], ["item_id"]):
        sizes = [r["count"] for r in with_ledger_buckets(rows, keys, "_lb", max_rows=100).groupBy("_lb").count().collect()]
        assert sum(sizes) == 3000 and max(sizes) <= 200 and len(sizes) <= 2 * 3000 / 100


def _largest_partition(df):
    return max(r["count"] for r in df.groupBy(F.spark_partition_id().alias("part")).count().collect())


def test_rows_of_a_hot_key_stay_in_many_tasks(spark):
    rows = spark.range(0, 8000, 1, 8).select(
        F.col("id").alias("seq"), F.timestamp_seconds(F.col("id") * 60).alias("ts"), F.lit("crew").alias("item_type"),
        F.lit(0).alias("kr"), F.lit(0).alias("kafka_partition"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _largest_partition(with_ledger_buckets(rows, ["item_type"], "_lb", max_rows=100)) <= 2000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_more_rows_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_PARTITION", 100)
    rows = spark.range(20_000).select(F.col("id").alias("seq"), (F.col("id") % 5000).alias("item_id"))
    sums = running_sums(rows, ["item_id"], [F.col("seq")], F.lit(0), {"n": F.lit(1)})
    assert _largest_partition(sums) <= 1000


def test_latest_values_are_dealt_before_they_are_sorted(spark):
    rows = spark.range(1000).select(F.col("id").alias("seq"), (F.col("id") % 50).cast("string").alias("item_id"))
    found = forward_fill(rows, ["item_id"], [F.col("seq")], F.struct("seq"), F.floor(F.col("seq") / 100), {"last": F.when(F.col("seq") < 150, F.col("seq"))})
    assert found.where("last IS NULL").isEmpty() and found.where("seq >= 150").agg(F.min("last")).first()[0] == 100
    below = found._jdf.queryExecution().sparkPlan().toString().split("partial_max")[-1]
    assert re.search("Exchange|Range", below).group() == "Exchange"


def test_windowed_totals_any_length(spark, data_root):
    tables = os.path.join(data_root, "odd")
    led = jobs.ledger(spark, tables)
    got = jobs.windowed_totals(spark, tables, 20)
    width = 20 * 60
    start = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / width) * width)
    brute = led.groupBy(start.alias("window_start")).agg(
        F.sum(F.when(F.col("kind") == "sale", F.col("amount")).otherwise(0.0)).alias("revenue"),
        F.sum(F.when(F.col("kind") == "purchase", F.col("amount")).otherwise(0.0)).alias("expenses"))
    a = got.select("window_start", "revenue", "expenses")
    assert_same(_pd(a, ["window_start"]), _pd(brute, ["window_start"]))
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 20 MINUTES")).count() == 0


def test_batch_plans_stay_in_the_jvm(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("profit_per_sale", "running_metrics", "hourly_profit_no_grace", "results_feed", "type_dashboard"):
        plan = getattr(jobs, name)(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_scan_prunes_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = jobs.catalog_snapshot(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string,kafka_partition:int,kafka_offset:bigint,ts:timestamp>" in plan


def test_catalog_publisher_polls_whole_table(spark, data_root):
    import time

    from sockmetrics.streaming.catalog_poll import start_catalog_publisher

    socks_path = os.path.join(data_root, "odd", "socks.parquet")
    base = tempfile.mkdtemp(prefix="sockmetrics-poll-")
    query = start_catalog_publisher(spark, lambda: spark.read.parquet(socks_path), f"{base}/topic", f"{base}/ck",
                                    interval="1 second")
    deadline = time.time() + 120
    while time.time() < deadline and (query.recentProgress is None or len(query.recentProgress) < 2):
        time.sleep(0.5)
    query.stop()
    rows = spark.read.parquet(f"{base}/topic")
    polls = [r[0] for r in rows.select("poll").distinct().collect()]
    assert polls
    socks = spark.read.parquet(socks_path)
    for poll in polls:
        one = rows.where(F.col("poll") == poll).drop("poll")
        assert one.count() == socks.count()
        back = C.catalog_ingest(one)
        assert back.select("sock_id").distinct().count() == socks.count()
        assert one.select("kafka_partition", "kafka_offset").distinct().count() == socks.count()


def test_one_kind_metrics_scan_one_log(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = jobs.total_revenue(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "sale_events" in plan and "purchase_events" not in plan
    plan = jobs.avg_purchase(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "purchase_events" in plan and "sale_events" not in plan


def test_time_cut_reaches_the_scan(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = jobs.ledger(spark, tables, until="2026-03-16 00:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(ts," in plan


def test_running_sums_sort_the_rows_once(spark):
    rows = spark.createDataFrame(
        [("sale", 0, 1, 5.0), ("purchase", 0, 1, None), ("sale", None, 2, 1.0), ("sale", None, 2, 1.0)], "kind string, p int, seq bigint, amount double")
    order = [kind_rank(), F.col("seq")]
    sums = running_sums(rows, ["p"], order, F.lit(0), {"amounts": F.col("amount"), "rows": F.lit(1), "sales": F.when(F.col("kind") == "sale", 1)})
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Window \[.*_x_", plan)) == 1
    found = sorted((r["p"] is None, r["kind"], r["amounts"], r["rows"], r["sales"]) for r in sums.collect())
    # Rows with a null key get no carry, and copies count each.
    assert found == [(False, "purchase", 0.0, 1, 0), (False, "sale", 5.0, 2, 1), (True, "sale", 1.0, 1, 1), (True, "sale", 2.0, 2, 2)]
