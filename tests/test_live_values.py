"""Live values after every micro-batch, in any order of arrival, across restarts, with records that land again."""

import random

import pytest
from pyspark.sql import functions as F

from sockmetrics import jobs
from sockmetrics.operators import running
from sockmetrics.sources.logs import RAW_LOG_SCHEMA
from sockmetrics.streaming import as_run as AR
from sockmetrics.streaming import live_history as LH
from sockmetrics.streaming import live_totals as LT
from sockmetrics.streaming import queries as SQ
from sockmetrics.streaming import record_batches as RB
from sockmetrics.streaming import seen
from sockmetrics.streaming.inputs import StreamOptions, record_stream
from tests.compare import assert_same
from tests.ledger_rows import GOLDEN, purchase_json, sale_json


def log_rows():
    """The made-up ledger as raw rows, and one broken sale."""
    rows = []
    for offset, ts, kind, item, type_, supplier, price, count in GOLDEN:
        make, topic = (sale_json, "sales") if kind == "sale" else (purchase_json, "purchases")
        rows.append((item, make(item, type_, supplier, price, count), topic, 0, offset, ts))
    return [*rows, ("A", "{bad", "sales", 0, 30, GOLDEN[0][1])]


class Landing:
    """Lands rows a few at a time, and runs a step over them from its checkpoint each time."""

    def __init__(self, spark, folder, step):
        self.spark, self.folder, self.step = spark, folder, step
        self.out = f"{folder}/out"
        spark.createDataFrame([], RAW_LOG_SCHEMA).write.parquet(f"{folder}/sale_events.parquet")
        spark.createDataFrame([], RAW_LOG_SCHEMA).write.parquet(f"{folder}/purchase_events.parquet")

    def land(self, rows):
        for topic, name in (("sales", "sale_events"), ("purchases", "purchase_events")):
            some = [r for r in rows if r[2] == topic]
            if some:
                self.spark.createDataFrame(some, RAW_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/{name}.parquet")
        opts = StreamOptions(f"{self.folder}/sale_events.parquet/*", f"{self.folder}/purchase_events.parquet/*")
        SQ.run_until_done(RB.start(record_stream(self.spark, opts), self.step(self.out), self.out, f"{self.out}/checkpoint", SQ.AVAILABLE_NOW, "live"))


def batches(seed):
    """The rows in random order, four at a time, some of them with a row that has landed before."""
    rows = log_rows()
    random.Random(seed).shuffle(rows)
    cut = [rows[i: i + 4] for i in range(0, len(rows), 4)]
    return [cut[0], [*cut[1], cut[0][0], cut[1][0]], cut[2]]


@pytest.mark.parametrize("step, read, batch_job", [
    (lambda out: LT.pair_total_step, LT.read_pair_total, None),
    (LH.sale_profits_step, LH.read_sale_profits, jobs.profit_per_sale),
    (LH.running_totals_step, LH.read_running_totals, jobs.running_metrics),
])
def test_equal_to_the_batch_job_after_every_micro_batch(spark, tmp_path, step, read, batch_job):
    landing = Landing(spark, str(tmp_path), step)
    for rows in batches(seed=3):
        landing.land(rows)
        got = read(spark, landing.out).toPandas()
        if batch_job:
            assert_same(got, batch_job(spark, str(tmp_path)).toPandas())
        else:
            profits = jobs.latest_pair_profit(spark, str(tmp_path)).toPandas()["profit"]
            assert [tuple(r) for r in got.to_numpy()] == ([(len(profits), pytest.approx(profits.sum()))] if len(profits) else [])
        if batch_job is jobs.running_metrics:
            for row in got.sample(2, random_state=1).to_dict("records"):
                after = LH.totals_after(spark, landing.out, row["kind"], row["kafka_partition"], row["seq"], row["ts"]).toPandas()
                assert_same(after, got[(got["kind"] == row["kind"]) & (got["seq"] == row["seq"])][after.columns])


def test_a_late_purchase_sends_only_the_sales_after_it_again(spark, tmp_path):
    rows = {r[4]: r for r in log_rows()}
    landing = Landing(spark, str(tmp_path), LH.sale_profits_step)
    landing.land([rows[i] for i in (1, 3, 4, 5, 6, 7, 8, 9)])
    landing.land([rows[2]])  # bought before sale 3, and before purchase 7, which sale 6 already goes by
    sent = spark.read.option("basePath", f"{landing.out}/profits").parquet(f"{landing.out}/profits")
    assert {(r["batch_id"], r["seq"]) for r in sent.collect()} == {(0, 5), (0, 6), (0, 8), (1, 3)}


def test_hours_without_grace_are_the_same_for_any_cut(spark, tmp_path):
    late = [("A", sale_json("A", "t", "s", float(2**i), 1), "sales", 0, i, GOLDEN[0][1].replace(hour=h)) for i, h in enumerate([10, 12, 10, 11, 12, 13, 12])]
    for sizes in ([7], [2, 2, 3], [1, 1, 5]):
        landing = Landing(spark, str(tmp_path / str(len(sizes) + sizes[0])), lambda out: LT.no_grace_step)
        at = 0
        for size in sizes:
            landing.land(late[at: at + size])
            at += size
        assert_same(LT.read_no_grace_revenue(spark, landing.out).toPandas(), jobs.hourly_revenue_no_grace(spark, landing.folder).toPandas())


def test_monitor_keeps_values_of_each_micro_batch(spark, tmp_path):
    landing = Landing(spark, str(tmp_path), LT.monitor_step)
    for rows in batches(seed=5):
        landing.land(rows)
    sales = [r for r in GOLDEN if r[2] == "sale"]
    found = {r["topic"]: r for r in LT.read_monitor(spark, landing.out).collect()}
    assert (found["sales"]["records"], found["sales"]["rejected"], found["purchases"]["records"]) == (len(sales) + 1, 1, len(GOLDEN) - len(sales))
    assert found["sales"]["amount"] == pytest.approx(sum(r[6] * r[7] for r in sales)) and found["sales"]["latest_ts"] == max(r[1] for r in sales)
    each = spark.read.option("basePath", f"{landing.out}/values").parquet(f"{landing.out}/values")
    assert each.select("batch_id").distinct().count() == 3
    assert spark.read.parquet(f"{landing.out}/records").count() == len(GOLDEN) + 1


def test_more_events_make_more_tasks_and_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_PARTITION", 100)
    rows = spark.range(4000).selectExpr("'sales' AS topic", "0 AS kafka_partition", "id * 65536 AS kafka_offset", "'x' AS key")
    found = seen.unseen(rows.unionByName(rows), seen.merged(seen.runs(rows.limit(0))))
    assert found.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()[1] <= 500
    one_day = spark.range(4000).selectExpr(
        "'sale' AS kind", "0 AS kafka_partition", "id AS seq", "timestamp_seconds(id) AS ts", "'A' AS item_id", "1.0D AS unit_price", "1.0D AS amount")
    LH._append_events(one_day, str(tmp_path), 0)
    assert len(list(tmp_path.glob("events/batch_id=0/day=1970-01-01/*.parquet"))) > 20


def test_as_run_metrics_deal_more_events_into_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_PARTITION", 10)
    found = []
    monkeypatch.setattr(AR, "pair_changelog_batch", lambda rows, state: found.append((rows.rdd.getNumPartitions(), rows.count())))
    made_up = [("A", purchase_json("A", "crew", "s1", 2.0, 1), "purchases", 0, 65536 * i, GOLDEN[0][1]) for i in range(400)]
    for name, rows in (("sales", []), ("purchases", made_up)):
        spark.createDataFrame([*rows, *rows[:5]], RAW_LOG_SCHEMA).write.parquet(f"{tmp_path}/{name}")
    opts = StreamOptions(f"{tmp_path}/sales", f"{tmp_path}/purchases")
    SQ.run_until_done(SQ.start_total_profit_changelog(spark, opts, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    assert found == [(41, 400)]


def test_profits_of_a_single_micro_batch_are_read_as_they_are(spark, tmp_path):
    landing = Landing(spark, str(tmp_path), LH.sale_profits_step)
    landing.land(log_rows())
    found = LH.read_sale_profits(spark, landing.out)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert_same(found.toPandas(), jobs.profit_per_sale(spark, str(tmp_path)).toPandas())


def test_state_grows_with_the_gaps_not_with_the_records(spark):
    def rows(*offsets):
        return spark.createDataFrame([("sales", 0, o) for o in offsets], "topic string, kafka_partition int, kafka_offset bigint")

    ranges = seen.merged(seen.runs(rows(*range(200_000), 5, *range(200_010, 200_020))))
    assert sorted(tuple(r)[2:] for r in ranges.collect()) == [(0, 199_999, 200_001), (200_010, 200_019, 10)]
    late = rows(3, 200_005, 200_005, 200_012, 200_020, 200_009, 200_000)
    assert sorted(r["kafka_offset"] for r in seen.unseen(late, ranges).collect()) == [200_000, 200_005, 200_009, 200_020]
    both = seen.merged(ranges.unionByName(seen.runs(late)))
    assert sorted(tuple(r)[2:] for r in seen.coverage(both).collect()) == [
        (0, 200_000, 2, None), (200_005, 200_005, 1, 4), (200_009, 200_020, 1, 3)]
