"""Laws between metrics on the sf0.01 tables: sums agree across groupings,
profit readings bound each other, and results do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from sockmetrics import jobs
from sockmetrics.operators import ledger as L
from sockmetrics.operators.running import with_ledger_buckets
from sockmetrics.plans import hourly as H
from sockmetrics.plans import metrics as M
from sockmetrics.plans import temporal as T


@pytest.fixture(scope="module")
def ledger(spark, sf001):
    return jobs.ledger(spark, sf001).cache()


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_group_sums_equal_totals(ledger):
    revenue = M.total_revenue(ledger).first()[0]
    expenses = M.total_expenses(ledger).first()[0]
    assert M.total_profit(ledger).first()[0] == pytest.approx(revenue - expenses, rel=1e-12)
    assert total(M.revenue_by_type(ledger), "revenue") == pytest.approx(revenue, rel=1e-12)
    assert total(M.revenue_by_supplier(ledger), "revenue") == pytest.approx(revenue, rel=1e-12)
    assert total(H.hourly_revenue(ledger), "revenue") == pytest.approx(revenue, rel=1e-12)
    assert total(H.hourly_revenue_per_item(ledger), "revenue") == pytest.approx(revenue, rel=1e-12)
    assert total(H.hourly_revenue_by_type(ledger), "revenue") == pytest.approx(revenue, rel=1e-12)
    assert total(H.hourly_expenses_per_item(ledger), "expenses") == pytest.approx(expenses, rel=1e-12)
    assert total(H.hourly_profit_full(ledger), "profit") == pytest.approx(revenue - expenses, rel=1e-9)
    assert total(M.profit_by_type_full(ledger), "profit") == pytest.approx(revenue - expenses, rel=1e-9)
    last = T.running_metrics(ledger).orderBy(*[c.desc() for c in L.order_columns()]).first()
    assert last.revenue == pytest.approx(revenue, rel=1e-12)
    assert last.expenses == pytest.approx(expenses, rel=1e-12)


def test_peak_bounds_current_leader(ledger):
    now = M.top_profit_type(ledger).first()
    peak = T.peak_profit_type(ledger).first()
    assert peak.profit >= now.profit - 1e-6


def test_on_time_and_late_rows_partition_the_ledger(ledger):
    late = H.late_records(ledger).count()
    on_time = H.on_time_rows(ledger).count()
    assert late + on_time == ledger.count()
    assert H.late_records(ledger).where(F.col("lateness") < 0).count() == 0


def test_rows_on_time_are_found_without_sorting_them(ledger):
    names = ["kind", "kafka_partition", "seq"]
    kept = H.on_time_rows(ledger)
    assert {tuple(r) for r in kept.select(*names).collect()} == {tuple(r) for r in H.with_stream_time(ledger).where("on_time").select(*names).collect()}
    assert kept._jdf.queryExecution().sparkPlan().toString().count("Window [") == 1  # over the hours


def test_results_do_not_depend_on_partitioning(spark, ledger):
    spread = ledger.repartition(17, "seq")
    for fn in (T.profit_per_sale, T.latest_pair_profit, M.type_dashboard):
        a = sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in fn(ledger).collect())
        b = sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in fn(spread).collect())
        assert a == b, fn.__name__
    assert T.total_profit_changelog(spread).first()[0] == pytest.approx(
        T.total_profit_changelog(ledger).first()[0], rel=1e-9)


def test_no_task_gets_most_rows_of_a_hot_product(spark):
    """Half of all rows are of one product, and nothing may be broadcast."""
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("item"), F.col("id") % 5000)).alias("item_id"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") / 20).alias("ts"), F.lit(0).alias("kr"),
        F.lit(0).alias("kafka_partition"), F.col("id").alias("seq"), F.col("id").cast("double").alias("amount")).checkpoint()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        bucketed = with_ledger_buckets(rows, ["item_id"], "b", max_rows=10_000)
        hot = [r["n"] for r in bucketed.groupBy(F.spark_partition_id()).agg(F.count_if(F.col("item_id") == "hot").alias("n")).collect()]
        assert sum(hot) == 200_000 and max(hot) < 50_000
        assert max(r["count"] for r in bucketed.groupBy("item_id", "b").count().collect()) <= 20_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
