from pyspark.sql import functions as F

from sockmetrics.llm.uneven import join_counted

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_rows_of_a_common_key_are_dealt_out(spark):
    """Half of the rows have key 0; every other key has one row, and odd keys are unknown to the lookup table."""
    total = 80_000
    rows = spark.range(total).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") + 1).alias("key"), "id")
    counted = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last")).where("key % 4 = 0")
    before = {name: spark.conf.get(name) for name in SETTINGS}
    try:
        for name, value in SETTINGS.items():
            spark.conf.set(name, value)
        found = join_counted(rows, counted, ["key"], total)
        assert found.columns == ["key", "id", "last"]
        by_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    plain = rows.join(counted.drop("n"), "key")
    assert found.count() == plain.count() and found.exceptAll(plain).count() == 0
    assert len(by_task) == 8 and max(by_task) < 1.2 * sum(by_task) / 8


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, 2)], "key int, id int")
    counted = spark.createDataFrame([(1, 1, 5)], "key int, n int, last int")
    assert join_counted(rows.limit(0), counted, ["key"], 0).count() == 0
    assert join_counted(rows, counted.limit(0), ["key"], 1).count() == 0
