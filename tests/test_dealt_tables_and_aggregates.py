"""Updates that rewrite only what they change, aggregates written by the user, and products that leave the catalog."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sockmetrics import jobs
from sockmetrics.sources import dealt_table as DT
from sockmetrics.sources.catalog import delisted_products


def files(folder):
    return {p.relative_to(folder): p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_an_update_leaves_other_folders_untouched(spark, tmp_path):
    path = str(tmp_path / "table")
    DT.upsert_dealt(spark, spark.range(300).withColumn("text", F.lit("old")), path, ["id"])
    before = files(path)
    DT.upsert_dealt(spark, spark.createDataFrame([(7, "new"), (1000, "new")], "id bigint, text string"), path, ["id"])
    changed = {p.parts[0] for p in before.keys() ^ files(path).keys()}
    assert 1 <= len(changed) <= 2 and all(files(path)[p] == t for p, t in before.items() if p.parts[0] not in changed)
    rows = {r["id"]: r["text"] for r in DT.read_dealt(spark, path).collect()}
    assert len(rows) == 301 and {i for i, t in rows.items() if t == "new"} == {7, 1000}


def test_an_interrupted_update_loses_nothing(spark, tmp_path):
    path = str(tmp_path / "table")
    DT.upsert_dealt(spark, spark.range(300).withColumn("text", F.lit("old")), path, ["id"])
    DT.upsert_dealt(spark, spark.createDataFrame([(7, "new")], "id bigint, text string"), path, ["id"])
    folder = next(Path(path).glob(f"key_part={DT.read_dealt(spark, path).where('id = 7').select(DT.part_of(['id'], DT.PARTS)).first()[0]}"))
    (tmp_path / "table.changed" / "_APPLIED").rename(tmp_path / "unfinished")  # as if it had stopped while replacing the folder
    folder.rename(tmp_path / "lost")
    assert {r["id"]: r["text"] for r in DT.read_dealt(spark, path).collect()} == {i: "new" if i == 7 else "old" for i in range(300)}
    DT.upsert_dealt(spark, spark.createDataFrame([(8, "newer")], "id bigint, text string"), path, ["id"])
    assert {r["id"]: r["text"] for r in DT.read_dealt(spark, path).collect()} == {i: {7: "new", 8: "newer"}.get(i, "old") for i in range(300)}


def test_a_second_run_changes_no_result(spark, data_root, tmp_path):
    tables, path = f"{data_root}/odd", str(tmp_path / "results")
    DT.deal(spark, spark.read.parquet(f"{tables}/metric_results.parquet"), path, ["requirement_id", "result_key"])
    assert jobs.changed_results(spark, tables, path).count() > 0
    before = files(path)
    assert jobs.changed_results(spark, tables, path).count() == 0 and files(path) == before
    expected = jobs.upsert_results_table(spark, tables).drop("updated_at")
    got = DT.read_dealt(spark, path).select(*expected.columns)
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_products_that_vanish_from_the_feed(spark):
    start = dt.datetime(2026, 3, 1)
    polls = ["ab", "a", "ac", "abc", "a"]  # made up: each poll takes six seconds, with rows at most four apart
    rows = []
    for n, products in enumerate(polls):
        for product in products:
            rows += [(product, start + dt.timedelta(minutes=n, seconds=s)) for s in (0, 3, 6)]
    found = delisted_products(spark.createDataFrame([*rows, ("", start)], "sock_id string, ts timestamp")).collect()
    minute = [start + dt.timedelta(minutes=n) for n in range(5)]
    end = dt.timedelta(seconds=6)
    assert {tuple(r) for r in found} == {
        ("b", minute[0] + end, minute[1], 2, minute[3]), ("b", minute[3] + end, minute[4], 1, None), ("c", minute[3] + end, minute[4], 1, None)}
