import hashlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sockmetrics.llm import winnowing


def kept(spark, *texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r["kept"] for r in rows.select("i", winnowing.kept_hashes(F.col("text")).alias("kept")).orderBy("i").collect()]


def test_keeps_the_rightmost_smallest_hash_of_each_window(spark):
    words = "a b c d e a b c d e f g a b c d e h i j k l m n o p q a b".split()
    runs = spark.createDataFrame([(i, words[i: i + 5]) for i in range(len(words) - 4)], "i int, run array<string>")
    hashes = [r["h"] % 2**64 >> 32 for r in runs.select("i", F.xxhash64(F.transform("run", lambda w: F.xxhash64(w))).alias("h")).orderBy("i").collect()]
    expected = []
    for start in range(len(hashes) - 7):
        window = hashes[start: start + 8]
        at = max(i for i in range(8) if window[i] == min(window)) + start
        if (hashes[at], at) not in expected:
            expected.append((hashes[at], at))
    found = kept(spark, " ".join(words))[0]
    assert [(k >> 31, 2**31 - 1 - k % 2**31) for k in found] == expected


def test_long_shared_runs_share_a_hash(spark):
    shared = " ".join(f"w{i}" for i in range(winnowing.GRAM + winnowing.WINDOW - 1))
    one, other = kept(spark, f"x y z {shared} q r", f"{shared} k l m")
    assert {k >> 31 for k in one} & {k >> 31 for k in other}


@pytest.mark.parametrize("shared", ["図書館では本を三冊まで借りることができます", "0123456789abcdefghijklmnopqrstuvwxyz" * 2])
def test_shared_passages_without_spaces_share_a_hash_at_any_offset(spark, shared):
    found = kept(spark, *[shared[-1] * 40 + "雨QX7"[:i] + shared + "終" * i for i in range(5)], shared)
    for one in found[:-1]:
        assert {k >> 31 for k in one} & {k >> 31 for k in found[-1]}


def test_half_edits_of_odd_rows(spark, docs):
    found = winnowing.with_half_edits(docs).toPandas()
    assert len(found) == docs.count()
    table = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("h")).toPandas()
    table["text"] = table["text"].where(table["text"].notna(), "")
    order = table.dropna(subset="doc_id").sort_values(["doc_id", "h"])["text"].tolist()
    expected = {hashlib.sha256((t[: len(t) - len(t) // 2] + n[: len(t) // 2]).encode()).hexdigest() for t, n in zip(order, order[1:] + order[:1])}
    assert set(found[found["doc_id"].notna()]["edited_sha256"]) == expected
    lone = found[found["doc_id"].isna()].iloc[0]  # a blank text of 4 characters and no next one
    assert lone["edited_sha256"] == hashlib.sha256(b" \n").hexdigest()
    assert found["near_edited"].between(0, 1).all() and found["near_next"].between(0, 1).all()
    assert winnowing.with_half_edits(docs.limit(0)).count() == 0


@pytest.mark.parametrize("count", [1, 500])
def test_next_document_across_ranges(spark, count):
    rows = spark.createDataFrame(pd.DataFrame({"doc_id": [i * i for i in range(count)], "text": [f"t{i}" for i in range(count)]})).repartition(7)
    found = {r["text"]: r["next_text"] for r in winnowing.next_texts(rows).collect()}
    assert found == {f"t{i}": f"t{(i + 1) % count}" for i in range(count)}
