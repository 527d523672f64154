import hashlib
import random
import re

import pytest

from sockmetrics.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text, items):
    def split(t):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    words, hit, names = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(13, len(item))
        runs = {tuple(item[i: i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if runs and tuple(words[i: i + size]) in runs:
                hit.update(range(i, i + size))
                names |= {str(name)} if name is not None else set()
    return len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), 0 < len(words) <= 20 * len(hit)


@pytest.mark.parametrize("most_broadcast", ["10m", "-1"])
def test_equals_brute_force(spark, docs, most_broadcast):
    rng = random.Random(3)
    few = ["a", "B", "c.", "é-d", "9"]
    items = [(i, " ".join(rng.choices(few, k=rng.choice([1, 4, 6, 13, 20])))) for i in range(2, 14)]
    items += [(10, None), (None, "k l m n o p"), (30, "long text long"), (31, "!!"), (2, "g h i j k l")]
    texts = [" ".join(rng.choices(few, k=rng.randrange(120))) for _ in range(60)] + [items[5][1], items[6][1] + " x" * 400]
    table = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, n_hit int").unionByName(docs.select("doc_id", "text"), allowMissingColumns=True)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most_broadcast)
    try:
        found = decontamination.with_contamination(table, benchmark).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(found) == table.count()
    for row in found:
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == plain(row["text"], items)


def test_empty_tables(spark, docs):
    benchmark = spark.createDataFrame([], "item_id int, text string")
    assert {r["contaminated"] for r in decontamination.with_contamination(docs, benchmark).collect()} == {False}
    assert decontamination.with_contamination(docs.limit(0), benchmark).count() == 0
