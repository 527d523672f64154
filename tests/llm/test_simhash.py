import random
import re

import numpy as np
import xxhash

from sockmetrics.llm import simhash
from sockmetrics.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, most_bits=3):
    group = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= most_bits:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprints():
    for text in [None, "", "One", "one two", "A b  c\nd é E", "to be or not to be or not to be", "same " * 70_000]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_sliced_distances():
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(70)]
    values += [v ^ sum({1 << rng.randrange(64) for _ in range(k)}) for v in values[:30] for k in (1, 3, 4)]
    values = np.array(sorted(set(values)), np.uint64)
    linked = simhash.close_sets([values[:90], values[90:]])
    for part in (values[:90], values[90:]):
        whole = plain_groups([int(v) for v in part])
        joined = {v: v for v in whole}
        for a, b in [(int(a), int(b)) for a, b in linked if a in part]:
            old, new = joined[a], joined[b]
            joined = {k: new if g == old else g for k, g in joined.items()}
        assert len(set(joined.values())) == len(set(whole.values()))
        assert all(whole[k] == whole[g] for k, g in joined.items())


def test_groups_equal_brute_force_in_blocks_of_any_size(spark, docs):
    rng = random.Random(6)
    start = rng.getrandbits(64)
    values = {start}
    for _ in range(150):  # a chain and a cloud around one fingerprint
        start ^= 1 << rng.randrange(64)
        values |= {start, min(values) ^ (1 << rng.randrange(64)), rng.getrandbits(64)}
    signed = sorted(v - (1 << 64) * (v >= 1 << 63) for v in values)
    expected = plain_groups(sorted(values))
    for block in (16, 2048):
        links = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), block=block)
        root = {r["node"] % 2**64: r["root"] for r in components(links).collect()}
        found = {v: root.get(v, v) for v in values}
        assert len(set(found.values())) == len(set(expected.values())) == len({(found[v], expected[v]) for v in values})


def test_odd_rows(docs):
    found = simhash.near_duplicates(docs).toPandas()
    assert len(found) == docs.count()
    by_id = found.dropna(subset="doc_id").groupby("doc_id")["component_id"].agg(set).to_dict()
    assert by_id[7] == {3} and by_id[20] == {20} and by_id[21] == {21}
    assert set(found[found["doc_id"].isna()]["component_id"]) == {3}  # no words, as the null and the empty text
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark, docs):
    same = "one two three four five six seven"
    rows = spark.createDataFrame([(5, same, "b"), (4, same, "a"), (4, same, "a"), (None, same, "n"), (9, None, "e"), (None, "alone here", "x")], "doc_id int, text string, digest string")
    assert sorted(r["digest"] for r in simhash.without_near_duplicates(rows).collect()) == ["a", "e", "x"]
    assert simhash.without_near_duplicates(rows).columns == rows.columns
