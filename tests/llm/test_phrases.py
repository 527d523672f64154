import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sockmetrics.llm import phrases


def plain_collocations(rows, least):
    """The definition of ``collocations`` in plain Python."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i: i + size]) for i in range(len(found) - size + 1))
    out = set()
    for lang, count in counts.items():
        some, longer = {p: a for p, a in count.items() if len(p) > 1 and a >= least}, Counter()
        for p, a in some.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i: i + size]] = max(longer[p[i: i + size]], a)
        scored = []
        for p, a in some.items():
            if 100 * longer[p] < 80 * a:
                score, _, left, right = min(
                    (2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:2000], 1):
            out.add((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return out


def test_three_way_quicksort_counts_every_prefix():
    rng = np.random.default_rng(3)
    rows = np.sort(rng.integers(0, 4, (4, 500)), axis=0)[::-1]  # zeros last: a suffix doesn't go on after its end
    counts = rng.integers(1, 5, 500)
    expected = Counter()
    for row, n in zip(rows.T, counts):
        for depth in range(1, 5):
            if row[depth - 1]:
                expected[tuple(row[:depth])] += int(n)
    found = {tuple(rows[:depth, at]): n for at, depth, n in phrases.equal_partitions(list(rows), counts, 30)}
    assert found == {p: n for p, n in expected.items() if n >= 30}


@pytest.mark.parametrize("share", [1000, 4])  # with 4, hardly a pair is dealt by all of its words
def test_equals_definition(spark, docs, monkeypatch, share):
    monkeypatch.setattr(phrases, "HOT_SHARE", share)
    rng = random.Random(4)
    vocabulary = ["Of", "the", "new", "york", "é", "漢字", " ", "\x00", "a-b", "x" * 300]
    rows = [(" ".join(rng.choices(vocabulary, range(10, 0, -1), k=60)).replace("a-b", rng.choice([",", "\t", "\r\n", "a-b"])), rng.choice(["en", "de", None, "en"])) for _ in range(120)]
    rows += [("one common line of words\n" * 50, "en"), ("New York " * 3000, "fr"), (None, None), ("", "xx"), (" ,. \t", "yy")]
    rows += [(r["text"], r["lang"]) for r in docs.collect()]
    table = spark.createDataFrame([(*r, "mine", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(5)
    got = phrases.collocations(table)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == plain_collocations(rows, phrases.LEAST)
    assert phrases.collocations(table.limit(0)).count() == 0
