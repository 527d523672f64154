import hashlib
import random
from collections import defaultdict

from sockmetrics.llm import conversation_trie as trie


def plain_trie(conversations):
    """The trie of {conv_id: [(role, text), ...]} in plain Python."""
    members, children, totals, rows = defaultdict(list), defaultdict(list), {}, set()
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        totals[node] = sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def table(spark, conversations):
    """Turn rows in any order, beside columns that the trie also writes; the texts are made up."""
    rows = [(c, turn, role, text, "mine", 0) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, node string, depth int").repartition(4)


def test_equals_plain_trie(spark):
    rng = random.Random(2)
    turns = [("user", "hi"), ("assistant", "hello"), ("user", ""), ("", "hi"), ("user", "漢字 é")]
    conversations = {c: rng.choices(turns, [9, 3, 1, 1, 1], k=rng.randrange(1, 7)) for c in rng.sample(range(-50, 20_000), 300)}
    long = [("user", str(i % 7)) for i in range(1500)]  # a chain with three branches and a hot leaf
    conversations |= {30_000: long, 30_001: long[:900], 30_002: long[:901] + [("user", "end")]}
    conversations |= {40_000 + i: [("user", "a common conversation"), ("assistant", "yes")] for i in range(9000)}
    without_turns = spark.createDataFrame([(50_000,), (50_001,), (None,), (30_000,)], "conv_id bigint")
    got = {tuple(r) for r in trie.trie(trie.steps(table(spark, conversations)), without_turns).collect()}
    assert got == plain_trie(conversations | {50_000: [], 50_001: []})


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 3, "user", "b"), (1, 3, "user", "b"), (2, 0, "", ""), (2, 7, "user", "b"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    expected = plain_trie({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")]})
    assert {tuple(r) for r in trie.trie(trie.steps(turns)).collect()} == expected
    assert trie.trie(trie.steps(turns.limit(0))).count() == 0
