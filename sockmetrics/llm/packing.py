"""Packs documents into training sequences of a fixed number of tokens, by a linear grouping scheme.

Only how many documents there are of each length matters for the plan, at most
as many numbers as a sequence has tokens, whatever the size of the corpus:

1. large lengths are put in order, cut into groups of equal cardinality, and
   rounded up to the largest of their group;
2. for these few sizes, a linear program finds how often to use which
   configuration of sizes, adding configurations as long as one lowers the
   number of sequences;
3. actual documents take the places of their group;
4. small documents, and the few large ones that fractions leave over, go where
   they fit best, the longest first.

Each document then finds its place by its number among those of its length.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockmetrics.llm.byte_bpe import encoding
from sockmetrics.operators.running import running_sums

SEQUENCE_TOKENS, END_ID = 1024, 2
#: Lengths over this share of a sequence are large, and are dealt into so many groups.
LARGE, GROUPS = 1 / 4, 256
#: Documents are numbered in so many parts for each length.
PARTS = 1024

# White space belongs to the word behind it.  No token spans such a cut, so a word's tokens don't depend on its neighbours.
# The four separators are white space in Python but not in the tokenizer's split pattern.
_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_WORDS_KEPT, _WORD_CHARS = 1 << 18, 64

#: A sequence's content: (length, copies) of documents, in order.
Pattern = tuple[tuple[int, int], ...]


class _Words(dict):
    """Token ids of words, encoded when first met."""

    def __init__(self, enc):
        self._encode = enc.encode_ordinary

    def __missing__(self, word: str) -> list[int]:
        ids = self._encode(word)
        if len(word) <= _WORD_CHARS and len(self) < _WORDS_KEPT:
            self[word] = ids
        return ids


def token_ids(words: _Words, text: str) -> np.ndarray:
    return np.fromiter(chain.from_iterable(map(words.__getitem__, _WORD.findall(text))), "<u4")


def _tokenized(docs: DataFrame, ranks: bytes, size: int, end_id: int, keep_ids: bool) -> DataFrame:
    """doc_id, the length of the first piece, and every piece's checksum and, if asked for, ids."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # under 1 MB
    ids_type = ", ids array<array<int>>" if keep_ids else ""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(encoding(shared.value))
        for batch in batches:
            firsts, sums, kept = [], [], []
            for text in batch.column("text").to_pylist():
                ids = np.append(token_ids(words, text or ""), np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % size + 1
                pieces = np.split(ids, range(first, len(ids), size))
                firsts.append(first)
                sums.append([zlib.crc32(p.tobytes()) for p in pieces])
                if keep_ids:
                    kept.append([p.astype(np.int32) for p in pieces])
            columns = [batch.column("doc_id"), pa.array(firsts, pa.int32()), pa.array(sums, pa.list_(pa.int64()))]
            names = ["doc_id", "first", "crc32"]
            if keep_ids:
                columns, names = [*columns, pa.array(kept, pa.list_(pa.list_(pa.int32())))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, f"doc_id bigint, first int, crc32 array<bigint>{ids_type}")


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, room: int) -> np.ndarray:
    """How many of each size to put into ``room`` for the greatest worth (a knapsack, one more item in each pass)."""
    order = np.flatnonzero(worth > 0)
    best, added = np.zeros(room + 1), []
    for _ in range(room // int(sizes.min())):
        offers, choices = np.zeros(room + 1), np.full(room + 1, -1)
        for i in order:
            size = sizes[i]
            offer = best[: room + 1 - size] + worth[i]
            better = offer > offers[size:]
            offers[size:][better], choices[size:][better] = offer[better], i
        added.append(choices)
        best = offers
    counts, left = np.zeros(len(sizes)), room
    for choices in reversed(added):
        if choices[left] >= 0:
            counts[choices[left]] += 1
            left -= sizes[choices[left]]
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """(how many of each size, how often) that hold nearly all of ``demand`` in the fewest rooms.

    Column generation: the simplex method on one configuration per size, into
    which the configuration enters that is worth most at current prices.
    """
    basis = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    for _ in range(50 * len(sizes)):  # the basis is a valid plan at any time
        worth = inverse.sum(axis=0)
        offer = _best_configuration(sizes, worth, room)
        if offer @ worth <= 1 + 1e-6:
            break
        change, used = inverse @ offer, np.maximum(inverse @ demand, 0)
        out = int(np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf).argmin())
        basis[:, out] = offer
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return [(basis[:, i], int(n + 1e-6)) for i, n in enumerate(np.linalg.solve(basis, demand)) if n >= 1 - 1e-6]


def _groups(lengths: dict[int, int], room: int) -> list[list[list[int]]]:
    """The large lengths in groups of equal cardinality, each a list of [length, count], longest first."""
    large = sorted((n, c) for n, c in lengths.items() if room * LARGE < n <= room)
    each = max(1, -(-sum(c for _, c in large) // GROUPS))
    groups, space = [], 0
    for length, count in reversed(large):
        while count:
            if not space:
                groups.append([])
                space = each
            taken = min(count, space)
            groups[-1].append([length, taken])
            count, space = count - taken, space - taken
    return groups


def _filled(groups: list[list[list[int]]], wanted: np.ndarray, times: int) -> Iterator[tuple[Pattern, int]]:
    """The configuration with actual documents in its places, which leave their groups."""
    places = [(groups[i], int(n)) for i, n in enumerate(wanted) if n]
    while times and all(sum(c for _, c in group) >= n for group, n in places):
        alike = min(group[0][1] // n for group, n in places)
        taken, bins = Counter(), max(1, min(times, alike))
        for group, n in places:
            for _ in range(1 if alike else n):
                some = n * bins if alike else 1
                taken[group[0][0]] += some // bins
                group[0][1] -= some
                if not group[0][1]:
                    group.pop(0)
        times -= bins
        yield tuple(sorted(taken.items(), reverse=True)), bins


def plan(lengths: dict[int, int], room: int = SEQUENCE_TOKENS) -> list[tuple[Pattern, int]]:
    """(content, number of sequences) that hold ``lengths`` (length: number of documents) in few sequences."""
    groups, left = _groups(lengths, room), Counter(lengths)
    done: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)  # by free tokens
    sizes = np.array(sorted({g[0][0] for g in groups}, reverse=True))
    if groups:
        merged = [[run for g in groups if g[0][0] == size for run in g] for size in sizes]  # groups of one size are one
        demand = np.array([sum(c for _, c in g) for g in merged], float)
        for wanted, times in configurations(sizes, demand, room):
            for pattern, bins in _filled(merged, wanted, times):
                left.subtract({n: c * bins for n, c in pattern})
                done[room - sum(n * c for n, c in pattern)].append((pattern, bins))
    free = sorted(done)
    for length in sorted(left, reverse=True):
        while left[length]:
            at = bisect_left(free, length)
            room_left = free[at] if at < len(free) else room
            pattern, bins = done[room_left].pop() if at < len(free) else ((), left[length])
            copies = min(room_left // length, left[length])
            used = min(bins, left[length] // copies)
            if pattern and bins > used:
                done[room_left].append((pattern, bins - used))
            if at < len(free) and not done[room_left]:
                free.pop(at)
            rest = room_left - copies * length
            if not done[rest]:
                insort(free, rest)
            done[rest].append(((*pattern, (length, copies)), used))
            left[length] -= used * copies
    return [content for contents in done.values() for content in contents]


def _places(contents: list[tuple[Pattern, int]]) -> tuple[np.ndarray, int]:
    """Rows (length, number of the first document, first sequence, copies in each, offset), and the number of sequences."""
    rows, seen, sequence = [], Counter(), 0
    for pattern, bins in contents:
        offset = 0
        for length, copies in pattern:
            rows.append((length, seen[length], sequence, copies, offset))
            seen[length] += bins * copies
            offset += length * copies
        sequence += bins
    return np.array(sorted(rows), np.int64).reshape(-1, 5), sequence


def packed(docs: DataFrame, ranks: bytes, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep_ids: bool = True) -> DataFrame:
    """One row per piece of each document: where it starts, and its place in a sequence.

    A document is the byte-level BPE ids of its whole text (null: empty) and
    ``end_id``.  Only documents of over ``size`` tokens are cut, into pieces of
    ``size``, of which the first may be shorter.  Rows with the same doc_id, or
    none, are documents of their own.

    Returns doc_id, piece (from 0), start, length, ids_crc32 (of the ids as
    little-endian 32-bit integers), sequence_id, offset and, if asked for,
    token_ids.
    """
    rows = _tokenized(docs, ranks, size, end_id, keep_ids).withColumn("more", F.size("crc32") - 1).checkpoint()
    found = rows.groupBy("first").agg(F.count("*").alias("n"), F.sum("more").alias("more")).collect()  # at most ``size`` rows
    places, sequences = _places(plan({r["first"]: r["n"] for r in found}, size))
    whole = {}  # where each length's full pieces begin, which have a sequence to themselves
    for r in sorted(found):
        whole[r["first"]], sequences = sequences, sequences + r["more"]
    first_of = F.create_map(*[F.lit(x) for pair in whole.items() for x in pair]) if whole else F.create_map().cast("map<int,bigint>")
    starts = places[:, 0] << 44 | places[:, 1]
    shared = docs.sparkSession.sparkContext.broadcast((places, starts))  # grows with the sequence's size, not with the corpus

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        places, starts = shared.value
        row = places[np.searchsorted(starts, length.to_numpy(np.int64) << 44 | number.to_numpy(np.int64), "right") - 1]
        number = number.to_numpy(np.int64) - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + number // row[:, 3], "offset": row[:, 4] + number % row[:, 3] * row[:, 0]})

    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    ranked = running_sums(rows.withColumn("part", part), ["first"], [F.col("part"), F.col("doc_id")], F.col("part"), {
        "number": F.lit(1).cast("bigint"), "more_so_far": F.col("more").cast("bigint")})
    placed = ranked.withColumn("place", place("first", F.col("number") - 1)).withColumn(
        "own", F.element_at(first_of, F.col("first")) + F.col("more_so_far") - F.col("more"))
    pieces = placed.select("*", F.posexplode("crc32").alias("piece", "ids_crc32"))
    head = F.col("piece") == 0
    return pieces.select(
        "doc_id", "piece", F.when(head, F.lit(0)).otherwise(F.col("first") + (F.col("piece") - 1).cast("bigint") * size).cast("bigint").alias("start"),
        F.when(head, F.col("first")).otherwise(size).cast("bigint").alias("length"), "ids_crc32",
        F.when(head, F.col("place.sequence_id")).otherwise(F.col("own") + F.col("piece") - 1).alias("sequence_id"),
        F.when(head, F.col("place.offset")).otherwise(F.lit(0)).cast("bigint").alias("offset"),
        *([F.get("ids", F.col("piece")).alias("token_ids")] if keep_ids else []))
