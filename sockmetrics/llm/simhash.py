"""SimHash near-duplicates, compared in bit slices.

A fingerprint has a bit for each bit of the shingles' hashes: 1 if most hashes
have it.  Fingerprints within ``MOST_BITS`` differing bits are linked, and
linked fingerprints form a group.

Cut into ``CUTS`` pieces, two such fingerprints are equal in at least
``CUTS - MOST_BITS`` pieces, so they meet under one of the pairs of pieces.
Under each pair, fingerprints are stored in vertical slices: word b holds bit b
of 64 fingerprints.  One comparison adds a slice to 64 distances at once with
carry-save counters, and a word is given up once all its distances are too
large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockmetrics.llm.components import components
from sockmetrics.llm.uneven import join_counted

SHINGLE_WORDS, MOST_BITS = 3, 3
CUTS = 5
#: Fingerprints that meet under a pair of pieces are compared in blocks of about so many.
BLOCK = 2048

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the XXH64 (seed 42) hashes of the text's word shingles; 0 without words."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))] if len(words) >= shingle_words else [[w] for w in words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), 42) for run in zip(*runs)), dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        some = hashes[at: at + _HASHES_AT_ONCE]
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (bigint) of every whole ``text``."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", of("text"))


def _slices(values: np.ndarray) -> np.ndarray:
    """64 x words: word w of row b holds bit b of values 64 w to 64 w + 63."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    return np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little").view("<u8")[:, :, 0]


def near(queries: np.ndarray, words: np.ndarray, slices: np.ndarray, most_bits: int) -> np.ndarray:
    """For each query fingerprint and slice word, the bits of the fingerprints within ``most_bits``."""
    levels = max(1, most_bits.bit_length())
    counts, alive, full = np.zeros((levels, len(queries)), np.uint64), np.arange(len(queries)), np.uint64(2**64 - 1)
    over, found = np.zeros(len(queries), np.uint64), np.zeros(len(queries), np.uint64)
    # the counters start so that they overflow at most_bits + 1 differing bits
    for level in range(levels):
        if ((1 << levels) - 1 - most_bits) >> level & 1:
            counts[level] = full
    for bit in range(64):
        carry = slices[bit][words] ^ -(queries >> np.uint64(bit) & np.uint64(1))
        for count in counts:
            count ^= carry
            carry &= ~count
        over |= carry
        if bit % 8 == 7:
            open_ = over != full
            alive, queries, words, over, counts = alive[open_], queries[open_], words[open_], over[open_], counts[:, open_]
    found[alive] = ~over
    return found


def _trees(rows: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """(member, first member) of each linked set in a bit matrix of size x words."""
    linked = rows.any(axis=1)
    left = np.zeros(rows.shape[1] * 64, bool)
    left[:size] = linked
    for first in np.flatnonzero(linked):
        if not left[first]:
            continue
        left[first] = False
        edge = np.array([first])
        while len(edge):
            reached = np.unpackbits(np.bitwise_or.reduce(rows[edge], axis=0).view(np.uint8), bitorder="little").astype(bool)
            edge = np.flatnonzero(reached & left)
            left[edge] = False
            yield from ((member, first) for member in edge)


def close_sets(groups: list[np.ndarray], most_bits: int = MOST_BITS) -> list[tuple[int, int]]:
    """Links that join, within each group of distinct fingerprints, all that are connected by near ones."""
    widths = [-(-len(g) // 64) for g in groups]
    starts = np.concatenate([[0], np.cumsum(widths)]).astype(np.int64)
    padded, used = np.zeros(64 * starts[-1], np.uint64), np.zeros(64 * starts[-1], bool)
    for group, start in zip(groups, starts):
        padded[64 * start: 64 * start + len(group)] = group
        used[64 * start: 64 * start + len(group)] = True
    slices, used = _slices(padded), np.packbits(used, bitorder="little").view("<u8")
    at = np.concatenate([np.repeat(np.arange(64 * s, 64 * s + len(g)), w) for g, s, w in zip(groups, starts, widths)])
    words = np.concatenate([np.tile(np.arange(s, s + w), len(g)) for g, s, w in zip(groups, starts, widths)])
    found = np.concatenate([
        near(padded[at[i: i + (1 << 18)]], words[i: i + (1 << 18)], slices, most_bits) for i in range(0, len(at), 1 << 18)])
    found &= used[words]
    found[at >> 6 == words] &= ~(np.uint64(1) << (at[at >> 6 == words] & 63).astype(np.uint64))  # not with itself
    links, begin = [], 0
    for group, width in zip(groups, widths):
        rows = found[begin: begin + len(group) * width].reshape(len(group), width)
        begin += len(group) * width
        if rows.any():
            links += [(group[a], group[b]) for a, b in _trees(rows, len(group))]
    return links


def _batches(groups: Iterator[np.ndarray], members: int = 1 << 14) -> Iterator[list[np.ndarray]]:
    held, size = [], 0
    for group in groups:
        held.append(group)
        size += 64 * -(-len(group) // 64)
        if size >= members:
            yield held
            held, size = [], 0
    if held:
        yield held


def links(fingerprints: DataFrame, most_bits: int = MOST_BITS, cuts: int = CUTS, block: int = BLOCK) -> DataFrame:
    """Pairs (high, low) of distinct ``fingerprint`` values that connect all within ``most_bits`` bits.

    Pieces that very many fingerprints share are split into blocks, and each
    pair of blocks is one comparison, so no task holds more than two blocks.
    """
    if not 0 <= most_bits < cuts:
        raise ValueError("cuts must exceed most_bits")
    edges = [round(64 * i / cuts) for i in range(cuts + 1)]
    pieces = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(some) for some in combinations(pieces, cuts - most_bits)]
    signed = [m - (1 << 64) * (m >= 1 << 63) for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("cut"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")).alias("bits")) for i, m in enumerate(signed)])
    distinct = fingerprints.select("fingerprint").distinct().checkpoint()
    keyed = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    shared = keyed.groupBy("cut", "bits").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    groups = (
        join_counted(keyed, shared, ["cut", "bits"], len(masks) * distinct.count())
        .select("cut", "bits", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .groupBy("cut", "bits", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = (np.asarray(m, np.int64).view(np.uint64) for frame in frames for m in frame["members"] if len(m) > 1)
        for some in _batches(groups):
            pairs = np.array(close_sets(some, most_bits), np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"high": pairs.max(axis=1), "low": pairs.min(axis=1)})

    return groups.mapInPandas(compare, "high bigint, low bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, text_hash, fingerprint, root, component_id) for each row of ``docs``.

    ``component_id`` is the smallest doc_id of all documents that can be reached
    over links, the document itself included; it is null only where none of them
    has a doc_id.  Texts without words have fingerprint 0 and are linked like any
    other.  ``text_hash`` tells apart rows that share a doc_id; ``root`` is the
    same fingerprint for all rows of a group.
    """
    rows = with_fingerprint(docs.select("doc_id", "text"), shingle_words).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint").checkpoint()
    roots = components(links(rows, most_bits))
    least = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).join(
        roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = least.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("n"))
    total = rows.count()
    named = join_counted(least.select("fingerprint", "root", F.col("n").alias("copies")), groups, ["root"], total).withColumnRenamed("copies", "n")
    return join_counted(rows, named, ["fingerprint"], total).select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs`` with one row of each group: that with the smallest doc_id."""
    rows = near_duplicates(docs, shingle_words, most_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    kept = rows.groupBy("root").agg(first.alias("first")).select(
        F.col("first.doc_id").alias("__id"), F.col("first.text_hash").alias("__hash")).distinct()
    marked = docs.withColumn("__text_hash", F.xxhash64("text"))
    found = marked.join(kept, marked["doc_id"].eqNullSafe(kept["__id"]) & (marked["__text_hash"] == kept["__hash"]))
    return found.dropDuplicates(["__id", "__hash"]).select([F.col(f"`{c}`") for c in docs.columns])
