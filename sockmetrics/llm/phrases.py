"""Frequent phrases (collocations) of each language, by multikey quicksort of suffixes.

Every word starts a suffix, its piece of text from there on, which is compared
over ``LONGEST`` words at most.  Two passes read the documents:

1. counts of single words and of leading pairs, as 64-bit hashes, are summed
   over the cluster.  Pairs below ``LEAST`` are abandoned;
2. the other suffixes, each cut off before its first infrequent pair, are routed
   by their first two words, so that a phrase's suffixes meet in one task.  A
   task sorts pointers to them with a three-way multikey quicksort: the size of
   an equal partition is its phrase's count, and small partitions are abandoned.

Suffixes of very frequent pairs are dealt by all of their words; the counts of
their phrases are summed over the tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST, LONGEST, KEPT = 30, 4, 2000
#: A phrase within a longer one goes if that has this share, in percent, of its occurrences.
ABSORBED = 80
#: The score of a phrase whose parts never occur outside of it is half of this.
SCALE = 2_000_000

#: Pairs that start over one suffix in so many are dealt by all words; there are fewer than so many.
HOT_SHARE = 1000
#: Bits of the table that names frequent pairs, 8 MB; pairs that share a bit cost time, not exactness.
TABLE_BITS = 1 << 26
#: About so many words are counted at once, and sorted in one task.
BLOCK_BYTES, TASK_WORDS = 1 << 23, 5_000_000

# A-Z become lower case, tabs become spaces, and what ends a piece becomes a line feed.
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_WORD_END = "\n"  # between a language and its word, in what is hashed


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language, of about ``BLOCK_BYTES`` in all languages together."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            held[lang].append(text)
            size += len(text)
            if size >= BLOCK_BYTES:
                yield from held.items()
                held, size = defaultdict(list), 0
    yield from held.items()


def _words(lang: str, texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, their hashes, and the texts as numbers of words; ends of pieces are word 0 with hash 0."""
    text = b"\n ".join([b"", *(t.translate(_CLEAN).replace(b"\n", b" \n ") + b" " for t in texts), b""])
    found = pc.split_pattern(pa.array([text], pa.large_binary()), " ").flatten().dictionary_encode()
    words, ids = found.dictionary.to_pylist(), found.indices.to_numpy()
    ids = ids[ids != words.index(b"")] if b"" in words else ids
    head = f"{lang}{_WORD_END}".encode()
    hashes = np.array([0 if w == b"\n" else xxhash.xxh64_intdigest(head + w, 42) for w in words], np.uint64)
    return found.dictionary, hashes, ids  # the text starts with a line feed, which is word 0


def _pairs(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The hash of each word and the next one; 0 where either ends a piece."""
    first, second = hashes[ids[:-1]], hashes[ids[1:]]
    mixed = (first ^ first >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)
    return np.where((first != 0) & (second != 0), mixed, np.uint64(0))


def _leads(docs: DataFrame) -> DataFrame:
    """(lead, n): how often each word, each pair, each language's words (``lang`` and a line feed) and all words (0) occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _blocks(batches):
            _, hashes, ids = _words(lang, texts)
            per_word = np.bincount(ids, minlength=len(hashes))
            per_word[hashes == 0] = 0
            pairs = _pairs(hashes, ids)
            pairs, per_pair = np.unique(pairs[pairs != 0], return_counts=True)
            all_words = per_word.sum()
            leads = np.concatenate([hashes[per_word > 0], pairs, np.array([xxhash.xxh64_intdigest(f"{lang}{_WORD_END}", 42), 0], np.uint64)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(leads.view(np.int64)), pa.array(np.concatenate([per_word[per_word > 0], per_pair, [all_words, all_words]]).astype(np.int64))], ["lead", "n"])

    return docs.mapInArrow(count, "lead bigint, n bigint").groupBy("lead").agg(F.sum("n").alias("n"))


def _table(leads: DataFrame) -> np.ndarray:
    """A bit for each lead, 8 to a byte; built in parts of 32,768 bits on the cluster."""
    place = F.pmod("lead", F.lit(TABLE_BITS)) + 1  # Spark's parts begin with 1
    parts = leads.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((TABLE_BITS >> 15, 4096), np.uint8)
    for part, bits in parts.collect():
        table[part - 1] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def _suffixes(docs: DataFrame, leads: DataFrame, hot: list[int]) -> DataFrame:
    """(lang, words, n, hot): distinct suffixes of two words and more, each cut off before its first infrequent pair."""
    shared = docs.sparkSession.sparkContext.broadcast((_table(leads), np.array(hot, np.int64).view(np.uint64)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hot = shared.value
        for lang, texts in _blocks(batches):
            words, hashes, ids = _words(lang, texts)
            pairs = _pairs(hashes, ids)
            place = pairs & np.uint64(TABLE_BITS - 1)
            good = (pairs != 0) & (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            good = np.concatenate([good, np.zeros(LONGEST, bool)])
            starts = np.flatnonzero(good)
            padded, key = np.concatenate([ids, np.zeros(LONGEST, ids.dtype)]), np.zeros(len(starts), np.int64)
            columns, goes_on = [], np.ones(len(starts), bool)
            for at in range(LONGEST):
                goes_on = goes_on & (good[starts + at - 1] if at else True)
                columns.append(np.where(goes_on, padded[starts + at], 0))
                # equal keys stand for equal words so far
                key = np.unique(key * len(words) + columns[-1], return_inverse=True)[1]
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            columns = [c[first] for c in columns]
            texts = [words.take(pa.array(c, mask=c == 0)).cast(pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(first), pa.string()), pc.binary_join_element_wise(*texts, " ", null_handling="skip"),
                pa.array(n.astype(np.int64)), pa.array(np.isin(pairs[starts[first]], hot))], ["lang", "words", "n", "hot"])

    return docs.mapInArrow(cut, "lang string, words string, n bigint, hot boolean")


def equal_partitions(columns: list[np.ndarray], counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(a suffix, how many of its columns are compared, count) for every prefix of suffixes that counts ``least`` or more.

    ``columns`` holds the suffixes' words in order as numbers, 0 after the end.
    """
    left = [(np.arange(len(counts)), 0)]
    while left:
        pointers, depth = left.pop()
        keys = columns[depth][pointers]
        pivot = keys[len(keys) // 2]
        for part in (pointers[keys < pivot], pointers[keys > pivot]):
            if len(part) and counts[part].sum() >= least:
                left.append((part, depth))
        same = pointers[keys == pivot]
        count = int(counts[same].sum())
        if pivot and count >= least:
            yield int(same[0]), depth + 1, count
            if depth + 1 < len(columns):
                left.append((same, depth + 1))


def _sorted_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, n) of the phrases in one task; those of hot pairs with what the task has of them."""
    held = list(batches)
    table = pa.Table.from_batches(held) if held else None
    for hot in (False, True) if held else ():
        rows = table.filter(pc.equal(table["hot"], hot)).combine_chunks()
        if not rows.num_rows:
            continue
        split = pc.split_pattern(rows["words"].cast(pa.large_string()).combine_chunks(), " ")
        split = split.combine_chunks() if isinstance(split, pa.ChunkedArray) else split
        lengths, numbers = pc.list_value_length(split).to_numpy(), split.flatten().dictionary_encode().indices.to_numpy() + 1
        starts = np.cumsum(lengths) - lengths
        languages = rows["lang"].combine_chunks().dictionary_encode()
        languages = languages.combine_chunks() if isinstance(languages, pa.ChunkedArray) else languages
        columns = [languages.indices.to_numpy() + 1] + [
            np.where(lengths > i, numbers[np.minimum(starts + i, len(numbers) - 1)], 0) for i in range(LONGEST)]
        found = [f for f in equal_partitions(columns, rows["n"].to_numpy(), 1 if hot else LEAST) if f[1] > 2]
        texts = rows["words"].take(pa.array([f[0] for f in found], pa.int64())).to_pylist()
        yield pa.RecordBatch.from_arrays([
            rows["lang"].take(pa.array([f[0] for f in found], pa.int64())).combine_chunks().cast(pa.string()) if found else pa.array([], pa.string()),
            pa.array([" ".join(t.split(" ", depth - 1)[: depth - 1]) for t, (_, depth, _) in zip(texts, found)], pa.string()),
            pa.array([f[2] for f in found], pa.int64())], ["lang", "phrase", "n"])


def frequent_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, n) of all phrases of 2 to ``LONGEST`` words that occur ``LEAST`` times, and the counts of ``_leads``."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    leads = _leads(docs).where(F.col("n") >= LEAST).checkpoint()
    total = (leads.where("lead = 0").first() or (0, 0))[1]
    hot = [r["lead"] for r in leads.where(F.col("n") > total // HOT_SHARE).select("lead").collect()]  # words and pairs, under 1,000 of each
    suffixes = _suffixes(docs, leads, hot)
    session = docs.sparkSession
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), total // TASK_WORDS)
    route = F.when(F.col("hot"), F.xxhash64("lang", "words")).otherwise(F.xxhash64("lang", F.substring_index("words", " ", 2)))
    sorted_ = suffixes.repartition(tasks, route).mapInArrow(_sorted_phrases, "lang string, phrase string, n bigint")
    return sorted_.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST).checkpoint(), leads


def _wide(count: str):
    return F.col(count).cast("decimal(28,0)")


def collocations(docs: DataFrame) -> DataFrame:
    """The ``KEPT`` best phrases of each ``lang`` (null: ``und``) in the whole ``text`` (null: empty) of all rows.

    A-Z become lower case.  Texts are cut into pieces at ``.,;:!?`` and line
    ends, and into words at spaces and tabs; phrases have 2 to ``LONGEST`` words
    of one piece.  A phrase with ``a`` occurrences, cut into two parts with ``l``
    and ``r``, scores 2,000,000 a / (l + r), rounded down: at most a million, if
    its parts occur nowhere else.  The lowest-scoring cut counts.  Phrases that
    a longer one holds go if that has ``ABSORBED`` percent of their occurrences.

    Returns lang, rank (from 1), phrase, a, l, r, n (the language's words) and
    score.  Equal scores are ordered by a, then by the phrase's bytes.
    """
    phrases, leads = frequent_phrases(docs)
    space = F.lit(" ")
    words = F.split("phrase", " ")
    singles = phrases.select("lang", F.explode(words).alias("phrase")).distinct()
    singles = singles.withColumn("lead", F.xxhash64(F.concat("lang", F.lit(_WORD_END), "phrase"))).join(leads, "lead").select("lang", "phrase", "n")
    known = phrases.unionByName(singles).checkpoint()
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.size(words).alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.withColumns({
        "left": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "), "right": F.array_join(F.slice(words, F.col("k") + 1, F.col("words")), " ")})
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.withColumns({"top": _wide("a") * SCALE, "parts": _wide("l") + _wide("r")}).withColumn("score", F.expr("top div parts"))
    scored = cuts.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # every phrase within a longer one, with the occurrences of the most frequent of those
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))))
    longer = phrases.where(F.size(words) > 2).select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (_wide("longer") * 100 < _wide("a") * ABSORBED))
    rows = free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("part"))
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # the best of each part first, so that no task ranks all phrases of a language
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= KEPT)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")).where(F.col("rank") <= KEPT)
    totals = rows.select("lang").distinct().withColumn("lead", F.xxhash64(F.concat("lang", F.lit(_WORD_END)))).join(leads, "lead").select("lang", "n")
    return rows.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
