"""Benchmark decontamination by winnowing.

A benchmark item contaminates a document where ``WINDOW`` consecutive words of
it, or all words of a shorter item, occur in the document.  Both sides keep the
smallest hash of each window's word grams, the rightmost one of equals.  A
window that occurs on both sides keeps the same gram, so joining the kept grams
finds every occurrence.  Each hit is then extended to the windows around the
gram, and those are joined word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sockmetrics.session import work_path

WINDOW, GRAM = 13, 5
#: A document is contaminated if at least one word in so many is hit.
HIT_SHARE = 20
#: Size of the bitmaps that are sent to every task, 8 MB whatever the size of the tables.
BITS = 1 << 26

#: Letters A-Z in lower case; all that is neither an ASCII letter or digit nor beyond ASCII separates words.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() and not 65 <= c <= 90 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ROWS_AT_ONCE = 20_000


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))


def kept_grams(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of the gram kept from each window of so many words; the text has at least one window."""
    gram = min(GRAM, window)
    grams = np.zeros(len(hashes) - gram + 1, np.uint64)
    for i in range(gram):
        grams = (grams ^ hashes[i: len(grams) + i]) * _FACTOR
        grams ^= grams >> np.uint64(29)
    backwards = np.lib.stride_tricks.sliding_window_view(grams[::-1], window - gram + 1)
    last = backwards.argmin(axis=1)[::-1]  # of equals, argmin takes the first: here the rightmost
    starts = np.arange(len(last)) + window - gram - last
    return starts, grams[starts].view(np.int64)


def _windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each window of the benchmark's items with its kept gram."""
    for frame in frames:
        for item, text in zip(frame["item"], frame["text"]):
            tokens = words(text)
            if not tokens:
                continue
            length = min(WINDOW, len(tokens))
            _, grams = kept_grams(word_hashes(tokens), length)
            for at in range(0, len(grams), _ROWS_AT_ONCE):
                some = grams[at: at + _ROWS_AT_ONCE]
                yield pd.DataFrame({
                    "length": length, "gram": some, "item": item,
                    "window": [b" ".join(tokens[i: i + length]).decode() for i in range(at, at + len(some))]})


def _place(value: Column) -> Column:
    return F.pmod(value, F.lit(BITS)) + 1


def bitmap(values: DataFrame) -> np.ndarray:
    """A bit for each value of the only column, a bigint, modulo ``BITS``."""
    place = _place(F.col(values.columns[0]))
    parts = values.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros((BITS >> 15, 1 << 12), np.uint8)
    for part, bits in parts.collect():
        found[part - 1] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def in_bitmap(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = values & (BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _covered(places: Column) -> Column:
    """How many words lie in at least one of the (begin, length) runs."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("end"))

    def add(seen: Column, run: Column) -> Column:
        end = run["begin"] + run["length"]
        return F.struct(
            (seen["n"] + F.greatest(F.lit(0), end - F.greatest(seen["end"], run["begin"]))).alias("n"), F.greatest(seen["end"], end).alias("end"))

    return F.aggregate(F.array_sort(places), start, add, lambda seen: seen["n"])


def hit_texts(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(digest, n_hit, items) of the texts in which a window of the benchmark occurs, written to the checkpoint folder.

    ``texts`` has the columns ``digest`` and ``text``.  Tables that grow with the
    benchmark or the documents are written before they are joined, so that Spark
    knows their size and sends out only small ones.
    """
    spark = texts.sparkSession
    path = work_path(spark, "benchmark-windows")
    benchmark.select(F.col("item_id").cast("string").alias("item"), "text").mapInPandas(
        _windows, "length int, gram bigint, item string, window string").write.parquet(path + "/all")
    windows = spark.read.parquet(path + "/all")
    windows.select("length", "gram").distinct().write.parquet(path + "/grams")
    windows.groupBy("length", "window").agg(F.collect_set("item").alias("items")).write.parquet(path + "/items")
    grams, items = spark.read.parquet(path + "/grams"), spark.read.parquet(path + "/items")
    lengths = sorted(row["length"] for row in grams.select("length").distinct().collect())
    known = spark.sparkContext.broadcast(bitmap(grams.select("gram")))

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rows = ["digest", "length", "gram", "first", "around"], []
        for frame in frames:
            for digest, text in zip(frame["digest"], frame["text"]):
                tokens = words(text)
                hashes = word_hashes(tokens)
                for length in lengths:
                    if len(tokens) < length:
                        break
                    starts, kept = kept_grams(hashes, length)
                    starts, once = np.unique(starts, return_index=True)
                    kept = kept[once]
                    met = in_bitmap(kept, known.value)
                    for start, gram in zip(starts[met].tolist(), kept[met].tolist()):
                        first = max(0, start + min(GRAM, length) - length)
                        rows.append((digest, length, gram, first, b" ".join(tokens[first: start + length]).decode()))
                        if len(rows) == _ROWS_AT_ONCE:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
        yield pd.DataFrame(rows, columns=columns)

    near = texts.mapInPandas(meet, "digest string, length int, gram bigint, first int, around string").join(grams, ["length", "gram"], "left_semi")
    tokens = F.split("around", " ")
    begins = F.sequence(F.lit(0), F.size(tokens) - F.col("length"))
    extended = near.select(
        "digest", "length", "first", F.posexplode(F.transform(begins, lambda i: F.array_join(F.slice(tokens, i + 1, F.col("length")), " "))).alias("at", "window"))
    hits = extended.join(items, ["length", "window"]).groupBy("digest").agg(
        _covered(F.collect_set(F.struct((F.col("first") + F.col("at")).alias("begin"), "length"))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hits.write.parquet(path + "/hits")
    return spark.read.parquet(path + "/hits")


def with_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add what the benchmark's items hit in every whole ``text``.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence of an item's window),
    ``n_items`` and ``items_sha256`` (the items with occurring windows: their
    ids, sorted as strings, comma-joined) and ``contaminated`` (at least one
    word in ``HIT_SHARE`` is hit).  Columns of these names are replaced.  Null
    texts have no words; an item without an id is compared but not named.

    Texts are known by their digest, so equal ones are joined alike whatever
    their ids.  Only documents whose digest may be among the hit ones, by a
    bitmap of fixed size, are joined with what was found; the others are never
    shuffled.
    """
    names = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    found = hit_texts(docs.select(digest.alias("digest"), "text"), benchmark).select(
        F.col("digest").alias("__digest"), F.col("n_hit").alias("__n_hit"), F.col("items").alias("__items"))
    hit = docs.sparkSession.sparkContext.broadcast(bitmap(found.select(F.xxhash64("__digest"))))

    @F.pandas_udf("boolean")
    def may_be_hit(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_bitmap(hashes.to_numpy(), hit.value))

    @F.pandas_udf("bigint")
    def n_words(texts: pd.Series) -> pd.Series:
        return pd.Series([len(words(text)) for text in texts], dtype="int64")

    marked = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in names] + [digest.alias("__digest")])
    maybe = may_be_hit(F.xxhash64("__digest"))
    clean = marked.where(~maybe).withColumns({"__n_hit": F.lit(None).cast("bigint"), "__items": F.lit(None).cast("array<string>")})
    every = clean.unionByName(marked.where(maybe).join(found, "__digest", "left"))
    n_hit = F.coalesce("__n_hit", F.lit(0))
    items = F.coalesce("__items", F.array().cast("array<string>"))
    return every.withColumns({
        "n_words": n_words("text"), "n_hit": n_hit, "n_items": F.size(items).cast("bigint"),
        "items_sha256": F.sha2(F.array_join(items, ","), 256),
    }).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words"))).drop("__digest", "__n_hit", "__items")
