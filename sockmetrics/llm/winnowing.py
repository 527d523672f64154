"""Document fingerprints by winnowing, in DataFrame expressions only.

Every run of ``GRAM`` words is hashed, and of each ``WINDOW`` neighbouring
hashes the smallest is kept with its position, the rightmost one of equals.
Two texts that share a run of ``GRAM + WINDOW - 1`` words therefore share a
kept hash, and its positions say where.  In scripts without spaces and in runs
of more than ``LONGEST`` characters, every character is a word, so the words of
a passage do not depend on what stands before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sockmetrics.llm.scripts import UNSPACED

GRAM, WINDOW, LONGEST = 5, 8, 32
#: A whole run of up to ``LONGEST`` characters between spaces and unspaced scripts, or one character.
WORD = rf"(?<![^\s{UNSPACED}])[^\s{UNSPACED}]{{1,{LONGEST}}}+(?![^\s{UNSPACED}])|\S"
_PLACES = 1 << 31  # a kept hash is 32 bits of hash, then 31 bits that fall with its position


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _runs(values: Column, length: int, of_run: Callable[[Column, Column], Column]) -> Column:
    """``of_run`` of every run of so many values and its position; one shorter run if there are fewer."""
    count = F.greatest(F.size(values) - (length - 1), F.least(F.size(values), F.lit(1)))
    return F.transform(F.slice(values, F.lit(1), count), lambda _, at: of_run(F.slice(values, at + 1, F.lit(length)), at))


def kept_hashes(text: Column) -> Column:
    """The winnowed hashes of a text in page order, each with its position in the low bits."""

    def keyed(run: Column, at: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(run), 32) * F.lit(_PLACES) + (F.lit(_PLACES - 1) - at)

    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: _let(
            _runs(hashes, GRAM, keyed),
            lambda keys: F.array_distinct(_runs(keys, WINDOW, lambda run, _: F.array_min(run))),
        ),
    )


def as_text(kept: Column) -> Column:
    """A fingerprint as text: the kept hashes with their positions in hexadecimal."""
    return F.array_join(F.transform(kept, lambda key: F.lower(F.hex(key))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Twice the shared hashes over all hashes of both texts, positions aside; 1 for two empty texts."""

    def hashes(kept: Column) -> Column:
        return F.array_distinct(F.transform(kept, lambda key: F.shiftright(key, 31)))

    def share(pair: Column) -> Column:
        total = F.size(pair["a"]) + F.size(pair["b"])
        return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(pair["a"], pair["b"])) / total)

    return _let(F.struct(hashes(one).alias("a"), hashes(other).alias("b")), share)


def _slots(docs: DataFrame, count: int) -> list[int]:
    """First ids of about ``count`` equal ranges of doc_id, every one an id of the table."""
    wanted = [i / count for i in range(count)]
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", wanted, 10 * count)).first()
    return sorted({x for x in [found[0], *(found[1] or [])] if x is not None})


def _slot(first_ids: list[int]) -> Column:
    """How many of the ids are at or below doc_id, by binary search."""
    steps = [1 << i for i in reversed(range(len(first_ids).bit_length()))]
    ids = F.array(*map(F.lit, first_ids)).cast("array<bigint>")
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when(F.get(ids, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at),
    )


def next_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text, kept, next_text, next_kept): each document beside the next one by doc_id.

    The last document is followed by the first.  Rows that repeat a doc_id
    follow each other, ordered by a hash of their text.  A row without doc_id
    has no next document; its next_text is empty.  The table is dealt out once,
    by ranges of doc_id, and the first document of a range is also sent to the
    range before it.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = _slots(docs, 4 * partitions)
    own = F.struct(F.col("slot"), F.lit(0).alias("part"), F.lit(0).alias("lap"), F.lit(False).alias("again"))
    before = F.struct(
        F.when(F.col("slot") > 1, F.col("slot") - 1).otherwise(len(firsts)).alias("slot"), F.lit(0).alias("part"),
        F.when(F.col("slot") > 1, 0).otherwise(1).alias("lap"), F.lit(True).alias("again"),
    )
    lone = F.struct(F.lit(0).alias("slot"), F.pmod(F.xxhash64("text"), F.lit(4 * partitions)).cast("int").alias("part"), F.lit(0).alias("lap"), F.lit(False).alias("again"))
    ids = F.array(*map(F.lit, firsts)).cast("array<bigint>")
    places = (
        F.when(F.col("doc_id").isNull(), F.array(lone))
        .when(F.get(ids, F.col("slot") - 1) == F.col("doc_id"), F.array(own, before))
        .otherwise(F.array(own))
    )
    dealt = (
        docs.withColumn("slot", _slot(firsts))
        .select("doc_id", "text", F.explode(places).alias("place"))
        .select("doc_id", "text", "place.*")
        .repartition("slot", "part")
        .withColumn("kept", kept_hashes(F.col("text")))
    )
    order = Window.partitionBy("slot", "part").orderBy("lap", "doc_id", F.xxhash64("text"))
    following = F.lead(F.struct("text", "kept")).over(order)
    return (
        dealt.withColumn("following", F.when(F.col("doc_id").isNotNull(), following))
        .where(~F.col("again"))
        .select(
            "doc_id", "text", "kept",
            F.coalesce("following.text", F.lit("")).alias("next_text"),
            F.coalesce("following.kept", F.array().cast("array<bigint>")).alias("next_kept"),
        )
    )


def with_half_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of the text with its last half overwritten by the next document.

    A null text counts as empty; an empty text has an empty fingerprint.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    return (
        next_texts(docs)
        .withColumn("n_chars", F.char_length("text").cast("bigint"))
        .withColumn("edited", F.concat(
            F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half)))
        .withColumn("edited_kept", kept_hashes(F.col("edited")))
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
            as_text(F.col("kept")).alias("fingerprint"), as_text(F.col("edited_kept")).alias("edited_fingerprint"),
            likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
            likeness(F.col("kept"), F.col("next_kept")).alias("near_next"),
        )
    )
