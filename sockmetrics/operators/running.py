"""Running computations over an ordered log that stay balanced under skew.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task.  In the shop's logs one product holds about a tenth of all records,
a global running total would put the whole ledger in one task, and a log
partition holds a quarter of its topic.  These operators split each key's
ordered rows into buckets that are contiguous in the order (a time slice of
the ledger, or an offset range of a log partition) and compute in two levels:

1. inside each (key, bucket), the running value over that bucket's rows;
2. over the small table of per-bucket summaries, the value carried in from all
   earlier buckets of the key, joined back on (key, bucket) and combined.

The big windows are partitioned by (key, bucket), so no task holds more than
one bucket of a hot key.  The summary tables have one row per (key, bucket)
that holds data, bounded by the number of buckets per key.  Adaptive query
execution may broadcast them when the measured size is small and otherwise
keeps a shuffle join that reuses the window's partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sockmetrics.session import checkpoint_root

# Default time slice for buckets along the ledger order.  Five minutes keeps
# a hot product's slice to a few million rows even at very large volumes,
# while keeping the per-bucket summary tables small.
DEFAULT_BUCKET_SECONDS = 300

# Default offset range for buckets along one log partition.
DEFAULT_OFFSET_BUCKET = 65536

# Rows are dealt into partitions of about this many.
ROWS_PER_PARTITION = 100_000

_B = "_bucket"


def partitions_for(d: DataFrame) -> int:
    """As many partitions as the rows need: a larger input makes more tasks, not larger ones."""
    return d.count() // ROWS_PER_PARTITION + 1


def time_bucket(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of a timestamp: contiguous in any order that starts with ts."""
    return F.floor(F.unix_micros(ts) / F.lit(int(seconds) * 1_000_000)).cast("bigint")


# A bucket holds about this many rows of a key at most.  A task sorts and keeps
# whole buckets, at up to a kilobyte a row.
DEFAULT_MAX_SLICE_ROWS = 250_000


def _balanced_cuts(rows: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Per key, where its rows in order of time are cut so that each part has about ``max_rows``.

    ``_starts`` are the first milliseconds of the parts; ``_bursts`` are single
    milliseconds with more than ``max_rows`` rows, each the last of its part.
    Rows are counted per millisecond first, so the window holds at most 300,000
    counts of a five-minute slice, however many rows the slice has.
    """
    earlier = Window.partitionBy(*keys).orderBy("_ms").rowsBetween(Window.unboundedPreceding, -1)
    per_ms = rows.groupBy(*keys, F.unix_millis("ts").alias("_ms")).count()
    part = F.floor(F.coalesce(F.sum("count").over(earlier), F.lit(0)) / F.lit(int(max_rows)))
    parts = per_ms.withColumn("_part", part).groupBy(*keys, "_part").agg(
        F.min("_ms").alias("_start"),
        F.max(F.when(F.col("count") > F.lit(int(max_rows)), F.col("_ms"))).alias("_burst"),
    )
    return parts.groupBy(*keys).agg(F.collect_list("_start").alias("_starts"), F.collect_list("_burst").alias("_bursts"))


def with_ledger_buckets(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    seconds: int = DEFAULT_BUCKET_SECONDS,
    max_rows: int = DEFAULT_MAX_SLICE_ROWS,
) -> DataFrame:
    """Add bucket column ``name``, contiguous in ledger order (ts, kind rank
    ``kr``, kafka_partition, seq), so that no bucket of a key holds more than
    twice ``max_rows`` rows however the rows are spread.

    * A key with at most ``max_rows`` rows keeps all its rows in one bucket.
    * A hot key (and the whole input when there are no keys) is cut into time
      slices of ``seconds``.
    * A slice with more than ``max_rows`` rows is cut into balanced parts at
      whole milliseconds, so the number of buckets follows rows / ``max_rows``.
    * Only a single millisecond with more than ``max_rows`` rows is cut by
      (ts, kr, kafka_partition, seq // 65536).

    What is hot, at most rows / ``max_rows`` keys and slices, is sent to all
    tasks: a join that shuffled by key would leave all rows of a hot key in one
    task, and the windows over its buckets would then run there too.  Without
    hot keys nothing is joined.
    """
    checkpoint_root(df.sparkSession)
    by_slice, many = [*keys, "_slice"], F.col("count") > F.lit(int(max_rows))
    slices = time_bucket(F.col("ts"), seconds)
    if keys:
        hot = df.groupBy(*keys).count().where(many).select(*keys, F.lit(True).alias("_hot")).checkpoint()
        marked = df.withColumn("_hot", F.lit(False)) if hot.isEmpty() else df.join(F.broadcast(hot), list(keys), "left")
        d = marked.withColumn("_slice", F.when(F.col("_hot"), slices)).drop("_hot")
    else:
        d = df.withColumn("_slice", slices)
    busy = d.where("_slice IS NOT NULL").groupBy(*by_slice).count().where(many).select(*by_slice).checkpoint()
    part, burst = F.lit(None).cast("int"), F.lit(None).cast("struct<t:bigint,k:int,p:int,s:bigint>")
    if not busy.isEmpty():
        rows = d.select(*by_slice, "ts").join(F.broadcast(busy), by_slice, "left_semi")
        d = d.join(F.broadcast(_balanced_cuts(rows, by_slice, max_rows).checkpoint()), by_slice, "left")
        ms = F.unix_millis("ts")
        burst = F.when(
            F.array_contains("_bursts", ms),
            F.struct(
                F.unix_micros(F.col("ts")).alias("t"), F.col("kr").alias("k"), F.col("kafka_partition").alias("p"),
                F.floor(F.col("seq") / F.lit(DEFAULT_OFFSET_BUCKET)).cast("bigint").alias("s"),
            ),
        )
        part = F.when(F.col("_starts").isNotNull(), F.size(F.filter("_starts", lambda start: start <= ms)))
    bucket = F.struct(F.col("_slice").alias("slice"), part.alias("part"), burst.alias("sub"))
    return d.withColumn(name, bucket).drop("_slice", "_starts", "_bursts")


def offset_bucket(offset: Column, size: int = DEFAULT_OFFSET_BUCKET) -> Column:
    """Bucket number of a log offset."""
    return F.floor(offset / F.lit(int(size))).cast("bigint")


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add inclusive running sums of ``values`` per ``keys`` in ``order``.

    ``bucket`` must not decrease along ``order``.  Null values count as 0.
    With no keys the sum runs over the whole input.
    """
    names = list(values)
    d = df.withColumn(_B, bucket)
    for name in names:
        d = d.withColumn(f"_x_{name}", F.coalesce(values[name], F.lit(0)))
    local_w = (
        Window.partitionBy(*keys, _B).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # In one step, so that the rows are sorted once for all sums.
    local = d.repartition(partitions_for(d), *keys, _B).withColumns({f"_l_{name}": F.sum(f"_x_{name}").over(local_w) for name in names})
    totals = d.groupBy(*keys, _B).agg(*[F.sum(f"_x_{n}").alias(f"_t_{n}") for n in names])
    carry_w = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, _B, *[F.sum(f"_t_{n}").over(carry_w).alias(f"_c_{n}") for n in names]
    )
    joined = local.join(carry, [*keys, _B], "left")
    out = joined
    for name in names:
        out = out.withColumn(name, F.col(f"_l_{name}") + F.coalesce(F.col(f"_c_{name}"), F.lit(0)))
    return out.drop(_B, *[f"_{p}_{n}" for p in ("x", "l", "c") for n in names])


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    order_key: Column,
    bucket: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add, per row, the last non-null of each value at or before it in ``order``.

    ``order_key`` is a struct that sorts like ``order``; ``bucket`` must not
    decrease along it.  This is the as-of lookup "latest X of this key so far".
    """
    names = list(values)
    d = df.withColumn(_B, bucket)
    for name in names:
        d = d.withColumn(f"_x_{name}", values[name])
    local_w = (
        Window.partitionBy(*keys, _B).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    parts = partitions_for(d)
    local = d.repartition(parts, *keys, _B)
    for name in names:
        local = local.withColumn(f"_l_{name}", F.last(f"_x_{name}", ignorenulls=True).over(local_w))
    # Last non-null value of each bucket: the max of (order, value) over its non-null rows.
    # Spark sorts for a max of structs, so the rows are dealt first: else each task would sort a whole input split.
    lasts = d.repartition(parts, *keys, _B).groupBy(*keys, _B).agg(
        *[
            F.max(F.when(F.col(f"_x_{n}").isNotNull(), F.struct(order_key.alias("o"), F.col(f"_x_{n}").alias("v"))))
            .alias(f"_t_{n}")
            for n in names
        ]
    )
    carry_w = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select(
        *keys, _B,
        *[F.last(F.col(f"_t_{n}.v"), ignorenulls=True).over(carry_w).alias(f"_c_{n}") for n in names],
    )
    out = local.join(carry, [*keys, _B], "left")
    for name in names:
        out = out.withColumn(name, F.coalesce(F.col(f"_l_{name}"), F.col(f"_c_{name}")))
    return out.drop(_B, *[f"_{p}_{n}" for p in ("x", "l", "c") for n in names])


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: Column,
    out: str,
    bucket_size: int = DEFAULT_OFFSET_BUCKET,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows of the same keys at a smaller position.

    Null when no earlier row exists.  Positions are log offsets, so buckets are
    equal-width offset ranges and every bucket holds at most ``bucket_size`` rows.
    """
    d = df.withColumn(_B, offset_bucket(F.col(position), bucket_size)).withColumn("_x", value)
    local_w = (
        Window.partitionBy(*keys, _B).orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = d.withColumn("_l", F.max("_x").over(local_w))
    maxes = d.groupBy(*keys, _B).agg(F.max("_x").alias("_t"))
    carry_w = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxes.select(*keys, _B, F.max("_t").over(carry_w).alias("_c"))
    joined = local.join(carry, [*keys, _B], "left")
    return joined.withColumn(out, F.greatest(F.col("_l"), F.col("_c"))).drop(_B, "_x", "_l", "_c")
