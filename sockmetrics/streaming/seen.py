"""Which records of each log have been read, kept as ranges of offsets.

A stream must count a record once however often and however late it lands.  An
id per record would grow for ever.  Offsets of a log partition are consecutive,
so what has landed is a few unbroken ranges: this state grows with the gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sockmetrics.operators.running import DEFAULT_OFFSET_BUCKET, offset_bucket, partitions_for, running_max_before
from sockmetrics.sources.logs import RECORD_ID
from sockmetrics.streaming.state_tables import StateTables

LOG = ["topic", "kafka_partition"]
#: ``landed`` counts the rows of the range, copies included.
RANGES = "topic string, kafka_partition int, first_offset bigint, last_offset bigint, landed bigint"


def _in_blocks(rows: DataFrame) -> DataFrame:
    """The rows dealt by blocks of 65,536 offsets, so that all copies of a record and its neighbours are in one partition."""
    return rows.withColumn("block", offset_bucket(F.col("kafka_offset"))).repartition(partitions_for(rows), *LOG, "block")


def runs(rows: DataFrame) -> DataFrame:
    """Unbroken runs of offsets among ``rows``, each within a block of 65,536 offsets."""
    landed = _in_blocks(rows).groupBy(*LOG, "block", "kafka_offset").agg(F.count("*").alias("landed"))
    place = F.row_number().over(Window.partitionBy(*LOG, "block").orderBy("kafka_offset"))
    return landed.withColumn("run", F.col("kafka_offset") - place).groupBy(*LOG, "block", "run").agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"), F.sum("landed").alias("landed")).drop("block", "run")


def merged(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap as one."""
    before = Window.partitionBy(*LOG).orderBy("first_offset", "last_offset").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*LOG).orderBy("first_offset", "last_offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = F.coalesce(F.col("first_offset") > F.max("last_offset").over(before) + 1, F.lit(True)).cast("int")
    return ranges.withColumn("apart", apart).withColumn("range", F.sum("apart").over(so_far)).groupBy(*LOG, "range").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"), F.sum("landed").alias("landed")).drop("range")


def unseen(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """One of each record of ``rows`` whose offset lies in none of the disjoint ``ranges``."""
    spans = rows.groupBy(*LOG).agg(F.min("kafka_offset").alias("least"), F.max("kafka_offset").alias("most"))
    near = ranges.join(spans, LOG).where("first_offset <= most AND last_offset >= least")
    rows = _in_blocks(rows).dropDuplicates([*RECORD_ID, "block"]).drop("block")
    if near.isEmpty():  # as usual: the log has moved on
        return rows
    # A record is covered if the range that starts last before it, or with it, reaches it.
    starts = near.select(*LOG, (F.col("first_offset") * 2).alias("place"), "last_offset")
    both = rows.withColumn("place", F.col("kafka_offset") * 2 + 1).unionByName(starts, allowMissingColumns=True)
    marked = running_max_before(both, LOG, "place", F.col("last_offset"), "reached", 2 * DEFAULT_OFFSET_BUCKET)
    return marked.where("kafka_offset IS NOT NULL AND (reached IS NULL OR reached < kafka_offset)").select(*rows.columns)


def new_records(batch: DataFrame, state: StateTables) -> DataFrame:
    """The records of a micro-batch that no earlier one had, each once; their offsets are added to the state."""
    seen = state.previous("seen", RANGES)
    state.save("seen", merged(seen.unionByName(runs(batch))))
    return unseen(batch, seen)


def coverage(ranges: DataFrame) -> DataFrame:
    """The ranges with the copies in them and the offsets missing before them, null for a log's first."""
    in_log = Window.partitionBy(*LOG).orderBy("first_offset")
    return ranges.select(
        *LOG, "first_offset", "last_offset", (F.col("landed") - (F.col("last_offset") - F.col("first_offset") + 1)).alias("copies"),
        (F.col("first_offset") - F.lag("last_offset").over(in_log) - 1).alias("missing_before"))
