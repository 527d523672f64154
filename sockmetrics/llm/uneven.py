"""Joins of rows to what is known of their keys, where a few keys may have most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common if it has more than one row in so many; so there are fewer common keys than this.
SHARE = 10_000


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` to ``counted``, which has one row for each key.

    The column ``n`` of ``counted`` says how many of the ``total`` rows have the
    key; it is left out of the result.  Common keys are sent to all tasks, and
    their rows are dealt out by all columns, so that no task gets all rows of a
    key.
    """
    values = [c for c in counted.columns if c not in keys and c != "n"]
    found = F.struct(*values)
    common = counted.where(F.col("n") * SHARE > total).select(*keys, found.alias("__common"))
    dealt = rows.join(F.broadcast(common), keys, "left").withColumn(
        "__dealt", F.when(F.col("__common").isNull(), F.xxhash64(*keys)).otherwise(F.xxhash64(*rows.columns)))
    others = counted.select(*keys, F.xxhash64(*keys).alias("__dealt"), found.alias("__other"))
    both = dealt.join(others, [*keys, "__dealt"], "left").withColumn("__found", F.coalesce("__common", "__other"))
    return both.where("__found is not null").select(*rows.columns, "__found.*")
