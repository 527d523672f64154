"""Text forms of published results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(x: Column) -> Column:
    """A double written with exactly two decimals, '.' as point, no grouping.

    Rounds half away from zero from the shortest decimal text of the double
    (1.005 gives 1.01): Spark's double-to-decimal cast starts from that text,
    and decimal rounding is half-up.  A negative value keeps its sign even when
    it rounds to zero (-0.001 gives -0.00).
    """
    exact = x.try_cast("decimal(38,18)")
    text = F.round(exact, 2).cast("decimal(38,2)").cast("string")
    text = F.coalesce(text, F.format_string("%.2f", x))
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        (x < 0) & ~text.startswith("-"), F.concat(F.lit("-"), text)
    ).otherwise(text)


def hour_key(window_start: Column) -> Column:
    """An hour start as 'YYYY-MM-DDTHH:00:00Z' (UTC)."""
    return F.date_format(window_start, "yyyy-MM-dd'T'HH:00:00'Z'")
