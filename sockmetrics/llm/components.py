"""Connected components of a graph of links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockmetrics.llm.uneven import join_counted


def _stars(links: DataFrame, larger: bool, total: int) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them and the node: those above the node, or the rest."""
    if larger:
        links = links.union(links.select("low", "high"))
    least = links.groupBy("high").agg(F.least("high", F.min("low")).alias("least"), F.count("*").alias("n"))
    joined = join_counted(links, least, ["high"], total)
    tied = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")) if larger else (
        joined.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least.select("high", F.col("least").alias("low"))))
    return tied.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; the root is the smallest node of its component.

    ``links`` holds pairs (high, low) of bigints with high > low.  Each round
    ties neighbours to smaller nodes until only stars are left, which takes
    about as many rounds as the logarithm of the longest path.  Rounds are
    written to the checkpoint folder, so none is computed twice.
    """

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    links = links.select("high", "low").distinct().checkpoint()
    before = None
    while (now := state(links)) != before:
        before = now
        if now[0]:
            links = _stars(_stars(links, True, now[0]), False, now[0]).checkpoint()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
