"""Bounded random samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame


def about(rows: DataFrame, most: int, seed: int = 17) -> DataFrame:
    """All rows, or a random sample of about ``most`` of them if there are more."""
    count = rows.count()
    return rows if count <= most else rows.sample(fraction=most / count, seed=seed)
