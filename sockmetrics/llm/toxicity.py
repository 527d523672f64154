"""Toxicity by cumulative-link ordinal regression on sparse word features.

A text's severity grade is 0 (clean) to ``GRADES`` (worst).  One set of weights
serves all grades: the chance of a grade up to k is a logistic function of the
k-th threshold minus the weighted features.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockmetrics.llm import samples
from sockmetrics.llm.linear import Rows, sigmoid

GRADES = 3
#: Labelled documents that the model is fitted on.
TRAINING_DOCS = 30_000
BUCKETS = 1 << 20
#: A word becomes a feature if at least so many toxic documents have it, so many standard deviations over chance.
LEAST_DOCS, LEAST_DEVIATIONS = 3, 5.0
#: Toxic documents with so many different marked words have grade 2, and 3.
GRADE_WORDS = (3, 6)

_WORD = re.compile(r"\w+")


def features(text: str | None) -> np.ndarray:
    """Hashed numbers of the different words in the whole text."""
    found = {crc32(word.encode()) % BUCKETS for word in set(_WORD.findall((text or "").lower()))}
    return np.fromiter(found, np.int32, len(found))


@dataclass
class Model:
    features: np.ndarray  # ascending
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def grade_chances(self, text: str | None) -> np.ndarray:
        """The chances that the grade is at least 1, 2 and so on."""
        return sigmoid(self.weights[np.isin(self.features, features(text), assume_unique=True)].sum() - self.thresholds)


def _marked(rows: DataFrame) -> np.ndarray:
    """Features that toxic documents have far more often than chance would give them."""
    share = F.lit(rows.agg(F.avg("toxic")).first()[0] or 0.0)
    chance = F.sqrt(share * (1 - share) * F.col("docs"))
    found = (
        rows.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature").agg(F.count("*").alias("docs"), F.sum("toxic").alias("toxic"))
        .withColumn("deviations", F.when(chance > 0, (F.col("toxic") - share * F.col("docs")) / chance))
        .where((F.col("toxic") >= LEAST_DOCS) & (F.col("deviations") >= LEAST_DEVIATIONS))
    )
    return np.array(sorted(row["feature"] for row in found.collect()), np.int64)


def fit_ordinal(rows: Rows, size: int, grades: np.ndarray, top: int, steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of greatest likelihood for grades 0 to ``top``."""
    state = np.concatenate([np.zeros(size), np.arange(top, dtype=float)])
    mean, square, each = np.zeros(len(state)), np.zeros(len(state)), np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, thresholds = state[: -top], state[-top:]
        up_to = sigmoid(np.append(np.insert(thresholds, 0, -np.inf), np.inf) - rows.times(weights)[:, None])
        below, at = up_to[each, grades], up_to[each, grades + 1]
        chance = np.maximum(at - below, 1e-12)
        slope = np.zeros(len(state))
        slope[: -top] = rows.back(below + at - 1, size) / len(grades) - decay * weights
        for k in range(top):
            steep = up_to[:, k + 1] * (1 - up_to[:, k + 1]) / chance
            slope[len(weights) + k] = (steep * ((grades == k).astype(float) - (grades == k + 1))).mean()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        state[-top:] = np.maximum.accumulate(state[-top:] + 1e-3 * np.arange(top)) - 1e-3 * np.arange(top)
    return state[: -top], state[-top:]


def fit(labelled: DataFrame, training_docs: int = TRAINING_DOCS) -> Model:
    """Learn from ``text`` and ``toxic`` (0 or 1) of about ``training_docs`` labelled documents.

    The labels only say whether a document is toxic, so a toxic document's grade
    comes from how many different marked words it has.  Without both kinds of
    documents the model finds nothing toxic.
    """

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    rows = samples.about(labelled.select("text", "toxic").where("text is not null and toxic is not null"), training_docs)
    rows = rows.select(found("text").alias("features"), F.when(F.col("toxic") > 0, 1).otherwise(0).alias("toxic")).checkpoint()
    marked = _marked(rows)
    model = Model(marked, np.zeros(len(marked)), np.full(GRADES, 20.0))
    if len(marked):
        known = F.lit([int(feature) for feature in marked]).cast("array<int>")
        table = rows.select("toxic", F.array_intersect("features", known).alias("features")).collect()
        sizes = np.array([len(row["features"]) for row in table])
        found = np.searchsorted(marked, np.array([feature for row in table for feature in row["features"]], np.int64))
        grades = np.array([row["toxic"] for row in table]) * (1 + sum((sizes >= n).astype(int) for n in GRADE_WORDS))
        model.weights, model.thresholds = fit_ordinal(Rows(sizes, found, np.ones(len(found))), len(marked), grades, GRADES)
    return model


def with_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``severity`` (the expected grade, 0 to 3) and ``toxic`` (more likely than not above grade 0).

    A null or empty text has no features and is not toxic.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, toxic boolean")
    def score(texts: pd.Series) -> pd.DataFrame:
        chances = np.array([shared.value.grade_chances(t) for t in texts]).reshape(-1, GRADES)
        return pd.DataFrame({"severity": chances.sum(axis=1), "toxic": chances[:, 0] >= 0.5})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("severity", "toxic")]
    return docs.select(*kept, score("text").alias("__toxicity")).select("*", "__toxicity.*").drop("__toxicity")
