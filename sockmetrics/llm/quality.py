"""Quality classifier trained without labels.

Heuristic labellers vote on every document, or abstain.  Expectation-maximisation
over the counts of all vote patterns estimates how far each labeller can be
trusted and how likely each pattern means junk.  These posterior labels train a
linear scorer on hashed features, which also judges what no labeller recognises.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockmetrics.llm import samples
from sockmetrics.llm.linear import Rows, fit_logistic, sigmoid
from sockmetrics.llm.scripts import UNSPACED

#: Documents that the scorer is fitted on.
TRAINING_DOCS = 10_000
BUCKETS = 1 << 12

#: Labellers, each with a measure of the text: up to the first value it votes good, from the second on junk.
LABELLERS = {
    "symbols": (0.01, 0.05),  # share of characters that prose does not need, such as # $ % & * |
    "capitals": (0.15, 0.6),  # share of letters A-Z in upper case
    "shouting": (0.02, 0.2),  # exclamation marks a word
    "stutter": (0.05, 0.4),  # share of words equal to the word before
    "sameness": (0.6, 0.95),  # share of words that repeat an earlier one of the last 100
    "long words": (10.0, 25.0),  # characters a word; silent if most are of scripts without spaces
}
GOOD, JUNK, SILENT = "g", "j", "-"
#: Share of sound documents that a labeller calls junk, at most.
FALSE_ALARMS = 0.002

_KINDS = np.zeros(256, np.uint8)  # 0: letter in lower case, or beyond ASCII
for _kind, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:'\"()-?", b"!", bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-?!")), 1):
    _KINDS[list(_chars)] = _kind

_UNSPACED = re.compile(f"[{UNSPACED}]")


def measures(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """The labellers' measures, and the kind of each byte; None for a text without words.

    Each character of a script without spaces is a word.  A measure that says
    nothing about the text is not a number.
    """
    text = text or ""
    raw = text.encode()
    unspaced = 0
    if len(raw) == len(text):
        words = raw.split()
    else:
        spaced, unspaced = _UNSPACED.subn(r" \g<0> ", text)
        words = spaced.split()
    if not words:
        return None
    kinds = _KINDS[np.frombuffer(raw, np.uint8)]
    lower, upper, _, blank, lines, _, shouts, symbols = np.bincount(kinds, minlength=8)
    solid = len(raw) - blank - lines
    stutter = sum(map(eq, words, words[1:])) / len(words)
    fresh = sum(len(set(words[i: i + 100])) for i in range(0, len(words), 100))
    chars = len(text) - blank - lines
    return np.array([
        symbols / max(solid, 1), upper / max(upper + lower, 1) if len(words) > 4 else 0, shouts / len(words),
        stutter, 1 - fresh / len(words), chars / len(words) if 2 * unspaced < chars else np.nan,
    ]), kinds


def votes(text: str | None) -> str:
    """One letter for each labeller; all are silent on a text without words."""
    found = measures(text)
    if found is None:
        return SILENT * len(LABELLERS)
    return "".join(GOOD if x <= good else JUNK if x >= junk else SILENT for x, (good, junk) in zip(found[0], LABELLERS.values()))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three kinds of characters by their share, and the measures in steps."""
    found = measures(text)
    if found is None:
        return np.zeros(0, np.int64), np.zeros(0)
    values, kinds = found
    runs = (kinds[:-2].astype(np.int64) * 64 + kinds[1:-1] * 8 + kinds[2:]) if len(kinds) > 2 else np.zeros(0, np.int64)
    shares = np.bincount(runs, minlength=512) / max(len(runs), 1)
    used = np.flatnonzero(shares)
    steps = [512 + 16 * i + min(15, int(8 * x / junk)) for i, (x, (_, junk)) in enumerate(zip(values, LABELLERS.values())) if x == x]
    names = np.concatenate([used, steps]).astype(np.uint64)
    hashed = (names * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)).astype(np.int64)  # 12 bits: BUCKETS
    return hashed, np.concatenate([np.sqrt(shares[used]), np.ones(len(steps))])


def trust(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """The probability that each vote pattern means junk, from how often the patterns occur.

    Starts from the belief that a document with any vote for junk is junk.  The
    labellers know different kinds of junk, so most vote good on any junk
    document; what outweighs them is that sound text rarely gets a vote for junk
    (``FALSE_ALARMS``), however often a labeller disagrees with the others.
    """
    names = list(patterns)
    counts = np.array([patterns[p] for p in names], float)
    said = np.array([[[v == x for x in (GOOD, JUNK, SILENT)] for v in p] for p in names], float).reshape(len(names), -1, 3)
    junk = np.array([0.95 if JUNK in p else 0.02 for p in names])
    for _ in range(rounds):
        logs = []
        for belief in (junk, 1 - junk):
            weight = belief * counts
            rates = np.einsum("p,plv->lv", weight, said) + 0.1
            rates /= rates.sum(axis=1, keepdims=True)
            if belief is not junk:
                rates[:, 1] = np.minimum(rates[:, 1], FALSE_ALARMS)
            logs.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + np.einsum("plv,lv->p", said, np.log(rates)))
        junk = sigmoid(logs[0] - logs[1])
    return dict(zip(names, junk.tolist()))


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def quality(self, text: str | None) -> float:
        """1 for sound text, 0 for junk or no words."""
        found, values = features(text)
        return float(sigmoid(-(self.weights[found] @ values + self.bias))) if len(found) else 0.0


def fit(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> Model:
    """Count the votes on all documents, then fit the scorer on about ``training_docs`` of them."""

    @F.pandas_udf("string")
    def voted(texts: pd.Series) -> pd.Series:
        return texts.map(votes)

    @F.pandas_udf("buckets array<bigint>, amounts array<double>, votes string")
    def described(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(*features(t), votes(t)) for t in texts], columns=["buckets", "amounts", "votes"])

    texts = docs.select("text").where("text is not null")
    counts = {row["votes"]: row["count"] for row in texts.select(voted("text").alias("votes")).groupBy("votes").count().collect()}
    junk = trust(counts) if counts else {}
    table = samples.about(texts, training_docs).select(described("text").alias("d")).select("d.*").toArrow()
    rows = Rows(
        pc.list_value_length(table["buckets"]).to_numpy(), pc.list_flatten(table["buckets"]).to_numpy(),
        pc.list_flatten(table["amounts"]).to_numpy(),
    )
    return Model(*fit_logistic(rows, np.array([junk[v] for v in table["votes"].to_pylist()], float), BUCKETS))


def with_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``accepted`` (at least 0.5); a text without words has quality 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.quality(t) for t in texts], dtype=float)

    return docs.withColumn("quality", score("text")).withColumn("accepted", F.col("quality") >= 0.5)
