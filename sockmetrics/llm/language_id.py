"""Language identification: known words first, then ever shorter character n-grams.

A word of the model scores each language by the logarithm of its frequency
there.  A word that the model lacks scores by its longest character n-grams that
the model has.  The scores of a text's words add up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sockmetrics.llm import samples

LONGEST_GRAM = 4
#: Documents that the model is fitted on, and words and n-grams that it keeps: of each language an equal share, the most frequent first.
TRAINING_DOCS, MODEL_WORDS, MODEL_GRAMS = 20_000, 100_000, 50_000
UNKNOWN = "und"

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def grams(word: str, length: int) -> list[str]:
    marked = f"^{word}$" if length > 1 else word
    return [marked[i: i + length] for i in range(len(marked) - length + 1)]


@dataclass
class Model:
    """Known words and n-grams by their row of ``scores``, which has a column for each language."""

    languages: list[str]
    prior: np.ndarray
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray

    def rows(self, word: str) -> list[int]:
        """The row of a known word, or those of an unseen word's longest known n-grams."""
        known = self.words.get(word)
        if known is not None:
            return [known]
        for length in range(LONGEST_GRAM, 0, -1):
            if found := [self.grams[g] for g in grams(word, length) if g in self.grams]:
                return found
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        found = Counter(words(text or ""))
        if not found or not self.languages:
            return UNKNOWN, 0.0
        rows, weights = [], []
        for word, n in found.items():
            known = self.rows(word)
            rows += known
            weights += [n / len(known)] * len(known) if known else []
        scores = self.prior + np.array(weights, np.float32) @ self.scores[np.array(rows, np.int64)]
        chances = np.exp(scores - scores.max())
        return self.languages[int(scores.argmax())], float(1 / chances.sum())


def _counted(found: dict[str, Counter]) -> pd.DataFrame:
    return pd.DataFrame([(lang, token, n) for lang, some in found.items() for token, n in some.items()], columns=["lang", "token", "n"])


def _scores(counts: pd.DataFrame, languages: list[str], totals: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The tokens and the logarithms of their frequency by language, relative to the mean over the languages."""
    table = counts.pivot_table(index="token", columns="lang", values="n", fill_value=0, aggfunc="sum").reindex(columns=languages, fill_value=0)
    logs = np.log((table.to_numpy(float) + 0.5) / (totals + 0.5 * len(table)))
    return list(table.index), (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


def fit(docs: DataFrame, training_docs: int = TRAINING_DOCS, model_words: int = MODEL_WORDS, model_grams: int = MODEL_GRAMS) -> Model:
    """Learn from ``text`` and ``lang`` of about ``training_docs`` documents that have both."""

    def count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(frame["text"], frame["lang"]):
                found[lang].update(words(text))
            yield _counted(found)

    def count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: dict[str, Counter] = defaultdict(Counter)
            for lang, word, n in zip(frame["lang"], frame["token"], frame["n"]):
                for length in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, length):
                        found[lang][gram] += n
            yield _counted(found)

    def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "token"))
        top = counts.withColumn("place", place).where(F.col("place") <= most // len(languages)).select("token").distinct()
        return counts.join(top, "token").toPandas()

    shape = "lang string, token string, n bigint"
    labelled = samples.about(docs.select("text", "lang").where("text is not null and lang is not null"), training_docs)
    counts = labelled.mapInPandas(count_words, shape).groupBy("lang", "token").agg(F.sum("n").alias("n")).checkpoint()
    pieces = counts.mapInPandas(count_grams, shape).groupBy("lang", "token").agg(F.sum("n").alias("n")).checkpoint()
    sums = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(sums)
    totals = np.array([sums[x] for x in languages], float)
    prior = np.log(totals / totals.sum()).astype(np.float32) if languages else np.zeros(0, np.float32)
    if not languages:
        return Model([], prior, {}, {}, np.zeros((0, 0), np.float32))
    known, word_scores = _scores(most_frequent(counts, model_words), languages, totals)
    parts, gram_scores = _scores(most_frequent(pieces, model_grams), languages, totals)
    rows = range(len(known) + len(parts))
    return Model(languages, prior, dict(zip(known, rows)), dict(zip(parts, rows[len(known):])), np.concatenate([word_scores, gram_scores]))


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) from every whole ``text``.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict("text").alias("__language")).select("*", "__language.*").drop("__language")
