"""Toxic text by a linear classifier over character n-grams.

Each n-gram that occurs in a text counts once, scaled by its naive Bayes log-count ratio: how
much more often it occurs in toxic texts than in others. A logistic regression then weighs
the scaled features. Parts of words count, so altered and inflected insults are found too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustframe.llm.characters import lessons, letter_runs, ngrams
from trustframe.llm.tables import batches

BITS = 20
SIZES = (3, 4, 5, 6)
MOST_LESSONS = 4_000
LEAST_TOXIC = 0.3  # a text with this score or more counts as toxic
LEAST_EVIDENCE = 20.0  # twice the log-likelihood gain that a feature must bring; chance seldom reaches it


@dataclass
class ToxicityModel:
    """``weights`` by feature (0 for most), and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of being toxic, for each text."""
        total = np.full(len(texts), self.bias)
        for text, feature in _features(texts, self.weights != 0):
            total += np.bincount(text, self.weights[feature], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _features(texts: list[str], wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, feature) without repetitions, by n-gram size."""
    codes, text_of = letter_runs(texts)
    for text, feature in ngrams(codes, text_of, SIZES, BITS):
        if wanted is not None:
            known = wanted[feature]
            text, feature = text[known], feature[known]
        pairs = np.unique(text.astype(np.int64) << BITS | feature)
        yield pairs >> BITS, pairs & ((1 << BITS) - 1)


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 150, penalty: float = 1e-3) -> ToxicityModel:
    """Learn from labelled texts (1 is toxic). Without examples of both kinds every score is the
    share of toxic texts among them, and 0 without any."""
    y = np.asarray(toxic, np.float64)
    size = 1 << BITS
    share = (y.sum() + 1e-9) / (len(y) + 1e-6)
    start = float(np.log(share / (1 - share))) if 0 < share < 1 else -20.0
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(size), start)
    in_toxic, in_all = np.zeros(size), np.zeros(size)
    for a, b in batches(texts):
        for text, feature in _features(texts[a:b]):
            in_toxic += np.bincount(feature, y[text + a], size)
            in_all += np.bincount(feature, minlength=size)
    ratio = np.log((in_toxic + 1) / (y.sum() + 2)) - np.log((in_all - in_toxic + 1) / (len(y) - y.sum() + 2))
    share = np.clip(in_toxic / np.maximum(in_all, 1), 1e-12, 1 - 1e-12)
    rate = y.mean()
    gain = 2 * (in_toxic * np.log(share / rate) + (in_all - in_toxic) * np.log((1 - share) / (1 - rate)))
    found = [(text + a, feature) for a, b in batches(texts) for text, feature in _features(texts[a:b], gain > LEAST_EVIDENCE)]
    text, feature = (np.concatenate(x) for x in zip(*found, strict=True))  # few: most features tell nothing
    x, weights, bias = ratio[feature], np.zeros(size), start
    slope2, bias2 = np.full(size, 1e-8), 1e-8
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(bias + np.bincount(text, weights[feature] * x, len(y)), -50, 50))) - y
        slope = np.bincount(feature, error[text] * x, size) / len(y) + penalty * weights
        slope2 += slope**2
        weights -= 0.1 * slope / np.sqrt(slope2)
        bias2 += error.mean() ** 2
        bias -= 0.1 * error.mean() / np.sqrt(bias2)
    return ToxicityModel(weights * ratio, float(bias))


def learn_toxicity(docs: DataFrame, most: int = MOST_LESSONS) -> ToxicityModel:
    """Learn from the rows of ``docs`` (text, toxic) that have a label, ``most`` of them at most."""
    rows = lessons(docs, "toxic", most)
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add to ``docs`` the probability that its text is toxic.

    Null and empty texts get the model's score of a text without words. Every row and column
    stays; a column of the new one's name is replaced; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = texts.fillna("").tolist()
        return pd.Series(np.concatenate([np.zeros(0), *(shared.value.score(rows[a:b]) for a, b in batches(rows))]))

    return docs.withColumn(column, score("text"))
