"""Text quality by logistic regression over hashed word n-grams.

Words and runs of marks, alone and in pairs, are hashed to features, and so is the pair "the
same word again" whatever the word; a text's vector holds their shares. Weights are learned one text after the other with the follow-the-regularised-
leader rule, which leaves most of them at zero. A score is one sparse dot product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustframe.llm.characters import lessons
from trustframe.llm.hashing import IN_WORD, WindowHashes, mix
from trustframe.llm.tables import batches

BITS = 20
MOST_LESSONS = 8_000
SCALE = 20.0  # shares are small numbers; this brings them near 1
AGAIN = 0
KINDS = np.where(IN_WORD, 1, np.where(np.arange(256) > 32, 2, 0)).astype(np.int8)


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for every word or run of marks, and for every two in a row; if those two,
    leaving out marks, are the same word, their feature is ``AGAIN``."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" " + b" ".join([*raw, b""]), np.uint8)
    kind = KINDS[data]
    edges = np.flatnonzero(np.diff(kind)) + 1
    starts, ends = edges, np.append(edges[1:], len(data))
    runs = kind[starts] > 0
    starts, ends = starts[runs], ends[runs]
    begins = 1 + np.cumsum([0, *(len(r) + 1 for r in raw)])
    text = np.searchsorted(begins, starts, side="right") - 1
    words = WindowHashes(data).of(starts, ends)
    is_word = kind[starts] == 1
    only, only_text = words[is_word], text[is_word]
    again = only_text[1:][(only[1:] == only[:-1]) & (only_text[1:] == only_text[:-1])]
    inside = text[:-1] == text[1:]
    pairs = mix(words[:-1] * np.uint64(31) + words[1:])[inside]
    hashed = (np.concatenate([words, pairs]) >> np.uint64(64 - BITS)).astype(np.int64)
    return np.concatenate([text, text[:-1][inside], again]), np.concatenate([hashed, np.full(len(again), AGAIN)])


@dataclass
class QualityModel:
    """``weights`` by feature, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of good quality, for each text."""
        text, feature = word_features(texts)
        total = np.bincount(text, self.weights[feature], len(texts))
        n = np.maximum(1, np.bincount(text, minlength=len(texts)))
        return 1 / (1 + np.exp(-np.clip(self.bias + SCALE * total / n, -500, 500)))


def fit(
    texts: list[str], good: np.ndarray, passes: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01
) -> QualityModel:
    """Learn from labelled texts (1 is good). Without any, every score is 0.5."""
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the bias comes last
    rows = []
    for a, b in batches(texts):
        text, feature = word_features(texts[a:b])
        order = np.argsort(text, kind="stable")
        for own in np.split(feature[order], np.cumsum(np.bincount(text, minlength=b - a))[:-1]):
            features, counts = np.unique(own, return_counts=True)
            rows.append((np.append(features, size), np.append(SCALE * counts / max(1, len(own)), 1.0)))

    def weight(at):
        return np.where(np.abs(z[at]) <= l1, 0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for (at, x), y in zip(rows, good, strict=True):
            w = weight(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -50, 50))) - y) * x
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    weights = weight(np.arange(size + 1))
    return QualityModel(weights[:-1], float(weights[-1]))


def learn_quality(docs: DataFrame, most: int = MOST_LESSONS) -> QualityModel:
    """Learn from the rows of ``docs`` (text, quality) that have a label, ``most`` of them at most."""
    rows = lessons(docs, "quality", most)
    return fit(rows["text"].tolist(), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Add to ``docs`` the probability that its text is of good quality.

    Null and empty texts get the model's score of a text without words. Every row and column
    stays; a column of the new one's name is replaced; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = texts.fillna("").tolist()
        return pd.Series(np.concatenate([np.zeros(0), *(shared.value.score(rows[a:b]) for a, b in batches(rows))]))

    return docs.withColumn(column, score("text"))
