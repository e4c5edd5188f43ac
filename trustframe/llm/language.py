"""Language identification by the nearest centroid.

A text is a normalised TF-IDF vector of its character n-grams. Each language has several
centroids, found by clustering its lessons, so that kinds of text that look different don't
blur into one mean. A text gets the language of the centroid with the largest cosine, or
``und`` if even that one is too far away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustframe.llm.characters import lessons, letter_runs, ngrams
from trustframe.llm.tables import batches

BITS = 12
SIZES = (1, 2, 3)
CENTROIDS = 4
MOST_LESSONS = 8_000
UNKNOWN = "und"


def counts(texts: list[str]) -> np.ndarray:
    """How often each feature occurs in each text; a text without letters has none."""
    codes, text_of = letter_runs(texts)
    size = len(texts) << BITS
    total = np.zeros(size, np.float32)
    for text, feature in ngrams(codes, text_of, SIZES, BITS):
        total += np.bincount((text.astype(np.int64) << BITS) + feature, minlength=size)
    total = total.reshape(len(texts), -1)
    total[np.bincount(text_of[codes != 32], minlength=len(texts)) == 0] = 0
    return total


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """``idf`` by feature; ``centroids`` as unit rows; the language of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray

    def vectors(self, texts: list[str]) -> np.ndarray:
        return unit(np.log1p(counts(texts)) * self.idf)

    def predict(self, texts: list[str], least: float) -> tuple[np.ndarray, np.ndarray]:
        """Language and cosine of the nearest centroid, for each text."""
        vectors = self.vectors(texts)
        if not len(self.centroids):
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        cosine = vectors @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(texts)), best].astype(np.float64), 0, 1)
        far = (score < least) | ~vectors.any(axis=1)
        return np.where(far, UNKNOWN, self.languages[best]), np.where(far, 0, score)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of ``k`` clusters by cosine; begins with vectors that are far from each other."""
    chosen = [unit(vectors.mean(axis=0, keepdims=True))[0]]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(vectors[(vectors @ np.array(chosen).T).max(axis=1).argmin()])
    centroids = np.array(chosen)
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
        centroids = unit(centroids)
    return centroids


def fit(texts: list[str], languages: np.ndarray, k: int = CENTROIDS) -> LanguageModel:
    """Learn from texts of known language. Without any, every prediction is ``und``."""
    rows = [counts(texts[a:b]) for a, b in batches(texts)]
    seen = np.zeros(1 << BITS) + sum((r > 0).sum(axis=0) for r in rows)
    model = LanguageModel((np.log((1 + len(texts)) / (1 + seen)) + 0.1).astype(np.float32), np.zeros((0, 1 << BITS)), np.zeros(0, object))
    if texts:
        vectors = np.concatenate([unit(np.log1p(r) * model.idf) for r in rows]).astype(np.float32)
        known = np.array(sorted(set(languages)), object)
        groups = [cluster(vectors[languages == x], k) for x in known]
        model.centroids = np.concatenate(groups).astype(np.float32)
        model.languages = np.repeat(known, [len(g) for g in groups])
    return model


def learn_languages(docs: DataFrame, most: int = MOST_LESSONS) -> LanguageModel:
    """Learn from the rows of ``docs`` (text, lang) that have a language, ``most`` of them at most,
    as many for each language."""
    rows = lessons(docs, "lang", most, for_each=True)
    return fit(rows["text"].tolist(), rows["lang"].to_numpy(object))


def identify_language(docs: DataFrame, model: LanguageModel, least: float = 0.0) -> DataFrame:
    """Add to ``docs`` the columns lang_pred and score (the cosine, 0 to 1).

    A text whose cosine is below ``least``, a null text and a text without letters get ``und``
    and 0. Every row and column stays; columns of the new ones' names are replaced; an empty
    table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = texts.fillna("").tolist()
        parts = [shared.value.predict(rows[a:b][i : i + 500], least) for a, b in batches(rows) for i in range(0, b - a, 500)]
        found = zip(*parts, strict=True) if parts else ([np.zeros(0, object)], [np.zeros(0)])
        return pd.DataFrame(dict(zip(("lang", "score"), map(np.concatenate, found), strict=True)))

    found = docs.withColumn("__found", predict("text"))
    return found.withColumn("lang_pred", F.col("__found.lang")).withColumn("score", F.col("__found.score")).drop("__found")
