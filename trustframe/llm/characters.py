"""Character n-grams of many texts at once, and the choice of texts to learn from."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustframe.llm.hashing import mix

LONGEST_LESSON = 1_000_000
MOST_CHARACTERS = 50_000_000  # of all lessons


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Per code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case letters of all texts in a row, and the number of the text each is from.

    Whatever stands between two words is one space; each text begins and ends with one.
    """
    lower = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), "<u4")
    text_of = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lower])
    letter = letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # the first character after a word
    first = np.flatnonzero(np.diff(text_of, prepend=-1))
    kept[first] = True
    return np.where(letter, codes, 32)[kept], text_of[kept]


def ngrams(codes: np.ndarray, text_of: np.ndarray, sizes: Iterable[int], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, (text, feature below 2**bits) of every n-gram that lies within one text."""
    values = codes.astype(np.uint64)
    rolled, at = values, 1
    for size in sorted(sizes):
        while at < size:
            rolled = rolled[:-1] * np.uint64(0x100000001B3) + values[at:]
            at += 1
        inside = text_of[: len(rolled)] == text_of[size - 1 :]
        hashed = mix(rolled[inside] + np.uint64(size)) >> np.uint64(64 - bits)
        yield text_of[: len(rolled)][inside], hashed.astype(np.int64)


def about(most: int, n: int, *names: str) -> Column:
    """True for about ``most`` of ``n`` rows at most, always the same ones, by a hash of the columns ``names``.

    The whole hash is compared, so this works for any number of rows.
    """
    return F.lit(True) if n <= most else F.xxhash64(*names) < F.lit((most << 64) // n - (1 << 63))


def some_labels(labels: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows (doc_id, label) at most of ``labels``, chosen by a hash of the id.

    So few rows are sent to every task, and texts join them without being shuffled.
    """
    known = labels.filter(F.col(label).isNotNull()).select("doc_id", label).dropDuplicates(["doc_id"])
    return F.broadcast(known.filter(about(most, known.count(), "doc_id")))


def lessons(docs: DataFrame, label: str, most: int, for_each: bool = False) -> pd.DataFrame:
    """About ``most`` labelled texts at most to learn from, as (text, label), each text once.

    With ``for_each`` every label gets an equal share of them, so that a rare one has lessons too.

    This bounds the memory of training: rows are chosen by a hash of their content, no more than
    ``MOST_CHARACTERS`` are taken, and texts over ``LONGEST_LESSON`` characters don't serve as lessons.
    The same table gives the same lessons.
    """
    labelled = docs.filter(F.col(label).isNotNull())
    if for_each:
        counts = labelled.groupBy(label).count().collect()  # one row for each label
        each = max(1, most // max(1, len(counts)))
        wanted = F.lit(False)
        for row in counts:
            wanted = wanted | ((F.col(label) == row[label]) & about(each, row["count"], *docs.columns))
    else:
        wanted = about(most, labelled.count(), *docs.columns)
    chosen = labelled.filter(F.col("text").isNotNull() & (F.length("text") <= LONGEST_LESSON)).filter(wanted)
    # All lessons end up in one place in any case, so one task may add up their lengths.
    before = Window.orderBy(F.xxhash64(*docs.columns), "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = chosen.select("text", label, F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)).alias("before"))
    rows = placed.filter(F.col("before") < MOST_CHARACTERS).select("text", label).toPandas()
    return rows.drop_duplicates("text").sort_values("text", ignore_index=True).sample(frac=1, random_state=0, ignore_index=True)
