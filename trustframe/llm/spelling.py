"""Grouping spelling variants: which words of a corpus differ by one character.

Every word generates its edits: each character left out, and each replaced by every other letter. (A
word with a character added generates this word itself.) Bloom filters of the vocabulary, one set for each
word length, tell which edits may be words. Only these are shuffled, to an exact join with the
vocabulary that drops the filters' false positives. All pairs of words are never formed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustframe.llm.hashing import mix, powers
from trustframe.llm.tables import written

RUN = re.compile(rb"[a-z\xC0-\xFF]+")  # of Latin-1 text in lower case
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
LEAST_LETTERS = 5
LEAST_COUNT = 3
WEIGHT = 2  # a word is a variant of another that is so many times as frequent
MOST_COUNTED = 100_000  # different words that a task counts before it hands them on

VALUES = mix(np.arange(1000, 1256, dtype=np.uint64)) | np.uint64(1)
KEYS_IN_BLOCK = 2.5  # words for each 64 bits of a filter: about one wrong edit in a thousand passes
PROBES = 5
SHARD_BLOCKS = 1 << 17  # 1 MB
SHARDS_AT_ONCE = 48  # filters sent to every task together
PROBED = 2_000_000  # edits looked at in one go


def count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count words of five letters or more; a task hands on its counts from time to time."""
    counts = Counter()

    def flush() -> pd.DataFrame:
        rows = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= LEAST_LETTERS]
        counts.clear()
        return pd.DataFrame(rows, columns=["word", "n"])

    for frame in frames:
        for text in frame["text"]:
            if text:
                counts.update(RUN.findall(text.encode("latin-1", "replace").lower()))  # lowers A-Z alone
                if len(counts) > MOST_COUNTED:
                    yield flush()
    yield flush()


def vocabulary(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words that occur ``least`` times or more in ``docs`` (text)."""
    counted = docs.select("text").mapInPandas(count_words, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def letter_rows(words: list[str]) -> np.ndarray:
    """Words of one length as rows of character numbers."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def word_hash(letters: np.ndarray) -> np.ndarray:
    """The sum of value * B**place over a word's characters, for each row."""
    up, _ = powers(letters.shape[1])
    return (VALUES[letters] * up[: letters.shape[1]]).sum(axis=1, dtype=np.uint64)


def _place(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shard, the 64-bit block in it and the bits in the block that stand for each hash."""
    hashes = mix(hashes)
    bits = np.zeros(len(hashes), np.uint64)
    second = mix(hashes ^ np.uint64(0x5BD1E995))
    for i in range(PROBES):
        bits |= np.uint64(1) << (second >> np.uint64(6 * i) & np.uint64(63))
    block = (hashes & np.uint64(SHARD_BLOCKS - 1)).astype(np.int64)
    return (hashes >> np.uint64(32)).astype(np.int64) % shards, block, bits


def _fill(frame: pd.DataFrame) -> pd.DataFrame:
    """The filter of one shard of one word length."""
    _, block, bits = _place(word_hash(letter_rows(frame["word"].tolist())), 1)
    blocks = np.zeros(SHARD_BLOCKS, np.uint64)
    np.bitwise_or.at(blocks, block, bits)
    return pd.DataFrame({"length": [frame["length"].iloc[0]], "shard": [frame["shard"].iloc[0]], "blocks": [blocks.tobytes()]})


def edits(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each place of words of one length, the hashes of what results there: (row, hash, new character,
    place). The new character is 0 where one is left out; a replacement is a later letter, so that
    each pair of words is found once."""
    up, _ = powers(letters.shape[1])
    values = VALUES[letters]
    terms = values * up[: letters.shape[1]]
    whole, before = terms.sum(axis=1, dtype=np.uint64), np.zeros(len(letters), np.uint64)
    moved = np.zeros_like(terms)  # each character one place earlier
    moved[:, 1:] = values[:, 1:] * up[: letters.shape[1] - 1]
    after = moved.sum(axis=1, dtype=np.uint64)
    rows = np.arange(len(letters))
    for i in range(letters.shape[1]):
        after = after - moved[:, i]
        first = np.ones(len(letters), bool) if i == 0 else letters[:, i] != letters[:, i - 1]  # "aab" without either a
        yield rows[first], (before + after)[first], np.zeros(int(first.sum()), np.uint8), i
        before = before + terms[:, i]
        row, new = np.nonzero(LETTERS[None, :] > letters[:, i : i + 1])
        yield row, whole[row] + (VALUES[LETTERS[new]] - values[row, i]) * up[i], LETTERS[new], i


def _written_out(word: str, place: int, new: int) -> str:
    return word[:place] + (chr(new) if new else "") + word[place + 1 :]


def _probe(frames: Iterator[pd.DataFrame], filters: dict, shards: dict[int, int]) -> Iterator[pd.DataFrame]:
    """Edits of words that pass one of ``filters``, by (length, shard)."""
    near = {}
    for (length, shard), blocks in filters.items():
        near.setdefault(length, {})[shard] = np.frombuffer(blocks, np.uint64)
    for frame in frames:
        for length, own in frame.groupby(frame["word"].str.len()):
            if length not in near and length - 1 not in near:
                continue
            words = own["word"].tolist()
            step = max(1, PROBED // (length * len(LETTERS)))
            for i in range(0, len(words), step):
                some = words[i : i + step]
                found = []
                for row, hashes, new, place in edits(letter_rows(some)):
                    size = length - (len(new) > 0 and new[0] == 0)
                    if not len(row) or size not in near:
                        continue
                    shard, block, bits = _place(hashes, shards[size])
                    for number, blocks in near[size].items():
                        hit = np.flatnonzero((blocks[block] & bits == bits) & (shard == number))
                        found += [(some[r], _written_out(some[r], place, c)) for r, c in zip(row[hit].tolist(), new[hit].tolist(), strict=True)]
                yield pd.DataFrame(found, columns=["word", "edit"])


def near_pairs(words: DataFrame) -> DataFrame:
    """(a, b) of all ``words`` (word, n) that one inserted, deleted or replaced character tells
    apart, each pair once.

    A filter shard holds so many words that it stays at 1 MB. ``SHARDS_AT_ONCE`` of them are broadcast at a
    time, so a larger vocabulary takes more passes, not more memory.
    """
    spark = words.sparkSession
    lengths = words.groupBy(F.length("word").alias("length")).count().collect()  # a row for each word length
    shards = {r.length: int(r["count"] / (KEYS_IN_BLOCK * SHARD_BLOCKS)) + 1 for r in lengths}
    numbers = spark.createDataFrame([(k, v) for k, v in shards.items()], "length int, shards int")

    @F.pandas_udf("long")
    def shard_of(word: pd.Series, count: pd.Series) -> pd.Series:
        out = np.zeros(len(word), np.int64)
        for (_, n), own in word.groupby([word.str.len(), count]):
            out[own.index] = _place(word_hash(letter_rows(own.tolist())), n)[0]
        return pd.Series(out)

    placed = words.withColumn("length", F.length("word")).join(F.broadcast(numbers), "length")
    placed = placed.select("word", "length", shard_of("word", "shards").alias("shard"))
    filters = written(placed.groupBy("length", "shard").applyInPandas(_fill, "length int, shard long, blocks binary"), "word-filters")
    names = sorted((r.length, r.shard) for r in filters.select("length", "shard").collect())
    found = None
    for i in range(0, len(names), SHARDS_AT_ONCE):
        some = spark.createDataFrame(names[i : i + SHARDS_AT_ONCE], "length int, shard long")
        rows = filters.join(F.broadcast(some), ["length", "shard"]).collect()  # 48 MB at most
        shared = spark.sparkContext.broadcast(({(r.length, r.shard): bytes(r.blocks) for r in rows}, shards))
        edited = written(words.select("word").mapInPandas(lambda frames, s=shared: _probe(frames, *s.value), "word string, edit string"), "word-edits")
        found = edited if found is None else found.unionAll(edited)
    if found is None:
        return spark.createDataFrame([], "a string, b string")
    return found.join(words.select(F.col("word").alias("edit")), "edit").select(F.col("word").alias("a"), F.col("edit").alias("b"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for rows (word, form): follow the forms to a word that has none.

    Each step doubles the distance that a word has come; forms never lead in a circle here, as each is
    more frequent than the word before.
    """
    steps = written(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(onward, "root", "left").withColumn("moved", F.col("next").isNotNull())
        steps = written(joined.select("word", F.coalesce("next", "root").alias("root"), "moved"), "word-roots")
        if steps.filter("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the words of ``docs`` (text) that differ by one character and are rare variants of each other.

    Words are runs of the letters a-z (A-Z in lower case) and U+00C0 to U+00FF, with five letters or more
    and three occurrences or more. Two words are near if one inserted, deleted or replaced character makes one
    the other. A word's form is its most frequent near word, of equals the first in code-point order, if that
    is at least twice as frequent. Null and empty texts have no words; repeated rows count each
    time; other columns are ignored; an empty table gives no rows. Returns per word: word, form (null
    if none), root (the last word that forms lead to; the word itself if none), n, n_near and
    form_n.
    """
    words = written(vocabulary(docs), "vocabulary")
    pairs = near_pairs(words)
    both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counted = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("m")), "b")
    best = F.min(F.struct((-F.col("m")).alias("m"), F.col("b").alias("b"))).alias("best")
    around = counted.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best)
    rows = words.join(around, "word", "left").withColumn("clear", -F.col("best.m") >= WEIGHT * F.col("n"))
    rows = rows.select(
        "word", F.when(F.col("clear"), F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("clear"), -F.col("best.m")).alias("form_n"),
    )
    rows = written(rows, "word-forms")
    roots = last_forms(rows)
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
