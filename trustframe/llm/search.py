"""Ranked lexical search: the best documents for each of a set of queries, term at a time.

Documents are indexed in slices. Within a slice, a query's terms are taken rarest first, and each
document that holds one gets an accumulator for its score. Once the terms that are left could
not lift a new document to the score of the last one that would be returned, no more accumulators are
made; those that exist are updated to the end, so all returned scores are exact. A task carries
the scores it has found from slice to slice, and later slices stop making accumulators sooner.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustframe.llm.hashing import word_hashes
from trustframe.llm.tables import batches, running_start, written

RESULTS = 10
BLOCK_TERMS = 500_000  # of the queries that are searched together; they are sent to every task
SLICE_POSTINGS = 2_000_000
MERGE_PARTS = 1_000
COUNTED = "terms binary, counts binary"
FOUND = "query int, doc_id long, score long"


def count_terms(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of each text, its different terms as 64-bit hashes, and how often each occurs."""
    for a, b in batches(texts):
        hashes, borders = word_hashes(texts[a:b])
        for start, stop in zip(borders[:-1], borders[1:], strict=True):
            yield int(stop - start), *np.unique(hashes[start:stop], return_counts=True)


def _count_queries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [(t.tobytes(), c.astype("<i8").tobytes()) for _, t, c in count_terms(frame["text"].fillna("").tolist())]
        yield frame[["row"]].reset_index(drop=True).join(pd.DataFrame(rows, columns=["terms", "counts"]))


def _index(frames: Iterator[pd.DataFrame], known: np.ndarray) -> Iterator[pd.DataFrame]:
    """Per document its number of words, and which of the terms ``known`` it holds how often."""
    for frame in frames:
        texts = frame["text"].fillna("").tolist()
        for a, b in batches(texts):
            hashes, borders = word_hashes(texts[a:b])
            sizes = np.diff(borders)
            term = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            wanted = known[term] == hashes
            text = np.repeat(np.arange(b - a), sizes)[wanted]
            pairs, counts = np.unique(text * len(known) + term[wanted], return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(1, b - a) * len(known))
            terms = np.split((pairs % len(known)).astype("<u4"), cuts)
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].iloc[a:b].astype("Int64"), "n": sizes,
                "terms": [t.tobytes() for t in terms], "counts": [c.astype("<u4").tobytes() for c in np.split(counts, cuts)],
            })


def _count_documents(frames: Iterator[pd.DataFrame], n_terms: int) -> Iterator[pd.DataFrame]:
    """How many documents of the task hold each term."""
    total = np.zeros(n_terms, np.int64)
    for frame in frames:
        total += np.bincount(np.frombuffer(b"".join(frame["terms"]), "<u4"), minlength=n_terms)
    held = np.flatnonzero(total)
    yield pd.DataFrame({"term": held, "df": total[held]})


@dataclass
class Slice:
    """Postings of some documents by term: ``gain`` is what a document gets for one occurrence of
    the term in a query."""

    begins: np.ndarray
    document: np.ndarray
    gain: np.ndarray
    n_documents: int
    most: np.ndarray = field(init=False)  # the largest gain of each term

    def __post_init__(self):
        self.most = np.zeros(len(self.begins) - 1, np.int64)
        held = np.diff(self.begins) > 0
        if held.any():
            self.most[held] = np.maximum.reduceat(self.gain, self.begins[:-1][held])

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.begins[term], self.begins[term + 1])
        return self.document[own], self.gain[own]


def best(postings: Slice, terms: np.ndarray, repeats: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a slice and their scores for one query, its ``terms`` given rarest first.

    Every document that can be among the ``k`` best with a score of ``least`` or more is
    returned, and perhaps others.
    """
    held = postings.most[terms] > 0
    terms, repeats = terms[held], repeats[held]
    left = np.cumsum((postings.most[terms] * repeats)[::-1])[::-1]  # the most that this and the later terms can give
    score = np.zeros(postings.n_documents, np.int64)
    at = 0
    while at < len(terms) and left[at] >= least:
        document, gain = postings.of(terms[at])
        score[document] += gain * repeats[at]
        at += 1
        if at < len(terms) and left[at] < score.max():  # else the k-th score isn't past it either
            if len(score) >= k:
                least = max(least, int(np.partition(score, -k)[-k]))
    alive = np.flatnonzero(score)
    for i in range(at, len(terms)):
        alive = alive[score[alive] + left[i] >= least]
        document, gain = postings.of(terms[i])
        place = np.minimum(np.searchsorted(document, alive), len(document) - 1)
        hit = document[place] == alive
        score[alive[hit]] += gain[place[hit]] * repeats[i]
    alive = alive[score[alive] >= least]
    return alive, score[alive]


@dataclass
class Queries:
    """Terms of each query, rarest first, with their repeats; the weight of each term; number
    of documents with words, and of words."""

    terms: list[tuple[np.ndarray, np.ndarray]]
    weight: np.ndarray
    n_documents: int
    n_words: int

    def postings(self, frame: pd.DataFrame) -> Slice:
        term = np.frombuffer(b"".join(frame["terms"]), "<u4")
        count = np.frombuffer(b"".join(frame["counts"]), "<u4").astype(np.int64)
        sizes = frame["terms"].map(len).to_numpy() // 4
        # Python's integers: the product can pass 64 bits for a huge text in a huge table.
        length = np.array([25 + 75 * n * self.n_documents // max(1, self.n_words) for n in frame["n"].tolist()], np.int64)
        gain = self.weight[term] * (1_000_000_000 * count // (1000 * count + 8 * np.repeat(length, sizes)))
        order = np.argsort(term, kind="stable")
        begins = np.searchsorted(term[order], np.arange(len(self.weight) + 1))
        return Slice(begins, np.repeat(np.arange(len(frame)), sizes)[order], gain[order], len(frame))


def _slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join batches of documents until they have enough postings."""
    waiting, size = [], 0
    for frame in frames:
        own = frame["terms"].map(len).cumsum().to_numpy() // (4 * SLICE_POSTINGS)
        for _, part in frame.groupby(own, sort=True):
            waiting.append(part)
            size += part["terms"].map(len).sum() // 4
            if size >= SLICE_POSTINGS:
                yield pd.concat(waiting, ignore_index=True)
                waiting, size = [], 0
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def _search(frames: Iterator[pd.DataFrame], queries: Queries, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best documents of the task for each query."""
    found = [[] for _ in queries.terms]  # (-score, id is null, id)
    for frame in _slices(frames):
        postings = queries.postings(frame)
        ids, unknown = frame["doc_id"].fillna(0).to_numpy(np.int64), frame["doc_id"].isna().to_numpy()
        for i, (terms, repeats) in enumerate(queries.terms):
            least = -found[i][k - 1][0] if len(found[i]) >= k else 1
            document, score = best(postings, terms, repeats, k, least)
            if len(document):
                rows = zip((-score).tolist(), unknown[document].tolist(), ids[document].tolist(), strict=True)
                found[i] = sorted([*found[i], *rows])[:k]
    rows = [(i, None if unknown else doc_id, -score) for i, own in enumerate(found) for score, unknown, doc_id in own]
    yield pd.DataFrame(rows, columns=["query", "doc_id", "score"]).astype({"doc_id": "Int64"})


def _top(rows: DataFrame, key: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search_block(docs: DataFrame, block: pd.DataFrame, k: int) -> DataFrame:
    """Search one block of queries (terms, counts); rows are (query, doc_id, score, rank)."""
    spark = docs.sparkSession
    terms = [np.frombuffer(t, np.uint64) for t in block["terms"]]
    known = np.unique(np.concatenate(terms))
    shared = spark.sparkContext.broadcast(known)
    index = written(docs.mapInPandas(lambda frames: _index(frames, shared.value), f"doc_id long, n long, {COUNTED}"), "search-index")
    totals = index.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    n_terms = len(known)
    counted = index.select("terms").mapInPandas(lambda frames: _count_documents(frames, n_terms), "term int, df long")
    df = np.zeros(n_terms, np.int64)
    for row in counted.groupBy("term").agg(F.sum("df").alias("df")).collect():  # BLOCK_TERMS rows and one query's at most
        df[row.term] = row.df
    weight = np.array([math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    ordered = []
    for own, counts in zip(terms, block["counts"], strict=True):
        place = np.searchsorted(known, own)
        rarest = np.argsort(df[place], kind="stable")
        ordered.append((place[rarest], np.frombuffer(counts, "<i8")[rarest]))
    queries = spark.sparkContext.broadcast(Queries(ordered, weight, totals.documents, totals.words))
    found = index.mapInPandas(lambda frames: _search(frames, queries.value, k), FOUND)
    # Each task has up to k rows for a query. They meet in two steps, so that no task gets the rows of all others.
    parts = found.withColumn("part", F.pmod(F.xxhash64("doc_id", "score"), F.lit(MERGE_PARTS)))
    return written(_top(_top(parts, ["query", "part"], k), ["query"], k).drop("part"), "search-results")


def search(docs: DataFrame, queries: DataFrame, id_column: str, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for each row of ``queries`` (``id_column``, text).

    Terms are runs of digits, letters and characters beyond ASCII, A-Z in lower case. A score adds up, over
    the query's terms with their repeats, the term's rarity times how much of the document it
    makes up, in whole numbers. Equal scores rank by doc_id, null last. Documents without any of
    the terms are not returned, so a null or empty text on either side finds nothing. Repeated
    rows of ``docs`` rank one after the other; repeated rows of ``queries`` give repeated results.
    Other columns are ignored; empty tables give no rows. Returns ``id_column``, rank (from 1),
    doc_id and score.

    Queries are searched in blocks of about ``BLOCK_TERMS`` terms, each over all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = written(queries.select(F.col(id_column).alias("id"), "text").withColumn("row", F.monotonically_increasing_id()), "queries")
    counted = written(rows.select("row", "text").mapInPandas(_count_queries, f"row long, {COUNTED}"), "query-terms")
    counted = counted.filter(F.length("terms") > 0).withColumns({"part": F.shiftright("row", 33), "size": F.length("terms") / 8})
    blocks = running_start(counted, "part", "row", "size", "start").withColumn("block", (F.col("start") / BLOCK_TERMS).cast("int"))
    blocks = written(blocks.select("block", "row", "terms", "counts"), "query-blocks")
    found = spark.createDataFrame([], "row long, rank int, doc_id long, score long")
    for (number,) in blocks.select("block").distinct().orderBy("block").collect():
        block = blocks.filter(F.col("block") == number).toPandas()  # bounded by BLOCK_TERMS and one query
        names = spark.createDataFrame(list(enumerate(block["row"].tolist())), "query int, row long")
        found = found.unionByName(_search_block(docs, block, k).join(names, "query").select("row", "rank", "doc_id", "score"))
    return found.join(rows.select("row", F.col("id").alias(id_column)), "row").select(id_column, "rank", "doc_id", "score")
