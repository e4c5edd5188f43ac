"""Removal of every passage of ``LENGTH`` bytes that occurs more than once in the corpus.

Only a sample of all suffixes is sorted, one bucket at a time. The sample is a cover: of the
suffixes at the start of a passage and shortly after, the one whose first ``HEAD`` bytes hash
lowest is in it, so equal passages have equal suffixes in the sample, at the same distance
from their starts. Each sampled suffix answers for the starts that chose it.

* Suffixes with the same head form a bucket. One alone has no repeated passage.
* Within a bucket, suffixes with the same whole surroundings settle all their starts at once.
* Of the rest, one suffix per kind of surroundings goes on to blocks of 16 starts, which are
  sorted in the same way, and what is still open to single starts.

Each step compares ranks (64-bit names of strings) instead of strings, counts them before they
leave a task, and so needs neither the text nor all members of a bucket in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustframe.llm.hashing import WindowHashes, mix
from trustframe.llm.tables import batches, text_key, written
from trustframe.operators.flags import join_groups

LENGTH = 400
HEAD = 145
REACH = LENGTH - HEAD + 1  # a start chooses among so many suffixes
BLOCK = 16
PLACE_BITS = 28

# A suffix at ``at`` answers for the starts ``at - far`` to ``at - near``.
SUFFIXES = "a long, b long, at int, near int, far int, head long, whole long"
BLOCKS = "a long, b long, at int, near int, far int, alone boolean, head long, whole long"


def _least_before(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` values in a row."""
    n = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, size)
    up = np.minimum.accumulate(rows, axis=1).reshape(-1)
    down = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(down[:n], up[size - 1 : size - 1 + n])


def _name(hashes: np.ndarray, *numbers: np.ndarray) -> np.ndarray:
    for x in numbers:
        hashes = mix(hashes + mix(x.astype(np.uint64) + np.uint64(1)))
    return hashes.view(np.int64)


def sample_suffixes(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text, at, near, far, head, whole) of the sampled suffixes of each text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return (none,) * 6
    hashes = WindowHashes(data)
    places = np.arange(len(data) - HEAD + 1)
    heads = hashes.of(places, places + HEAD)
    order = heads >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places.astype(np.uint64)
    chosen = (_least_before(order, REACH) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(chosen)]
    starts = np.flatnonzero(np.arange(len(chosen)) + LENGTH <= ends[text])  # passages end within their text
    if not len(starts):
        return (none,) * 6
    at = chosen[starts]
    new = np.flatnonzero(np.diff(at, prepend=-1) != 0)
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    at, text = at[new], text[first]
    whole = _name(hashes.of(first, last + LENGTH), at - first, at - last)
    return text, at - (ends - sizes)[text], at - last, at - first, heads[at].view(np.int64), whole


def _samples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [t.encode("utf-8", "replace") for t in frame["text"]]
        for i, j in batches(texts):
            text, at, near, far, head, whole = sample_suffixes(texts[i:j])
            yield pd.DataFrame({
                "a": frame["a"].to_numpy()[i:j][text], "b": frame["b"].to_numpy()[i:j][text],
                "at": at, "near": near, "far": far, "head": head, "whole": whole,
            })


def _surroundings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut out the text around each suffix that is still open."""
    for frame in frames:
        for a, b, text, suffixes in frame.itertuples(index=False):
            data = text.encode("utf-8", "replace")
            rows = [(a, b, s["at"], s["near"], s["far"], s["alone"], data[s["at"] - s["far"] : s["at"] - s["near"] + LENGTH]) for s in suffixes]
            yield pd.DataFrame(rows, columns=["a", "b", "at", "near", "far", "alone", "around"])


def _open_starts(frame: pd.DataFrame) -> tuple[WindowHashes, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes over all surroundings laid end to end; where each suffix lies in them; near and far."""
    around = frame["around"].tolist()
    begins = np.cumsum([0, *map(len, around)])[:-1]
    near, far = frame["near"].to_numpy(np.int64), frame["far"].to_numpy(np.int64)
    return WindowHashes(np.frombuffer(b"".join(around), np.uint8)), begins + far, near, far


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of 16 starts. The head of a block is what all its starts have in common."""
    for big in frames:
        for i in range(0, len(big), 2000):
            frame = big.iloc[i : i + 2000]
            hashes, at, near, far = _open_starts(frame)
            count = far // BLOCK - near // BLOCK + 1
            row = np.repeat(np.arange(len(frame)), count)
            block = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(near // BLOCK, count)
            low, high = np.maximum(near[row], block * BLOCK), np.minimum(far[row], block * BLOCK + BLOCK - 1)
            common = at[row] - block * BLOCK
            own = frame.iloc[row][["a", "b", "at", "alone"]].reset_index(drop=True)
            yield own.assign(
                near=low, far=high, head=_name(hashes.of(common, common + LENGTH - BLOCK + 1)),
                whole=_name(hashes.of(at[row] - high, at[row] - low + LENGTH), block * BLOCK + BLOCK - high, low - block * BLOCK),
            )[["a", "b", "at", "near", "far", "alone", "head", "whole"]]


def _starts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Single starts of the blocks that are still open, each with the name of its passage."""
    for big in frames:
        for i in range(0, len(big), 2000):
            frame = big.iloc[i : i + 2000]
            hashes, at, _, _ = _open_starts(frame)
            count = np.fromiter(map(len, frame["open"]), np.int64, len(frame))
            row = np.repeat(np.arange(len(frame)), count)
            spans = [(s["near"], s["far"], s["alone"]) for own in frame["open"] for s in own]
            low, high, alone = (np.array(x) for x in zip(*spans, strict=True))
            n = high - low + 1
            span = np.repeat(np.arange(len(low)), n)
            distance = np.arange(len(span)) - np.repeat(np.cumsum(n) - n, n) + low[span]
            begin = at[row[span]] - distance
            own = frame.iloc[row[span]][["a", "b", "at"]].reset_index(drop=True)
            yield own.assign(distance=distance, alone=alone[span], passage=_name(hashes.of(begin, begin + LENGTH)))


def _sort(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sort buckets of equal ``head``. Returns the kinds of surroundings that occur repeatedly, and
    one member of each kind for the buckets with several, with whether it is the only one."""
    member = F.struct("a", "b", "at", "near", "far")
    kinds = rows.groupBy("head", "whole").agg(F.count("*").alias("n"), F.min(member).alias("member"))
    kinds = written(kinds.withColumn("alone", F.col("n") == 1), "suffix-kinds")
    mixed = kinds.groupBy("head").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("head")
    return kinds.filter("not alone").select("head", "whole"), kinds.join(mixed, "head").select("member.*", "alone")


def _ranges(rows: DataFrame) -> DataFrame:
    return rows.select("a", "b", (F.col("at") - F.col("far")).alias("first"), (F.col("at") - F.col("near")).alias("last"))


def repeated_starts(docs: DataFrame) -> DataFrame:
    """(a, b, first, last): ranges of starts of repeated passages, by ``text_key`` of the text.

    ``docs`` has a, b and text (never null).
    """
    suffixes = written(docs.mapInPandas(_samples, SUFFIXES), "suffixes")
    repeated, still_open = _sort(suffixes)
    settled = _ranges(suffixes.join(repeated, ["head", "whole"], "left_semi"))

    still_open = written(still_open, "open-suffixes")
    wanted = still_open.groupBy("a", "b").agg(F.collect_list(F.struct("at", "near", "far", "alone")).alias("suffixes"))
    texts = docs.join(wanted.select("a", "b"), ["a", "b"], "left_semi").groupBy("a", "b").agg(F.first("text").alias("text"))
    around = texts.join(wanted, ["a", "b"]).select("a", "b", "text", "suffixes")
    around = written(around.mapInPandas(_surroundings, "a long, b long, at int, near int, far int, alone boolean, around binary"), "surroundings")

    blocks = written(around.mapInPandas(_blocks, BLOCKS), "start-blocks")
    repeated, still_open = _sort(blocks)
    settled = settled.unionAll(_ranges(blocks.filter("alone").join(repeated, ["head", "whole"], "left_semi")))

    spans = still_open.groupBy("a", "b", "at").agg(F.collect_list(F.struct("near", "far", "alone")).alias("open"))
    starts = around.join(spans, ["a", "b", "at"]).select("a", "b", "at", "near", "far", "around", "open")
    starts = written(starts.mapInPandas(_starts, "a long, b long, at int, distance int, alone boolean, passage long"), "open-starts")
    passages = starts.groupBy("passage").agg(F.count("*").alias("n")).filter("n > 1").select("passage")
    single = join_groups(starts.filter("alone"), passages, "passage", "left_semi")
    return settled.unionAll(_ranges(single.select("a", "b", "at", F.col("distance").alias("near"), F.col("distance").alias("far"))))


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, text, ranges in frame.itertuples(index=False):
            data, kept, done, removed, spans = text.encode("utf-8", "replace"), [], 0, 0, 0
            covered = sorted((r["first"], r["last"] + LENGTH) for r in ranges) if ranges is not None else []
            at = 0
            while at < len(covered):
                first, stop = covered[at]
                while at < len(covered) and covered[at][0] <= stop:
                    stop = max(stop, covered[at][1])
                    at += 1
                kept.append(data[done:first])
                done, removed, spans = stop, removed + stop - first, spans + 1
            kept.append(data[done:])
            rows.append((doc_id, len(data), removed, spans, b"".join(kept)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from the texts of ``docs`` (doc_id, text) each byte that lies in a passage of 400
    bytes which also starts elsewhere, in the same text or another.

    Passages may overlap and are judged on the texts as given. Null text counts as empty; texts
    of fewer than 400 bytes stay whole; of repeated texts of 400 bytes or more nothing stays; other
    columns are ignored; an empty table gives no rows. Returns per row: doc_id, n_bytes,
    n_removed, n_spans (removed runs) and kept, the remaining bytes, which may begin or end
    within a character.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("k"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", "k.a", "k.b", "text")
    found = repeated_starts(rows.select("a", "b", "text")).distinct()
    found = found.groupBy("a", "b").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    return join_groups(rows, found, ["a", "b"]).select("doc_id", "text", "ranges").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
