"""Packing documents into token windows of one length with little padding.

Whole windows are cut from each document first. What is left of it is placed online by the
sum-of-squares rule: of all fill levels that still have room, take the one after which the
squared counts of partly filled windows add up to the least. That keeps every fill level
scarce, so later documents find a window that they fill exactly. Windows still open when a
slice of the table ends are poured together, which leaves one unfilled window per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustframe.llm.tables import batches, running_start
from trustframe.llm.tokens import encoder

WINDOW = 4096
PIECES = "doc_id long, start long, length long, doc_tokens long, part int, local_sequence long, offset long, ids binary"


class SumOfSquares:
    """Open windows by fill level. ``place`` returns the window that an item went to, and its
    content if that filled it."""

    def __init__(self, size: int = WINDOW):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def place(self, item, length: int) -> list | None:
        """Put ``item`` into a window; return the window's items when it is full."""
        rest = self.count[: self.size - length + 1]
        after = self.count[length:]
        change = 2 * (after - rest) + 2
        change[0] = 2 * self.count[length] + 1  # a new window
        change[-1] = 1 - 2 * rest[-1] if len(rest) > 1 else 0  # a window that becomes full
        usable = rest > 0
        usable[0] = True
        change[~usable] = np.iinfo(np.int64).max
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # of equals, the fullest
        window = self.open[level].pop() if level else []
        self.count[level] -= level > 0
        window.append(item)
        if level + length == self.size:
            return window
        self.count[level + length] += 1
        self.open.setdefault(level + length, []).append(window)
        return None

    def drain(self) -> list:
        """The items of all open windows, fullest windows first; none stays open."""
        items = [item for level in sorted(self.open, reverse=True) for window in self.open[level] for item in window]
        self.count[:] = 0
        self.open = {}
        return items


def _pack(frames: Iterator[pd.DataFrame], vocabulary: str, end_id: int, size: int) -> Iterator[pd.DataFrame]:
    """Pack one slice. An item is (doc_id, start, doc_tokens, ids as bytes)."""
    part, sequence = TaskContext.get().partitionId(), 0
    open_windows, rows = SumOfSquares(size), []

    def close(window: list) -> None:
        nonlocal sequence
        offset = 0
        for doc_id, start, doc_tokens, ids in window:
            rows.append((doc_id, start, len(ids) // 4, doc_tokens, part, sequence, offset, ids))
            offset += len(ids) // 4
        sequence += 1

    def flush() -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})
        rows.clear()
        return out

    for frame in frames:
        texts, doc_ids = frame["text"].tolist(), frame["doc_id"].astype("Int64").tolist()
        for first, last in batches(texts):
            found, counts = encoder(vocabulary).encode(texts[first:last], end_id)
            coded, stop = found.astype("<u4").tobytes(), 0
            for doc_id, total in zip(doc_ids[first:last], counts.tolist(), strict=True):
                ids = coded[4 * stop : 4 * (stop + total)]
                stop += total
                whole = total - total % size
                for start in range(0, whole, size):
                    close([(doc_id, start, total, ids[4 * start : 4 * (start + size)])])
                if total > whole:
                    full = open_windows.place((doc_id, whole, total, ids[4 * whole :]), total - whole)
                    if full:
                        close(full)
            if rows:
                yield flush()
    window, room = [], size
    for doc_id, start, total, ids in open_windows.drain():
        while ids:
            head, ids = ids[: 4 * room], ids[4 * room :]
            window.append((doc_id, start, total, head))
            start, room = start + len(head) // 4, room - len(head) // 4
            if not room:
                close(window)
                window, room = [], size
    if window:
        close(window)
    if rows:
        yield flush()


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, size: int = WINDOW) -> DataFrame:
    """Pack all texts of ``docs`` (doc_id, text) into windows of ``size`` tokens.

    ``vocabulary`` is the text of a tokenizer file; ``end_id`` follows each document. Null text
    counts as empty, so such a document is its end token; a null or repeated doc_id is carried
    as it is; other columns are ignored; an empty table gives no rows. Returns one row per
    piece: doc_id, start in the document, length, doc_tokens, the slice (part) with the
    window's number in it (local_sequence), the offset there, and the piece's ids as
    little-endian 32-bit numbers. Documents stay in the slice that reads them: no shuffle.
    Write the rows before ``number_sequences``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(lambda frames: _pack(frames, vocabulary, end_id, size), PIECES)


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Replace (part, local_sequence) of written pieces by sequence_id, counted from 0 over all slices."""
    slices = pieces.groupBy("part").agg((F.max("local_sequence") + 1).alias("n")).withColumn("one", F.lit(0))
    first = running_start(slices, "part", "one", "n", "first").select("part", "first")
    return (
        pieces.join(first, "part")
        .withColumn("sequence_id", F.col("first") + F.col("local_sequence"))
        .drop("part", "local_sequence", "first")
    )
