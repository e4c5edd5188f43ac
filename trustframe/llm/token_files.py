"""Token ids in compact files: patched frame-of-reference blocks.

Ids are cut into blocks of 512. A block stores its minimum and packs the differences with as
many bits as nine in ten of them need; the others are exceptions, kept in a list with their
places. An index holds where each block begins, so one block can be read without the rest.

A token file is a Parquet table of segments in document order, so Spark can write and read it
in any store, split between executors.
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

BLOCK = 512
PERCENTILE = 0.9
SEGMENTS = "part int, segment int, doc_ids array<long>, lengths array<long>, n_ids long, blocks binary"


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 numbers below 2**width become rows of ``width`` 64-bit words."""
    columns = np.ascontiguousarray(values.T)
    out = np.zeros((width, len(values)), np.uint64)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        out[word] |= columns[i] << np.uint64(bit)
        if bit + width > 64:
            out[word + 1] |= columns[i] >> np.uint64(64 - bit)
    return out.T


def _unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    columns = np.ascontiguousarray(words.T)
    out = np.zeros((64, len(words)), np.uint64)
    mask = np.uint64((1 << width) - 1)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        out[i] = columns[word] >> np.uint64(bit)
        if bit + width > 64:
            out[i] |= columns[word + 1] << np.uint64(64 - bit)
    return (out & mask).T


def encode_blocks(ids: np.ndarray) -> bytes:
    """Pack 32-bit ids: header, block table (minimum, width, exceptions), packed words, exceptions."""
    n = len(ids)
    count = -(-n // BLOCK)
    padded = np.resize(ids, count * BLOCK) if n else np.zeros(0, np.uint32)
    padded[n:] = ids[-1] if n else 0
    blocks = padded.reshape(count, BLOCK).astype(np.uint64)
    low = blocks.min(axis=1, keepdims=True) if count else np.zeros((0, 1), np.uint64)
    rest = blocks - low
    place = int(PERCENTILE * (BLOCK - 1))
    usual = np.partition(rest, place, axis=1)[:, place] if count else np.zeros(0, np.uint64)
    width = np.maximum(1, np.ceil(np.log2(usual.astype(np.float64) + 1))).astype(np.int64)
    odd = rest >> width[:, None].astype(np.uint64) > 0
    odd_block, odd_place = np.nonzero(odd)
    odd_value = rest[odd].astype("<u4")
    rest[odd] = 0
    begins = np.cumsum(np.concatenate([[0], width * (BLOCK // 64)]))
    words = np.zeros(begins[-1], "<u8")
    for w in np.unique(width):
        mine = np.flatnonzero(width == w)
        packed = _pack_bits(rest[mine].reshape(-1, 64), int(w)).reshape(len(mine), -1)
        words[begins[mine][:, None] + np.arange(packed.shape[1])] = packed
    table = np.zeros(count, TABLE)
    table["low"], table["width"], table["begin"] = low[:, 0], width, begins[:-1]
    table["odd_end"] = np.cumsum(np.bincount(odd_block, minlength=count))
    header = np.array([n, count, begins[-1], len(odd_value)], "<u8")
    return b"".join(x.tobytes() for x in (header, table, words, odd_place.astype("<u2"), odd_value))


# A block's least id, bits per difference, where its words begin, and where its exceptions end.
TABLE = np.dtype([("low", "<u4"), ("width", "u1"), ("begin", "<u8"), ("odd_end", "<u8")])


def decode_blocks(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (all by default)."""
    n, count, n_words, n_odd = (int(x) for x in np.frombuffer(data, "<u8", 4))
    table = np.frombuffer(data, TABLE, count, 32)
    at = 32 + TABLE.itemsize * count
    words = np.frombuffer(data, "<u8", n_words, at)
    places = np.frombuffer(data, "<u2", n_odd, at + 8 * n_words)
    values = np.frombuffer(data, "<u4", n_odd, at + 8 * n_words + 2 * n_odd)
    last = count if last is None else min(last, count)
    mine = table[first:last]
    out = np.zeros((len(mine), BLOCK), np.uint64)
    for w in np.unique(mine["width"]):
        rows = np.flatnonzero(mine["width"] == w)
        size = int(w) * (BLOCK // 64)
        packed = words[mine["begin"][rows].astype(np.int64)[:, None] + np.arange(size)]
        out[rows] = _unpack_bits(packed.reshape(-1, int(w)), int(w)).reshape(len(rows), BLOCK)
    if len(mine):
        start = int(table["odd_end"][first - 1]) if first else 0
        stop = int(mine["odd_end"][-1])
        block = np.searchsorted(mine["odd_end"], np.arange(start, stop), side="right")
        out[block, places[start:stop]] = values[start:stop]
    ids = (out + mine["low"][:, None]).astype(np.uint32).reshape(-1)
    return ids[: max(0, n - first * BLOCK)]


def _encode(frames: Iterator[pd.DataFrame], vocabulary: str, end_id: int) -> Iterator[pd.DataFrame]:
    part, segment = TaskContext.get().partitionId(), 0
    for frame in frames:
        texts, doc_ids = frame["text"].tolist(), frame["doc_id"].astype("Int64")
        for first, last in batches(texts, 2_000_000):
            ids, counts = encoder(vocabulary).encode(texts[first:last], end_id)
            mine = [None if pd.isna(x) else int(x) for x in doc_ids[first:last]]
            yield pd.DataFrame({
                "part": [part], "segment": [segment], "doc_ids": [mine], "lengths": [counts],
                "n_ids": [len(ids)], "blocks": [encode_blocks(ids)],
            })
            segment += 1


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order, ``end_id`` after each document.

    Null text counts as empty, a null doc_id sorts first, repeated doc_ids lie side by side,
    other columns are ignored, and an empty table gives no segments. Returns segments to be
    written as Parquet; (part, segment) is their order.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInPandas(lambda frames: _encode(frames, vocabulary, end_id), SEGMENTS)


def _decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            ids = decode_blocks(row.blocks).astype("<u4").tobytes()
            ends = np.cumsum(row.lengths)
            starts = ends - row.lengths
            for i in range(0, len(ends), 500):
                yield pd.DataFrame({
                    "part": row.part, "segment": row.segment,
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids[i : i + 500]], "Int64"),
                    "start": starts[i : i + 500], "n_tokens": np.asarray(row.lengths[i : i + 500]),
                    "ids": [ids[4 * a : 4 * b] for a, b in zip(starts[i : i + 500], ends[i : i + 500], strict=True)],
                })


def read_documents(segments: DataFrame) -> DataFrame:
    """Decode written segments: (part, segment, doc_id, start within the segment, n_tokens, ids as
    little-endian 32-bit numbers)."""
    return segments.select("part", "segment", "doc_ids", "lengths", "blocks").mapInPandas(
        _decode, "part int, segment int, doc_id long, start long, n_tokens long, ids binary"
    )


def segment_starts(segments: DataFrame) -> DataFrame:
    """(part, segment, first): how many ids lie in all segments before each."""
    return running_start(segments.select("part", "segment", "n_ids"), "part", "segment", "n_ids", "first").drop("n_ids")
