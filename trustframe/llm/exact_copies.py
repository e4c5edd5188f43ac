"""Exact de-duplication with composable polynomial fingerprints.

A text without its white space is read as one number in base 256, modulo a 128-bit prime.
Chunks are hashed on their own and combine by arithmetic: the fingerprint of ``a + b`` is
``f(a) * 256**len(b) + f(b)``, so a huge text never has to become one huge number. Texts with
equal fingerprints are then compared chunk by chunk, and told apart where they differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustframe.llm.tables import text_key, written
from trustframe.operators.flags import join_groups

PRIME = (1 << 128) - 159  # the largest prime below 2**128
CHUNK = 1 << 15
WHITE_SPACE = b"\x20\t\n\x0b\x0c\r"
ROWS = "doc_id long, a long, b long, n_chars long, n_bytes long, fingerprint binary, text_sha256 string"


def normal(text: str | None) -> bytes:
    """The UTF-8 bytes of a text without ASCII white space; null is empty."""
    return (text or "").encode("utf-8", "replace").translate(None, WHITE_SPACE)


def chunk_fingerprint(chunk: bytes) -> tuple[int, int]:
    """(fingerprint, length) of a chunk."""
    return int.from_bytes(chunk) % PRIME, len(chunk)


def combine(a: tuple[int, int], b: tuple[int, int]) -> tuple[int, int]:
    """(fingerprint, length) of two neighbouring chunks together; associative."""
    return (a[0] * pow(256, b[1], PRIME) + b[0]) % PRIME, a[1] + b[1]


def fingerprint(data: bytes, chunk: int = CHUNK) -> bytes:
    parts = (chunk_fingerprint(data[i : i + chunk]) for i in range(0, len(data), chunk))
    return reduce(combine, parts, (0, 0))[0].to_bytes(16)


def _describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [normal(t) for t in frame["text"]]
        yield pd.DataFrame({
            "doc_id": frame["doc_id"].astype("Int64"), "a": frame["a"], "b": frame["b"], "n_chars": [len(t or "") for t in frame["text"]],
            "n_bytes": [len(t) for t in texts], "fingerprint": [fingerprint(t) for t in texts],
            "text_sha256": [hashlib.sha256(t).hexdigest() for t in texts],
        })


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for text in frame["text"]:
            data = normal(text)
            pieces = [data[i : i + CHUNK] for i in range(0, len(data), CHUNK)]
            yield pd.DataFrame({"fingerprint": fingerprint(data), "n_bytes": len(data), "place": range(len(pieces)), "chunk": pieces})


def _differing(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Fingerprints (with length) that texts of different content share.

    Only texts whose fingerprint occurs more than once are read again. Each task first compares
    its own copies, so of a large group few chunks leave a task.
    """
    key = ["fingerprint", "n_bytes"]
    shared = rows.groupBy(*key).agg(F.count("*").alias("n")).filter("n > 1").select(*key)
    wanted = join_groups(rows, shared, key, "left_semi").select(F.coalesce("doc_id", F.lit(-1)).alias("wanted_id")).distinct()
    again = docs.join(wanted, F.coalesce("doc_id", F.lit(-1)) == F.col("wanted_id"), "left_semi")
    chunks = again.select("text").mapInPandas(_chunks, "fingerprint binary, n_bytes long, place int, chunk binary")
    compared = chunks.groupBy(*key, "place").agg(F.min("chunk").alias("a"), F.max("chunk").alias("b"))
    return compared.filter("a <> b").select(*key).distinct()


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal but for ASCII white space.

    Null and empty texts are equal. Of a group, the row with the most characters stays, then
    the one with the smallest doc_id (null last); of fully repeated rows, one stays. Other
    columns are ignored; an empty table gives no rows. Returns per row: doc_id, keep_id,
    group_size, kept, text_sha256 (of the text without white space), n_chars, and a and b, the
    ``text_key`` of the text as given, which with doc_id finds the row again.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = docs.withColumn("k", text_key(F.col("text"))).select("doc_id", "k.a", "k.b", "text")
    described = keyed.mapInPandas(_describe, ROWS).withColumn("row", F.monotonically_increasing_id())
    rows = written(described, "fingerprints")
    differing = _differing(docs, rows).withColumn("split", F.lit(True))
    key = ["fingerprint", "n_bytes", "variant"]
    rows = rows.join(differing, ["fingerprint", "n_bytes"], "left").withColumn(
        "variant", F.when(F.col("split"), F.col("text_sha256")).otherwise("")
    )
    order = F.struct((-F.col("n_chars")).alias("c"), F.col("doc_id").isNull().alias("n"), F.col("doc_id").alias("id"), F.col("row").alias("row"))
    groups = rows.groupBy(*key).agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    return join_groups(rows, groups, key, "inner").select(
        "doc_id", F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", "n_chars", "a", "b",
    )
