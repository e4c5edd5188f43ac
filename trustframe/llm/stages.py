"""Stages of a corpus pipeline. Each takes documents with at least doc_id and text, and the folder of the tables
that it learns from or compares with; all but the last return the rows that stay, with all their columns.

Rows with a null or repeated doc_id are rows like any other. An empty table passes through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.llm import contamination, exact_copies, near_copies, packing, toxicity
from trustframe.llm.characters import some_labels
from trustframe.llm.tables import read_table, text_key, written
from trustframe.llm.tokens import read_vocabulary

VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def _row_key(rows: DataFrame) -> DataFrame:
    """Name a row by its id and its text (a, b), also where ids are null or repeated."""
    return rows.withColumns({"__null": F.col("doc_id").isNull(), "__id": F.coalesce("doc_id", F.lit(0)).cast("long"), "__a": F.col("__k.a"), "__b": F.col("__k.b")})


def _staying(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``found`` (doc_id, a, b, kept) keeps; of fully repeated rows, one."""
    key = ["__null", "__id", "__a", "__b"]
    kept = _row_key(found.filter("kept").withColumn("__k", F.struct("a", "b"))).select(*key)
    rows = _row_key(docs.withColumn("__k", text_key(F.col("text"))))
    return rows.join(kept, key, "left_semi").dropDuplicates(key).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Learn toxicity from the labelled documents, then drop every document that is toxic.

    Null and empty texts are not toxic; copies of a text have one score, so they stay or go together.
    """
    labels = some_labels(read_table(spark, folder, "labels"), "toxic", toxicity.MOST_LESSONS)
    model = toxicity.learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model, "__toxic").filter(F.col("__toxic") < toxicity.LEAST_TOXIC).drop("__toxic")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with the same text but for white space.

    The longest text stays, then the smallest doc_id (null last). Null, empty and blank texts are one group;
    of fully repeated rows one stays.
    """
    return _staying(docs, exact_copies.exact_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar texts: the one with the smallest doc_id (null last).

    Texts without words are like no other and all stay.
    """
    return _staying(docs, near_copies.near_copies(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark passages.

    Texts without words stay; copies of a text stay or go together.
    """
    return contamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096; each row is a piece with its token ids.

    A null or empty text is its end token; repeated rows are packed each time.
    """
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packing.number_sequences(written(packing.pack_documents(docs, vocabulary, END_ID), "packed-pieces"))
