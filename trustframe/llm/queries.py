"""One job per text operator over the tables of a folder: documents, pages, benchmark, labels."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustframe.llm import contamination, language, mixing, packing, page_text, quality, repeated_passages, search, token_files, toxicity
from trustframe.llm import exact_copies as copies
from trustframe.llm import near_copies as near
from trustframe.llm.characters import some_labels
from trustframe.llm.tables import read_table, written
from trustframe.llm.tokens import read_vocabulary

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
LEAST_QUALITY = 0.3
MIX_WEIGHTS = (5, 2, 1)  # of the sources in order, again and again


def _vocabulary(name: str) -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _held_out(parts: int, part: int) -> Column:
    """Whether a document serves to test a classifier: a fixed share by the CRC of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == part


def _labelled(spark: SparkSession, folder: str, docs: DataFrame, label: str, held_out: Column, most: int) -> DataFrame:
    """About ``most`` texts with a label that aren't held out."""
    labels = some_labels(read_table(spark, folder, "labels").filter(~held_out), label, most)
    return docs.join(labels, "doc_id").select("doc_id", "text", label)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), _vocabulary(WORD_VOCABULARY), end_id=2)
    rows = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.number_sequences(written(rows, "packed-pieces"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a compact token file, read it back, and list what it holds."""
    docs = read_table(spark, folder, "documents")
    segments = written(token_files.encode_documents(docs, _vocabulary(BYTE_VOCABULARY), end_id=0), "token-file")
    rows = token_files.read_documents(segments).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return (
        rows.join(token_files.segment_starts(segments), ["part", "segment"])
        .select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    found = copies.exact_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are alike, and which of them stays."""
    return near.near_copies(read_table(spark, folder, "documents")).drop("a", "b")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too."""
    found = repeated_passages.without_repeats(read_table(spark, folder, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))  # a cut may fall within a character
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).withColumn("text", text).drop("kept")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _held_out(5, 0))
    model = quality.learn_quality(_labelled(spark, folder, docs, "quality", _held_out(5, 0), quality.MOST_LESSONS))
    return _judged(quality.score_quality(docs, model), LEAST_QUALITY)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _held_out(4, 2))
    model = toxicity.learn_toxicity(_labelled(spark, folder, docs, "toxic", _held_out(4, 2), toxicity.MOST_LESSONS))
    return _judged(toxicity.score_toxicity(docs, model), toxicity.LEAST_TOXIC)


def _judged(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= least).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the ones that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out(4, 2))
    model = language.learn_languages(docs.filter("not held_out").select("doc_id", "text", "lang"))
    return language.identify_language(docs.drop("lang"), model).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark."""
    found = contamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumn("items_sha256", F.sha2("items", 256)).drop("items")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), "item_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    weights = F.array(*map(F.lit, MIX_WEIGHTS))
    mixed = mixing.mix(read_table(spark, folder, "documents"), lambda place: F.get(weights, place % len(MIX_WEIGHTS)))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
