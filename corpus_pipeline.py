"""From raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet, and returns
those that it keeps with all their columns; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trustframe.llm import stages
from trustframe.llm.tables import read_table, written

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact copies", stages.drop_exact_copies),
    ("near copies", stages.drop_near_copies),
    ("benchmark contamination", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; what each returns is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
