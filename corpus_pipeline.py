"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the
folder of input tables.  ``run`` writes each stage's result to the shared
folder and reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windowstats.llm import exact_dedup, language_id, packing, repeated_text, simhash
from windowstats.plans.tables import table
from windowstats.settings import work_dir


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language_id.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that occur more than once."""
    return repeated_text.drop_repeated_text(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("identify_language", identify_language),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("drop_repeated_passages", drop_repeated_passages),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
