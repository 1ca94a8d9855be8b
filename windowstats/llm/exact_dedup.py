"""Exact duplicates: documents whose texts are byte for byte the same.

Rows are grouped by a 128-bit content hash and, within it, by the text itself,
so two different texts that share a hash stay apart.  Copies are combined
before the shuffle, so a text that fills a third of the table costs no more
than any other.  Rows are then joined with their group on the hash alone.

Defined results: a null text counts as the empty text.  An empty table gives
an empty result.  Ids are meant to be unique; rows that repeat both an id and
its text are all kept or all dropped.  A group whose ids are all null keeps
all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windowstats.llm.batches import texts
from windowstats.plans.tables import table
from windowstats.settings import checkpointed


def content_hash(text: Column) -> Column:
    """The first 128 bits of the text's SHA-256."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", hash_of=content_hash
) -> DataFrame:
    """One row per document: which document of its equals stays.

    ``keep`` is ``smallest`` or ``largest``, the id that stays.  Columns:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    read = texts(docs, id_col, text_col)
    hashed = read.select("doc_id", "text", hash_of(F.col("text")).alias("hash"))
    rows = read.select("doc_id", F.sha2("text", 256).alias("text_sha256"), hash_of(F.col("text")).alias("hash"))
    contents = hashed.groupBy("hash", "text").agg(chosen("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = checkpointed(
        contents.groupBy("hash").agg(
            chosen("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("contents")
        )
    )
    alone, shared = groups.filter("contents = 1").drop("contents"), groups.filter("contents > 1").select("hash")
    result = rows.join(alone, "hash")
    if not shared.isEmpty():
        own = hashed.join(contents.join(shared, "hash", "left_semi"), ["hash", "text"]).select(
            "hash", "doc_id", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"
        )
        result = result.unionByName(own)
    return result.select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    dropped = exact_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the newest one."""
    return exact_duplicates(table(spark, tables_dir, "documents"), keep="largest")
