"""Exact duplicates, against a plain grouping of texts."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from windowstats.llm.exact_dedup import content_hash, drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string, hash int"
ROWS = [(1, "a", "x", 1), (2, "b", None, 2), (5, "a", "x", 1), (7, None, "", 0), (9, "", "", None), (11, "A", "", 0),
        (12, "é" * 50_000, "", 0), (13, "é" * 50_000, "", 0), (14, "a ", "", 0)] + [(100 + i, "busy", "", 0) for i in range(300)]


@pytest.mark.parametrize("hash_of", [content_hash, lambda text: F.lit(b"same")], ids=["usual hash", "every hash collides"])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_equal_texts(spark, keep, hash_of):
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    pick = min if keep == "smallest" else max
    expected = {
        (i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    rows = exact_duplicates(spark.createDataFrame(ROWS, SCHEMA), keep=keep, hash_of=hash_of).collect()
    assert len(rows) == len(ROWS) and {tuple(r) for r in rows} == expected


def test_drop_keeps_columns(spark):
    docs = spark.createDataFrame([*ROWS, (None, "no id", "", 1)], SCHEMA)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 1, 2, 7, 11, 12, 14, 100]


def test_no_documents(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
