from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from windowstats.llm import ranked_search
from windowstats.llm.ranked_search import Best, search_shard

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def ranked(docs: list[tuple], queries: dict[int, set[str]], results: int = 50) -> dict[int, list[tuple[int, int]]]:
    """Every document scored for every query."""
    counts = {doc: Counter(terms(text)) for doc, text in docs if terms(text)}
    size, total = len(counts), sum(c.total() for c in counts.values())
    having = Counter(t for c in counts.values() for t in c)
    out = {}
    for item, wanted in queries.items():
        scores = []
        for doc, found in counts.items():
            m = 50 + 50 * found.total() * size // total
            score = sum(
                math.floor(1000 * math.log((2 * size + 2) / (2 * having[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * m))
                for t in wanted & set(found)
            )
            if score > 0:
                scores.append((-score, doc))
        out[item] = [(doc, -score) for score, doc in sorted(scores)[:results]]
    return out


def made_up_documents(n: int) -> list[tuple[int, str | None]]:
    """Invented words of falling frequency, with copies, empty texts and odd signs."""
    rng = random.Random(11)
    words = [f"w{int(20 ** rng.random() * 5)}" for _ in range(400)]
    docs = [(i * 3 - 40, " ".join(rng.choices(words, k=rng.randrange(1, 80)))) for i in range(n)]
    docs += [(10_000 + i, docs[7][1]) for i in range(120)]
    odd = [None, "", " .,-_ ", "W5 w5,W5\x00w7", "Ä ä É é 語 w5", "_w9_" * 40_000]
    return docs + [(20_000 + i, text) for i, text in enumerate(odd)]


def test_results_equal_a_full_scan(spark):
    docs = made_up_documents(600)
    asked = [(1, "w5 W5 w9, w12"), (1, "w90"), (2, docs[7][1]), (3, "é ä 語"), (4, None), (5, "unknown"), (6, "w5")]
    queries: dict[int, set[str]] = {}
    for item, text in asked:
        queries.setdefault(item, set()).update(terms(text))
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, n int").repartition(5)
    items = spark.createDataFrame(asked, "item_id long, text string")
    expected = ranked(docs, queries)
    for block in (2_000, 2):
        found: dict[int, list] = {item: [] for item in queries}
        for r in ranked_search.search(table, items, block=block).orderBy("item_id", "rank").collect():
            assert r["rank"] == len(found[r["item_id"]]) + 1
            found[r["item_id"]].append((r["doc_id"], r["score"]))
        assert found == expected


@pytest.mark.parametrize("splits", [1, 16])
def test_search_leaves_out_most_of_a_shard_and_misses_nothing(monkeypatch, splits):
    monkeypatch.setattr(ranked_search, "POSTINGS", 20_000)
    rng = random.Random(4)
    rows = [(i, 100, found := sorted(rng.sample(range(60), 12)), [rng.choice([1, 1, 1, 2, 9]) for _ in found]) for i in range(4_000)]
    batch = dict(zip(("doc_id", "m", "terms", "counts"), map(list, zip(*rows))))
    weights = np.array([rng.randrange(0, 9_000) for _ in range(60)])
    query, best, scored = np.array([3, 10, 20, 41]), Best(10), 0
    for shard in ranked_search._shards(iter([batch]), 60):
        assert len(shard.docs) < 21_000
        scored += search_shard(shard, query, weights[query], best, splits)
    scores = [
        (-sum(int(weights[t]) * (10**9 * c // (1000 * c + 2000)) for t, c in zip(found, counts) if t in query), doc)
        for doc, _, found, counts in rows
    ]
    assert list(zip(-best.scores, best.ids)) == sorted(scores)[:10]
    assert scored < 2_000


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
    assert ranked_search.search(spark.createDataFrame([(None, "a c"), (2, "d")], "doc_id long, text string"), items).count() == 1
