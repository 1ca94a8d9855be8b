"""Ranked word search of a collection for a set of queries.

Scores add up, over a query's terms, the term's rarity times a saturating
function of how often the document has it, in integers (see ``search``).

1. Each document is reduced to its length and to the query terms in it, with
   their counts.  Rarities and the average length come from all documents.
2. A task loads documents in shards.  A shard has a posting list for each term,
   in order of document, with the impact of each posting, and over every list a
   sparse table that gives the highest impact of any range at once.
3. A query starts with one interval, the whole shard.  The sum of its terms'
   highest impacts in an interval bounds every score there.  The intervals with
   the highest bounds are split at the document of their highest impact: that
   document is scored, and the two sides get bounds of their own.  The search
   ends when no bound reaches the results found so far, which a task carries
   from shard to shard.
4. The results of all tasks are ranked together.

Terms are runs of ASCII letters, digits and all other characters beyond ASCII,
with ASCII capitals as small letters.

Defined results: null or empty texts have no terms and are never found.  A null
id of a document counts as -1.  Query
rows of one id are one query with the terms of all.  Queries without terms find
nothing.  Repeated documents are ranked one by one.  Empty tables give an empty
result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windowstats.llm.batches import map_rows, texts
from windowstats.plans.tables import table
from windowstats.settings import work_dir

RESULTS = 50
#: Queries searched at once.  Their texts are sent to every task.
QUERIES = 2_000
#: Postings of a shard, some 100 MB with their tables, and intervals split at once.
POSTINGS, SPLITS = 400_000, 128
#: Groups in which results are ranked before they are ranked together.
GROUPS = 64

_TERMS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def terms(text: str) -> list[bytes]:
    """The terms of a text, in order."""
    return text.encode("utf-8", "surrogatepass").translate(_TERMS).split()


def _index(vocabulary: dict[bytes, int], batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        out: dict[str, list] = {"doc_id": [], "n": [], "terms": [], "counts": []}
        for doc, text in zip(batch["doc_id"], batch["text"]):
            words = terms(text)
            if words:
                found = Counter(filter(vocabulary.__contains__, words))
                values = (doc, len(words), [vocabulary[w] for w in found], list(found.values()))
                for column, value in zip(out.values(), values):
                    column.append(value)
        yield out


class Shard:
    """Posting lists of some documents, with the highest impact of every range of them."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int):
        """``ids`` ascends; posting i says that document ``docs[i]`` has ``terms[i]`` with ``impacts[i]``."""
        order = np.lexsort((docs, terms))
        self.ids, self.size, self.docs = ids, len(ids), docs[order]
        self.impacts = impacts[order]
        self.keys = terms[order] * self.size + self.docs
        self.starts = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        longest = int(np.diff(self.starts).max(initial=1))
        # Impact above, place below, so that a maximum also tells where it is: the first of equals.
        level = self.impacts << 32 | (0xFFFFFFFF - np.arange(len(order)))
        self.highest = [np.append(level, 0)]
        for step in range(longest.bit_length() - 1):
            level = self.highest[-1].copy()
            width = 1 << step
            level[:-width] = np.maximum(level[:-width], level[width:])
            self.highest.append(level)
        self.highest = np.stack(self.highest)
        self.log = np.frexp(np.arange(longest + 2))[1] - 1

    def bounds(self, low: np.ndarray, high: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per interval (row): the sum of its terms' highest weighted impacts, and the document of the highest."""
        empty = low >= high
        level = self.log[np.where(empty, 1, high - low)]
        first = np.where(empty, 0, low)
        last = np.where(empty, 0, high - (1 << level))
        top = np.maximum(self.highest[level, first], self.highest[level, last])
        value = np.where(empty, 0, (top >> 32) * weights)
        best = value.argmax(axis=1)
        place = 0xFFFFFFFF - (top[np.arange(len(top)), best] & 0xFFFFFFFF)
        return value.sum(axis=1), self.docs[np.minimum(place, len(self.docs) - 1)]


class Best:
    """The highest scores of one query so far; of equal scores the smaller ids."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]

    def reached(self, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether documents from each id on, with scores up to each bound, could still enter."""
        if len(self.scores) < self.size:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (ids < self.ids[-1]))


def search_shard(shard: Shard, query: np.ndarray, weights: np.ndarray, best: Best, splits: int = SPLITS) -> int:
    """Add the shard's best documents for a query's terms to ``best``; returns how many were scored."""
    present = shard.starts[query] < shard.starts[query + 1]
    query, weights = query[present], weights[present]
    if not len(query):
        return 0
    low, high = shard.starts[query][None], shard.starts[query + 1][None]
    bound, middle = shard.bounds(low, high, weights)
    start = np.zeros(1, np.int64)
    waiting, scored = [(bound, middle, start, low, high)], 0
    while waiting:
        bound, middle, start, low, high = (np.concatenate(part) for part in zip(*waiting))
        open_ = best.reached(bound, shard.ids[np.minimum(start, shard.size - 1)])
        if not open_.any():
            break
        order = np.flatnonzero(open_)
        if len(order) > splits:
            order = order[np.argpartition(-bound[order], splits)]
        now, later = order[:splits], order[splits:]
        waiting = [(bound[later], middle[later], start[later], low[later], high[later])] if len(later) else []
        split, low, high = middle[now], low[now], high[now]
        at = np.searchsorted(shard.keys, query * shard.size + split[:, None])
        found = (at < high) & (shard.docs[np.minimum(at, len(shard.docs) - 1)] == split[:, None])
        score = np.where(found, shard.impacts[np.minimum(at, len(shard.docs) - 1)] * weights, 0).sum(axis=1)
        best.add(score, shard.ids[split])
        scored += len(split)
        low, high = np.concatenate([low, at + found]), np.concatenate([at, high])
        waiting.append((*shard.bounds(low, high, weights), np.concatenate([start[now], split + 1]), low, high))
    return scored


def _shards(batches: Iterator[dict], vocabulary: int) -> Iterator[Shard]:
    held: list[tuple] = []
    postings = 0

    def shard() -> Shard:
        held.sort(key=lambda row: row[0])
        ids = np.array([row[0] for row in held], np.int64)
        docs = np.repeat(np.arange(len(held)), [len(row[2]) for row in held])
        count = np.concatenate([np.array(row[3], np.int64) for row in held])
        damping = np.repeat(np.array([row[1] for row in held], np.int64), [len(row[2]) for row in held])
        impacts = 1_000_000_000 * count // (1000 * count + 20 * damping)
        return Shard(ids, docs, np.concatenate([np.array(row[2], np.int64) for row in held]), impacts, vocabulary)

    for batch in batches:
        for row in zip(batch["doc_id"], batch["m"], batch["terms"], batch["counts"]):
            held.append(row)
            postings += len(row[2])
            if postings >= POSTINGS:
                yield shard()
                held, postings = [], 0
    if held:
        yield shard()


def _search(queries: list[tuple[int, list[int]]], weights: list[int], results: int, batches: Iterator[dict]) -> Iterator[dict]:
    weight = np.array(weights, np.int64)
    wanted = [(item, np.array(found, np.int64), Best(results)) for item, found in queries]
    for shard in _shards(batches, len(weights)):
        for _, query, best in wanted:
            search_shard(shard, query, weight[query], best)
    for item, _, best in wanted:
        yield {"item_id": [item] * len(best.ids), "doc_id": best.ids, "score": best.scores}


def _best(found: DataFrame, results: int, *keys) -> DataFrame:
    order = Window.partitionBy("item_id", *keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= results)


def _search_block(docs: DataFrame, queries: list[tuple[int, set[bytes]]], results: int, folder: str) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(found for _, found in queries))))}
    schema = "doc_id long, n long, terms array<int>, counts array<int>"
    named = texts(docs).fillna(-1, "doc_id")
    map_rows(named, partial(_index, vocabulary), schema).write.parquet(folder)
    index = spark.read.parquet(folder)
    size, total = index.agg(F.count("*"), F.sum("n")).first()
    having = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * (size or 0) + 2) / (2 * having.get(i, 0) + 1))) for i in range(len(vocabulary))]
    lengths = F.expr(f"50 + (50 * n * {size}L) div {max(total or 0, 1)}L")
    wanted = [(item, sorted(vocabulary[term] for term in found)) for item, found in queries]
    rows = index.filter(F.size("terms") > 0).select("doc_id", lengths.alias("m"), "terms", "counts")
    return map_rows(rows, partial(_search, wanted, weights, results), "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, results: int = RESULTS, block: int = QUERIES) -> DataFrame:
    """The ``results`` best documents of each query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    With N documents that have terms, L terms in all of them, n in a document and
    df documents with a term, a term found tf times adds
    ``w * (10**9 * tf // (1000 * tf + 20 * m))``, where
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and
    ``m = 50 + 50 * n * N // L``.  Queries are searched in blocks.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ranked-search")
    asked = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    found, held, part = spark.createDataFrame([], "item_id long, doc_id long, score long"), {}, 0
    for row in asked.orderBy("item_id").toLocalIterator():
        if len(held) == block and row["item_id"] not in held:
            found = found.unionByName(_search_block(docs, list(held.items()), results, f"{folder}/{part}"))
            held, part = {}, part + 1
        held.setdefault(row["item_id"], set()).update(terms(row["text"]))
    if held:
        found = found.unionByName(_search_block(docs, list(held.items()), results, f"{folder}/{part}"))
    grouped = _best(found.withColumn("group", F.pmod("doc_id", F.lit(GROUPS))), results, "group")
    return _best(grouped, results).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
