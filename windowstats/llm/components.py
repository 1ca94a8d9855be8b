"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowstats.settings import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` with the smallest node of its component.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``component``.  Nodes without links do not appear.  Each round hangs every
    node's neighbours on the smallest of them, first those above the node and
    then those below, which halves long chains; the rounds end when the links
    no longer change.  A busy node's links are combined before the shuffle and
    its join is split by adaptive execution, so no task holds a whole
    component.  Every round is checkpointed to the shared folder.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = checkpointed(pairs)
    state = _summary(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        above = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        above = above.distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a")
        pairs = checkpointed(
            below.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
        )
        before, state = state, _summary(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _summary(pairs: DataFrame) -> tuple:
    """Number of links and a sum of their hashes, equal only for equal sets."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
