"""A Merkle manifest of a corpus: one digest that vouches for every document.

A document's leaf is the digest of its fields.  Within each source, leaves in
order of id are joined in runs of 16, each run becomes the digest of its
members, and so on until one node is left.  The sources' nodes, in order of
source, lead to the root in the same way.  Whoever holds the root can check a
document with its leaf and the digests beside its path.

``build`` stores the tree in the shared folder: the runs of leaves, and a row
for every higher node with its parent and the digests beside it.  ``climb`` is a
recursive query over those rows.  It ascends from claimed leaves to the root,
appends the digests beside the path, and folds each claim with them.  Leaves of
one run share everything above it, so they climb together, each with its own
fold.  All of them meet near the root, so a node with many runs below it is
stored once for every few thousand of them, and no task gets all of its climbers.

Digests are lowercase hexadecimal SHA-256 texts, joined as such.  Places in a
source come from a distributed sort, so a source may hold any share of the rows.

Defined results: a null field counts as ``-``.  Null ids and null sources come
first; equal ids are ordered by leaf.  Repeated rows are leaves of their own.  An
empty table has no root and gives no proofs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from windowstats.operators.sequence import numbered
from windowstats.plans.tables import table
from windowstats.settings import checkpointed, work_dir

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Runs that meet one stored copy of a higher node.
MEETING = 4096
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The tree above the sources; those of the sources count from 0.
TOP = -1


NODE = "struct<tree: long, level: int, place: long>"
LINK = f"node {NODE}, parent {NODE}, before string, after string, part long, parent_parts long"


@dataclass(frozen=True)
class Manifest:
    """A stored tree.

    ``runs``: runs of leaves, with ``node``, ``lone`` and ``leaves`` (structs of
    ``place``, ``doc_id``, ``leaf``, ``claim``).  ``links``: ``node``, ``parent``
    and the digests ``before`` and ``after`` it, once for each ``part`` of the runs
    below the node; the parent has ``parent_parts``.  ``subroots``: ``tree``,
    ``source``, ``digest``.  ``root``: its ``node`` and ``digest``.
    """

    runs: DataFrame
    links: DataFrame
    subroots: DataFrame
    root: Row | None


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(*fields: Column) -> Column:
    """Digest of a document's fields, each with its length in bytes."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _node(tree: Column, level: int, place: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), F.lit(level).alias("level"), place.cast("long").alias("place"))


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _parts(below: Column) -> Column:
    return F.ceil(below / MEETING)


def _ascend(nodes: DataFrame, level: int, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """Join ``nodes`` (tree, place, nodes, below, digest, source) in runs until each tree has one.

    ``nodes`` is the number of nodes of the tree on its level, ``below`` the number
    of leaf runs under the node.  Returns the last nodes, with their ``node``, and
    the links of all others.
    """
    spark, tops, links = nodes.sparkSession, [], []
    widest = nodes.agg(F.max("nodes")).first()[0] or 0
    while True:
        tops.append(nodes.filter("nodes = 1").withColumn("node", _node(F.col("tree"), level, F.col("place"))))
        if widest <= 1:
            break
        run = F.expr(f"place div {RUN}")
        members = nodes.filter("nodes > 1").groupBy("tree", run.alias("run"), "nodes").agg(
            F.sort_array(F.collect_list(F.struct("place", "digest", "below"))).alias("members"),
            F.sum("below").alias("below"), F.first("source").alias("source"),
        )
        path = f"{folder}/level-{level}"
        members.write.parquet(path)
        members = spark.read.parquet(path)
        digests = F.col("members.digest")
        each = members.select("tree", "run", "below", digests.alias("digests"), F.posexplode("members").alias("nth", "member"))
        links.append(each.select(
            _node(F.col("tree"), level, F.col("member.place")).alias("node"),
            _node(F.col("tree"), level + 1, F.col("run")).alias("parent"),
            _joined(F.slice("digests", F.lit(1), F.col("nth"))).alias("before"),
            _joined(F.slice("digests", F.col("nth") + 2, F.lit(RUN))).alias("after"),
            F.explode(F.sequence(F.lit(0).cast("long"), _parts(F.col("member.below")) - 1)).alias("part"),
            _parts(F.col("below")).alias("parent_parts"),
        ))
        nodes = members.select(
            "tree", F.col("run").alias("place"), F.ceil(F.col("nodes") / RUN).alias("nodes"),
            "below", digest(_joined(digests)).alias("digest"), "source",
        )
        widest, level = -(-widest // RUN), level + 1
    last = tops[0]
    for top in tops[1:]:
        last = last.unionByName(top)
    return last, links


def build(leaves: DataFrame, folder: str) -> Manifest:
    """Store the tree over ``leaves`` (doc_id, source, leaf, claim) in ``folder``, which must be new.

    ``claim`` is what ``climb`` is to check in place of the leaf; null means the leaf.
    """
    spark = leaves.sparkSession
    ordered = numbered(checkpointed(leaves), ["source"], ["doc_id", "leaf"])
    sources = numbered(ordered.groupBy("source").agg(F.count("*").alias("leaves")), [], ["source"], "tree")
    sources = sources.withColumnRenamed("source", "name").withColumnRenamed("leaves", "size")
    runs = (
        ordered.join(sources, F.col("source").eqNullSafe(F.col("name")))
        .groupBy("tree", "source", "size", F.expr(f"place div {RUN}").alias("run"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "doc_id", "leaf", "claim"))).alias("leaves"))
        .select("tree", "source", "run", "size", "leaves", _node(F.col("tree"), 1, F.col("run")).alias("node"))
        .withColumn("lone", F.col("size") == 1)
    )
    runs.write.parquet(f"{folder}/leaves")
    runs = spark.read.parquet(f"{folder}/leaves")
    first = runs.select(
        "tree", F.col("run").alias("place"), F.ceil(F.col("size") / RUN).alias("nodes"), F.lit(1).cast("long").alias("below"),
        F.when(F.col("lone"), F.col("leaves")[0]["leaf"]).otherwise(digest(_joined(F.col("leaves.leaf")))).alias("digest"), "source",
    )
    subroots, links = _ascend(first, 1, f"{folder}/sources")
    subroots.write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")

    top = subroots.select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(subroots.count()).alias("nodes"),
        "below", "digest", "source",
    )
    last, higher = _ascend(top, 0, f"{folder}/top")
    # A source's last node is a member of the top tree's first level.
    known = subroots.select(_node(F.lit(TOP), 0, F.col("tree")).alias("place_in_top"), F.col("node").alias("subroot"))
    entry = [
        link.join(known, link["node"] == F.col("place_in_top")).drop("node", "place_in_top").withColumnRenamed("subroot", "node")
        for link in higher[:1]
    ]
    every = entry + higher[1:] + links
    stored = f"{folder}/links"
    for link in every:
        link.write.mode("append").parquet(stored)
    linked = spark.read.schema(LINK).parquet(stored) if every else spark.createDataFrame([], LINK)
    root = last.select("node", "digest").first() if higher else subroots.select("node", "digest").first()
    return Manifest(runs, linked, subroots, root)


CLIMB = """
WITH RECURSIVE climb(run, node, part, folds, beside) AS (
  SELECT node, node, 0L, folds, '' FROM {claims}
  UNION ALL
  SELECT c.run, l.parent, pmod(xxhash64(c.run), l.parent_parts),
         transform(c.folds, fold -> sha2(concat(l.before, fold, l.after), 256)),
         concat(c.beside, l.before, l.after)
  FROM climb c JOIN {links} l ON c.node = l.node AND c.part = l.part
)
SELECT run, folds, beside FROM climb
WHERE node.tree = {tree} AND node.level = {level} AND node.place = {place}
"""


def climb(manifest: Manifest, folder: str) -> DataFrame:
    """Every claim's way to the root: ``doc_id``, ``leaf``, ``tree``, ``beside`` (the
    digests beside the path, joined) and ``folded_root``.

    The query's result is stored in ``folder``, which must be new.
    """
    spark = manifest.runs.sparkSession
    leaves = F.col("leaves.leaf")

    def others(nth: Column) -> tuple[Column, Column]:
        return _joined(F.slice(leaves, F.lit(1), nth)), _joined(F.slice(leaves, nth + 2, F.lit(RUN)))

    def first_fold(member: Column, nth: Column) -> Column:
        before, after = others(nth)
        claim = F.coalesce(member["claim"], member["leaf"])
        return F.when(F.col("lone"), claim).otherwise(digest(before, claim, after))

    claims = manifest.runs.select("node", F.transform("leaves", first_fold).alias("folds"))
    if manifest.root is not None:
        # By default a recursive query may not return more than a million rows.
        limit = "spark.sql.cteRecursionRowLimit"
        before = spark.conf.get(limit)
        spark.conf.set(limit, "-1")
        try:
            found = spark.sql(CLIMB, claims=claims, links=manifest.links, **manifest.root["node"].asDict())
            found.write.parquet(folder)
        finally:
            spark.conf.set(limit, before)
        claims = spark.read.parquet(folder)
    else:
        claims = claims.select(F.col("node").alias("run"), "folds", F.lit("").alias("beside"))
    each = manifest.runs.join(claims.withColumnRenamed("run", "from"), F.col("node") == F.col("from")).select(
        "tree", "leaves", "folds", "beside", F.posexplode("leaves").alias("nth", "member")
    )
    return each.select(
        "member.doc_id", "member.leaf", "tree", F.concat(*others(F.col("nth")), F.col("beside")).alias("beside"),
        F.col("folds")[F.col("nth")].alias("folded_root"),
    )


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf, proof and check against the corpus root.

    To show that the check works, texts of a fifth of the documents are changed
    to small letters after the manifest was made.
    """
    docs = table(spark, tables_dir, "documents").select(*FIELDS)
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    fields = [F.col(name) for name in FIELDS]
    tampered = leaf(*fields[:-1], F.translate("text", CAPITALS, SMALL))
    folder = work_dir(spark, "manifest")
    manifest = build(docs.select("doc_id", "source", leaf(*fields).alias("leaf"), F.when(changed, tampered).alias("claim")), folder)
    root = F.lit(manifest.root["digest"] if manifest.root else None).cast("string")
    subroots = manifest.subroots.select("tree", F.col("digest").alias("subroot"))
    return climb(manifest, f"{folder}/climb").join(subroots, "tree").select(
        "doc_id", "leaf", "subroot", root.alias("root"), F.sha2("beside", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
