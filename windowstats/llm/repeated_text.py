"""Removal of long passages that repeat, within a document or between documents.

Texts are UTF-8 bytes.  Every byte goes that lies in a string of ``length``
bytes which also starts anywhere else in the collection, the same document
included.  Strings never cross documents.  ``remove_repeats`` spares no copy.
``drop_repeated_text`` spares the first one, by id and then by place, so every
text stays in the collection once.

1. Every string of ``length`` bytes is filed under its anchor: the place in it
   whose short string has the smallest hash.  Neighbouring strings mostly share
   their anchor, so a document becomes a chain of segments, one per anchor,
   every few hundred bytes.  Equal strings have equal anchors.
2. Segments are counted by anchor and content.  If a whole segment occurs
   again, all its strings repeat.  That settles copies and the inside of shared
   passages with counts alone, whatever their number.
3. Segments that share an anchor but differ elsewhere, the edges of shared
   passages, are compared byte by byte.  They are lined up on their anchors, and
   a suffix array over all of them grows by columns: each round puts one more
   byte in front of every segment's suffix, re-sorts the suffixes by that byte
   alone (their order gives the Burrows-Wheeler transform), and updates the
   common prefixes of neighbours.  A neighbour in common for ``length`` bytes
   is a repeat.
4. Where too many different segments share one anchor for one task, their
   strings are counted by 128-bit hash instead, which gives the same result.

Defined results: a null text is empty, and keeps null in
``drop_repeated_text``.  Texts under ``length`` bytes lose nothing.  Repeated
rows are copies of each other and lose all strings.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowstats.llm.batches import map_rows
from windowstats.plans.tables import table
from windowstats.settings import stored

LENGTH = 400
#: Bytes of a passage of some 50 words, the least that ``drop_repeated_text`` cuts.
PASSAGE = 250
ANCHOR = 64
#: Segments compared in one collection (about 30 MB), and the most of one anchor that may join it.
COLLECTION = 20_000
BASE = 0x9E3779B97F4A7C15
OUTSIDE = 256

SEGMENT = "id long, content long, anchor long, whole long, start int, strings int"
RUN = "id long, content long, start int, strings int"


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A well mixed 64-bit hash of every string of ``width`` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)), out=sums[1:])
    hashes = sums[width:] - sums[:-width]
    hashes *= _powers(pow(BASE, -1, 1 << 64), len(hashes))
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def segments(data: bytes, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor place, first string and number of strings of each segment."""
    n = len(data) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    width = length - anchor + 1
    hashes = _rolling_hashes(np.frombuffer(data, np.uint8), anchor)
    # High half: hash; low half: place, so that the first of equal ones is the smallest.
    marked = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(marked) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(marked)] = marked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    places = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    return places[starts], starts, np.diff(np.append(starts, n))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _segments(length: int, anchor: int, batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        out: dict[str, list] = {name.split()[0]: [] for name in SEGMENT.split(", ")}
        for doc, content, data in zip(batch["id"], batch["content"], batch["data"]):
            for place, start, strings in zip(*(x.tolist() for x in segments(data, length, anchor))):
                short = xxhash.xxh3_64_intdigest(data[place : place + anchor])
                whole = xxhash.xxh3_64_intdigest(data[start : start + strings + length - 1])
                values = (doc, content, _signed(short), _signed(whole), start, strings)
                for column, value in zip(out.values(), values):
                    column.append(value)
            if len(out["id"]) > 50_000:
                yield out
                out = {name: [] for name in out}
        yield out


def repeated_columns(aligned: np.ndarray, length: int, spare_first: bool = False) -> np.ndarray:
    """Which strings of ``length`` repeat at the same column of another row.

    ``aligned`` holds one text per row, as numbers.  With ``spare_first``, only
    rows above count as others.  Result: rows by columns at which a string can
    start.  One round per column, from the last to the
    first, keeps the rows sorted by what follows and the common prefix of each
    with the one before it.
    """
    rows, columns = aligned.shape
    found = np.zeros((rows, columns - length + 1), bool)
    order = np.arange(rows)
    common = np.zeros(rows + 1, np.int32)  # of each suffix and the one before; the last entry is a stop
    for column in range(columns - 1, -1, -1):
        signs = aligned[order, column]
        moved = np.argsort(signs, kind="stable")
        signs = signs[moved]
        # Between two that begin alike, the rest has in common what all between them had.
        least = np.minimum.reduceat(common, moved + 1)[:-1]
        common[1:-1] = np.where(signs[1:] == signs[:-1], np.minimum(least + 1, length), 0)
        if column == columns - 1:
            common[1:-1] = signs[1:] == signs[:-1]
        common[0] = 0
        order = order[moved]
        if column <= columns - length:
            alike = common[1:-1] >= length
            if spare_first:
                first = np.flatnonzero(np.append(True, ~alike))
                highest = np.repeat(np.minimum.reduceat(order, first), np.diff(np.append(first, rows)))
                found[order[order > highest], column] = True
            else:
                found[order[1:][alike], column] = True
                found[order[:-1][alike], column] = True
    return found


def _align(batch: dict, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Segments lined up on their anchors, and the column of each one's first string."""
    width = length - anchor
    aligned = np.full((len(batch["data"]), width + length), OUTSIDE, np.uint16)
    first = width - np.array(batch["place"], np.int64)
    for row, (column, data) in enumerate(zip(first, batch["data"])):
        aligned[row, column : column + len(data)] = np.frombuffer(data, np.uint8)
    return aligned, first


def _compare(length: int, anchor: int, spare_first: bool, frame):
    """The repeated strings of one collection as runs (first, number of strings)."""
    frame = frame.sort_by([(name, "ascending") for name in ("id", "content", "start")])
    batch = {name: frame.column(name).to_pylist() for name in frame.schema.names}
    aligned, first = _align(batch, length, anchor)
    found = repeated_columns(aligned, length, spare_first)
    ids, contents, starts, strings = [], [], [], []
    for row, column in enumerate(first):
        hits = found[row, column : column + batch["strings"][row]]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hits, [False]]).astype(np.int8)))
        for start, end in edges.reshape(-1, 2).tolist():
            ids.append(batch["id"][row])
            contents.append(batch["content"][row])
            starts.append(batch["start"][row] + start)
            strings.append(end - start)
    return pa.table(
        {"id": pa.array(ids, pa.int64()), "content": pa.array(contents, pa.int64()),
         "start": pa.array(starts, pa.int32()), "strings": pa.array(strings, pa.int32())}
    )


def _cut_segments(length: int, anchor: int, batches: Iterator[dict]) -> Iterator[dict]:
    """The bytes of the segments wanted of each document."""
    for batch in batches:
        out: dict[str, list] = {k: [] for k in ("id", "content", "anchor", "kinds", "start", "strings", "place", "data")}
        for doc, content, data, wanted in zip(batch["id"], batch["content"], batch["data"], batch["wanted"]):
            starts = {start: place for place, start, _ in zip(*(x.tolist() for x in segments(data, length, anchor)))}
            for part in wanted:
                start, strings = part["start"], part["strings"]
                cut = data[start : start + strings + length - 1]
                values = (doc, content, part["anchor"], part["kinds"], start, strings, starts[start] - start, cut)
                for column, value in zip(out.values(), values):
                    column.append(value)
        yield out


def _strings(length: int, batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        for i, data in enumerate(batch["data"]):
            hashes = [xxhash.xxh3_128_intdigest(data[k : k + length]) for k in range(batch["strings"][i])]
            n = len(hashes)
            yield {
                "id": [batch["id"][i]] * n, "content": [batch["content"][i]] * n,
                "start": list(range(batch["start"][i], batch["start"][i] + n)), "strings": [1] * n,
                "hash1": [_signed(h >> 64) for h in hashes], "hash2": [_signed(h & (1 << 64) - 1) for h in hashes],
            }


def _remove(length: int, batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for data, runs in zip(batch["data"], batch["runs"]):
            if not runs:
                kept.append(data), removed.append(0), spans.append(0)
                continue
            edge = np.zeros(len(data) + 1, np.int32)
            np.add.at(edge, [r["start"] for r in runs], 1)
            np.add.at(edge, [r["start"] + r["strings"] + length - 1 for r in runs], -1)
            gone = np.cumsum(edge)[:-1] > 0
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.append(False, gone[:-1])).sum()))
        yield {
            "id": batch["id"], "content": batch["content"], "kept": kept,
            "n_bytes": [len(d) for d in batch["data"]], "n_removed": removed, "n_spans": spans,
        }


def repeated_runs(
    read: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, collection: int = COLLECTION, spare_first: bool = False
) -> DataFrame:
    """Runs of repeated strings: ``id``, ``content``, ``start`` and number of ``strings``.

    ``read`` has the columns ``id``, ``content`` and ``data`` of ``_rows``.  With
    ``spare_first``, strings that occur nowhere before are left out.
    """
    found = stored(map_rows(read, partial(_segments, length, anchor), SEGMENT), "segments")
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    again = stored(again, "repeated-anchors")
    shared = stored(found.join(again, "anchor", "left_semi"), "shared-segments")

    kind, place = ["anchor", "whole"], F.struct("id", "content", "start")
    first = F.min(F.struct("id", "content", "start", "strings")).alias("first")
    kinds = stored(shared.groupBy(*kind).agg(F.count("*").alias("n"), first), "segment-kinds")
    copies = shared.join(kinds.filter("n > 1").select(*kind, "first"), kind)
    if spare_first:
        copies = copies.filter(place > F.struct("first.id", "first.content", "first.start"))
    copies = copies.select("id", "content", "start", "strings")

    # Anchors with several kinds of segment.  The first place of each kind stands for
    # all of them.  Where no copy is spared, kinds that all occur again need no more.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest"))
    mixed = mixed.filter("kinds > 1" if spare_first else "kinds > 1 and fewest = 1").select("anchor", "kinds")
    members = kinds.join(mixed, "anchor").select("anchor", "kinds", "first.*")
    wanted = members.groupBy("id", "content").agg(
        F.collect_list(F.struct("anchor", "kinds", "start", "strings")).alias("wanted")
    )
    cut = stored(
        map_rows(
            read.join(wanted, ["id", "content"]), partial(_cut_segments, length, anchor),
            "id long, content long, anchor long, kinds long, start int, strings int, place int, data binary",
        ).dropDuplicates(["id", "content", "start"]),
        "cut-segments",
    )
    few, many = cut.filter(F.col("kinds") <= collection), cut.filter(F.col("kinds") > collection)
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(few.count() * 2 // collection + 1))
    compared = few.groupBy(bucket.alias("bucket")).applyInArrow(partial(_compare, length, anchor, spare_first), RUN)
    strings = map_rows(many, partial(_strings, length), f"{RUN}, hash1 long, hash2 long")
    often = strings.groupBy("hash1", "hash2").agg(F.count("*").alias("n"), F.min(place).alias("first")).filter("n > 1")
    counted = strings.join(often, ["hash1", "hash2"])
    if spare_first:
        counted = counted.filter(place > F.col("first"))
    counted = counted.select("id", "content", "start", "strings")
    return copies.unionByName(compared).unionByName(counted)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, hash of the text and bytes; rows alike in the first two lose the same strings."""
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.coalesce(F.col(id_col), F.lit(-1)).cast("long").alias("id"), F.xxhash64(data).alias("content"), data.alias("data"))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    length: int = LENGTH, anchor: int = ANCHOR, collection: int = COLLECTION,
) -> DataFrame:
    """What each document keeps: ``kept`` (bytes), ``n_bytes``, ``n_removed``, ``n_spans``.

    Rows are named by ``id`` and ``content`` (a hash of the text).
    """
    read = _rows(docs, id_col, text_col)
    runs = repeated_runs(read, length, anchor, collection)
    by_row = runs.groupBy("id", "content").agg(F.collect_set(F.struct("start", "strings")).alias("runs"))
    return map_rows(
        read.join(by_row, ["id", "content"], "left"), partial(_remove, length),
        "id long, content long, kept binary, n_bytes long, n_removed long, n_spans long",
    )


def drop_repeated_text(
    docs: DataFrame, length: int = PASSAGE, anchor: int = ANCHOR, collection: int = COLLECTION
) -> DataFrame:
    """The documents without passages that occur before them, with all their columns.

    The first copy of each passage stays.  Characters of which a cut leaves only
    some bytes go too.  ``n_chars``, where there is one, is counted again.
    Documents of which nothing is left go.
    """
    runs = repeated_runs(_rows(docs, "doc_id", "text"), length, anchor, collection, spare_first=True)
    by_row = runs.groupBy("id", "content").agg(F.collect_set(F.struct("start", "strings")).alias("runs"))
    keyed = docs.select(
        F.coalesce(F.col("doc_id"), F.lit(-1)).cast("long").alias("id"),
        F.xxhash64(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("content"),
        F.struct(*docs.columns).alias("row"),
    )
    joined = keyed.join(by_row, ["id", "content"], "left")
    untouched = joined.filter("runs is null").select("row.*")
    shortened = joined.filter("runs is not null").select("runs", "row")
    names = docs.columns

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, runs = batch.column("row"), batch.column("runs").to_pylist()
            columns = dict(zip(names, row.flatten()))
            data = [text.encode() for text in columns["text"].to_pylist()]
            cut = next(_remove(length, iter([{"id": [], "content": [], "data": data, "runs": runs}])))
            texts = [kept.decode("utf-8", "ignore") for kept in cut["kept"]]
            columns["text"] = pa.array(texts, columns["text"].type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.array(map(len, texts), columns["n_chars"].type)
            left = pa.array([bool(text.strip()) for text in texts], pa.bool_())
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names).filter(left)

    return untouched.unionByName(shortened.mapInArrow(shorten, docs.schema))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats somewhere, and a digest of what is left."""
    found = remove_repeats(table(spark, tables_dir, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text")
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text
    )
