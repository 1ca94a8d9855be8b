"""Packing tokenised documents into training sequences of a fixed length.

A document longer than a sequence fills whole sequences first.  The rests are
packed by their histogram of lengths: all combinations of up to three lengths
that exactly fill a sequence are listed, non-negative least squares finds how
often to repeat each so that together they use up the histogram, and the
counts are rounded down to what is there.  What is left over is laid end to
end and cut where a sequence is full.

Each task packs its own documents, in units of bounded size.  Nothing is
shuffled, and only the last sequence of a unit has padding.  A lost task packs
the same rows the same way again, so its sequence numbers stay.

Defined results: a null or empty text is a document of just the end token.
Repeated rows are packed each.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowstats.llm import byte_bpe
from windowstats.llm.batches import map_rows, texts
from windowstats.plans.tables import table

SEQUENCE_TOKENS = 1024
END_TOKEN = 0
#: Rests that are packed together: about 10 MB of ids.
UNIT_RESTS = 20_000
PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


@lru_cache(maxsize=4)
def fillings(size: int) -> np.ndarray:
    """All sets of one to three lengths that sum to ``size``, padded with 0."""
    a = np.arange(1, size)
    first, second = (x.ravel() for x in np.meshgrid(a, a, indexing="ij"))
    third = size - first - second
    kept = (first >= second) & (second >= third) & (third >= 0)
    return np.stack([first[kept], second[kept], third[kept]], axis=1)


def repeat_counts(histogram: np.ndarray, combinations: np.ndarray, rounds: int = 150) -> np.ndarray:
    """How often to use each combination, by non-negative least squares.

    Minimises the squared difference between the lengths used and
    ``histogram`` (number of rests by length; entry 0 is ignored) by
    accelerated projected gradient steps.  Result: whole numbers that never
    use more of a length than there is.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0
    present = (wanted[combinations] > 0) | (combinations == 0)
    usable = np.flatnonzero(present.all(axis=1))
    result = np.zeros(len(combinations), np.int64)
    if not len(usable):
        return result
    parts = combinations[usable]

    def used(counts: np.ndarray) -> np.ndarray:
        total = np.bincount(parts.ravel(), np.repeat(counts, parts.shape[1]), len(wanted))
        total[0] = 0
        return total

    curve = np.ones(len(parts))
    for _ in range(8):  # the largest curvature, by power iteration
        curve = used(curve)[parts].sum(axis=1)
        largest = np.linalg.norm(curve)
        curve /= largest
    counts = ahead = np.zeros(len(parts))
    pace = 1.0
    for _ in range(rounds):
        before = counts
        counts = np.maximum(0, ahead - (used(ahead) - wanted)[parts].sum(axis=1) / (1.05 * largest))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = counts + (pace - 1) / faster * (counts - before)
        pace = faster
    left = histogram.astype(np.int64).copy()
    for i in np.argsort(-counts, kind="stable"):
        lengths, times = np.unique(parts[i][parts[i] > 0], return_counts=True)
        n = min(int(np.ceil(counts[i])), int((left[lengths] // times).min()))
        if n > 0:
            result[usable[i]] = n
            left[lengths] -= n * times
        elif counts[i] == 0:
            break
    return result


def pack_rests(lengths: np.ndarray, size: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of (rest, from, to) that use up all rests, each under ``size`` long."""
    order = np.argsort(lengths, kind="stable")
    histogram = np.bincount(lengths, minlength=size)
    ends = np.cumsum(histogram)
    next_of = ends - histogram
    combinations = fillings(size)
    counts = repeat_counts(histogram, combinations)
    for i in np.flatnonzero(counts):
        for _ in range(counts[i]):
            sequence = []
            for length in combinations[i]:
                if length:
                    sequence.append((int(order[next_of[length]]), 0, int(length)))
                    next_of[length] += 1
            yield sequence
    sequence, room = [], size
    for length in range(size - 1, 0, -1):
        for rest in order[next_of[length] : ends[length]]:
            start = 0
            while start < length:
                end = min(length, start + room)
                sequence.append((int(rest), start, end))
                room -= end - start
                start = end
                if not room:
                    yield sequence
                    sequence, room = [], size
    if sequence:
        yield sequence


def _pack(path: str, size: int, unit: int, batches: Iterator[dict]) -> Iterator[dict]:
    bpe = byte_bpe.load(path)
    number = TaskContext.get().partitionId() << 40
    rests: list[tuple] = []
    out: dict[str, list] = {name: [] for name in (x.split()[0] for x in PIECE.split(", "))}

    def add(doc_id, total: int, ids: np.ndarray, start: int, offset: int) -> None:
        for name, value in zip(out, (doc_id, start, len(ids), total, number, offset, ids.astype("<u4").tobytes())):
            out[name].append(value)

    def finish() -> None:
        nonlocal number
        for sequence in pack_rests(np.array([len(ids) for _, _, ids, _ in rests], np.int64), size):
            offset = 0
            for rest, start, end in sequence:
                doc_id, total, ids, before = rests[rest]
                add(doc_id, total, ids[start:end], before + start, offset)
                offset += end - start
            number += 1
        rests.clear()

    def flushed() -> dict:
        full = {name: values[:] for name, values in out.items()}
        for values in out.values():
            values.clear()
        return full

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = np.append(bpe.encode(text), END_TOKEN)
            whole = len(ids) - len(ids) % size
            for start in range(0, whole, size):
                add(doc_id, len(ids), ids[start : start + size], start, 0)
                number += 1
            if whole < len(ids):
                rests.append((doc_id, len(ids), ids[whole:].astype(np.uint32), whole))
            if len(rests) == unit:
                finish()
            if len(out["doc_id"]) >= 4000:
                yield flushed()
    if rests:
        finish()
    yield flushed()


def pack(
    docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS, unit: int = UNIT_RESTS
) -> DataFrame:
    """The pieces of all documents with their places in sequences.

    ``vocabulary`` is the path of a byte-level BPE file on every executor.
    ``token_ids`` holds a piece's ids as little-endian unsigned 32-bit
    integers; ``start`` is the number of the document's ids before it.
    """
    run = partial(_pack, vocabulary or byte_bpe.vocabulary_path(), size, unit)
    return map_rows(texts(docs), run, PIECE)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = pack(table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
