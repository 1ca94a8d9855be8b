"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes
of the document's word shingles.  Documents whose fingerprints differ in at
most two bits are linked, and linked documents form groups.

Candidates are found with the binary Golay code of 23 bits.  A fingerprint is
cut into three segments.  Of two differing bits, some segment has none while
the next one (in a circle) has at most one.  So the key is the exact first
segment with the index of a codeword near the second.  Every 23-bit word lies
within 3 bits of exactly one codeword, its index key; any word one bit away
lies within 4 bits of that codeword.  So each fingerprint is stored under one
codeword per segment, and looked up under all those within 4 bits (five on
average).  Pairs that meet are verified on all 64 bits.

Defined results: a null or empty text has fingerprint zero and is linked like
any other.  Repeated rows share a fingerprint.  An empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowstats.llm.batches import map_rows, texts
from windowstats.llm.components import connected_components
from windowstats.plans.tables import table
from windowstats.settings import checkpointed

MAX_BITS = 2
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # lowest bit and width
GOLAY_POLYNOMIAL = 0b101011100011


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, ASCII letters lower-cased."""
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    counts, total = np.zeros(64, np.int64), 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), np.uint64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def _fingerprints(words: int, batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        yield {"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t, words) for t in batch["text"]]}


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndrome of each 11-bit remainder class, as error patterns.

    Row s of the first array has all patterns of up to 4 bits whose remainder
    is s, padded with -1 and the lightest first; the second has their number.
    """
    rest = np.zeros(23, np.int64)
    for bit in range(23):
        value = 1 << bit
        for high in range(22, 10, -1):
            if value >> high & 1:
                value ^= GOLAY_POLYNOMIAL << (high - 11)
        rest[bit] = value
    near: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            near[int(np.bitwise_xor.reduce(rest[list(bits)], initial=0))].append(sum(1 << b for b in bits))
    counts = np.array([len(x) for x in near])
    return np.array([x + [-1] * (counts.max() - len(x)) for x in near]), counts


def _remainders(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for high in range(22, 10, -1):
        rest ^= np.where(rest >> high & 1, GOLAY_POLYNOMIAL << (high - 11), 0)
    return rest


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position in ``words``, codeword index, whether the nearest) within 4 bits."""
    patterns, _ = golay_tables()
    errors = patterns[_remainders(words)]
    at, nth = np.nonzero(errors >= 0)
    return at, (words[at] ^ errors[at, nth]) >> 11, nth == 0


def _keys(batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        prints = np.array(batch["fingerprint"], np.int64)
        cut = [(prints >> low) & ((1 << width) - 1) for low, width in SEGMENTS]
        for i in range(3):
            at, index, nearest = nearby_codewords(cut[(i + 1) % 3])
            key = (i << 34) | (cut[i][at] << 12) | index
            yield {"fingerprint": prints[at], "key": key, "nearest": nearest}


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in 1 to ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError("three segments find fingerprints of up to two differing bits")
    keys = map_rows(prints.select("fingerprint"), _keys, "fingerprint long, key long, nearest boolean")
    stored = keys.filter("nearest").select("key", F.col("fingerprint").alias("a"))
    sought = keys.select("key", F.col("fingerprint").alias("b"))
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        stored.join(sought, "key")
        .filter((F.col("a") != F.col("b")) & (differ <= max_bits))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """Each document's ``fingerprint`` (long) and ``component_id``.

    The component's id is the smallest document id that links lead to.
    """
    rows = checkpointed(
        map_rows(texts(docs, id_col, text_col), partial(_fingerprints, words), "doc_id long, fingerprint long")
    )
    prints = checkpointed(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(prints, max_bits))
    linked = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The first document of each group of near duplicates, with all its columns."""
    dropped = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near duplicates."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
