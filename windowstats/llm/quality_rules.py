"""Quality rules on documents, kept as a ledger of failures.

Every rule is evaluated once per document.  The ledger stores what was measured
and one bit per failed rule, so that a policy, which names the rules that count,
can be changed, applied again or taken apart without reading the texts again:

* ``rule_ledger`` reads the texts and gives measurements and failure bits;
* ``apply_policy`` keeps the documents that fail none of a policy's rules;
* ``ablation`` tells, for each rule of each policy, how many documents fail it
  and how many only it drops, from counts of equal bit patterns.

Words are runs of characters other than ASCII white space.  A rule's bit is its
place in ``RULES``: add rules at the end, so that stored ledgers stay readable.

Defined results: a null or empty text has no words, measures zero everywhere and
fails ``few_words``.  Texts are read whole.  Repeated rows each get their own
row.  An empty table gives an empty ledger.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowstats.llm.batches import map_rows, texts
from windowstats.plans.tables import table
from windowstats.settings import work_dir

WINDOW = 8
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
BULLETS = ("-", "*", "•", "‣", "·", "–")

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letters", "n_capitals", "n_exclamations", "n_letter_words", "n_bullet_lines", "n_open_lines", "n_stutters",
)

#: Name of each rule and when a document fails it, in terms of its measurements.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("capitals", "100 * n_capitals > 30 * n_letters"),
    ("exclamations", "10 * n_exclamations > n_words"),
    ("words_without_letters", "100 * n_letter_words < 80 * n_words"),
    ("bullet_lines", "100 * n_bullet_lines > 90 * n_lines"),
    ("open_lines", "100 * n_open_lines > 30 * n_lines"),
    ("stutters", "100 * n_stutters > 30 * n_words"),
)
BITS = {name: 1 << place for place, (name, _) in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """The rules whose failure drops a document.  A changed policy gets a new version."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BITS[rule] for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_words"))
PROSE = Policy("prose", 1, tuple(BITS))

_SPACE, _LETTER, _CAPITAL, _SYMBOL, _EXCLAMATION = (1 << i for i in range(5))


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """The classes of every Unicode character, as bits."""
    classes = np.zeros(0x110000, np.uint8)
    for code in range(len(classes)):
        category = unicodedata.category(chr(code))
        if category[0] == "L":
            classes[code] = _LETTER | (_CAPITAL if category == "Lu" else 0)
    for signs, bit in ((WHITE_SPACE, _SPACE), (SYMBOLS, _SYMBOL), ("!¡", _EXCLAMATION)):
        classes[[ord(sign) for sign in signs]] |= bit
    return classes


def numbered(words: list) -> np.ndarray:
    """The words as numbers, equal words with equal numbers."""
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """How many numbered words lie in a window of words that occurs twice or more.

    ``window`` is a power of two.  Windows are numbered by doubling: equal halves
    have equal numbers, so equal pairs of numbers are equal windows.
    """
    if len(words) <= window:
        return 0
    numbers, width = words, 1
    while width < window:
        pairs = numbers[:-width] * (numbers.max() + 1) + numbers[width:]
        numbers = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    again = np.flatnonzero(np.bincount(numbers)[numbers] > 1)
    edge = np.zeros(len(words) + 1, np.int64)
    edge[again] += 1
    edge[again + window] -= 1
    return int(np.count_nonzero(np.cumsum(edge)))


def measure(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of one text."""
    words = numbered(text.encode("utf-8", "surrogatepass").split())
    if not len(words):
        return (0,) * len(MEASURES)
    classes = _character_classes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    inside = (classes & _SPACE) == 0
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    letters = (classes & _LETTER) > 0
    seen: set[str] = set()
    lines = repeats = bullets = unfinished = 0
    for line in text.split("\n"):
        content = line.strip(WHITE_SPACE)
        if content:
            lines += 1
            repeats += line in seen
            seen.add(line)
            bullets += content.startswith(BULLETS)
            unfinished += content.endswith(("...", "…"))
    return (
        len(words), int(np.count_nonzero(inside)), int(np.count_nonzero(classes & _SYMBOL)), repeats, repeated_words(words),
        lines, int(np.count_nonzero(letters)), int(np.count_nonzero(classes & _CAPITAL)),
        int(np.count_nonzero(classes & _EXCLAMATION)), int(np.count_nonzero(np.logical_or.reduceat(letters, starts))),
        bullets, unfinished, int(np.count_nonzero(words[1:] == words[:-1])),
    )


def _measures(batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        rows = np.array([measure(text) for text in batch["text"]], np.int64).reshape(-1, len(MEASURES))
        yield {"doc_id": batch["doc_id"], **dict(zip(MEASURES, rows.T))}


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failed``, the bits of the rules it fails."""
    schema = ", ".join(["doc_id long", *(f"{name} long" for name in MEASURES)])
    measured = map_rows(texts(docs, id_col, text_col), _measures, schema)
    bits = " + ".join(f"if({failure}, {BITS[name]}L, 0L)" for name, failure in RULES)
    return measured.withColumn("failed", F.expr(bits))


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """The ledger with ``kept``: true for documents that fail none of the policy's rules."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0)


def ablation(ledger: DataFrame, policies: tuple[Policy, ...] = (BASE, PROSE)) -> DataFrame:
    """What each rule adds to each policy.

    Columns: ``policy``, ``version``, ``rule``, ``failing`` (documents that fail
    the rule), ``dropped`` (by the whole policy) and ``only`` (documents that
    would stay without this rule).  Documents are first counted by their bits,
    so the work after that does not grow with them.
    """
    cases = [
        F.struct(
            F.lit(p.name).alias("policy"), F.lit(p.version).alias("version"), F.lit(rule).alias("rule"),
            F.lit(BITS[rule]).cast("long").alias("bit"), F.lit(p.mask).cast("long").alias("mask"),
        )
        for p in policies
        for rule in p.rules
    ]
    patterns = ledger.groupBy("failed").agg(F.count("*").alias("documents"))
    counted = patterns.select("failed", "documents", F.inline(F.array(*cases)))
    hits = F.col("failed").bitwiseAND(F.col("mask"))

    def total(condition):
        return F.sum(F.when(condition, F.col("documents")).otherwise(0))

    return counted.groupBy("policy", "version", "rule").agg(
        total(F.col("failed").bitwiseAND(F.col("bit")) > 0).alias("failing"),
        total(hits > 0).alias("dropped"),
        total(hits == F.col("bit")).alias("only"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements and whether it is prose worth training on."""
    folder = work_dir(spark, "quality-ledger")
    rule_ledger(table(spark, tables_dir, "documents")).write.parquet(folder)
    base_failed = F.col("failed").bitwiseAND(F.lit(BASE.mask)) > 0
    return apply_policy(spark.read.parquet(folder), PROSE).select(
        "doc_id", *MEASURES[:5], base_failed.alias("base_failed"), "kept", "failed"
    )
