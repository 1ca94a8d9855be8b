"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams of one to three
letters, counted over all training documents.  A document's own list is
compared with each profile: every n-gram adds the distance between its two
places, or the full length of the list where the profile lacks it.  The
language with the smallest sum wins.

Defined results: a null text, or one without letters, is ``und`` with score 0.
Ties go to the language that sorts first.  Without training documents every
text is ``und``.  Rows without a language are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windowstats.llm.batches import map_rows, texts
from windowstats.plans.tables import table

UNKNOWN = "und"
PROFILE_SIZE = 400
SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """The sorted n-grams of a text, repeats included, as packed code points.

    Words are runs of letters, in lower case, with a space on either side.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, SPACE)[letter | np.append(letter[1:], False) | np.append(False, letter[:-1])]
    codes = codes.astype(np.int64)
    word = codes != SPACE
    pairs = codes[:-1] << 21 | codes[1:]
    two = word[:-1] | word[1:]
    triples = codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
    return np.sort(np.concatenate([codes[word], pairs[two], triples[word[1:-1]]]))


def counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array, and how often each occurs."""
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    return grams[starts], np.diff(np.append(starts, len(grams)))


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, the most frequent first, ties by value."""
    values, counts = counted(grams)
    if len(values) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.argsort(-counts, kind="stable")][:size]


def _count(batches: Iterator[dict]) -> Iterator[dict]:
    """Counts by language, given out whenever about a million n-grams have gathered."""
    held: dict[str, list[np.ndarray]] = {}

    def counts(language: str) -> dict:
        values, n = counted(np.sort(np.concatenate(held.pop(language))))
        return {"lang": [language] * len(values), "gram": values, "n": n}

    for batch in batches:
        for text, language in zip(batch["text"], batch["lang"]):
            own = held.setdefault(language, [])
            own.append(ngrams(text))
            if len(own) % 50 == 0 and sum(map(len, own)) > 1_000_000 or len(own[-1]) > 1_000_000:
                yield counts(language)
    for language in list(held):
        yield counts(language)


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled`` (columns text and lang).

    All its documents are counted.  What reaches the driver is ``size``
    n-grams a language.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    totals = map_rows(known, _count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).filter(F.col("place") <= size).collect()
    found: dict[str, list[tuple[int, int]]] = {}
    for row in top:
        found.setdefault(row["lang"], []).append((row["place"], row["gram"]))
    return {language: np.array([g for _, g in sorted(grams)]) for language, grams in sorted(found.items())}


class Identifier:
    """Compares texts with language profiles."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.languages = list(profiles)
        self.size = size
        self.grams = np.unique(np.concatenate([*profiles.values(), np.array([], np.int64)]))
        self.places = np.full((len(profiles), len(self.grams)), -1, np.int64)
        for i, profile in enumerate(profiles.values()):
            self.places[i, np.searchsorted(self.grams, profile)] = np.arange(len(profile))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1, higher for closer profiles."""
        own = ranked(ngrams(text or ""), self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        places = np.where(self.grams[at] == own, self.places[:, at], -1)
        distance = np.where(places >= 0, np.abs(places - np.arange(len(own))), self.size).sum(axis=1)
        best = int(np.argmin(distance))
        return self.languages[best], float(1 - distance[best] / (self.size * len(own)))


def _predict(identifier: Identifier, batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        found = [identifier.predict(text) for text in batch["text"]]
        yield {"doc_id": batch["doc_id"], "lang_pred": [x for x, _ in found], "score": [x for _, x in found]}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of each document."""
    return map_rows(texts(docs), partial(_predict, Identifier(profiles, size)), "doc_id long, lang_pred string, score double")


def fold(id_col: str, folds: int) -> F.Column:
    """A stable fold number from 0, from the CRC-32 of the id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with all their columns.

    Those without a letter go.  The profiles come from the documents' own
    ``lang`` column; where it names no language, every text with a letter stays.
    """
    identifier = Identifier(learn_profiles(docs))

    def told(text: str | None) -> bool:
        return identifier.predict(text)[0] != UNKNOWN if identifier.languages else len(ngrams(text or "")) > 0

    def known(batches: Iterator) -> Iterator:
        for batch in batches:
            found = [told(text) for text in batch.column("text").to_pylist()]
            yield batch.filter(found)

    return docs.mapInArrow(known, docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    found = identify(docs, learn_profiles(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
