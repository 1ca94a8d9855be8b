"""Removal of repeated passages, against a search through all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from windowstats.llm import repeated_text
from windowstats.llm.repeated_text import drop_repeated_text, remove_repeats

SCHEMA = "doc_id long, text string, start int, anchor string"


def expected(texts: list[bytes], length: int) -> list[tuple[int, int, bytes]]:
    """Removed bytes, removed runs and remaining bytes of each text."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    result = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        result.append((sum(gone), len(bytes(gone).split(b"\0")) - bytes(gone).split(b"\0").count(b""),
                       bytes(b for b, g in zip(t, gone) if not g)))
    return result


def once(texts: list[bytes], length: int) -> list[bytes]:
    """What is left of each text without strings that occurred before."""
    seen, result = set(), []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if t[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(t[i : i + length])
        result.append(bytes(b for b, g in zip(t, gone) if not g))
    return result


def made_up_texts() -> list[str | None]:
    """Random words with planted passages, made up for the test."""
    rng = random.Random(5)
    words = [rng.choice("abcdé") * rng.randint(1, 3) + rng.choice("xyz") for _ in range(60)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, other = prose(30), prose(12)
    texts = [prose(rng.randint(1, 60)) for _ in range(30)]
    texts += [f"{prose(20)} {passage} {prose(20)}" for _ in range(12)]
    texts += [f"{prose(9)} {passage[i:]}{other}" for i in range(0, 40, 7)]
    texts += [texts[3], texts[3], None, "", "a" * 300, "a" * 45, "ab" * 60, f"{other} {prose(5)} {other}", passage]
    return texts


@pytest.mark.parametrize("collection", [20_000, 3], ids=["by columns", "by counts"])
def test_removes_what_a_full_search_removes(spark, collection):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = {r["id"]: r for r in remove_repeats(docs, length=40, anchor=12, collection=collection).collect()}
    wanted = expected([(t or "").encode() for t in texts], 40)
    assert len(rows) == len(texts)
    for i, (removed, spans, kept) in enumerate(wanted):
        assert (rows[i]["n_removed"], rows[i]["n_spans"], bytes(rows[i]["kept"])) == (removed, spans, kept), texts[i]


@pytest.mark.parametrize("collection", [20_000, 3], ids=["by columns", "by counts"])
def test_keeps_the_first_copy(spark, collection):
    texts = [(t or "").replace("é", "e") for t in made_up_texts()]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    left = {r["doc_id"]: r["text"] for r in drop_repeated_text(docs, length=40, anchor=12, collection=collection).collect()}
    wanted = once([t.encode() for t in texts], 40)
    for i, text in enumerate(wanted):
        assert left.get(i, "").strip() == text.decode().strip(), texts[i]


def test_every_passage_of_fifty_words_stays_once(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join(hashlib.sha256(rng.randbytes(8)).hexdigest()[: rng.randint(3, 8)] for _ in range(n))
    short, long, loop = prose(55), prose(400), prose(70)
    texts = [f"{prose(30)} {short} {prose(30)} {long} {prose(9)}" for _ in range(30)]
    texts += [short, " ".join([loop] * 300), f"{prose(20)} {long} {prose(20)} {long}"]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    left = {r["doc_id"]: r["text"] for r in drop_repeated_text(docs).collect()}
    for passage in (short, long, loop):
        assert sum(text.count(passage[20:-20]) for text in left.values()) == 1
    assert short in left[0] and long in left[0] and len(left[31]) < 1.2 * len(loop)
    assert all(text[:100] in left[i] for i, text in enumerate(texts[:30]))


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_keeps_columns_and_whole_characters(spark):
    passage = "é" + "".join(hashlib.sha256(b"made up %d" % i).hexdigest() for i in range(8)) + "é"
    rows = [(1, f"ab {passage} cd", 7, "x"), (2, f"éé{passage[:-1]}èff", None, None), (3, None, 1, ""), (4, passage, 1, ""), (None, "z", 1, "")]
    result = drop_repeated_text(spark.createDataFrame(rows, SCHEMA))
    assert result.columns == ["doc_id", "text", "start", "anchor"]
    assert {tuple(r) for r in result.collect()} == {rows[0], (2, "ééff", None, None), (3, None, 1, ""), (None, "z", 1, "")}


def test_segments_cover_every_string_once():
    data = made_up_texts()[31].encode()
    places, starts, strings = repeated_text.segments(data, 40, 12)
    assert starts[0] == 0 and (starts[1:] == (starts + strings)[:-1]).all() and (starts + strings)[-1] == len(data) - 39
