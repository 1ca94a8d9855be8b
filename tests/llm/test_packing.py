"""Packing: every id lies in exactly one piece, and sequences are full."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from windowstats.llm import byte_bpe, packing

SCHEMA = "doc_id long, text string, start string, number int"


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_library(reference):
    rng = random.Random(3)
    parts = ["a", "B", " ", "  ", "\n", "\t", "é", "日本", "😀", "'s", "'LL", "1", "!!", "<|endoftext|>", " ", "​", "\0", "x" * 50]
    bpe = byte_bpe.load(byte_bpe.vocabulary_path())
    for text in [*("".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)), " " * 6000 + "a", "a" * 20_000]:
        assert bpe.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("lengths", [[5], [700] * 90, list(range(1, 64)) * 9, [1, 63] * 50])
def test_repeat_counts_fit_the_histogram(lengths):
    histogram = np.bincount(lengths, minlength=1024)
    ways = packing.fillings(1024)
    used = np.bincount(ways.ravel(), np.repeat(packing.repeat_counts(histogram, ways), 3), 1024)
    assert (ways.sum(axis=1) == 1024).all() and (used[1:] <= histogram[1:]).all()


def test_combinations_take_most_rests():
    lengths = np.random.default_rng(4).integers(1, 64, 5000)
    ways = packing.fillings(64)
    counts = packing.repeat_counts(np.bincount(lengths, minlength=64), ways)
    assert (counts[:, None] * (ways > 0)).sum() > 0.8 * len(lengths)


@pytest.mark.parametrize("unit", [20_000, 7])
def test_round_trip(spark, reference, unit):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["one", "two", "déjà", "x1"], k=rng.randint(0, 300))) for _ in range(120)]
    texts += [None, "", "long " * 3000, texts[0]]
    docs = spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], SCHEMA).repartition(2)
    pieces = packing.pack(docs, size=64, unit=unit).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for i, text in enumerate(texts):
        own = sorted(by_doc[i], key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["token_ids"], "<u4") for p in own]).tolist()
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert sum(p["length"] for p in own) <= 64
    units = 2 if unit > 100 else 2 * -(-124 // unit)
    assert sum(sum(p["length"] for p in own) < 64 for own in by_sequence.values()) <= units


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA)).count() == 0
