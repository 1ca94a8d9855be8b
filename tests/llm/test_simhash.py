"""Near duplicates, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from windowstats.llm import simhash
from windowstats.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, component int"


def groups(links, nodes):
    """Smallest reachable node of each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_codewords_near_a_word():
    words = np.array(random.Random(1).sample(range(1 << 23), 200))
    at, index, nearest = simhash.nearby_codewords(words)
    assert nearest.sum() == len(words)
    stored = dict(zip(at[nearest].tolist(), index[nearest].tolist()))
    for bit in range(23):
        near_at, near_index, _ = simhash.nearby_codewords(words ^ (1 << bit))
        found = set(zip(near_at.tolist(), near_index.tolist()))
        assert all((i, k) in found for i, k in stored.items())


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_are_those_of_all_pairs(spark, max_bits):
    rng = random.Random(2)
    prints = [0, -1, *(rng.getrandbits(64) - (1 << 63) for _ in range(60))]
    for value in prints[:40]:
        for n in (1, 2, 2, 3):
            flipped = (value & (1 << 64) - 1) ^ sum(1 << b for b in rng.sample(range(64), n))
            prints.append(flipped - (1 << 64) if flipped >> 63 else flipped)
    prints = sorted(set(prints))
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (9, 8), (8, 9), (3, 260)]
    expected = groups(links, {x for link in links for x in link})
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    found = {r["node"]: r["component"] for r in rows}
    del expected[7]
    assert found == expected and len(rows) == len(found)


def test_groups_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(4, base, "", 0), (2, base.upper(), None, 0), (3, base.replace("word7 ", "other "), "", 0), (9, "one two", "", 0),
            (8, None, "", 0), (6, " \n", "", None), (10, "one  two", "", 0), (10, "one  two", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = simhash.near_duplicates(docs).collect()
    prints = {i: simhash.fingerprint(t or "") for i, t, *_ in rows}
    links = [(a, b) for a in prints for b in prints if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 2]
    label = groups(links, prints)
    assert sorted(map(tuple, found)) == sorted((i, prints[i], label[i]) for i, *_ in rows)
    assert label[6] == label[8] and label[9] == label[10] and label[2] == label[4]
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
