"""Running maxima and places in an order, against a brute force on small rows."""

from __future__ import annotations

import random

import pytest

from windowstats.operators.sequence import numbered, running_max_before


def _brute_force(rows):
    """Per position: the largest non-null value among rows with a smaller position."""
    out = {}
    for pos, _ in rows:
        earlier = [v for p, v in rows if p < pos and v is not None]
        out[pos] = max(earlier) if earlier else None
    return out


def _run(spark, rows, block_rows):
    df = spark.createDataFrame(rows, "pos bigint, v bigint")
    got = running_max_before(df, "pos", "v", "best", block_rows=block_rows).collect()
    assert len(got) == len(rows)
    return {r.pos: r.best for r in got}


# Odd rows: negative positions, gaps between positions, null values (also the
# first row's), ties, and a maximum that arrives first.
ODD_ROWS = [
    (-7, None), (-6, 3), (-1, 3), (0, None), (1, 2), (2, 9), (5, 1), (6, None),
    (7, 9), (11, 4), (12, 10), (13, -5), (40, None), (41, 0),
]


@pytest.mark.parametrize("block_rows", [2, 3, 5, 1_000_000])
def test_odd_rows_match_brute_force(spark, block_rows):
    assert _run(spark, ODD_ROWS, block_rows) == _brute_force(ODD_ROWS)


@pytest.mark.parametrize("block_rows", [3, 4])
def test_many_blocks_recurse_and_match_brute_force(spark, block_rows):
    # Made up for the test: 60 shuffled positions, so the block table itself
    # has more rows than a block and is solved by one or two further levels.
    rng = random.Random(block_rows)
    positions = rng.sample(range(-30, 200), 60)
    rows = [(p, rng.choice([None, *range(-20, 50)])) for p in positions]
    assert _run(spark, rows, block_rows) == _brute_force(rows)


def test_blocks_of_one_row_are_refused(spark):
    df = spark.createDataFrame(ODD_ROWS, "pos bigint, v bigint")
    with pytest.raises(ValueError):
        running_max_before(df, "pos", "v", block_rows=1)


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_numbered_gives_places_without_gaps(spark, groups):
    rows = [(None if i % 7 == 0 else "hot" if i % 3 else f"g{i % 5}", i * 7919 % 5003) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, k long").repartition(5)
    found = {(r["g"], r["k"]): r["place"] for r in numbered(df, groups, ["k"]).collect()}
    order = sorted(rows, key=lambda r: r[1])
    expected, seen = {}, {}
    for g, k in order:
        key = g if groups else ""
        expected[(g, k)] = seen[key] = seen.get(key, -1) + 1
    assert found == expected
