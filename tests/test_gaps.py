"""Silent stretches between active windows, against a brute force on small rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from windowstats.operators import gaps

STEP = 10 * 1_000_000


def _brute_force(rows):
    """Every run of empty windows between two active windows, per key."""
    active = defaultdict(set)
    for key, micros in rows:
        if key is not None and micros is not None:
            active[key].add(micros // STEP)
    found = []
    for key, windows in active.items():
        ordered = sorted(windows)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 1:
                found.append((key, (a + 1) * STEP, b * STEP, b - a - 1))
    return sorted(found)


def _run(spark, rows, block_windows):
    df = spark.createDataFrame(rows, "id bigint, us bigint").select(
        "id", F.timestamp_micros("us").alias("event_time")
    )
    out = gaps.silent_gaps(df, block_windows=block_windows)
    got = out.select(
        "id", F.unix_micros("gap_start"), F.unix_micros("gap_end"), "missing_windows"
    ).collect()
    return sorted(tuple(r) for r in got)


# Odd rows: repeats, a null time, a null key, times before 1970, a key with a
# single window, readings on both sides of window and block edges.
ODD_ROWS = [
    (1, 0), (1, 0), (1, STEP - 1), (1, 5 * STEP), (1, 5 * STEP + 3),
    (1, -1), (1, -3 * STEP), (1, None), (None, 7 * STEP),
    (2, 42), (3, 100 * STEP), (3, 101 * STEP), (3, 103 * STEP),
    (4, -10 * STEP + 1), (4, 10 * STEP - 1),
]


@pytest.mark.parametrize("block_windows", [1, 3, 8_640])
def test_odd_rows_match_brute_force(spark, block_windows):
    assert _run(spark, ODD_ROWS, block_windows) == _brute_force(ODD_ROWS)


@pytest.mark.parametrize("block_windows", [2, 7, 50])
def test_random_rows_match_brute_force(spark, block_windows):
    rng = random.Random(block_windows)
    # Made up for the test: one busy key with a third of the rows, and sparse keys.
    rows = [(7, rng.randrange(-300, 300) * STEP + rng.randrange(STEP)) for _ in range(600)]
    rows += [(rng.randrange(20), rng.randrange(-500, 500) * STEP // 3) for _ in range(1_200)]
    assert _run(spark, rows, block_windows) == _brute_force(rows)


def test_no_gaps_without_two_active_windows(spark):
    rows = [(1, 5), (1, 6), (2, STEP), (2, 2 * STEP - 1), (3, 0), (3, STEP)]
    assert _run(spark, rows, 8_640) == []
