"""Seeded synthetic publisher traffic, generated in parallel.

Publishers send one reading every ``interval_ms``: a key drawn uniformly
from ``0 .. keys-1`` and a value drawn from Normal(key, ``sigma``).  Here
every row draws its random numbers from a hash of (seed, row position,
stream number), so the output is the same however Spark partitions the
range, and any slice can be regenerated alone.  Normal values come from the
Box-Muller transform of two such uniforms.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MANTISSA = 2**53


def uniform(position: Column, seed: int, stream: int) -> Column:
    """A uniform double in (0, 1], fixed by (seed, position, stream)."""
    bits = F.xxhash64(F.lit(seed), position, F.lit(stream)).bitwiseAND(F.lit(_MANTISSA - 1))
    return (bits.cast("double") + F.lit(1.0)) / F.lit(float(_MANTISSA))


def readings_at(
    positions: DataFrame,
    position_col: str = "seq",
    seed: int = 42,
    start: datetime = datetime(2026, 2, 2, tzinfo=timezone.utc),
    interval_ms: int = 100,
    keys: int = 10,
    sigma: float = 0.5,
) -> DataFrame:
    """One reading (seq, id, event_time, value, publish_time) per row of ``positions``.

    Row ``n`` of the traffic is sent ``n * interval_ms`` after ``start``; its
    key and value depend only on (seed, n).  Each row keeps its own position
    as ``seq``, so repeated positions give repeated readings and a null
    position gives a reading without a time.  No row is shuffled.
    """
    pos = F.col(position_col).cast("long")
    key = F.floor(uniform(pos, seed, 0) * F.lit(keys)).cast("long")
    normal = F.sqrt(F.lit(-2.0) * F.log(uniform(pos, seed, 1))) * F.cos(
        F.lit(2 * math.pi) * uniform(pos, seed, 2)
    )
    start_us = int(start.timestamp() * 1_000_000)
    event_time = F.timestamp_micros(F.lit(start_us) + pos * F.lit(interval_ms * 1000))
    return positions.select(
        pos.alias("seq"),
        key.alias("id"),
        event_time.alias("event_time"),
        (key.cast("double") + F.lit(sigma) * normal).alias("value"),
        event_time.alias("publish_time"),
    )


def generate_readings(
    spark: SparkSession,
    rows: int,
    seed: int = 42,
    start: datetime = datetime(2026, 2, 2, tzinfo=timezone.utc),
    interval_ms: int = 100,
    keys: int = 10,
    sigma: float = 0.5,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` readings (seq, id, event_time, value, publish_time), one per interval."""
    positions = spark.range(0, rows, 1, partitions)
    return readings_at(positions, "id", seed, start, interval_ms, keys, sigma)
