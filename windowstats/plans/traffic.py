"""Synthetic publisher traffic shaped like a real message table, for load tests.

A load test should push as many readings as production carries, in the same
arrival positions, without copying production values.  The generator draws
one reading per message row at that row's arrival position, so the traffic
grows with the table, is identical however the table is split, and any
slice of positions can be regenerated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windowstats.operators.generate import readings_at
from windowstats.plans import tables
from windowstats.settings import ensure_job_settings


def generate_readings(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """One seeded reading per messages row: seq, id, event_time, value, publish_time.

    Keys are uniform on 0..9, values Normal(key, 0.5), and row ``seq`` is
    sent ``seq`` times 100 ms after the start of 2026-02-02 UTC.  Only the
    ``seq`` column of the table is read.
    """
    ensure_job_settings(spark)
    positions = spark.read.parquet(tables.table_path(tables_dir, "messages")).select("seq")
    return readings_at(positions, "seq", seed=seed)
