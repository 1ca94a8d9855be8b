"""Value outliers against a brute force on small rows and DuckDB on the odd tables."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from tests.compare import duck, duck_rows, same_rows, spark_rows
from windowstats.operators import quality
from windowstats.plans import archive

DAY = 86_400 * 1_000_000


def _brute_force(rows, z_limit=4.0):
    groups = defaultdict(list)
    for key, micros, value in rows:
        if micros is not None and value is not None and math.isfinite(value):
            groups[(key, micros - micros % DAY)].append((micros, value))
    found = []
    for (key, start), members in groups.items():
        values = [v for _, v in members]
        if len(values) < 2:
            continue
        mean, sd = statistics.fmean(values), statistics.stdev(values)
        if sd <= 0:
            continue
        for micros, value in members:
            z = (value - mean) / sd
            if abs(z) > z_limit:
                found.append((key, start, micros, value, round(z, 9)))
    return sorted(found)


def _run(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, us bigint, value double").select(
        "id", F.timestamp_micros("us").alias("event_time"), "value"
    )
    out = quality.value_outliers(df).select(
        "id", F.unix_micros("period_start"), F.unix_micros("event_time"), "value", F.round("z", 9)
    )
    return sorted(tuple(r) for r in out.collect())


def test_small_rows_match_brute_force(spark):
    rng = random.Random(3)
    # Made up for the test: a busy key 7 with planted spikes, quiet keys, and
    # odd rows (NaN, infinities, nulls, a constant group, a single reading,
    # times before 1970 and on a day edge).
    rows = [(7, rng.randrange(3 * DAY), rng.gauss(7.0, 0.5)) for _ in range(3_000)]
    rows += [(7, DAY + 5, 40.0), (7, 2 * DAY + 9, -30.0), (7, DAY - 1, 25.0)]
    rows += [(k, rng.randrange(-DAY, DAY), rng.gauss(k, 0.5)) for k in range(5) for _ in range(40)]
    rows += [(1, -5, 90.0), (2, 10, float("nan")), (2, 11, float("inf")), (2, 12, float("-inf"))]
    rows += [(3, None, 500.0), (4, 7, None)]
    rows += [(8, 100, 1.0), (8, 200, 1.0), (8, 300, 1.0), (9, 50, 1e9)]
    assert _run(spark, rows) == _brute_force(rows)


def test_odd_tables_match_sql(spark, data_dir):
    odd = f"{data_dir}/odd"
    got = spark_rows(archive.archive_value_outliers(spark, odd))
    expected = duck_rows(duck(odd), archive.ARCHIVE_VALUE_OUTLIERS_SQL)
    assert expected and same_rows(got, expected)
