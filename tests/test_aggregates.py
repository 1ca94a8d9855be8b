"""Windowed aggregates and text reports on small readings built by the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from windowstats.functions import formatting
from windowstats.operators import aggregate
from windowstats.plans import summaries

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SCHEMA = "seq long, id long, event_time timestamp, value double, publish_time timestamp"


def _at(seconds: float) -> datetime:
    return EPOCH + timedelta(microseconds=round(seconds * 1_000_000))


def _readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


# Odd rows on purpose: NaN, both infinities, an exact repeat, times before 1970
# and on window boundaries, and a payload time far from its publish time.
ROWS = [
    (0, 1, _at(1), 1.0, _at(1.5)),
    (1, 1, _at(9.999999), 3.0, _at(9.999999)),
    (2, 1, _at(9.999999), 3.0, _at(9.999999)),
    (3, 2, _at(5), float("nan"), _at(5)),
    (4, 2, _at(6), 2.0, _at(6)),
    (5, 3, _at(10), float("inf"), _at(10)),
    (6, 3, _at(11), float("-inf"), _at(12)),
    (7, 4, _at(-0.000001), -2.5, _at(-0.000001)),
    (8, 5, _at(12), float("inf"), _at(13)),
    (9, 5, _at(-86400 * 365), 7.0, _at(14)),
]


def _expected(rows, clock):
    groups = defaultdict(list)
    for seq, id_, et, value, pt in rows:
        t = pt if clock == "publish_time" else et
        micros = (t - EPOCH) // timedelta(microseconds=1)
        start = micros - micros % 10_000_000
        groups[(start, id_)].append((seq, et, value))
    out = {}
    for key, items in groups.items():
        values = [v for _, _, v in items]
        mean = sum(values) / len(values) if not any(math.isnan(v) for v in values) else math.nan
        if math.inf in values and -math.inf in values:
            mean = math.nan
        out[key] = (min(e for _, e, _ in items), max(e for _, e, _ in items), len(items), mean)
    return out


def _same_mean(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b or abs(a - b) <= 1e-12 * max(1.0, abs(b))


def _collect(df):
    rows = df.select(F.unix_micros("window_start").alias("ws"), "id", "first_ts", "last_ts", "records", "mean").collect()
    return {(r.ws, r.id): (r.first_ts.replace(tzinfo=timezone.utc), r.last_ts.replace(tzinfo=timezone.utc), r.records, r.mean) for r in rows}


def test_group_summary_on_both_clocks(spark):
    readings = _readings(spark, ROWS)
    for clock in ("publish_time", "event_time"):
        got = _collect(aggregate.group_summary(readings, time_col=clock))
        exp = _expected(ROWS, clock)
        assert got.keys() == exp.keys()
        for key, (first, last, n, mean) in exp.items():
            g = got[key]
            assert (g[0], g[1], g[2]) == (first, last, n)
            assert _same_mean(g[3], mean)


def test_window_bounds_before_and_after_epoch(spark):
    got = _collect(aggregate.group_summary(_readings(spark, ROWS), time_col="event_time"))
    assert (-10_000_000, 4) in got
    assert (0, 1) in got and got[(0, 1)][2] == 3
    assert (10_000_000, 3) in got


def test_summary_does_not_depend_on_partitioning(spark):
    readings = _readings(spark, ROWS * 20)
    base = _collect(aggregate.group_summary(readings, exact_scale=9))
    for n in (1, 3, 7):
        again = _collect(aggregate.group_summary(readings.repartition(n), exact_scale=9))
        assert again.keys() == base.keys()
        for key in base:
            assert again[key][:3] == base[key][:3]
            assert _same_mean(again[key][3], base[key][3]) and (
                math.isnan(base[key][3]) or again[key][3] == base[key][3]
            )


def test_exact_mean_is_the_decimal_sum(spark):
    values = [0.1, 0.2, 0.3, 1e-7, 123456.789]
    rows = [(i, 1, _at(1), v, _at(1)) for i, v in enumerate(values)]
    got = aggregate.group_summary(_readings(spark, rows), exact_scale=6).collect()[0]
    exact = float(sum(Decimal(str(v)).quantize(Decimal("0.000001")) for v in values)) / len(values)
    assert got.mean == exact


def test_counts_and_summaries_agree(spark):
    readings = _readings(spark, ROWS)
    counts = {r.window_start: r.elements for r in aggregate.window_counts(readings).collect()}
    sums = defaultdict(int)
    for r in aggregate.group_counts(readings).collect():
        sums[r.window_start] += r.records
    assert counts == dict(sums)


def test_first_last_by_arrival(spark):
    rows = [(10, 1, _at(5), 1.0, _at(1)), (3, 1, _at(8), 2.0, _at(2)), (7, 1, _at(2), 3.0, _at(3))]
    r = aggregate.group_first_last(_readings(spark, rows), order_by="seq").collect()[0]
    assert (r.first_ts, r.last_ts) == (_at(8).replace(tzinfo=None), _at(5).replace(tzinfo=None))
    r = aggregate.group_first_last(_readings(spark, rows)).collect()[0]
    assert (r.first_ts, r.last_ts) == (_at(2).replace(tzinfo=None), _at(8).replace(tzinfo=None))


def test_group_readings_sorted_with_nan_last(spark):
    rows = [(0, 1, _at(2), float("nan"), _at(1)), (1, 1, _at(2), 5.0, _at(1)), (2, 1, _at(1), 9.0, _at(1)),
            (3, 1, _at(1), 9.0, _at(1))]
    r = aggregate.group_readings(_readings(spark, rows)).collect()[0]
    values = [x.value for x in r.readings]
    assert values[:3] == [9.0, 9.0, 5.0] and math.isnan(values[3])


# A documented sample window of ten sensors: id, first and last second past
# 15:48, record count and mean as printed in the group report.
SAMPLE = [
    (0, 30.494083, 39.022577, 10, 0.198),
    (1, 31.657540, 39.256653, 13, 0.985),
    (2, 30.958822, 39.605393, 8, 2.349),
    (3, 30.728942, 38.788574, 6, 2.992),
    (4, 30.029664, 39.959394, 5, 3.705),
    (5, 31.307512, 39.841404, 9, 4.951),
    (6, 30.265256, 39.490204, 7, 6.298),
    (7, 30.147990, 39.722105, 11, 6.761),
    (8, 30.381859, 38.555057, 6, 7.960),
    (9, 30.611088, 37.971975, 11, 9.088),
]


def test_sample_window_report(spark):
    base = datetime(2025, 4, 15, 15, 48, tzinfo=timezone.utc)
    rows, seq = [], 0
    for id_, first, last, n, mean in SAMPLE:
        for k in range(n):
            secs = first + (last - first) * k / (n - 1)
            t = base + timedelta(microseconds=round(secs * 1_000_000))
            rows.append((seq, id_, t, mean, t))
            seq += 1
    readings = _readings(spark, rows)
    counts = aggregate.window_counts(readings)
    label = formatting.window_label(F.col("window_start"), F.col("window_end"))
    line = counts.select(formatting.count_line(label, F.col("elements")).alias("l")).collect()[0].l
    assert line == "Window [2025-04-15 15:48:30.000000 - 2025-04-15 15:48:40.000000] has 86 elements"
    summary = aggregate.group_summary(readings)
    lines = {
        r.id: r.line
        for r in summary.select(
            "id", formatting.group_line(F.col("first_ts"), F.col("last_ts"), F.col("id"), F.col("records"), F.col("mean")).alias("line")
        ).collect()
    }
    assert lines[0] == ">Group [2025-04-15 15:48:30.494083 - 2025-04-15 15:48:39.022577] id: 0 records: 10 mean: +0.198"
    assert lines[2] == ">Group [2025-04-15 15:48:30.958822 - 2025-04-15 15:48:39.605393] id: 2 records: 08 mean: +2.349"
    assert len(formatting.RULE) == 80 and set(formatting.RULE) == {"-"}


def test_report_edge_formats(spark):
    rows = [(float("nan"), 5), (float("inf"), 130), (float("-inf"), 1), (-1.25, 7)]
    df = spark.createDataFrame(rows, "mean double, records long").select(
        formatting.signed_mean(F.col("mean")).alias("m"), F.format_string("%02d", F.col("records")).alias("r")
    )
    assert [(r.m, r.r) for r in df.collect()] == [("+nan", "05"), ("+inf", "130"), ("-inf", "01"), ("-1.250", "07")]
    whole = spark.createDataFrame([(_at(3600),)], "t timestamp").select(formatting.element_line(F.lit("L"), F.col("t"), F.lit(7)).alias("x"))
    assert whole.collect()[0].x == "[L] 1970-01-01 01:00:00 -- 7"
    assert spark.range(1).select(formatting.window_label(F.lit(None).cast("timestamp"), F.lit(None).cast("timestamp")).alias("l")).collect()[0].l == "GlobalWindow"


def test_no_value_leaves_an_exact_mean(spark):
    means = spark.createDataFrame([(1, 1e23), (1, 1.0), (2, 0.5), (2, 1.0)], "id int, value double")
    found = means.groupBy("id").agg(aggregate.mean_value(exact_scale=6).alias("mean")).collect()
    assert {r["id"]: r["mean"] for r in found} == {1: 5e22, 2: 0.75}


def test_means_are_the_same_for_any_partitioning_and_order(spark):
    values = [0.1, 0.2, 0.7, 1e23, 1e-30, -3.3e7, 12345.678, 1e-7, -1e23, 5e-324, 1.7e308]
    rows = [(i, i % 3, _at(i % 7), values[i * 7 % 6] if i % 3 else values[i % 11], _at(1)) for i in range(600)]
    found = set()
    for parts, order in ((1, F.asc), (7, F.asc), (7, F.desc), (3, F.desc)):
        shuffled = _readings(spark, rows).repartition(parts, "seq").sortWithinPartitions(order("seq"))
        found.add(tuple(sorted((r.id, r.mean) for r in aggregate.group_summary(shuffled).collect())))
    assert len(found) == 1


def test_means_of_very_large_small_and_infinite_values(spark):
    groups = {
        1: ([1e23, 1.0], 5e22), 2: ([1e-30, 1e-30, 4e-30], 2e-30), 3: ([math.inf, 1.0], math.inf),
        4: ([-math.inf, 1e23], -math.inf), 5: ([1.7e308, 1.7e308], 1.7e308), 6: ([0.1, 0.2, 0.3], 0.2),
        7: ([0.0, -0.0], 0.0), 8: ([1e23, -1e23, 3.0], 1.0),
    }
    rows = [(0, k, _at(1), v, _at(1)) for k, (values, _) in groups.items() for v in values]
    rows += [(0, 9, _at(1), math.nan, _at(1)), (0, 9, _at(1), 1.0, _at(1)), (0, 10, _at(1), None, _at(1))]
    got = {r.id: r.mean for r in aggregate.group_means(_readings(spark, rows)).collect()}
    assert math.isnan(got.pop(9)) and got.pop(10) is None
    for key, mean in got.items():
        assert mean == groups[key][1] or math.isclose(mean, groups[key][1], rel_tol=1e-15)


def test_arrival_order_holds_across_magnitudes(spark):
    rows = [(5, 1, _at(3), 1e9, _at(1)), (2, 1, _at(9), 1.0, _at(1)), (8, 1, _at(4), 2.0, _at(1))]
    r = aggregate.group_summary(_readings(spark, rows), order_by="seq").collect()[0]
    assert (r.first_ts, r.last_ts, r.records) == (_at(9).replace(tzinfo=None), _at(4).replace(tzinfo=None), 3)


def test_readings_without_publish_time_count_at_their_own_time(spark):
    rows = [(0, 1, _at(3), 1.0, None), (1, 1, _at(25), 3.0, _at(4))]
    assert [r.records for r in aggregate.group_summary(_readings(spark, rows)).collect()] == [2]
    assert [r.elements for r in aggregate.window_counts(_readings(spark, rows)).collect()] == [2]


def test_reconciliation_finds_what_differs(spark):
    readings = _readings(spark, ROWS)
    counts, summary = aggregate.window_counts(readings), aggregate.group_summary(readings)
    assert all(r.agree for r in summaries.reconcile(counts, summary).collect())
    missing = summaries.reconcile(counts, summary.where("id <> 1")).where("NOT agree").collect()
    assert [(r.elements, r.group_records) for r in missing] == [(5, 2)]


def test_means_round_by_their_exact_value(spark):
    rng = random.Random(1)
    values = [1.0005, -1.0005, 2.0015, 0.0005, 1e-9, 0.9996, -0.0001, 123456.7895, 5e11 + 0.0004, 1e15, 3.0, 0.0, -0.0]
    values += [rng.randrange(10**7) / 2000 for _ in range(3000)] + [rng.gauss(0, 1e5) for _ in range(3000)]
    values = [v for v in values if Fraction(v) * 2000 % 2 != 1]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", formatting.signed_mean(F.col("v")).alias("text"))
    assert [r["text"] for r in df.collect() if r["text"] != f"{r['v']:+.3f}"] == []
