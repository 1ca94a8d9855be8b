"""Jobs over the sf0.01 tables: SQL statements, laws between jobs, brute-force checks."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import duck, duck_rows, same_rows, spark_rows
from windowstats.operators import aggregate, ingest
from windowstats.plans import archive, jobs, monitoring, summaries, tables, validation


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize(
    "job,sql",
    [
        (archive.archive_window_stats, archive.ARCHIVE_WINDOW_STATS_SQL),
        (archive.archive_daily_summary, archive.ARCHIVE_DAILY_SUMMARY_SQL),
        (archive.archive_sensor_gaps, archive.ARCHIVE_SENSOR_GAPS_SQL),
        (archive.archive_value_outliers, archive.ARCHIVE_VALUE_OUTLIERS_SQL),
        (archive.message_roundtrip, archive.MESSAGE_ROUNDTRIP_SQL),
        (monitoring.redelivery_audit, monitoring.REDELIVERY_AUDIT_SQL),
        (validation.batch_scan_messages, validation.BATCH_SCAN_MESSAGES_SQL),
    ],
)
def test_job_matches_its_sql(spark, sf01, con, job, sql):
    got = spark_rows(job(spark, sf01))
    assert same_rows(got, duck_rows(con, sql))


def test_reconciliation_agrees_everywhere(spark, sf01):
    rec = summaries.window_reconciliation(spark, sf01)
    assert rec.where(~F.col("agree")).count() == 0
    assert rec.count() == summaries.window_counts(spark, sf01).count()


def test_dedup_summarises_first_deliveries(spark, sf01):
    first = Window.partitionBy("message_id").orderBy("seq")
    messages = tables.messages(spark, sf01).withColumn("nth", F.row_number().over(first)).where("nth = 1").drop("nth")
    expected = aggregate.group_summary(ingest.parse_messages(messages), size="10 seconds")
    assert same_rows(spark_rows(summaries.dedup_group_summary(spark, sf01)), spark_rows(expected))


def test_second_export_adds_to_the_first(spark, sf01):
    exports = archive.append_exports(spark, sf01).cache()
    readings = tables.readings(spark, sf01)
    export = F.when(F.col("publish_time").isNull(), 2).otherwise(1).alias("export")
    expected = readings.select(export, F.coalesce("publish_time", "event_time").alias("publish_time"), "id", "event_time", "value")
    assert same_rows(spark_rows(exports.drop("seq", "message_id", "origin")), spark_rows(expected))
    n = readings.count()
    assert exports.select("seq").distinct().count() == exports.select("message_id").distinct().count() == n
    last, first = exports.agg(F.max(F.when(F.col("export") == 1, F.col("seq"))), F.min(F.when(F.col("export") == 2, F.col("seq")))).first()
    assert last < first
    exports.unpersist()


def test_ingest_writes_every_message_once_and_reruns_cleanly(spark, sf01, scratch):
    total = tables.messages(spark, sf01).count()
    for _ in range(2):
        readings = jobs.ingest_messages(spark, sf01, scratch)
        dead = spark.read.parquet(f"{scratch}/dead_letters")
        assert readings.count() + dead.count() == total
        assert readings.select("seq").union(dead.select("seq")).distinct().count() == total


def test_backfill_counts_equal_group_records(spark, sf01, scratch):
    summary = jobs.backfill_window_stats(spark, sf01, scratch)
    counts = spark.read.parquet(f"{scratch}/window_counts")
    direct = summaries.window_counts(spark, sf01)
    assert counts.exceptAll(direct).count() == 0 and direct.exceptAll(counts).count() == 0
    assert summary.count() == summaries.group_summary(spark, sf01).count()


def test_taps_add_up(spark, sf01, scratch):
    rows = {r.label: r.rows for r in jobs.tap_metrics(spark, sf01, scratch).collect()}
    assert rows["valid"] + rows["dead"] == rows["input"] == tables.messages(spark, sf01).count()


def test_late_row_audit_matches_brute_force(spark, sf01):
    readings = validation.parse_messages(spark, sf01).select("seq", F.unix_micros("publish_time").alias("p")).collect()
    expected, mark = {}, None
    for r in sorted(readings, key=lambda r: r.seq):
        end = r.p - r.p % 10_000_000 + 10_000_000
        if mark is not None and end <= mark:
            expected[r.seq] = (mark, mark - r.p)
        mark = r.p if mark is None else max(mark, r.p)
    got = {
        r.seq: (r.w, r.behind)
        for r in monitoring.late_row_audit(spark, sf01).select("seq", F.unix_micros("watermark").alias("w"), "behind").collect()
    }
    assert got == expected


def test_quantiles_within_rank_error(spark, sf01):
    rows = tables.readings(spark, sf01).select(F.unix_micros("event_time").alias("t"), "id", "value").collect()
    groups = defaultdict(list)
    for r in rows:
        if not math.isnan(r.value):
            groups[(r.t - r.t % 86_400_000_000, r.id)].append(r.value)
    got = archive.approx_value_quantiles(spark, sf01).select(F.unix_micros("day_start").alias("d"), "id", "values", "p05", "p50", "p95").collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.d, r.id)])
        n = len(values)
        assert r.values == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_distinct_sensors_within_five_percent(spark, sf01):
    readings = validation.parse_messages(spark, sf01).select(F.unix_micros("publish_time").alias("p"), "id").collect()
    exact = defaultdict(set)
    for r in readings:
        exact[r.p - r.p % 3_600_000_000].add(r.id)
    for r in monitoring.approx_distinct_sensors(spark, sf01).select(F.unix_micros("hour_start").alias("h"), "sensors").collect():
        n = len(exact[r.h])
        assert abs(r.sensors - n) <= 0.05 * n
        if n < 100:
            assert r.sensors == n


def test_encoded_readings_parse_back_unchanged(spark, sf01):
    from windowstats.operators import ingest

    encoded = archive.encode_readings(spark, sf01).withColumn("seq", F.monotonically_increasing_id())
    parsed = ingest.classify_payloads(
        encoded.withColumnRenamed("id", "in_id").withColumnRenamed("event_time", "in_time").withColumnRenamed("value", "in_value"),
        ["in_id", "in_time", "in_value", "id", "event_time", "value", "exception_type"],
    )
    bad = parsed.where(
        F.col("exception_type").isNotNull()
        | (F.col("id") != F.col("in_id"))
        | (F.col("event_time") != F.col("in_time"))
        | ~((F.col("value") == F.col("in_value")) | (F.isnan("value") & F.isnan("in_value")))
    )
    assert bad.count() == 0
