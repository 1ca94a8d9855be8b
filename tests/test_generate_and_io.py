"""Synthetic traffic, message encoding round trips and landed-file reading."""

from __future__ import annotations

import math
import os
import shutil
import time
from pathlib import Path

from pyspark.sql import functions as F

from windowstats.operators import ingest
from windowstats.operators.generate import generate_readings, readings_at
from windowstats.plans import traffic
from windowstats.sources.messages import lines_as_messages, read_landed_lines, read_message_stream, read_messages
from windowstats.sources.sinks import write_messages


def test_generated_keys_and_moments(spark):
    df = generate_readings(spark, 200_000, seed=7)
    stats = df.select(
        F.min("id").alias("lo"), F.max("id").alias("hi"),
        F.avg(F.col("value") - F.col("id")).alias("mean"),
        F.stddev(F.col("value") - F.col("id")).alias("sd"),
        F.countDistinct("id").alias("keys"),
    ).collect()[0]
    assert (stats.lo, stats.hi, stats.keys) == (0, 9, 10)
    assert abs(stats.mean) < 0.01 and abs(stats.sd - 0.5) < 0.01


def test_generation_does_not_depend_on_partitioning(spark):
    a = generate_readings(spark, 5000, seed=3, partitions=1).collect()
    b = generate_readings(spark, 5000, seed=3, partitions=13).orderBy("seq").collect()
    assert a == b


def test_positions_give_the_same_traffic_as_a_range(spark):
    expected = {r.seq: r for r in generate_readings(spark, 300, seed=5).collect()}
    # Positions out of order, split over many partitions, with a repeat and a null.
    positions = spark.createDataFrame([(n,) for n in reversed(range(300))] + [(17,), (None,)], "seq long")
    got = readings_at(positions.repartition(7), "seq", seed=5).collect()
    assert len(got) == 302
    for row in got:
        if row.seq is None:
            assert row.event_time is None and row.publish_time is None
        else:
            assert row == expected[row.seq]
    assert sum(1 for row in got if row.seq == 17) == 2


def test_traffic_has_one_reading_per_message_row(spark, sf01):
    messages = spark.read.parquet(f"{sf01}/messages.parquet")
    readings = traffic.generate_readings(spark, sf01, seed=9)
    assert readings.columns == ["seq", "id", "event_time", "value", "publish_time"]
    assert readings.count() == messages.count()
    assert readings.select("seq").exceptAll(messages.select("seq")).count() == 0
    assert messages.select("seq").exceptAll(readings.select("seq")).count() == 0
    stats = readings.select(
        F.min("id").alias("lo"), F.max("id").alias("hi"),
        F.avg(F.col("value") - F.col("id")).alias("mean"),
        F.stddev(F.col("value") - F.col("id")).alias("sd"),
        F.count_if(F.col("event_time") != F.col("publish_time")).alias("apart"),
    ).collect()[0]
    assert (stats.lo, stats.hi, stats.apart) == (0, 9, 0)
    assert abs(stats.mean) < 0.02 and abs(stats.sd - 0.5) < 0.02
    # Same table, same seed: the same traffic row for row.
    again = traffic.generate_readings(spark, sf01, seed=9)
    assert again.exceptAll(readings).count() == 0


def test_generated_readings_survive_write_and_parse(spark, scratch):
    readings = generate_readings(spark, 3000, seed=11)
    write_messages(readings, f"{scratch}/messages", origin="generator")
    back = ingest.parse_messages(read_messages(spark, f"{scratch}/messages"), ["id", "event_time", "value"])
    assert back.exceptAll(readings.select("id", "event_time", "value")).count() == 0
    assert back.count() == 3000
    origins = read_messages(spark, f"{scratch}/messages").select(F.col("attributes")["origin"].alias("o")).distinct().collect()
    assert [r.o for r in origins] == ["generator"]


def test_non_finite_values_round_trip(spark, scratch):
    rows = [(1, 1, None, float("nan"), None), (2, 2, None, float("inf"), None), (3, 3, None, -0.0, None)]
    df = spark.createDataFrame(rows, "seq long, id long, event_time timestamp, value double, publish_time timestamp")
    df = df.withColumn("event_time", F.timestamp_micros(F.col("seq") * 1000))
    write_messages(df, f"{scratch}/m", origin="t")
    back = {r.id: r.value for r in ingest.parse_messages(read_messages(spark, f"{scratch}/m")).collect()}
    assert math.isnan(back[1]) and back[2] == math.inf and back[3] == 0.0


def test_landed_files_keep_blank_lines_and_carriage_returns(spark, scratch):
    # Made-up landed file: a valid line, a blank line, a line ending in CR and a cut-off last line.
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    lines = ['{"id":1,"timestamp":"2024-01-01T00:00:01","value":1}', "", '{"id":2,"timestamp":"2024-01-01","value":2}\r', '{"id":3,"time']
    with open(f"{folder}/a.jsonl", "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    got = read_landed_lines(spark, folder).orderBy("line_no").collect()
    assert [r.value for r in got] == lines
    assert [r.line_no for r in got] == [1, 2, 3, 4]
    classes = [
        r.exception_type
        for r in ingest.classify_payloads(lines_as_messages(read_landed_lines(spark, folder)), ["line_no", "exception_type"])
        .orderBy("line_no")
        .collect()
    ]
    assert classes == [None, "JSONDecodeError", None, "JSONDecodeError"]


def test_streams_read_files_of_any_age(spark, sf01, scratch):
    old, new = f"{scratch}/in/old.parquet", f"{scratch}/in/new.parquet"
    Path(f"{scratch}/in").mkdir()
    for path in (old, new):
        part = next(Path(f"{sf01}/messages.parquet").glob("*.parquet")) if Path(f"{sf01}/messages.parquet").is_dir() else f"{sf01}/messages.parquet"
        shutil.copyfile(part, path)
    month = 30 * 86400
    os.utime(old, (time.time() - month, time.time() - month))
    stream = read_message_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start(f"{scratch}/out")
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 2 * spark.read.parquet(new).count()
