"""Line numbers of files read in ranges, publishers that retry, and streams that count or keep time."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from windowstats.operators import ingest
from windowstats.schemas import READING
from windowstats.sources import sinks
from windowstats.sources.messages import read_landed_lines, read_messages
from windowstats.streaming import clock, jobs

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("split", ["128m", "1000b"])
def test_line_numbers_do_not_depend_on_the_ranges(spark, tmp_path, split):
    texts = {"a": "".join(f"line {i} é\r\n" for i in range(900)), "b": "x\n\n\ny", "c": "only\n", "d": "\n" * 50 + "w" * 5000 + "\nend"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "10")
        lines = read_landed_lines(spark, str(tmp_path))
        assert split == "128m" or lines.select(F.spark_partition_id()).distinct().count() > 4
        rows = lines.collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    found = {(os.path.basename(r["path"]), r["line_no"]): r["value"] for r in rows}
    assert len(found) == len(rows)
    assert found == {(name, i): line for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n"), 1)}


def _readings(spark, ids):
    return spark.createDataFrame([(i, EPOCH + timedelta(seconds=i % 3), i * 0.5, None, None) for i in ids], READING)


def test_publishers_never_repeat_or_renumber(spark, scratch):
    out = f"{scratch}/messages"
    write = lambda ids, batch, publisher: sinks.publish_batch(_readings(spark, ids), batch, out, "test", publisher, 2)
    write(range(0, 10), 0, 0)
    write(range(100, 130), 0, 1)
    first = {r["seq"]: bytes(r["payload"]) for r in read_messages(spark, out).collect()}
    write(range(0, 10), 0, 0)
    write([], 1, 0)
    write(range(10, 15), 2, 0)
    write(range(10, 15), 2, 0)
    found = {r["seq"]: bytes(r["payload"]) for r in read_messages(spark, out).collect()}
    assert first.items() <= found.items() and len(found) == read_messages(spark, out).count() == 45
    assert {r["id"] for r in ingest.parse_messages(read_messages(spark, out), ["id"]).collect()} == {*range(15), *range(100, 130)}


def _stream(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def test_polls_close_windows_and_are_not_counted(spark, scratch):
    at = lambda s: EPOCH + timedelta(seconds=s)
    body = lambda v: f'{{"id": 1, "timestamp": "1970-01-01T00:00:00", "value": {v}}}'.encode()
    message, poll = "arrival_time timestamp, publish_time timestamp, payload binary", "poll_time timestamp"

    def run(messages, polls):
        clock.start_clocked_stats(
            _stream(spark, messages, message, f"{scratch}/m"), _stream(spark, polls, poll, f"{scratch}/p"),
            f"{scratch}/out", f"{scratch}/check", once=True,
        ).awaitTermination()
        return sorted((int(r["window_start"].timestamp()), r["records"], r["mean"]) for r in jobs.read_batches(spark, f"{scratch}/out").collect())

    assert run([(at(1), at(1), body(1)), (at(69), at(9), body(3)), (at(70), at(9), body(90))], []) == [(0, 2, 2.0)]
    assert run([(at(75), at(74), body(5))], [(at(100),)]) == [(0, 2, 2.0)]
    assert run([], [(at(140),)]) == [(0, 2, 2.0), (70, 1, 5.0)]


def test_each_batch_is_counted_once(spark, scratch):
    schema = "seq long, message_id string, publish_time timestamp, payload binary"
    good = b'{"id": 1, "timestamp": "1970-01-01", "value": 1}'
    for n, rows in enumerate([[(0, "0", EPOCH, good), (1, "1", EPOCH, b"{")], [(2, "2", EPOCH + timedelta(days=1), good)]]):
        stream = _stream(spark, rows, schema, f"{scratch}/in")
        jobs.start_counted_ingest(stream, f"{scratch}/out", f"{scratch}/check", once=True).awaitTermination()
    counts = {(r["batch_id"], r["label"]): r["rows"] for r in spark.read.parquet(f"{scratch}/out/metrics").collect()}
    assert counts == {(0, "input"): 2, (0, "valid"): 1, (0, "dead"): 1, (1, "input"): 1, (1, "valid"): 1, (1, "dead"): 0}
    assert {r["seq"] for r in spark.read.parquet(f"{scratch}/out/readings").collect()} == {0, 2}
