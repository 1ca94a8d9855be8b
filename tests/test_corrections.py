"""Jobs that correct, repair and merge what earlier jobs stored."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from windowstats.operators import aggregate, ingest
from windowstats.operators.repair import Repairs, repair
from windowstats.plans import archive, jobs, monitoring, tables
from windowstats.streaming.live_tables import read_summaries

TIME = '"timestamp": "2026-02-02T00:00:01"'


def _dead(spark, payloads):
    rows = [(i, str(i), None, p.encode(), "KeyError") for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "seq long, message_id string, publish_time timestamp, payload binary, exception_type string")


@pytest.mark.parametrize("payload, expected", [
    ('{"sensor": 5, %s, "val": 1.5}' % TIME, (5, 1769990401, 1.5)),
    ('{"sensor": 5, "id": null, %s, "value": 1.5}' % TIME, None),
    ('{"Sensor": 5, %s, "value": 1.5}' % TIME, None),
    ('{"id": 5, "timestamp": 1769990402, "val": NaN}', (5, 1769990402, "nan")),
    ('{"id": "7", "timestamp": -1, "value": "2e3"}', (7, -1, 2000.0)),
    ('{"id": 5, "timestamp": 1.5, "value": 1}', None),
    ('{"id": 5, "timestamp": 1e9, "value": 1}', None),
    ('{"id": 5, "timestamp": 253402300800, "value": 1}', None),
    ('{"id": 5, "timestamp": -62135596800, "value": 1}', (5, -62135596800, 1.0)),
    ('{"sensor": 1, "sensor": 2, "timestamp": 5, "timestamp": 6, "value": 3}', (2, 6, 3.0)),
    ('[{"sensor": 5, %s, "val": 1.5}]' % TIME, None),
    ('{"sensor": 5', None),
    ('{"id": 5, %s, "val": [1]}' % TIME, None),
])
def test_repairs(spark, payload, expected):
    found = repair(_dead(spark, [payload])).select("id", F.unix_seconds("event_time"), "value", "exception_type").collect()
    if expected is None:
        assert found == []
    else:
        assert repr(tuple(found[0])) == repr((*expected[:2], float(expected[2]), "KeyError"))


def test_repairs_are_parameters(spark):
    dead = _dead(spark, ['{"device": 5, "timestamp": 9, "value": 1}', '{"device": 5, %s, "value": 1}' % TIME])
    assert [r["seq"] for r in repair(dead, Repairs({"id": "device"}, epoch_seconds=False)).collect()] == [1]


def test_replay_moves_each_message_once(spark, sf01, scratch):
    first = jobs.replay_dead_letters(spark, sf01, f"{scratch}/out").collect()
    again = jobs.replay(spark, f"{scratch}/out").collect()
    assert first and sorted(r["seq"] for r in again) == sorted(r["seq"] for r in first)
    seqs = [r["seq"] for name in ("readings", "quarantine") for r in spark.read.parquet(f"{scratch}/out/{name}").select("seq").collect()]
    assert sorted(seqs) == sorted(r["seq"] for r in tables.messages(spark, sf01).select("seq").collect())


def test_corrected_windows_equal_a_summary_of_all_readings(spark, sf01, scratch):
    changes = jobs.correct_late_windows(spark, sf01, f"{scratch}/t").collect()
    everything = aggregate.group_summary(ingest.parse_messages(tables.messages(spark, sf01)))
    late = monitoring.late_row_audit(spark, sf01)
    assert sum(r["late"] for r in changes) == late.count()
    assert all(r["records_after"] == r["records_before"] + r["late"] for r in changes)
    assert all((r["mean_before"] is None) == (r["records_before"] == 0) for r in changes)
    whole = read_summaries(spark, f"{scratch}/t")
    assert whole.exceptAll(everything).count() == 0 == everything.exceptAll(whole).count()
    again = jobs.correct_late_windows(spark, sf01, f"{scratch}/t").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, changes))


def test_rollups_equal_summaries_of_the_readings(spark, sf01):
    found = archive.rollup_window_stats(spark, sf01)
    for seconds in archive.ROLLUP_SIZES:
        direct = aggregate.group_summary(tables.readings(spark, sf01), "event_time", f"{seconds} seconds")
        rolled = found.where(F.col("size_s") == seconds).drop("size_s")
        assert rolled.exceptAll(direct).count() == 0 == direct.exceptAll(rolled).count()


def test_completeness_by_hand(spark, tmp_path):
    at = lambda s: datetime.fromtimestamp(s, timezone.utc)
    body = json.dumps({"id": 1, "timestamp": "1970-01-01", "value": 1}).encode()
    sent, arrived = [1, 2, 11, 12], {0: 3, 1: 70, 2: 19}
    spark.createDataFrame([(i, str(i), at(s), body) for i, s in enumerate(sent)], "seq long, message_id string, publish_time timestamp, payload binary").write.parquet(f"{tmp_path}/messages.parquet")
    spark.createDataFrame([(i, at(s)) for i, s in arrived.items()], "seq long, arrival_time timestamp").write.parquet(f"{tmp_path}/arrivals.parquet")
    found = {r["wait_s"]: (r["readings"], r["in_time"], r["windows"], r["complete"]) for r in monitoring.window_completeness(spark, str(tmp_path)).collect()}
    assert found == {w: (4, 3, 2, 1) if w < 600 else (4, 4, 2, 2) for w in monitoring.WAITS}
