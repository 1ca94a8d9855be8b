"""Operational reports on the message stream: error rates, duplication, clocks.

Each function takes the session and the folder holding the input tables and
returns the result as a DataFrame.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windowstats.operators import ingest
from windowstats.operators.lateness import with_lateness
from windowstats.operators.windows import tumbling_window, window_start_of
from windowstats.plans import tables
from windowstats.settings import checkpointed

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
WINDOW = 10 * SECOND
#: Seconds a window may wait for stragglers, as window_completeness compares them.
WAITS = (0, 1, 10, 60, 600, 3_600, 21_600)

# percentile_approx accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


# The result of redelivery_audit stated in SQL for DuckDB over the messages table.
REDELIVERY_AUDIT_SQL = """
SELECT message_id, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
       min(publish_time) AS publish_time, count(DISTINCT payload) = 1 AS same_payload,
       max(delivery_attempt) AS max_attempt
FROM messages
GROUP BY message_id
HAVING count(*) >= 2
"""


def dead_letter_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly dead letters per error class and their share of that hour's messages."""
    classified = ingest.classify_payloads(tables.messages(spark, tables_dir), ["publish_time", "exception_type"])
    per_class = classified.groupBy(
        window_start_of("publish_time", HOUR).alias("hour_start"), "exception_type"
    ).agg(F.count(F.lit(1)).alias("dead"))
    # At most one row per error class and hour reaches this window.
    hourly = per_class.withColumn("messages", F.sum("dead").over(Window.partitionBy("hour_start")))
    return hourly.where(F.col("exception_type").isNotNull()).select(
        "hour_start",
        "exception_type",
        "dead",
        "messages",
        (F.col("dead") / F.col("messages")).alias("share"),
    )


def redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker messages delivered more than once, with a summary of their deliveries.

    Payload equality is decided on 240 bits of the payload's SHA-256, held as
    four numbers: the shuffle carries no payload bytes, the aggregation keeps
    fixed-width state, and nobody can make two payloads that agree.
    """
    messages = tables.messages(spark, tables_dir)
    digest = F.sha2("payload", 256)
    parts = [F.coalesce(F.conv(digest.substr(at, 15), 16, 10).cast("long"), F.lit(-1)) for at in (1, 16, 31, 46)]
    same_payload = reduce(and_, (F.min(part) == F.max(part) for part in parts))
    grouped = messages.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("publish_time").alias("publish_time"),
        same_payload.alias("same_payload"),
        F.max("delivery_attempt").alias("max_attempt"),
    )
    return grouped.where(F.col("deliveries") >= 2)


def clock_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: how often publish time and payload time fall in different 10 s windows."""
    readings = ingest.parse_messages(tables.messages(spark, tables_dir), ["publish_time", "event_time"])
    p = F.unix_micros("publish_time")
    e = F.unix_micros("event_time")
    moved = (p - F.pmod(p, F.lit(WINDOW))) != (e - F.pmod(e, F.lit(WINDOW)))
    return readings.groupBy(window_start_of("publish_time", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(moved).alias("moved"),
        F.count_if(F.col("event_time") > F.col("publish_time")).alias("ahead"),
        (F.max(p - e) / F.lit(float(SECOND))).alias("max_lag_s"),
    )


def gateway_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publishing gateway and minute: messages, valid readings and dead letters."""
    classified = ingest.classify_payloads(
        tables.messages(spark, tables_dir), ["publish_time", "attributes", "exception_type"]
    )
    valid = F.col("exception_type").isNull()
    return classified.groupBy(
        F.try_element_at("attributes", F.lit("origin")).alias("origin"),
        window_start_of("publish_time", MINUTE).alias("minute_start"),
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("dead"),
    )


def publish_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly 50th, 95th and 99th percentile of publish time minus payload time."""
    readings = ingest.parse_messages(tables.messages(spark, tables_dir), ["publish_time", "event_time"])
    lag = (F.unix_micros("publish_time") - F.unix_micros("event_time")) / F.lit(float(SECOND))
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        readings.groupBy(window_start_of("publish_time", HOUR).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("hour_start", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: reading count and number of distinct sensors.

    Counted exactly in two aggregation stages, first by (hour, id) and then by
    hour.  Each map task ships one row per sensor-hour it saw, which at
    per-hour cardinalities is less than a HyperLogLog sketch per hour and
    task, and a hot sensor is still a single row.  The result is exact, so it
    also meets any error bound an estimate would have to meet.
    """
    readings = ingest.parse_messages(tables.messages(spark, tables_dir), ["publish_time", "id"])
    per_sensor = readings.groupBy(window_start_of("publish_time", HOUR).alias("hour_start"), "id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_sensor.groupBy("hour_start").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("sensors"),
    )


def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings a zero-lateness stream on publish time would drop as late.

    The watermark of a reading is the largest publish time among readings that
    arrived before it (smaller seq).  A reading is late when its 10-second
    window ends at or before that watermark.
    """
    readings = ingest.parse_messages(tables.messages(spark, tables_dir), ["seq", "message_id", "id", "publish_time"])
    # The prefix scan reads its input more than once; parse the payloads once.
    readings = checkpointed(readings)
    behind = F.greatest(F.lit(0).cast("long"), F.unix_micros("watermark") - F.unix_micros("publish_time"))
    return (
        with_lateness(readings)
        .where("late")
        .select("seq", "message_id", "id", "publish_time", "window_end", "watermark", behind.alias("behind"))
    )


def window_completeness(spark: SparkSession, tables_dir: str, waits: tuple[int, ...] = WAITS) -> DataFrame:
    """How complete 10-second windows are after waiting for stragglers, per wait in seconds.

    A reading arrives when the delivery log says, or at its publish time where the
    log lacks it, and is in time if that is before its window's end plus the wait.
    """
    readings = ingest.parse_messages(tables.messages(spark, tables_dir), ["seq", "publish_time"])
    log = tables.table(spark, tables_dir, "arrivals").groupBy("seq").agg(F.min("arrival_time").alias("arrival_time"))
    delay = F.unix_micros(F.coalesce("arrival_time", "publish_time")) - F.unix_micros("window.end")
    windows = (
        readings.join(log, "seq", "left").withColumn("window", tumbling_window("publish_time"))
        .groupBy("window")
        .agg(F.count(F.lit(1)).alias("readings"), *[F.count_if(delay < w * 1_000_000).alias(f"in_{w}") for w in waits])
    )
    total = windows.agg(
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"), F.count(F.lit(1)).alias("windows"),
        *[F.coalesce(F.sum(f"in_{w}"), F.lit(0)).alias(f"in_{w}") for w in waits],
        *[F.count_if(F.col(f"in_{w}") == F.col("readings")).alias(f"complete_{w}") for w in waits],
    )
    rows = F.array(*[
        F.struct(F.lit(w).cast("long").alias("wait_s"), F.col(f"in_{w}").alias("in_time"), F.col(f"complete_{w}").alias("complete"))
        for w in waits
    ])
    share = F.try_divide(F.col("in_time"), F.col("readings"))
    return total.select("readings", "windows", F.inline(rows)).select(
        "wait_s", "readings", "in_time", share.alias("share"), "windows", "complete"
    )
