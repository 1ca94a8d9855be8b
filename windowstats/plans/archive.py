"""Jobs over the typed readings archive: backfilled statistics, export, round trip.

Each function takes the session and the folder holding the input tables and
returns the result as a DataFrame.  Every archive row counts, exact repeats
included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowstats.functions.formatting import reading_payload
from windowstats.operators import aggregate, gaps, ingest, quality
from windowstats.operators.windows import window_start_of
from windowstats.plans import tables
from windowstats.settings import stored, work_dir
from windowstats.sources.messages import lines_as_messages, read_messages
from windowstats.sources.sinks import append_messages, write_messages, write_table

DAY = 86_400 * 1_000_000
QUANTILE_ACCURACY = 10_000
#: Window sizes of the rollup in seconds; each is a multiple of the one before.
ROLLUP_SIZES = (10, 60, 3_600, 86_400)

# The result of archive_window_stats stated in SQL for DuckDB over the readings table.
ARCHIVE_WINDOW_STATS_SQL = """
SELECT event_time - to_microseconds(((epoch_us(event_time) % 10000000) + 10000000) % 10000000) AS window_start,
       event_time - to_microseconds(((epoch_us(event_time) % 10000000) + 10000000) % 10000000)
         + INTERVAL 10 SECOND AS window_end,
       id, min(event_time) AS first_ts, max(event_time) AS last_ts,
       count(*) AS records, avg(value) AS mean
FROM readings
GROUP BY 1, 2, id
"""

# The result of archive_daily_summary stated in SQL for DuckDB over the readings table.
ARCHIVE_DAILY_SUMMARY_SQL = """
SELECT event_time - to_microseconds(((epoch_us(event_time) % 86400000000) + 86400000000) % 86400000000)
         AS window_start,
       id, count(*) AS records, count(*) FILTER (WHERE isnan(value)) AS nan_values,
       avg(value) AS mean, min(event_time) AS first_ts, max(event_time) AS last_ts
FROM readings
GROUP BY 1, id
"""

# The result of archive_sensor_gaps stated in SQL for DuckDB over the readings table:
# consecutive active 10-second windows per sensor that are more than one apart.
ARCHIVE_SENSOR_GAPS_SQL = """
WITH active AS (
  SELECT DISTINCT id,
         (epoch_us(event_time) - (((epoch_us(event_time) % 10000000) + 10000000) % 10000000)) // 10000000 AS w
  FROM readings
), steps AS (
  SELECT id, w, lead(w) OVER (PARTITION BY id ORDER BY w) AS next_w FROM active
)
SELECT id,
       TIMESTAMP '1970-01-01' + to_microseconds((w + 1) * 10000000) AS gap_start,
       TIMESTAMP '1970-01-01' + to_microseconds(next_w * 10000000) AS gap_end,
       next_w - w - 1 AS missing_windows
FROM steps
WHERE next_w - w > 1
"""

# The result of archive_value_outliers stated in SQL for DuckDB over the readings table:
# finite readings more than 4 sample standard deviations from their sensor's
# mean of the same UTC day.
ARCHIVE_VALUE_OUTLIERS_SQL = """
WITH r AS (
  SELECT id, event_time, value,
         event_time - to_microseconds(((epoch_us(event_time) % 86400000000) + 86400000000) % 86400000000)
           AS period_start
  FROM readings
  WHERE isfinite(value)
), s AS (
  SELECT id, period_start, avg(value) AS mean, stddev_samp(value) AS stddev
  FROM r GROUP BY id, period_start
  HAVING stddev_samp(value) > 0
)
SELECT r.id, r.period_start, r.event_time, r.value, s.mean, s.stddev,
       (r.value - s.mean) / s.stddev AS z
FROM r JOIN s USING (id, period_start)
WHERE abs((r.value - s.mean) / s.stddev) > 4
"""

# The result of message_roundtrip stated in SQL: the input, with publish time filled in.
MESSAGE_ROUNDTRIP_SQL = """
SELECT id, event_time, value, coalesce(publish_time, event_time) AS publish_time
FROM readings
"""


def archive_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second payload-time window and sensor: count, mean, first and last time."""
    return aggregate.group_summary(tables.readings(spark, tables_dir), time_col="event_time", size="10 seconds")


def archive_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of payload time and sensor: counts, NaN count, mean, first and last time."""
    nan = F.count_if(F.isnan("value")).alias("nan_values")
    bands = aggregate.band_summary(tables.readings(spark, tables_dir), "event_time", "1 day", extra=[nan])
    days = aggregate.with_mean(aggregate.join_bands(bands, extra=[F.sum("nan_values").alias("nan_values")]), ["nan_values"])
    return days.select("window_start", "id", "records", "nan_values", "mean", "first_ts", "last_ts")


def archive_sensor_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, every run of silent 10-second payload-time windows between two
    windows with readings: first silent window, next active window, how many."""
    return gaps.silent_gaps(tables.readings(spark, tables_dir), time_col="event_time", key_col="id")


def archive_value_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finite readings more than four standard deviations from their sensor's
    mean of the same UTC payload-time day, to flag implausible values."""
    return quality.value_outliers(tables.readings(spark, tables_dir), time_col="event_time", key_col="id")


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and sensor: approximate 5th, 50th and 95th percentile of the values.

    NaN values are left out; infinities count.  ``percentile_approx`` keeps a
    bounded sketch per group and merges partial sketches, so a hot sensor costs
    no more memory than a quiet one.
    """
    readings = tables.readings(spark, tables_dir).where(~F.isnan("value"))
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        readings.groupBy(window_start_of("event_time", DAY).alias("day_start"), "id")
        .agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
        .select(
            "day_start", "id", "values",
            F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
        )
    )


def encode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row as a UTF-8 JSON payload in the publishers' format."""
    readings = tables.readings(spark, tables_dir)
    return readings.select(
        "id", "event_time", "value", reading_payload(F.col("id"), F.col("event_time"), F.col("value")).alias("payload")
    )


def message_roundtrip(spark: SparkSession, tables_dir: str, origin: str = "archive-export") -> DataFrame:
    """Encode the archive as messages, write them, read them back and parse them.

    Publish time is the archived publish time, or the payload time where the
    archive has none.  Every row must come back with the same id, time and
    value.
    """
    readings = tables.readings(spark, tables_dir)
    out = work_dir(spark, "message-roundtrip")
    write_messages(readings, out, origin=origin)
    parsed = ingest.parse_messages(read_messages(spark, out), ["id", "event_time", "value", "publish_time"])
    return parsed


def append_exports(spark: SparkSession, tables_dir: str, origin: str = "python-sample") -> DataFrame:
    """Publish the archive to one message table in two exports and read it all back.

    The first export holds the readings that came through the broker, the
    second those loaded from files; it leaves the first one's messages as they
    are.  ``export`` tells from a message's position which of them wrote it.
    """
    readings = tables.readings(spark, tables_dir)
    out = work_dir(spark, "append-exports")
    append_messages(readings.where(F.col("publish_time").isNotNull()), out, origin)
    second = append_messages(readings.where(F.col("publish_time").isNull()), out, origin)
    columns = ["seq", "message_id", "publish_time", "id", "event_time", "value", "attributes"]
    parsed = ingest.parse_messages(read_messages(spark, out), columns)
    export = F.when(F.col("seq") < second, 1).otherwise(2).alias("export")
    return parsed.select(export, *columns[:-1], F.col("attributes")["origin"].alias("origin"))


def rollup_window_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statistics per sensor for windows of 10 seconds, a minute, an hour and a day.

    Writes ``<out_dir>/size=<seconds>``, one table of partial results per size, each
    made from the next finer one.  The partial results keep exact sums, so every
    reading weighs the same in a coarse mean.
    """
    out = out_dir or work_dir(spark, "rollup")
    partials = aggregate.partial_summary(tables.readings(spark, tables_dir), "event_time", f"{ROLLUP_SIZES[0]} seconds")
    levels = []
    for seconds in ROLLUP_SIZES:
        if levels:
            partials = aggregate.merge_partials(partials, f"{seconds} seconds")
        write_table(partials, f"{out}/size={seconds}")
        partials = spark.read.parquet(f"{out}/size={seconds}")
        levels.append(aggregate.with_mean(partials).select(F.lit(seconds).cast("long").alias("size_s"), "*"))
    return reduce(DataFrame.unionByName, levels)


def _faults(classified: DataFrame, source: str) -> DataFrame:
    position = "seq" if source == "messages" else "line_no"
    path = F.lit(None).cast("string") if source == "messages" else F.col("path")
    return classified.where(F.col("exception_type").isNotNull()).select(
        F.lit(source).alias("source"), path.alias("path"), F.col(position).alias("position"), "payload", "exception_type"
    )


def build_reading_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One archive of all readings from messages, landed files and earlier loads.

    Rows that agree in id, time and value are one reading, however often it
    arrived: ``copies`` counts them, and ``publish_time`` is the earliest known.
    NaN equals NaN, and -0.0 equals 0.0.  Writes ``<out_dir>/readings`` and
    ``<out_dir>/dead_letters`` (``source``, ``path``, ``position``, ``payload`` and
    error class); a rerun replaces both.
    """
    out = out_dir or work_dir(spark, "reading-archive")
    parsed = ["id", "event_time", "value", "publish_time"]
    sources = {
        "messages": (tables.messages(spark, tables_dir), ["seq"]),
        "raw_lines": (lines_as_messages(tables.raw_lines(spark, tables_dir)), ["path", "line_no"]),
    }
    classified = {
        name: stored(ingest.without_valid_payloads(ingest.classify_payloads(rows, [*place, "payload", *parsed, "exception_type"])), name)
        for name, (rows, place) in sources.items()
    }
    readings = tables.readings(spark, tables_dir).select(*parsed)
    for rows in classified.values():
        readings = readings.unionByName(ingest.valid_readings(rows, parsed))
    same = ["id", "event_time", (F.col("value") + F.lit(0.0)).alias("value")]
    archive = readings.groupBy(*same).agg(F.min("publish_time").alias("publish_time"), F.count(F.lit(1)).alias("copies"))
    write_table(archive, f"{out}/readings")
    write_table(_faults(classified["messages"], "messages").unionByName(_faults(classified["raw_lines"], "raw_lines")), f"{out}/dead_letters")
    return spark.read.parquet(f"{out}/readings")
