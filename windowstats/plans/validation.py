"""Jobs that validate the message table and report on each step.

Each function takes the session and the folder holding the input tables and
returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowstats.functions.timestamps import epoch_seconds as epoch_seconds_of
from windowstats.operators import ingest
from windowstats.operators.windows import window_start_of
from windowstats.plans import tables
from windowstats.sources.messages import SCAN_COLUMNS


# The result of batch_scan_messages stated in SQL for DuckDB over the messages table.
BATCH_SCAN_MESSAGES_SQL = """
SELECT seq, message_id, publish_time, payload, attributes, delivery_attempt FROM messages
"""


def batch_scan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table as a bounded scan, payload bytes unchanged."""
    return tables.messages(spark, tables_dir).select(*SCAN_COLUMNS)


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: strict UTF-8 check and decoded text."""
    return ingest.decode_payloads(tables.messages(spark, tables_dir))


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message: exactly-one-JSON-document check and top-level kind."""
    return ingest.parse_payloads(tables.messages(spark, tables_dir))


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON-object payload: presence of id, timestamp and value."""
    return ingest.required_fields(tables.messages(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload with a timestamp key: is it text, and the UTC instant it names."""
    return ingest.event_times(tables.messages(spark, tables_dir))


def parse_event_time_local_zone(spark: SparkSession, tables_dir: str, naive_tz: str = "+01:00") -> DataFrame:
    """Event times of valid messages with offset-less times read in ``naive_tz``."""
    return ingest.parse_messages(
        tables.messages(spark, tables_dir), ["seq", "event_time"], naive_tz=naive_tz
    )


def coerce_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON-object payload: id and value under the lenient typing rules."""
    return ingest.coerced_fields(tables.messages(spark, tables_dir))


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages as typed readings."""
    return ingest.parse_messages(tables.messages(spark, tables_dir))


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid messages with the first failing check."""
    return ingest.dead_letters(tables.messages(spark, tables_dir))


def route_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message tagged valid or dead."""
    return ingest.route_messages(tables.messages(spark, tables_dir))


def epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload and publish time of valid readings as fractional epoch seconds."""
    readings = ingest.parse_messages(tables.messages(spark, tables_dir), ["seq", "event_time", "publish_time"])
    return readings.select(
        "seq",
        epoch_seconds_of(F.col("event_time")).alias("event_epoch"),
        epoch_seconds_of(F.col("publish_time")).alias("publish_epoch"),
    )


def tumbling_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10-second window of each valid reading on both clocks."""
    readings = ingest.parse_messages(
        tables.messages(spark, tables_dir), ["seq", "id", "publish_time", "event_time"]
    )
    size = 10 * 1_000_000
    start = window_start_of("publish_time", size)
    return readings.select(
        "seq",
        "id",
        start.alias("window_start"),
        F.timestamp_micros(F.unix_micros(start) + size).alias("window_end"),
        window_start_of("event_time", size).alias("event_window_start"),
    )
