"""Windowed statistics over the valid readings of the message table.

Each function takes the session and the folder holding the input tables and
returns the result as a DataFrame.  Defaults follow the streaming job:
10-second windows on the broker's publish time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowstats.functions import formatting
from windowstats.operators import aggregate, ingest
from windowstats.plans import tables
from windowstats.settings import checkpointed

SIZE = "10 seconds"


def _readings(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return ingest.parse_messages(tables.messages(spark, tables_dir), columns)


def window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings per 10-second publish-time window."""
    return aggregate.window_counts(_readings(spark, tables_dir, ["publish_time", "event_time"]), size=SIZE)


def group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per window and sensor."""
    return aggregate.group_counts(_readings(spark, tables_dir, ["publish_time", "id", "event_time"]), size=SIZE)


def group_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per window and sensor."""
    return aggregate.group_means(_readings(spark, tables_dir, ["publish_time", "id", "event_time", "value"]), size=SIZE)


def group_first_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest payload time per window and sensor."""
    readings = _readings(spark, tables_dir, ["publish_time", "id", "event_time"])
    return aggregate.group_first_last(readings, size=SIZE)


def group_first_last_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload time of the first- and last-arriving reading per window and sensor."""
    readings = _readings(spark, tables_dir, ["publish_time", "id", "event_time", "seq"])
    return aggregate.group_first_last(readings, size=SIZE, order_by="seq")


def group_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings of each window and sensor as one ordered list."""
    readings = _readings(spark, tables_dir, ["publish_time", "id", "event_time", "value"])
    return aggregate.group_readings(readings, size=SIZE)


def group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: count, mean, first and last time per publish-time window and sensor."""
    readings = _readings(spark, tables_dir, ["publish_time", "id", "event_time", "value"])
    return aggregate.group_summary(readings, time_col="publish_time", size=SIZE)


def group_summary_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group summary with windows on the payload's own timestamp."""
    readings = _readings(spark, tables_dir, ["id", "event_time", "value"])
    return aggregate.group_summary(readings, time_col="event_time", size=SIZE)


def dedup_group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group summary counting each broker message once, however often delivered.

    Only the first delivery (smallest seq) of each message_id counts.  Payloads
    are parsed before deduplication, so the shuffle by message_id carries small
    typed rows instead of raw payloads; picking the first delivery is one
    ``min_by`` per fixed-width column, which Spark hashes without sorting and
    combines map-side, so a message delivered many times is no hot spot.
    """
    cols = ["publish_time", "id", "event_time", "value"]
    classified = ingest.classify_payloads(
        tables.messages(spark, tables_dir), ["message_id", "seq", *cols, "exception_type"]
    )
    first = classified.groupBy("message_id").agg(
        *(F.min_by(c, "seq").alias(c) for c in cols),
        F.min_by(F.col("exception_type").isNull(), "seq").alias("valid"),
    )
    readings = first.where("valid").drop("message_id", "valid")
    return aggregate.group_summary(readings, size=SIZE)


def window_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable label of each window that holds readings."""
    counts = window_counts(spark, tables_dir)
    return counts.select("window_start", formatting.window_label(F.col("window_start"), F.col("window_end")).alias("label"))


def window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two report lines per window: a rule, then 'Window [label] has N elements'."""
    counts = window_counts(spark, tables_dir)
    label = formatting.window_label(F.col("window_start"), F.col("window_end"))
    lines = F.array(
        F.struct(F.lit(0).alias("line_no"), F.lit(formatting.RULE).alias("line")),
        F.struct(F.lit(1).alias("line_no"), formatting.count_line(label, F.col("elements")).alias("line")),
    )
    return counts.select("window_start", F.inline(lines))


def group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log line per window and sensor in the project's format."""
    summary = group_summary(spark, tables_dir)
    line = formatting.group_line(F.col("first_ts"), F.col("last_ts"), F.col("id"), F.col("records"), F.col("mean"))
    return summary.select("window_start", "id", line.alias("line"))


def annotate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid reading, tagged with its window, element time and key."""
    readings = _readings(spark, tables_dir, ["seq", "id", "event_time", "value", "publish_time"])
    w = F.window("publish_time", SIZE)
    label = formatting.window_label(w.start, w.end)
    return readings.select(
        "seq",
        "id",
        "event_time",
        "value",
        formatting.element_line(label, F.col("publish_time"), F.col("id")).alias("annotation"),
    )


def window_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: does the window count equal the sum of its group records?

    Joins the results of the two aggregates over readings parsed once.
    """
    readings = checkpointed(_readings(spark, tables_dir, ["publish_time", "id", "event_time", "value"]))
    return reconcile(aggregate.window_counts(readings, size=SIZE), aggregate.group_summary(readings, size=SIZE))


def reconcile(counts: DataFrame, summary: DataFrame) -> DataFrame:
    """Window counts beside the records of a group summary; a window missing on one side counts 0 there."""
    groups = summary.groupBy("window_start").agg(
        F.sum("records").alias("group_records"), F.count(F.lit(1)).alias("groups")
    )
    totals = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("elements", "group_records", "groups")]
    return (
        counts.join(groups, "window_start", "full")
        .select("window_start", *totals)
        .withColumn("agree", F.col("elements") == F.col("group_records"))
    )
