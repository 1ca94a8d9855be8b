"""Batch jobs that write tables: ingestion, backfill, and tapped ingestion.

Each job classifies the payloads once, persists the classified rows while it
writes all its outputs, and overwrites its targets, so a rerun over the same
input leaves the same rows instead of doubling them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from windowstats.operators import aggregate, ingest
from windowstats.operators.lateness import with_lateness
from windowstats.operators.repair import Repairs, repair
from windowstats.operators.taps import tap
from windowstats.operators.windows import with_clock
from windowstats.plans import tables
from windowstats.schemas import DEAD_LETTER_COLUMNS, PARSED_COLUMNS
from windowstats.settings import stored, work_dir
from windowstats.sources.sinks import write_fanout, write_table
from windowstats.streaming.live_tables import summary_table

_CLASSIFIED_FOR_OUTPUTS = list(dict.fromkeys(PARSED_COLUMNS + DEAD_LETTER_COLUMNS + ["exception_type"]))
_CLASSIFIED_FOR_OUTPUTS.remove("element")


def ingest_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn raw messages into a readings table and a dead-letter table.

    Writes ``<out_dir>/readings`` and ``<out_dir>/dead_letters``; every message
    lands in exactly one of them.  Returns the written readings.
    """
    out = out_dir or work_dir(spark, "ingest")
    classified = ingest.classify_payloads(tables.messages(spark, tables_dir), _CLASSIFIED_FOR_OUTPUTS)
    write_fanout(
        ingest.without_valid_payloads(classified),
        {
            f"{out}/readings": ingest.valid_readings,
            f"{out}/dead_letters": ingest.rejected_messages,
        },
    )
    return spark.read.parquet(f"{out}/readings")


def backfill_window_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch backfill of the streaming job over the whole message table.

    Every window is final, the last one included.  Writes
    ``<out_dir>/group_summary``, ``<out_dir>/window_counts`` (the sum of the
    group records of each window) and ``<out_dir>/dead_letters``; returns the
    written group summary.
    """
    out = out_dir or work_dir(spark, "backfill")
    cols = ["seq", "message_id", "publish_time", "payload", "id", "event_time", "value",
            "exception_type", "exception_message"]
    classified = ingest.classify_payloads(tables.messages(spark, tables_dir), cols)
    write_fanout(
        ingest.without_valid_payloads(classified),
        {
            f"{out}/dead_letters": ingest.rejected_messages,
            f"{out}/group_summary": lambda c: aggregate.group_summary(
                ingest.valid_readings(c, ["publish_time", "id", "event_time", "value"])
            ),
        },
    )
    summary = spark.read.parquet(f"{out}/group_summary")
    counts = summary.groupBy("window_start", "window_end").agg(F.sum("records").alias("elements"))
    write_table(counts, f"{out}/window_counts")
    return summary


def tap_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingestion job with taps on its input and both branches.

    The taps are Spark observations: they count the rows flowing past while
    the job writes its tables, with no extra pass over the data.  Returns one
    row per tap label with its count.
    """
    out = out_dir or work_dir(spark, "tapped-ingest")
    messages, input_tap = tap(tables.messages(spark, tables_dir), "input")
    classified = ingest.classify_payloads(messages, _CLASSIFIED_FOR_OUTPUTS)
    taps: dict[str, Observation] = {"input": input_tap}

    def valid_branch(c: DataFrame) -> DataFrame:
        df, taps["valid"] = tap(ingest.valid_readings(c), "valid")
        return df

    def dead_branch(c: DataFrame) -> DataFrame:
        df, taps["dead"] = tap(ingest.rejected_messages(c), "dead")
        return df

    write_fanout(ingest.without_valid_payloads(classified), {f"{out}/readings": valid_branch, f"{out}/dead_letters": dead_branch})
    rows = [(label, int(obs.get["rows"])) for label, obs in taps.items()]
    return spark.createDataFrame(rows, "label string, rows bigint")


def correct_late_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct the published window statistics that late readings have made wrong.

    ``<out_dir>`` is a merged table: its first batch holds the statistics of the
    readings that were on time, as a stream would have published them, the second
    what the late readings add to theirs.  Other groups stay as they are, and a
    second correction changes nothing.  Returns the corrected groups, before and after.
    """
    out = out_dir or work_dir(spark, "corrected-windows")
    columns = ["seq", "publish_time", "id", "event_time", "value"]
    readings = with_clock(ingest.parse_messages(tables.messages(spark, tables_dir), columns), "publish_time")
    readings = stored(readings, "readings")
    marked = stored(with_lateness(readings).select(*columns, "late"), "marked-readings")
    results = summary_table(spark, out)
    published = stored(aggregate.partial_summary(marked.where("not late")), "published-groups")
    results.add(published, 0)
    late = stored(aggregate.partial_summary(marked.where("late")), "late-groups")

    keys = ["window_start", "id"]
    before = aggregate.with_mean(published.join(late.select(*keys), keys, "left_semi")).select(
        *keys, F.col("records").alias("records_before"), F.col("mean").alias("mean_before")
    )
    results.add(late, 1)
    after = aggregate.with_mean(results.read().join(late.select(*keys), keys, "left_semi"))
    return (
        after.join(late.select(*keys, F.col("records").alias("late")), keys).join(before, keys, "left")
        .select(
            "window_start", "window_end", "id", "late", F.coalesce("records_before", F.lit(0)).alias("records_before"),
            F.col("records").alias("records_after"), "mean_before", F.col("mean").alias("mean_after"), "first_ts", "last_ts",
        )
    )


REPAIRED = "seq long, message_id string, publish_time timestamp, id long, event_time timestamp, value double, exception_type string"


def replay(spark: SparkSession, out_dir: str, repairs: Repairs = Repairs()) -> DataFrame:
    """Move the dead letters that can be repaired to the readings of an ingestion job.

    Appends to ``<out_dir>/readings``, with the former ``exception_type``, and writes
    what stays quarantined to ``<out_dir>/quarantine``.  The readings table alone
    says which messages were moved, so a replay that is interrupted or run again
    adds no message twice.  Returns all repaired readings.
    """
    dead = spark.read.parquet(f"{out_dir}/dead_letters")

    def moved() -> DataFrame:
        return spark.read.schema(REPAIRED).parquet(f"{out_dir}/readings").where("exception_type is not null")

    fresh = stored(repair(dead.join(moved(), "seq", "left_anti"), repairs), "repaired")
    fresh.write.mode("append").parquet(f"{out_dir}/readings")
    write_table(dead.join(moved(), "seq", "left_anti"), f"{out_dir}/quarantine")
    return moved()


def replay_dead_letters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the messages, then repair dead letters that known publisher faults caused."""
    out = out_dir or work_dir(spark, "replay")
    ingest_messages(spark, tables_dir, out)
    return replay(spark, out)
