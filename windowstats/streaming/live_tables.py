"""Streams that keep tables of current results: window statistics and sensor states.

Each batch is reduced to partial results and added to a ``MergedTable``.  The
streams hold no state of their own and drop no reading, however late: a reading
that comes years after its window still corrects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowstats.operators import aggregate, ingest
from windowstats.operators.windows import DEFAULT_SIZE
from windowstats.sources.merged_table import MergedTable

#: Batches between two snapshots.
COMPACT_EVERY = 10

SUMMARY = (
    "window_start timestamp, window_end timestamp, id long, first_ts timestamp, last_ts timestamp, records long, "
    "values long, totals array<struct<band: long, total: decimal(38,21)>>, not_finite double"
)
STATE = "id long, newest struct<publish_time: timestamp, seq: long, event_time: timestamp, value: double>, readings long"


def summary_table(spark: SparkSession, path: str) -> MergedTable:
    """Window statistics as partial results; ``aggregate.with_mean`` gives the summary."""
    return MergedTable(spark, path, SUMMARY, aggregate.merge_partials)


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("id").agg(F.max("newest").alias("newest"), F.sum("readings").alias("readings"))


def state_table(spark: SparkSession, path: str) -> MergedTable:
    """The newest reading of each sensor and its number of readings."""
    return MergedTable(spark, path, STATE, _merge_states)


def sensor_states(readings: DataFrame) -> DataFrame:
    """Per id: the reading with the latest publish time, then arrival, and the number of readings."""
    newest = F.struct("publish_time", "seq", "event_time", "value")
    return readings.groupBy("id").agg(F.max(newest).alias("newest"), F.count(F.lit(1)).alias("readings"))


def _start(readings: DataFrame, table: MergedTable, reduce, checkpoint: str, compact_every: int) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        table.add(reduce(batch), batch_id)
        if (batch_id + 1) % compact_every == 0:
            table.compact()

    return readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def start_summary_table(
    messages: DataFrame, path: str, checkpoint: str, time_col: str = "publish_time", size: str = DEFAULT_SIZE,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep ``summary_table(path)`` up to date with a stream of messages."""
    readings = ingest.parse_messages(messages, ["publish_time", "id", "event_time", "value"])
    table = summary_table(messages.sparkSession, path)
    return _start(readings, table, lambda b: aggregate.partial_summary(b, time_col, size), checkpoint, compact_every)


def start_sensor_states(
    messages: DataFrame, path: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep ``state_table(path)`` up to date with a stream of messages."""
    readings = ingest.parse_messages(messages, ["publish_time", "seq", "id", "event_time", "value"])
    return _start(readings, state_table(messages.sparkSession, path), sensor_states, checkpoint, compact_every)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The current statistics of every window and sensor."""
    return aggregate.with_mean(summary_table(spark, path).read())


def read_sensor_states(spark: SparkSession, path: str) -> DataFrame:
    """One row per sensor: its newest reading and how many it has sent."""
    return state_table(spark, path).read().select("id", "newest.*", "readings")
