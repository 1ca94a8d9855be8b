"""Window statistics that close on time while a source is idle.

Spark moves a watermark only by the times of rows, so the last windows stay open
while no readings come.  Here the source's clock goes into the stream as rows of
its own: one tick for every message that arrives, valid or not, and one for every
poll that found nothing.  Ticks have no sensor.  They move the watermark, and are
left out of the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowstats.operators import aggregate, ingest
from windowstats.operators.windows import DEFAULT_SIZE
from windowstats.settings import few_state_partitions

READING = "publish_time timestamp, id long, event_time timestamp, value double"


def clocked_readings(messages: DataFrame, polls: DataFrame, wait: str, size: str = DEFAULT_SIZE) -> DataFrame:
    """Readings and ticks, with a watermark that stays ``wait`` behind the source's clock.

    ``messages`` has an ``arrival_time``, ``polls`` a ``poll_time``.  A reading that
    arrives ``wait`` or more after its window's end is late; it is dropped here, by
    its own times, so that the result does not depend on how batches are cut.
    """
    columns = ["arrival_time", "publish_time", "id", "event_time", "value", "exception_type"]
    classified = ingest.classify_payloads(messages, columns)
    micros = F.unix_micros("publish_time")
    length = F.expr(f"unix_micros(timestamp'1970-01-01 00:00:00Z' + interval {size})")
    closes = F.timestamp_micros(micros - F.pmod(micros, length) + length) + F.expr(f"interval {wait}")
    on_time = F.col("exception_type").isNull() & (F.col("arrival_time") < closes)
    reading = F.struct("publish_time", "id", "event_time", "value").cast(f"struct<{READING}>")

    def tick(time: str):
        return F.struct(F.col(time).alias("publish_time"), F.lit(None).alias("id"), F.lit(None).alias("event_time"), F.lit(None).alias("value")).cast(f"struct<{READING}>")

    rows = classified.select(F.inline(F.filter(F.array(tick("arrival_time"), F.when(on_time, reading)), lambda r: r.isNotNull())))
    return rows.unionByName(polls.select(F.inline(F.array(tick("poll_time"))))).withWatermark("publish_time", wait)


def start_clocked_stats(
    messages: DataFrame, polls: DataFrame, out_path: str, checkpoint: str, wait: str = "1 minute",
    size: str = DEFAULT_SIZE, once: bool = False,
) -> StreamingQuery:
    """Write each window's statistics once, ``wait`` after its end by the source's clock.

    Each batch has a folder of its own under ``out_path``.  With ``once`` the query
    ends when everything that is there has been read.
    """
    bands = aggregate.band_summary(clocked_readings(messages, polls, wait, size), "publish_time", size)

    def write(batch: DataFrame, batch_id: int) -> None:
        closed = aggregate.with_mean(aggregate.join_bands(batch.where("id is not null")))
        closed.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = bands.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    with few_state_partitions(messages.sparkSession):
        return (writer.trigger(availableNow=True) if once else writer).start()
