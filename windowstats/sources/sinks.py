"""Writers for message tables, result tables and multi-output jobs.

Batch writes overwrite their target, so rerunning a job replaces its output.
Only ``append_messages`` adds to what is there, as publishers add to a topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowstats.functions.formatting import reading_payload
from windowstats.operators.sequence import numbered
from windowstats.schemas import MESSAGE
from windowstats.sources.merged_table import read_if_there


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def encode_messages(readings: DataFrame, origin: str, first_seq: int = 0, seq: Column | None = None) -> DataFrame:
    """Typed readings as broker messages carrying an ``origin`` attribute.

    ``seq`` and ``message_id`` are positions from ``first_seq`` on, unique
    within this export, or ``seq`` where given; the publish time is the reading's
    own, or its payload time where it has none.
    """
    seq = F.monotonically_increasing_id() + F.lit(first_seq).cast("long") if seq is None else seq
    return readings.select(
        seq.alias("seq"),
        seq.cast("string").alias("message_id"),
        F.coalesce(F.col("publish_time"), F.col("event_time")).alias("publish_time"),
        reading_payload(F.col("id"), F.col("event_time"), F.col("value")).alias("payload"),
        F.create_map(F.lit("origin"), F.lit(origin)).alias("attributes"),
        F.concat(F.lit("sensor-"), F.col("id").cast("string")).alias("ordering_key"),
        F.lit(1).alias("delivery_attempt"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE.fields])


def write_messages(readings: DataFrame, path: str, origin: str) -> None:
    """Encode typed readings as messages and write them as a message table."""
    write_table(encode_messages(readings, origin), path)


def append_messages(readings: DataFrame, path: str, origin: str) -> int:
    """Add typed readings as messages to the table at ``path``, creating it if needed.

    Returns the export's first possible ``seq``, which lies above every earlier
    one, so no position or message id occurs twice.  One export may run at a
    time.  An export that is run again adds its readings again under new ids,
    as a publisher that retries does.
    """
    first_seq = _next_seq(readings.sparkSession, path)
    encode_messages(readings, origin, first_seq).write.mode("append").parquet(path)
    return first_seq


def start_publisher(
    readings: DataFrame, path: str, checkpoint: str, origin: str, publisher: int, publishers: int, once: bool = False
) -> StreamingQuery:
    """Add a stream of typed readings to the message table at ``path``, each exactly once.

    Up to ``publishers`` streams, numbered from 0, may write at the same time: each
    takes every ``publishers``-th ``seq``.  Within one, a batch's numbers follow those
    of its earlier batches.  A batch that is complete is never written again, so
    messages keep their ``seq`` and ``message_id`` through retries and restarts.
    With ``once`` the query ends when everything that is there has been read.
    """
    if not 0 <= publisher < publishers:
        raise ValueError("publishers are numbered from 0")

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, batch_id, path, origin, publisher, publishers)

    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if once else writer).start()


def publish_batch(batch: DataFrame, batch_id: int, path: str, origin: str, publisher: int, publishers: int) -> None:
    """Write one batch of a publisher, unless it is there already.

    A record of the batch, written after its messages, says that it is complete and
    where the next one's numbers begin.  A batch without one is written again.
    """
    spark, records = batch.sparkSession, f"{path}/_batches/publisher={publisher}"
    last, first = read_if_there(spark, records, "batch_id long, next long").agg(F.max("batch_id"), F.max("next")).first()
    if last is not None and last >= batch_id:
        return
    first = first or 0
    placed = numbered(batch, [], ["event_time", "id", "value"], "place")
    seq = (F.col("place") + F.lit(first)) * F.lit(publishers) + F.lit(publisher)
    messages = encode_messages(placed, origin, seq=seq)
    target = f"{path}/publisher={publisher}/batch_id={batch_id}"
    messages.write.mode("overwrite").parquet(target)
    following = first + read_if_there(spark, target, MESSAGE).count()
    record = spark.createDataFrame([(batch_id, following)], "batch_id long, next long")
    record.coalesce(1).write.mode("append").parquet(records)


def _next_seq(spark: SparkSession, path: str) -> int:
    last = read_if_there(spark, path, MESSAGE).agg(F.max("seq")).first()[0]
    return 0 if last is None else last + 1


def write_fanout(source: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Write several tables derived from one expensive frame, computing it once.

    ``outputs`` maps a target path to a function of ``source``.  The source is
    persisted (memory, spilling to disk) for the duration of the writes, so
    payloads are parsed once however many tables are written; a lost executor
    only recomputes its own partitions.
    """
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for path, derive in outputs.items():
            write_table(derive(source), path)
    finally:
        source.unpersist()
