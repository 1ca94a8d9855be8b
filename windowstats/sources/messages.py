"""Bounded and unbounded scans of broker messages and landed text lines.

Every reader declares its schema; nothing is inferred, so a stream and a
backfill over the same folder see the same columns and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windowstats.schemas import MESSAGE, RAW_LINE

#: Spark's file streams skip files much older than the newest one; this age keeps them all.
ANY_AGE = "36500d"

SCAN_COLUMNS = ["seq", "message_id", "publish_time", "payload", "attributes", "delivery_attempt"]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Bounded scan of a message table (Parquet), for backfills."""
    return spark.read.schema(MESSAGE).parquet(path)


def read_message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE
) -> DataFrame:
    """Unbounded scan of a folder that message files are landed into.

    Each new Parquet file is read once; the query's checkpoint remembers which
    files were seen, so a restart reads no file twice.  Files of any age are
    read; ``max_file_age`` skips those older than that, against the newest.
    """
    reader = spark.readStream.schema(MESSAGE).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Bounded scan of a table of landed lines (path, line_no, value, file_time)."""
    return spark.read.schema(RAW_LINE).parquet(path)


def lines_as_messages(lines: DataFrame) -> DataFrame:
    """Treat each landed line as one message.

    The payload is the UTF-8 encoding of the line, unchanged: no trimming, a
    carriage return or byte-order mark is kept, and a blank line gives an empty
    payload.  Files carry no publish time.
    """
    return lines.select(
        "path",
        "line_no",
        F.encode(F.col("value"), "UTF-8").alias("payload"),
        F.lit(None).cast(T.TimestampType()).alias("publish_time"),
    )


def _file_lines(files: DataFrame) -> DataFrame:
    content = F.col("content")
    body = F.when(content.endswith("\n"), F.expr("substring(content, 1, length(content) - 1)")).otherwise(content)
    return files.select(
        "path", "file_time", F.posexplode(F.split(body, "\n", -1)).alias("pos", "value")
    ).select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "value", "file_time")


def _with_file_columns(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("value").alias("content"),
    )


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines files as (path, line_no, value, file_time).

    Spark reads a large file in byte ranges, each in a task of its own.  The lines
    of each range are counted, and a range's numbers go on where the earlier ones
    of its file end.  A trailing newline ends the last line rather than starting an
    empty one; carriage returns stay part of the line.
    """
    meta = F.col("_metadata")
    lines = spark.read.text(path, lineSep="\n").select(
        meta["file_path"].alias("path"), meta["file_modification_time"].alias("file_time"),
        meta["file_block_start"].alias("_range"), F.monotonically_increasing_id().alias("_at"), "value",
    )
    ranges = lines.groupBy("path", "_range").agg(F.min("_at").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1
    numbered = lines.join(ranges.select("path", "_range", shift.alias("shift")), ["path", "_range"])
    return numbered.select("path", (F.col("_at") + F.col("shift")).alias("line_no"), "value", "file_time")


def read_landed_line_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE
) -> DataFrame:
    """Unbounded version of ``read_landed_lines`` over a landing folder.

    Files are taken in modification-time order, at most
    ``max_files_per_trigger`` per micro-batch.  The checkpoint of the
    consuming query records every file read, so each landed file is picked up
    exactly once, also across restarts.  Files of any age are read;
    ``max_file_age`` skips those older than that, against the newest.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _file_lines(_with_file_columns(reader.load(path)))
