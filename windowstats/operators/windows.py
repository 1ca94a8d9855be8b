"""Tumbling, epoch-aligned time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SIZE = "10 seconds"


def tumbling_window(time_col: str | Column, size: str = DEFAULT_SIZE) -> Column:
    """The half-open window ``[start, end)`` of ``size`` holding the time.

    Windows are aligned to 1970-01-01 00:00 UTC and round toward minus
    infinity, so times before 1970 get correct windows too.  Rows whose time is
    null fall in no window and are left out by Spark's windowing.
    """
    return F.window(time_col, size)


def with_clock(readings: DataFrame, time_col: str) -> DataFrame:
    """Let readings without a publish time count at their payload's time.

    Without this they would fall in no publish-time window.  A stream must do
    it before its watermark is set.
    """
    if time_col != "publish_time" or "event_time" not in readings.columns:
        return readings
    return readings.withColumn(time_col, F.coalesce(time_col, "event_time"))


def assign_windows(
    df: DataFrame, time_col: str = "publish_time", size: str = DEFAULT_SIZE
) -> DataFrame:
    """Add ``window_start`` and ``window_end`` for ``time_col``."""
    w = tumbling_window(time_col, size)
    return df.withColumn("_window", w).select(
        *df.columns,
        F.col("_window.start").alias("window_start"),
        F.col("_window.end").alias("window_end"),
    )


def window_start_of(time_col: str | Column, size_micros: int) -> Column:
    """Start of the epoch-aligned window of ``size_micros`` holding the time."""
    t = F.unix_micros(F.col(time_col) if isinstance(time_col, str) else time_col)
    return F.timestamp_micros(t - F.pmod(t, F.lit(size_micros)))
