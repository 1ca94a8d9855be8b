"""Data-quality checks on reading values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowstats.operators.windows import window_start_of

DAY = 86_400 * 1_000_000
DEFAULT_Z_LIMIT = 4.0


def finite(value: str = "value"):
    """True for a value that is neither NaN nor infinite."""
    v = F.col(value)
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def value_outliers(
    readings: DataFrame,
    time_col: str = "event_time",
    key_col: str = "id",
    period_micros: int = DAY,
    z_limit: float = DEFAULT_Z_LIMIT,
) -> DataFrame:
    """Readings more than ``z_limit`` sample standard deviations from the mean
    of their key's finite values in the same epoch-aligned period.

    Output: ``key_col``, ``period_start``, ``time_col``, ``value``, ``mean``,
    ``stddev``, ``z``.  Non-finite values take no part; a period with fewer
    than two finite values, or all equal, has no outliers.

    The statistics are one aggregation per key and period (partial
    aggregation first, so a busy key ships one row per task) joined back to
    the readings.  The join is left to adaptive execution: it becomes a
    broadcast when the measured statistics are small, and a skewed key's
    partition is split when it stays a shuffled join.
    """
    rows = readings.where(F.col(time_col).isNotNull() & F.col("value").isNotNull() & finite()).select(
        key_col, time_col, "value", window_start_of(time_col, period_micros).alias("period_start")
    )
    stats = (
        rows.groupBy(key_col, "period_start")
        .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))
        .where(F.col("stddev") > 0)
    )
    z = (F.col("value") - F.col("mean")) / F.col("stddev")
    return (
        rows.join(stats, [key_col, "period_start"])
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > F.lit(z_limit))
        .select(key_col, "period_start", time_col, "value", "mean", "stddev", "z")
    )
