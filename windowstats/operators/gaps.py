"""Silent stretches of a sensor: runs of empty windows between active ones.

A sensor is active in a tumbling window when at least one of its readings
falls in it.  A gap is a maximal run of windows without readings that lies
between two active windows of the same sensor; it is reported with the start
of its first silent window, the start of the next active window and the
number of silent windows.

The next active window of every active window is a "lead" per sensor.  A
window function partitioned by sensor alone would put every active window of
a busy sensor into one task, so the windows are cut into blocks of
``block_windows`` consecutive window numbers:

1. One aggregation per sensor and block gathers the block's active windows,
   sorted; a block holds at most ``block_windows`` of them however many
   readings fall in it, and partial aggregation dedups before the shuffle.
   Neighbouring entries of that array give the gaps inside the block.
2. Per sensor, the blocks' first and last active windows (one row per active
   block) give the gaps that cross from one block to the next.

The two parts are disjoint and their union is every gap; no join is needed,
and both parts read the same aggregated blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TEN_SECONDS = 10 * 1_000_000
# One day of 10-second windows per block.
DEFAULT_BLOCK_WINDOWS = 8_640


def _floor_div(col: str, divisor: int):
    """Integer division rounding toward minus infinity, exact for any long."""
    return F.expr(f"(`{col}` - pmod(`{col}`, {divisor})) div {divisor}")


def silent_gaps(
    df: DataFrame,
    time_col: str = "event_time",
    key_col: str = "id",
    size_micros: int = TEN_SECONDS,
    block_windows: int = DEFAULT_BLOCK_WINDOWS,
) -> DataFrame:
    """Every gap of every key: ``key_col``, ``gap_start``, ``gap_end``, ``missing_windows``.

    Windows are epoch-aligned and ``size_micros`` long.  Rows with a null key
    or time are ignored; repeated readings change nothing.
    """
    windows = (
        df.where(F.col(key_col).isNotNull() & F.col(time_col).isNotNull())
        .select(F.col(key_col).alias("_key"), F.unix_micros(time_col).alias("_us"))
        .select("_key", _floor_div("_us", size_micros).alias("_w"))
        .withColumn("_block", _floor_div("_w", block_windows))
    )
    blocks = windows.groupBy("_key", "_block").agg(F.array_sort(F.collect_set("_w")).alias("_ws"))

    n = F.size("_ws")
    pairs = F.zip_with(
        F.slice("_ws", 1, n - 1),
        F.slice("_ws", 2, n - 1),
        lambda a, b: F.struct(a.alias("_from"), b.alias("_to")),
    )
    inside = blocks.select("_key", F.inline(F.filter(pairs, lambda p: p["_to"] - p["_from"] > 1)))

    per_key = Window.partitionBy("_key").orderBy("_block")
    across = blocks.select(
        "_key",
        F.element_at("_ws", -1).alias("_from"),
        F.lead(F.element_at("_ws", 1)).over(per_key).alias("_to"),
    ).where(F.col("_to") - F.col("_from") > 1)

    steps = inside.unionByName(across)
    return steps.select(
        F.col("_key").alias(key_col),
        F.timestamp_micros((F.col("_from") + 1) * size_micros).alias("gap_start"),
        F.timestamp_micros(F.col("_to") * size_micros).alias("gap_end"),
        (F.col("_to") - F.col("_from") - 1).alias("missing_windows"),
    )
