"""Running aggregates and places in an order, computed without a single-task window.

``numbered`` gives each row its place within its group, however large the group
is: rows are sorted into ranges, and each range starts where the earlier ones
of the group end.

A running maximum over a whole table ordered by a unique position (``seq``)
is a prefix scan.  A window function ordered by ``seq`` with no partition key
would run in one task; instead the positions are cut into blocks of at most
``block_rows`` consecutive values.  Because positions are unique, no block can
hold more than ``block_rows`` rows, however skewed the data.

1. Within each block, a window partitioned by block gives the running maximum
   of the earlier rows of the same block.
2. The maximum of each block is aggregated; the running maximum over earlier
   blocks is the same problem on the (much smaller) block table, solved by the
   same function until it fits in one bounded window.
3. Each row combines the carry of earlier blocks with its in-block value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windowstats.settings import checkpointed

DEFAULT_BLOCK_ROWS = 50_000


def running_max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str = "running_max",
    block_rows: int = DEFAULT_BLOCK_ROWS,
    _level: int = 0,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` must be a unique, non-null integer; the first row gets null.
    Nulls in ``value_col`` are ignored, as ``max`` ignores them.
    ``block_rows`` must be at least 2: each level divides the span of block
    numbers by it, which is what ends the recursion.
    """
    if block_rows < 2:
        raise ValueError("block_rows must be at least 2")
    blk, inb, bmax, carry = (f"_{name}{_level}" for name in ("block", "in_block", "block_max", "carry"))
    # Floor division in integer arithmetic, exact for any long (also below zero).
    position = f"CAST(`{order_col}` AS BIGINT)"
    rows = df.withColumn(blk, F.expr(f"({position} - pmod({position}, {block_rows})) div {block_rows}"))
    before = Window.partitionBy(blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn(inb, F.max(value_col).over(before))

    blocks = rows.groupBy(blk).agg(F.max(value_col).alias(bmax))
    block_count = blocks.count()
    if block_count <= block_rows:
        # At most block_rows rows: one bounded window over all blocks.
        earlier = Window.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
        carries = blocks.select(blk, F.max(bmax).over(earlier).alias(carry))
    else:
        carries = running_max_before(blocks, blk, bmax, carry, block_rows, _level + 1).select(blk, carry)
    joined = within.join(_sized(carries, block_count), blk, "left")
    result = _greatest_ignoring_nulls(F.col(carry), F.col(inb))
    return joined.withColumn(out_col, result).drop(blk, inb, carry)


# Block tables up to this many rows (a few tens of bytes each) are broadcast.
_BROADCAST_BLOCKS = 200_000


def _sized(carries: DataFrame, block_count: int) -> DataFrame:
    return F.broadcast(carries) if block_count <= _BROADCAST_BLOCKS else carries


def _greatest_ignoring_nulls(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.greatest(a, b))


def numbered(df: DataFrame, group_by: list[str], order_by: list[str], out_col: str = "place") -> DataFrame:
    """Add ``out_col``: each row's place in its group, from 0, in ascending order.

    Rows equal in all of ``order_by`` come in any order.  Nulls form a group and
    come first.  The sorted rows are checkpointed, because a second sort could cut
    the ranges elsewhere.
    """
    position = F.monotonically_increasing_id()
    ranges = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(*group_by, *order_by)
    rows = checkpointed(ranges.withColumn("_position", position)).withColumn("_range", F.shiftright("_position", 33))
    parts = rows.groupBy(*group_by, "_range").agg(F.min("_position").alias("_first"), F.count("*").alias("_rows"))
    # One row per range and group: at most as many in a window as there are ranges.
    earlier = Window.partitionBy(*group_by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        *[F.col(c).alias(f"_group_{c}") for c in group_by], F.col("_range").alias("_part"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    same = F.col("_range") == F.col("_part")
    for column in group_by:
        same = same & rows[column].eqNullSafe(F.col(f"_group_{column}"))
    return rows.join(starts, same).select(*df.columns, (F.col("_position") + F.col("_shift")).alias(out_col))
