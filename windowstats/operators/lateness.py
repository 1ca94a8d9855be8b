"""Which readings a stream without allowed lateness would drop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowstats.operators.sequence import running_max_before
from windowstats.operators.windows import DEFAULT_SIZE, tumbling_window


def with_lateness(readings: DataFrame, time_col: str = "publish_time", size: str = DEFAULT_SIZE) -> DataFrame:
    """Add ``watermark``, ``window_end`` and ``late`` to readings numbered by ``seq``.

    The watermark of a reading is the largest time among those that arrived before
    it.  A reading is late if its window had ended by then.  The input is read more
    than once, so it should be a table or a checkpoint.
    """
    marked = running_max_before(readings, "seq", time_col, "watermark")
    ends = marked.withColumn("window_end", tumbling_window(time_col, size)["end"])
    return ends.withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))
