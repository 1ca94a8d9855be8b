"""Labelled pass-through taps that report what flows through a branch.

A tap is a Spark observation: named aggregate metrics computed while the
data flows to whatever action consumes it, without a second pass.  In a
streaming query the same metrics are reported per micro-batch in the query
progress (``observedMetrics``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def tap(df: DataFrame, label: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Return ``df`` unchanged but observed, and the observation holding its metrics.

    ``rows`` (the row count) is always reported; extra aggregate ``metrics``
    may be added.  Read ``observation.get`` after an action on the returned
    frame has run.
    """
    observation = Observation(label)
    return df.observe(observation, F.count(F.lit(1)).alias("rows"), *metrics), observation


def stream_tap(df: DataFrame, label: str, *metrics: Column) -> DataFrame:
    """Observed streaming frame; metrics appear under ``label`` in each batch's progress."""
    return df.observe(label, F.count(F.lit(1)).alias("rows"), *metrics)
