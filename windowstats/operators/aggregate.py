"""Per-window and per-window-per-key aggregates of readings.

All of them are made of aggregate functions with constant-size state (count,
sum, min, max, min_by, max_by), so Spark aggregates partially on the map side
before it shuffles.  A hot key costs one partial row per map task, not a hot
reducer.  Only ``group_readings`` keeps every reading of a group, because that
list is its result.

Means of tables are the same for any partitioning and order of the input.
Floating-point sums are not, so values are summed as decimals, in bands of
magnitude that a decimal can hold (``band_summary``).  A second aggregation, over
one row per band, gathers them (``join_bands``), and ``with_mean`` adds them in a
fixed order.  Readings of a sensor mostly share a band.  A stream may aggregate
only once, so it takes the first step, and the rest is done on each of its batches.

Summaries that still hold their bands are partial results: ``merge_partials``
adds those of several batches, or of the finer windows in a coarser one, and
gives what one summary of all their readings would.

Readings without a publish time count at their payload's time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowstats.operators.windows import DEFAULT_SIZE, tumbling_window, with_clock
from windowstats.schemas import SUMMARY_COLUMNS

# A band spans eleven powers of ten, the middle one 1e-5 to 1e6.  With up to 17 digits
# a double in it has 21 decimals at most; sums have room for 1e10 readings.
_BAND_POWERS = 11
_BAND_VALUE, _BAND_SUM = "decimal(28,21)", "decimal(37,21)"


def _band(value: Column) -> Column:
    """Band of magnitude of a finite value; null for others."""
    size = F.abs(value)
    band = F.floor((F.log10(size) + F.lit(5)) / F.lit(_BAND_POWERS))
    return F.when(size < F.lit(float("inf")), F.coalesce(band, F.lit(0)))


def _unit(band: Column) -> Column:
    return F.pow(F.lit(10.0), band * F.lit(_BAND_POWERS))


PARTIAL_COLUMNS = [*SUMMARY_COLUMNS[:-1], "values", "totals", "not_finite"]


def _windowed(readings: DataFrame, time_col: str, size: str, *keys: str | Column):
    if not readings.isStreaming:
        readings = with_clock(readings, time_col)
    return readings.groupBy(tumbling_window(time_col, size).alias("window"), *keys)


def _window_columns() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def mean_value(value: str = "value", exact_scale: int | None = None) -> Column:
    """Unweighted mean of ``value``.

    IEEE semantics: NaN if any value is NaN or both infinities occur, and an
    infinity if infinite values of only that sign occur.  With ``exact_scale``
    the finite values are rounded to that many decimals and summed exactly as
    decimals, so the mean does not depend on partitioning or input order; a group
    holding a value that is not finite, or too large for such a decimal, keeps
    the floating-point mean.
    """
    v = F.col(value)
    if exact_scale is None:
        return F.avg(v)
    exact = v.try_cast(f"decimal(28,{exact_scale})")
    return F.when(F.count(exact) < F.count(v), F.avg(v)).otherwise(F.sum(exact).cast("double") / F.count(v))


def first_last(order_by: str | None = None, time_col: str = "event_time") -> tuple[Column, Column]:
    """First and last reading time of a group.

    By default the smallest and largest ``time_col``; with ``order_by`` (an
    arrival position such as ``seq``) the time of the first- and last-arriving
    reading instead.
    """
    if order_by is None:
        return F.min(time_col), F.max(time_col)
    return F.min_by(time_col, order_by), F.max_by(time_col, order_by)


def window_counts(
    readings: DataFrame, time_col: str = "publish_time", size: str = DEFAULT_SIZE
) -> DataFrame:
    """Readings per window over all keys; empty windows give no row."""
    return (
        _windowed(readings, time_col, size)
        .agg(F.count(F.lit(1)).alias("elements"))
        .select(*_window_columns(), "elements")
    )


def group_summary(
    readings: DataFrame,
    time_col: str = "publish_time",
    size: str = DEFAULT_SIZE,
    order_by: str | None = None,
    exact_scale: int | None = None,
) -> DataFrame:
    """Per window and id: first and last event time, record count and mean value.

    Streams, which can aggregate only once, and calls with ``exact_scale`` take the
    mean of ``mean_value``.
    """
    if not readings.isStreaming and exact_scale is None:
        return with_mean(partial_summary(readings, time_col, size, order_by))
    first, last = first_last(order_by)
    return (
        _windowed(readings, time_col, size, "id")
        .agg(
            first.alias("first_ts"),
            last.alias("last_ts"),
            F.count(F.lit(1)).alias("records"),
            mean_value(exact_scale=exact_scale).alias("mean"),
        )
        .select(*_window_columns(), *SUMMARY_COLUMNS[2:])
    )


def band_summary(
    readings: DataFrame, time_col: str = "publish_time", size: str = DEFAULT_SIZE, order_by: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per window, id and band of magnitude: times, counts, the sum of the values and ``extra`` aggregates."""
    value = F.col("value")
    first, last = first_last(order_by)
    arrival = [] if order_by is None else [F.min(order_by).alias("lowest"), F.max(order_by).alias("highest")]
    return _windowed(readings, time_col, size, "id", _band(value).alias("band")).agg(
        first.alias("first_ts"),
        last.alias("last_ts"),
        *arrival,
        F.count(F.lit(1)).alias("records"),
        F.count(value).alias("values"),
        F.sum((value / _unit(_band(value))).cast(_BAND_VALUE)).alias("total"),
        F.sum(value).alias("plain"),
        *extra,
    )


def join_bands(bands: DataFrame, order_by: str | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """Gather the rows of ``band_summary`` into one partial result per window and id."""
    band = F.col("band")
    groups = bands.groupBy("window", "id").agg(
        (F.min("first_ts") if order_by is None else F.min_by("first_ts", "lowest")).alias("first_ts"),
        (F.max("last_ts") if order_by is None else F.max_by("last_ts", "highest")).alias("last_ts"),
        F.sum("records").alias("records"),
        F.sum("values").alias("values"),
        F.sort_array(F.collect_list(F.when(band.isNotNull(), F.struct("band", "total")))).alias("totals"),
        F.max(F.when(band.isNull(), F.col("plain"))).alias("not_finite"),
        *extra,
    )
    return groups.select(*_window_columns(), *[c for c in groups.columns if c != "window"])


def partial_summary(
    readings: DataFrame, time_col: str = "publish_time", size: str = DEFAULT_SIZE, order_by: str | None = None
) -> DataFrame:
    """Per window and id, what ``merge_partials`` and ``with_mean`` need."""
    return join_bands(band_summary(readings, time_col, size, order_by), order_by)


def merge_partials(partials: DataFrame, size: str | None = None) -> DataFrame:
    """Add partial results of the same window and id, or of all windows within each one of ``size``."""
    window = F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")) if size is None else F.window("window_start", size)
    every = F.flatten(F.collect_list("totals"))

    def added(band: Column) -> Column:
        same = F.filter("every", lambda t: t["band"].eqNullSafe(band))
        total = F.aggregate(same, F.lit(0).cast(_BAND_SUM), lambda s, t: (s + t["total"].cast(_BAND_SUM)).cast(_BAND_SUM))
        return F.struct(band.alias("band"), total.cast("decimal(38,21)").alias("total"))

    merged = partials.groupBy(window.alias("window"), "id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("records").alias("records"),
        F.sum("values").alias("values"), every.alias("every"), F.sum("not_finite").alias("not_finite"),
    )
    totals = F.transform(F.array_sort(F.array_distinct(F.col("every.band"))), added)
    return merged.withColumn("totals", totals).select(*_window_columns(), *PARTIAL_COLUMNS[2:])


def with_mean(partials: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The group summary of partial results, with ``extra`` columns kept."""
    mean = F.aggregate(
        "totals", F.lit(0.0), lambda sum_, t: sum_ + t["total"].cast("double") / F.col("values") * _unit(t["band"])
    )
    finite = F.when(F.col("values") > 0, mean)
    return partials.withColumn("mean", F.coalesce("not_finite", finite)).select(*SUMMARY_COLUMNS, *extra)


def group_counts(
    readings: DataFrame, time_col: str = "publish_time", size: str = DEFAULT_SIZE
) -> DataFrame:
    """Readings per window and id."""
    return (
        _windowed(readings, time_col, size, "id")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(*_window_columns(), "id", "records")
    )


def group_means(
    readings: DataFrame, time_col: str = "publish_time", size: str = DEFAULT_SIZE
) -> DataFrame:
    """Unweighted mean value per window and id."""
    return group_summary(readings, time_col, size).select("window_start", "window_end", "id", "mean")


def group_first_last(
    readings: DataFrame,
    time_col: str = "publish_time",
    size: str = DEFAULT_SIZE,
    order_by: str | None = None,
) -> DataFrame:
    """First and last event time per window and id (by time, or by ``order_by``)."""
    first, last = first_last(order_by)
    return (
        _windowed(readings, time_col, size, "id")
        .agg(first.alias("first_ts"), last.alias("last_ts"))
        .select(*_window_columns(), "id", "first_ts", "last_ts")
    )


def group_readings(
    readings: DataFrame, time_col: str = "publish_time", size: str = DEFAULT_SIZE
) -> DataFrame:
    """Every reading of each window and id as one list.

    The list is ordered by event time, then value (NaN last), so it does not
    depend on arrival order.  Its length grows with the group: this is an
    inspection tool, and the summaries above are the scalable path.
    """
    item = F.struct(F.col("event_time"), F.col("value"))
    return (
        _windowed(readings, time_col, size, "id")
        .agg(F.sort_array(F.collect_list(item)).alias("readings"))
        .select(*_window_columns(), "id", "readings")
    )
