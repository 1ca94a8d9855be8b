"""Structured Streaming versions of the ingestion and statistics jobs.

The operators are the batch ones; streaming adds the watermark, the output
mode and sinks that survive restarts:

* ``start_window_stats`` is the whole job as two queries over one
  source.  Dead letters go straight to a Parquet sink (stateless, each bad
  message written as it arrives).  Group summaries are a watermarked windowed
  aggregation; in append mode each window is emitted once, when the
  watermark passes its end, and its state is dropped.  Each micro-batch of
  summaries is written by ``foreachBatch`` into its own ``batch_id=N`` folder,
  overwriting it, so a replayed batch replaces its own output and a restart
  from the checkpoint neither loses nor repeats rows.  All groups of a window
  close in the same batch, so the window counts written beside them equal
  the sum of their records.
* ``start_accumulating_stats`` emits, after every batch, what changed in the
  summary so far (update mode).  The sink keeps every emission with its batch id;
  ``read_latest`` resolves the newest state of each group.

Means are those of batch summaries: the stream sums values in bands of magnitude,
and each batch of its output, which holds all bands of a closed window, is turned
into summaries before it is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowstats.operators import aggregate, ingest
from windowstats.operators.taps import tap
from windowstats.operators.windows import DEFAULT_SIZE, with_clock
from windowstats.schemas import DEAD_LETTER_COLUMNS, PARSED_COLUMNS
from windowstats.settings import few_state_partitions
from windowstats.sources.sinks import write_fanout, write_table


@dataclass
class WindowStatsQueries:
    """The running queries of one statistics job."""

    summaries: StreamingQuery
    dead_letters: StreamingQuery | None

    @property
    def all(self) -> list[StreamingQuery]:
        return [q for q in (self.summaries, self.dead_letters) if q is not None]

    def process_all_available(self) -> None:
        for q in self.all:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.all:
            q.stop()


def watermarked(readings: DataFrame, time_col: str = "publish_time", lateness: str = "0 seconds") -> DataFrame:
    """Readings of which a windowed aggregation drops the late ones.

    A reading is late once the watermark (largest time seen minus
    ``lateness``) has passed the end of its window.
    """
    return with_clock(readings, time_col).withWatermark(time_col, lateness)


def _reading_columns(messages: DataFrame) -> list[str]:
    return [c for c in ("publish_time", "id", "event_time", "value") if c in messages.columns or c != "publish_time"]


def _from_bands(bands: DataFrame) -> DataFrame:
    return aggregate.with_mean(aggregate.join_bands(bands))


def _summary_batch_writer(out_dir: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = finish(batch).persist()
        try:
            # Many batches close no window.  The first one writes its empty tables, for their columns.
            if batch_id and batch.isEmpty():
                return
            batch.write.mode("overwrite").parquet(f"{out_dir}/group_summary/batch_id={batch_id}")
            counts = batch.groupBy("window_start", "window_end").agg(F.sum("records").alias("elements"))
            counts.write.mode("overwrite").parquet(f"{out_dir}/window_counts/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def _update_batch_writer(out_dir: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")

    return write


def start_dead_letter_stream(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    columns: list[str] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every invalid message to a Parquet table as soon as it arrives."""
    dead = ingest.dead_letters(messages, columns)
    writer = (
        dead.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_window_stats(
    messages: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    time_col: str = "publish_time",
    size: str = DEFAULT_SIZE,
    lateness: str = "0 seconds",
    dead_letter_columns: list[str] | None = None,
    with_dead_letters: bool = True,
    exact_scale: int | None = None,
) -> WindowStatsQueries:
    """Start the statistics job over a stream of messages.

    Writes ``<out_dir>/group_summary`` and ``<out_dir>/window_counts`` (one
    ``batch_id=N`` folder per micro-batch) and ``<out_dir>/dead_letters``.
    Checkpoints live under ``checkpoint_dir``; starting again with the same
    folders resumes where the previous run stopped.
    """
    readings = ingest.parse_messages(messages, _reading_columns(messages))
    readings = watermarked(readings, time_col, lateness)
    if exact_scale is None:
        summary, finish = aggregate.band_summary(readings, time_col, size), _from_bands
    else:
        summary, finish = aggregate.group_summary(readings, time_col, size, exact_scale=exact_scale), lambda batch: batch
    writer = (
        summary.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/group_summary")
        .foreachBatch(_summary_batch_writer(out_dir, finish))
    )
    with few_state_partitions(messages.sparkSession):
        summaries = writer.start()
    dead = None
    if with_dead_letters:
        dead = start_dead_letter_stream(
            messages, f"{out_dir}/dead_letters", f"{checkpoint_dir}/dead_letters", dead_letter_columns
        )
    return WindowStatsQueries(summaries, dead)


def start_counted_ingest(
    messages: DataFrame, out_dir: str, checkpoint: str, time_col: str = "publish_time", once: bool = False
) -> StreamingQuery:
    """Ingest a stream and keep a table of what each batch held.

    Writes ``readings``, ``dead_letters`` and ``metrics`` under ``out_dir``, each with
    one folder per batch.  The counts are taken while the rows are written, without
    another pass: per batch the ``rows`` of ``input``, ``valid`` and ``dead``, and the
    earliest ``time_col``.  With ``once`` the query ends with what is there.
    """
    columns = [c for c in dict.fromkeys([*PARSED_COLUMNS, *DEAD_LETTER_COLUMNS, "exception_type", time_col]) if c != "element"]

    def write(batch: DataFrame, batch_id: int) -> None:
        taps: dict[str, Observation] = {}

        def tapped(label: str, rows: DataFrame, *metrics: Column) -> DataFrame:
            rows, taps[label] = tap(rows, f"{label}-{batch_id}", *metrics)
            return rows

        source = tapped("input", batch, F.min(time_col).alias("first_time"))
        write_fanout(
            ingest.without_valid_payloads(ingest.classify_payloads(source, columns)),
            {
                f"{out_dir}/readings/batch_id={batch_id}": lambda c: tapped("valid", ingest.valid_readings(c)),
                f"{out_dir}/dead_letters/batch_id={batch_id}": lambda c: tapped("dead", ingest.rejected_messages(c)),
            },
        )
        first = taps["input"].get["first_time"]
        counts = [(first, label, int(observed.get["rows"])) for label, observed in taps.items()]
        metrics = batch.sparkSession.createDataFrame(counts, "first_time timestamp, label string, rows long")
        write_table(metrics.coalesce(1), f"{out_dir}/metrics/batch_id={batch_id}")

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if once else writer).start()


def gateway_health(
    messages: DataFrame, size: str = "1 minute", lateness: str = "0 seconds"
) -> DataFrame:
    """Per publishing gateway (the ``origin`` attribute) and window of publish
    time: messages, valid readings and dead letters, with a watermark.

    Every message counts, valid or not, so the watermark follows all traffic.
    In append mode each window is emitted once, after the watermark passes
    its end; messages that arrive later for a closed window are dropped.
    """
    classified = ingest.classify_payloads(messages, ["publish_time", "attributes", "exception_type"])
    valid = F.col("exception_type").isNull()
    return (
        classified.withWatermark("publish_time", lateness)
        .groupBy(
            F.try_element_at("attributes", F.lit("origin")).alias("origin"),
            F.window("publish_time", size).alias("window"),
        )
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(valid).alias("valid"),
            F.count_if(~valid).alias("dead"),
        )
        .select(
            "origin",
            F.col("window.start").alias("minute_start"),
            F.col("window.end").alias("minute_end"),
            "messages",
            "valid",
            "dead",
        )
    )


def start_gateway_health(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    size: str = "1 minute",
    lateness: str = "0 seconds",
) -> StreamingQuery:
    """Append each closed window of ``gateway_health`` to a Parquet table."""
    writer = (
        gateway_health(messages, size, lateness)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    with few_state_partitions(messages.sparkSession):
        return writer.start()


def start_accumulating_stats(
    messages: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    time_col: str = "publish_time",
    size: str = DEFAULT_SIZE,
    lateness: str | None = "1 minute",
) -> StreamingQuery:
    """Emit the running summary of every changed group after each batch.

    With ``lateness`` the state of a window is dropped once the watermark has
    passed its end by that much, and later readings for it are ignored.  With
    ``lateness=None`` no reading is ever dropped (and state is kept for every
    window).  Emissions land in ``<out_dir>/updates``; ``read_latest`` turns
    them into the summary table.
    """
    readings = ingest.parse_messages(messages, _reading_columns(messages))
    readings = with_clock(readings, time_col) if lateness is None else watermarked(readings, time_col, lateness)
    summary = aggregate.band_summary(readings, time_col, size)
    writer = (
        summary.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_dir}/updates")
        .foreachBatch(_update_batch_writer(out_dir, "updates"))
    )
    with few_state_partitions(messages.sparkSession):
        return writer.start()


def read_batches(spark, path: str) -> DataFrame:
    """All rows written by a per-batch sink, without the batch id."""
    return spark.read.parquet(path).drop("batch_id")


def read_latest(spark, path: str) -> DataFrame:
    """The newest summary per window and id of an update log.

    An aggregate (``max_by`` on the batch id) with constant state per group and
    band, so a group updated in many batches is combined map-side.
    """
    log = spark.read.parquet(path)
    keys = ["window", "id", "band"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in log.columns if c not in (*keys, "batch_id")]), "batch_id").alias("r"))
    return _from_bands(latest.select(*keys, "r.*"))
