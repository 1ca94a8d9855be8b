"""Session settings the jobs rely on, and the shared folder for job state.

Payload parsing keeps the last value of a repeated JSON key, which Spark's
variant parser only allows when ``spark.sql.variant.allowDuplicateKeys`` is
on.  Reports render instants as UTC text, so jobs run with a UTC session zone.

Streaming checkpoints and lineage-cutting tables must live on storage every
executor can reach.  A cluster names that place in ``spark.checkpoint.dir``;
``work_dir`` hands out fresh sub-folders of it.  Only a local session with no
such setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}


def ensure_job_settings(spark: SparkSession) -> None:
    """Apply the settings every job in this package needs."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


@contextmanager
def few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in at most one partition per core.

    Every batch writes files for each partition of the state, even for an empty one,
    so with the many partitions that suit a large table small batches take long.
    A checkpoint keeps the number it was started with.
    """
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(min(int(usual), max(spark.sparkContext.defaultParallelism, 1))))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a new private folder, which is also
    registered as its checkpoint folder.  A cluster session without one is an
    error: machine-local folders are not visible to other executors.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage before running jobs"
        )
    local = tempfile.mkdtemp(prefix="windowstats-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read several times (e.g. by a multi-pass
    algorithm) and recomputing it would repeat expensive parsing; a lost
    executor then rereads the checkpoint instead of recomputing.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` as a table in the shared folder and read it back.

    Cuts the lineage as ``checkpointed`` does.  A table is compressed, so it takes
    less space where rows are many or texts long.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
