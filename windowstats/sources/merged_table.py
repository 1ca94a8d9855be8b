"""Tables that grow by batches of partial results and are compacted into snapshots.

A stream adds each of its batches under the batch's id.  What the table holds is
the merge of all of them.  So that readers need not merge every batch, ``compact``
writes a snapshot, and then an entry that says which batches it contains.
Readers take the newest snapshot with an entry and merge only later batches.

* A batch that is written again replaces itself, or is ignored if a snapshot
  already contains it: replays change nothing.
* A snapshot counts only once its entry is there, so a compaction that is
  interrupted leaves the table as it was.  One compaction may run at a time.
* Superseded batches and snapshots stay on storage until their owner removes them.

Layout: ``batches/batch_id=N``, ``snapshots/version=N`` and ``entries``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ENTRY = "version long, first long, last long"


def read_if_there(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class MergedTable:
    """``merge`` reduces rows of ``schema`` to one per key.

    Its result must not depend on the order of the rows, or of merging some first.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]

    def _entry(self) -> tuple[int, list[tuple[int, int]]]:
        """The newest snapshot's version and the runs of batch ids it contains."""
        rows = read_if_there(self.spark, f"{self.path}/entries", ENTRY).collect()
        version = max((r["version"] for r in rows), default=-1)
        return version, sorted((r["first"], r["last"]) for r in rows if r["version"] == version)

    def _later(self, contained: list[tuple[int, int]]) -> DataFrame:
        batches = read_if_there(self.spark, f"{self.path}/batches", f"{self.schema}, batch_id long")
        for first, last in contained:
            batches = batches.filter(~F.col("batch_id").between(first, last))
        return batches

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add one batch; adding it again changes nothing."""
        if not any(first <= batch_id <= last for first, last in self._entry()[1]):
            batch.write.mode("overwrite").parquet(f"{self.path}/batches/batch_id={batch_id}")

    def snapshot(self) -> DataFrame:
        """The newest snapshot alone."""
        return read_if_there(self.spark, f"{self.path}/snapshots/version={self._entry()[0]}", self.schema)

    def read(self) -> DataFrame:
        """What all batches come to: the newest snapshot merged with later batches."""
        return self.merge(self.snapshot().unionByName(self._later(self._entry()[1]).drop("batch_id")))

    def superseded(self) -> list[tuple[int, int]]:
        """The runs of batch ids, first and last, that the newest snapshot contains."""
        return self._entry()[1]

    def compact(self) -> None:
        """Write a snapshot of everything added so far; without new batches, do nothing."""
        version, contained = self._entry()
        later = self._later(contained)
        new = sorted(r["batch_id"] for r in later.select("batch_id").distinct().collect())
        if not new:
            return
        added = later.filter(F.col("batch_id").isin(new)).drop("batch_id")
        target = f"{self.path}/snapshots/version={version + 1}"
        self.merge(self.snapshot().unionByName(added)).write.mode("overwrite").parquet(target)
        runs: list[list[int]] = []
        for first, last in sorted([*contained, *((n, n) for n in new)]):
            if runs and first == runs[-1][1] + 1:
                runs[-1][1] = last
            else:
                runs.append([first, last])
        entry = self.spark.createDataFrame([(version + 1, first, last) for first, last in runs], ENTRY)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/entries")
