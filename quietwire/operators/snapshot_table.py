"""A stored rule snapshot that is updated by merging changelog batches.

The table keeps one row per ``(log, key)``: the winning ``value`` and
``seq``.  Deletes are kept as tombstones (null value) so that a late batch
can never resurrect a key that a higher ``seq`` already deleted; readers see
only live rows.  Merging is "highest seq wins", hence idempotent and
independent of batch order.  Each merge commits a complete new version (see
:class:`quietwire.sources.versioned.BatchVersionedTable`), and the highest
merged ``seq`` of each log is recorded with it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietwire.sources.versioned import BatchVersionedTable

SNAPSHOT_SCHEMA = "log STRING, key STRING, value STRING, seq BIGINT"


class SnapshotTable:
    """Rule decisions per ``(log, key)``, merged in place by new versions.

    The highest merged ``seq`` of each log is kept in the version's commit
    record, so reading it costs one small read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.table = BatchVersionedTable(spark, f"{self.path}/table", SNAPSHOT_SCHEMA)

    def decisions(self) -> DataFrame:
        """Every stored decision, tombstones included."""
        return self.table.read()

    def live(self) -> DataFrame:
        """The live rows: ``log, key, value, seq``."""
        return self.decisions().where(F.col("value").isNotNull())

    def _latest(self) -> tuple[int | None, dict[str, int]]:
        version, meta = self.table.latest()
        return version, {k: int(v) for k, v in json.loads(meta or "{}").items()}

    def watermarks(self) -> dict[str, int]:
        """The highest merged seq of each log."""
        return self._latest()[1]

    def merge(self, updates: DataFrame) -> int:
        """Merge changelog rows ``log, key, value, seq`` (null value = delete).

        Null keys change nothing but still count as merged for the watermark.
        """
        latest, marks = self._latest()
        version = 0 if latest is None else latest + 1
        for row in updates.groupBy("log").agg(F.max("seq").alias("m")).collect():
            if row["m"] is not None:
                marks[row["log"]] = max(marks.get(row["log"], row["m"]), row["m"])
        incoming = updates.where(F.col("key").isNotNull()).select("log", "key", "value", "seq")
        self.table.merge_latest(incoming, ["log", "key"], version, meta=json.dumps(marks))
        return version


__all__ = ["SnapshotTable"]
