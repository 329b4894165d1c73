"""Several outputs of a job that become visible together, batch by batch.

A batch writes each of its outputs to a new folder.  One small commit record then names
all of them: readers follow the records, so they see a batch in every output or in none.
The record is a single file that Spark moves into place when it is complete.  It is also
the job's progress mark, so a restart goes on after the last committed batch.

A failed attempt leaves folders that no record names.  If the same tables are published
again, the outputs that it finished are taken over.  A committed batch is never written again.  One writer publishes at a time, like the driver of a stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietwire.sources.versioned import read_records, write_record

COMMIT_SCHEMA = "batch BIGINT, folders MAP<STRING, STRING>"


class TransactionalOutputs:
    """Named Parquet outputs below one folder; ``schemas`` gives the columns of each."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schemas = schemas
        self._finished: dict[str, tuple[DataFrame, str]] = {}  # by the last attempt, if it failed

    def commits(self) -> dict[int, dict[str, str]]:
        """The folders of every committed batch."""
        return {r["batch"]: r["folders"] for r in read_records(self.spark, f"{self.path}/commits", COMMIT_SCHEMA) or []}

    def next_batch(self) -> int:
        return max(self.commits(), default=-1) + 1

    def stage(self, name: str, rows: DataFrame) -> str:
        """Write one output of a batch where no reader looks; returns its folder."""
        folder = f"{self.path}/data/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return folder

    def publish(self, batch: int, outputs: dict[str, DataFrame]) -> bool:
        """Write all outputs of a batch and show them at once; False if the batch was committed before."""
        record = f"{self.path}/commits/part={batch}"
        if read_records(self.spark, record, COMMIT_SCHEMA):
            return False
        self._finished = {name: kept for name, kept in self._finished.items() if kept[0] is outputs.get(name)}
        for name, rows in outputs.items():
            if name not in self._finished:
                self._finished[name] = rows, self.stage(name, rows)
        folders = {name: folder for name, (_, folder) in self._finished.items()}
        write_record(self.spark, {"batch": batch, "folders": folders}, COMMIT_SCHEMA, record)
        self._finished = {}
        return True

    def read(self, name: str) -> DataFrame:
        """The committed rows of one output, with their ``batch``."""
        folders = {f[name]: b for b, f in self.commits().items() if name in f}
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name]).withColumn("batch", F.lit(0))
        parts = self.spark.read.schema(self.schemas[name]).parquet(*folders)
        batches = self.spark.createDataFrame([(f.rsplit("/", 1)[1], b) for f, b in folders.items()], "folder string, batch int")
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        return parts.withColumn("folder", folder).join(F.broadcast(batches), "folder").drop("folder")
