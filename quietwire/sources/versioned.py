"""Stored tables that jobs replace once per micro-batch or merge, restart-safe.

A :class:`BatchVersionedTable` writes one complete version per micro-batch,
named by the batch id, and then commits it by writing a one-row commit
record.  A batch always builds on the latest version committed *before* it,
so when Spark retries a micro-batch after a failure (same id, same input)
the retry rebuilds exactly the same version: nothing is lost and nothing is
applied twice.  Readers see only committed versions.

All reads and writes go through Spark, so the table lives on any file system
Spark can write to (HDFS, object stores, a shared mount).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (seen seqs, windows, sessions) on disk in RocksDB.

    Only applies when the session has not chosen a state store provider.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def write_record(spark: SparkSession, row: dict, schema: str, path: str) -> None:
    """Write one small record as JSON, replacing any earlier record at ``path``."""
    spark.createDataFrame([Row(**row)], schema).coalesce(1).write.mode("overwrite").json(path)


def read_records(spark: SparkSession, path: str, schema: str) -> list[Row] | None:
    """Small records written by :func:`write_record`, or None when there are none."""
    try:
        return spark.read.schema(schema).json(path).collect()
    except AnalysisException:
        return None


class BatchVersionedTable:
    """A Parquet table with one committed version per micro-batch."""

    COMMIT_SCHEMA = "version BIGINT, meta STRING"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _data(self, version: int) -> str:
        return f"{self.path}/data/v={version}"

    def commits(self) -> dict[int, str | None]:
        """Every committed version and the metadata stored with it (reads the whole history)."""
        rows = read_records(self.spark, f"{self.path}/commits", self.COMMIT_SCHEMA)
        return {r["version"]: r["meta"] for r in rows or []}

    def versions(self) -> list[int]:
        return sorted(self.commits())

    def latest(self) -> tuple[int | None, str | None]:
        """The newest committed version and its metadata.

        Reads the one-record pointer written with each commit; only when the
        pointer is missing (a crash between the commit record and the
        pointer) is the whole history read.
        """
        rows = read_records(self.spark, f"{self.path}/latest", self.COMMIT_SCHEMA)
        if rows:
            version, meta = rows[0]["version"], rows[0]["meta"]
            newer = read_records(self.spark, f"{self.path}/commits/c={version + 1}", self.COMMIT_SCHEMA)
            if not newer:
                return version, meta
        commits = self.commits()
        if not commits:
            return None, None
        version = max(commits)
        return version, commits[version]

    def latest_version(self, before: int | None = None) -> int | None:
        version, _ = self.latest()
        if version is None or before is None or version < before:
            return version
        older = [v for v in self.versions() if v < before]
        return older[-1] if older else None

    def read(self, before: int | None = None) -> DataFrame:
        """The latest committed version (older than ``before``, if given)."""
        v = self.latest_version(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._data(v))

    def commit(self, df: DataFrame, version: int, meta: str | None = None) -> None:
        """Write ``df`` as ``version``, then its commit record, then the latest-version pointer."""
        df.write.mode("overwrite").parquet(self._data(version))
        record = {"version": version, "meta": meta}
        write_record(self.spark, record, self.COMMIT_SCHEMA, f"{self.path}/commits/c={version}")
        write_record(self.spark, record, self.COMMIT_SCHEMA, f"{self.path}/latest")

    def upsert(self, changes: DataFrame, keys: list[str], version: int) -> DataFrame:
        """Replace rows by key with ``changes``; returns the changed rows new to the table."""
        base = self.read(before=version)
        fresh = changes.join(base.select(*keys), on=keys, how="left_anti")
        merged = base.join(changes.select(*keys), on=keys, how="left_anti").unionByName(
            changes.select(*base.columns))
        self.commit(merged, version)
        return fresh

    def merge_latest(self, changes: DataFrame, keys: list[str], version: int, order: str = "seq",
                     meta: str | None = None) -> None:
        """Keep, per key, the row with the highest ``order`` (changes may arrive in any order)."""
        base = self.read(before=version)
        both = base.unionByName(changes.select(*base.columns))
        cols = [c for c in base.columns if c not in keys]
        merged = (both.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("__w"))
                  .select(*keys, *[F.col(f"__w.{c}").alias(c) for c in cols]))
        self.commit(merged, version, meta)
