"""Streaming removal of repeated log positions with state that grows with gaps, not with messages.

Remembering every position ever seen would fill the state store with one entry per
message.  Positions are dense, so what has been seen is kept as intervals instead: while
a log arrives without gaps, each shard holds a single interval, however long the stream
has run.  A position that arrives late closes its gap, and a copy is recognised however
late it comes.

Neighbouring blocks of positions belong to different shards, so one micro-batch is spread
over many tasks; within a shard its blocks are numbered without gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Consecutive positions that stay together.
BLOCK = 1024
#: Shards of a stream.  A checkpoint can only be continued with the number it was started with.
SHARDS = 32


def unseen(bounds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the distinct places lie outside of the sorted half-open intervals ``start, end, start, end...``."""
    return np.searchsorted(bounds, places, side="right") % 2 == 0


def with_places(bounds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The intervals that also cover the given places, adjacent ones merged."""
    starts = np.concatenate([bounds[::2], places])
    ends = np.concatenate([bounds[1::2], places + 1])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[True], starts[1:] > ends[:-1]])
    last = np.concatenate([first[1:], [True]])
    return np.stack([starts[first], ends[last]], axis=1).reshape(-1)


class FirstCopies(StatefulProcessor):
    """Passes the first row of every position on."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bounds binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        state = self.seen.get()
        bounds = np.frombuffer(state[0], dtype=np.int64) if state else np.empty(0, dtype=np.int64)
        for batch in rows:
            batch = batch.drop_duplicates("place")
            places = batch["place"].to_numpy()
            fresh = unseen(bounds, places)
            if fresh.any():
                bounds = with_places(bounds, places[fresh])
                yield batch[fresh].drop(columns=["shard", "place"])
        self.seen.update((bounds.tobytes(),))

    def close(self) -> None:
        pass


def drop_repeated_positions(records: DataFrame, partition_cols: list[str], shards: int = SHARDS) -> DataFrame:
    """A stream without the rows whose ``seq`` (within ``partition_cols``) has been seen before."""
    block, n = F.floor(F.col("seq") / BLOCK), F.lit(shards)
    placed = (records.withColumn("shard", F.pmod(block, n))
              .withColumn("place", F.floor(block / n) * BLOCK + F.pmod(F.col("seq"), F.lit(BLOCK))))
    return placed.groupBy(*partition_cols, "shard").transformWithStateInPandas(
        FirstCopies(), outputStructType=records.schema, outputMode="append", timeMode="none")
