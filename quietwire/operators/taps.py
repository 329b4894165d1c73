"""Taps: count the rows passing a point of a plan without changing them.

A tap attaches a named observation to a DataFrame; the count is filled in
when an action runs the plan (batch) or reported in each micro-batch's
progress (streaming).  No row is added, dropped or reordered, and no text is
logged, so taps are safe on messages that must not be stored unmasked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def tap(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Observe ``df`` under ``name``; read the count with ``observation.get["records"]``."""
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("records")), observation


def stream_tap(df: DataFrame, name: str) -> DataFrame:
    """Observe a streaming DataFrame; counts appear in ``query.lastProgress["observedMetrics"]``."""
    return df.observe(name, F.count(F.lit(1)).alias("records"))
