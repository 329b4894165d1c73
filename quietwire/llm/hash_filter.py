"""A filter of bounded size that says which hashes may belong to a set.

It never misses a member.  Of other hashes it passes a few percent, and more once
the set outgrows the largest size; callers check what it passes, so that costs work
and never changes a result.  It is built in blocks by Spark; the driver only joins
the finished blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 28  # 2**28 bits are 32 MB
_BLOCK = 15    # bits per block, as a power of two


def build_filter(hashes: DataFrame) -> np.ndarray:
    """Bits of all values in the long column ``hash`` of a stored table."""
    size = min(MAX_BITS, max(_BLOCK, int(np.ceil(np.log2(16 * max(1, hashes.count()))))))

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << _BLOCK, dtype=np.uint8)
        bits[rows["bit"].to_numpy() & ((1 << _BLOCK) - 1)] = 1
        return pd.DataFrame({"block": rows["block"][:1], "bits": [np.packbits(bits).tobytes()]})

    bit = F.col("hash").bitwiseAND(F.lit((1 << size) - 1))
    blocks = (hashes.select(bit.alias("bit")).distinct().withColumn("block", F.shiftright("bit", _BLOCK))
              .groupBy("block").applyInPandas(block, "block long, bits binary").collect())
    found = np.zeros(1 << size >> 3, dtype=np.uint8)
    width = 1 << _BLOCK >> 3
    for b in blocks:
        found[b["block"] * width:(b["block"] + 1) * width] = np.frombuffer(b["bits"], dtype=np.uint8)
    return found


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes.astype(np.int64) & (8 * len(bits) - 1)
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
