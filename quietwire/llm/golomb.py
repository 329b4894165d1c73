"""Golomb-Rice coding of sorted integer sets, vectorised with numpy.

A sorted set is stored as its gaps.  Each gap is split into a quotient, written
in unary, and ``k`` low bits, written as they are.  Both parts are kept in
streams of their own so that encoding and decoding need no loop over values.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Encode strictly increasing uint64 values (below 2**63)."""
    n = len(values)
    if n == 0:
        return b""
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    k = max(0, int(np.log2(max(1.0, float(values[-1]) / n))))
    unary = np.zeros(int((gaps >> np.uint64(k)).sum()) + n, dtype=np.uint8)
    unary[np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1) - 1] = 1
    shifts = np.arange(k, dtype=np.uint64)
    low = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    head = np.array([n, k, len(unary)], dtype="<u8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(low.ravel()).tobytes()


def decode(blob: bytes) -> np.ndarray:
    """The values that :func:`encode` was given."""
    if not blob:
        return np.empty(0, dtype=np.uint64)
    n, k, bits = (int(x) for x in np.frombuffer(blob, dtype="<u8", count=3))
    split = 24 + (bits + 7) // 8
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(blob[24:split], dtype=np.uint8), count=bits))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(k)
    if k:
        low = np.unpackbits(np.frombuffer(blob[split:], dtype=np.uint8), count=n * k).reshape(n, k)
        for bit in range(k):
            gaps |= low[:, bit].astype(np.uint64) << np.uint64(bit)
    return np.cumsum(gaps, dtype=np.uint64)
