"""Sets of 64-bit hashes as bitmaps of one size, small enough to send to every task.

A hash is in a bitmap if the bit that its first ``BITS`` bits number is set.  So
a bitmap never misses a hash, but may hold others by chance, more of them the
larger the set.  It is for leaving out rows early that a later exact step would drop.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27  # 16 MB


def bitmaps(hashes: DataFrame, sets: list[str]) -> list[np.ndarray]:
    """One bitmap per boolean column named in ``sets``: the values of ``key`` for which it is true."""
    number = f"shiftrightunsigned(key, {64 - BITS})"
    rows = hashes.select(F.expr(f"shiftright({number}, 6)").alias("word"), F.expr(f"shiftleft(1L, cast({number} & 63 AS int))").alias("bit"), *sets)
    # At most one row for each 64 bits of a bitmap reaches the driver.
    words = rows.groupBy("word").agg(*(F.bit_or(F.when(F.col(c), F.col("bit")).otherwise(0)).alias(c) for c in sets)).toArrow()
    made = []
    for column in sets:
        bits = np.zeros(1 << (BITS - 6), np.int64)
        bits[words["word"].to_numpy()] = words[column].to_numpy()
        made.append(bits.view(np.uint64))
    return made


def contains(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bitmap may hold each of ``keys`` (unsigned)."""
    bit = keys >> np.uint64(64 - BITS)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
