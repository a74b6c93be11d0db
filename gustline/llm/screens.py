"""Bit maps of fixed size that tell which hashes can be skipped.

A screen has one bit for each remainder of a hash. It never stops a listed hash. An
unlisted one may pass when it shares its bit with another, so users of a screen must
get the same result, at more work, when everything passes.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 16 MB, whatever the size of the input.
SCREEN_BITS = 1 << 27
_BITS_A_ROW = 32768


def screen_of(bits: DataFrame) -> Broadcast:
    """Send the column ``bit`` (0 to ``SCREEN_BITS`` - 1) to all executors; the driver gets 4 KB for each of at most 4096 rows."""
    maps = bits.groupBy(F.floor(F.col("bit") / _BITS_A_ROW).cast("int").alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("bit") % _BITS_A_ROW + 1)).alias("bits"))
    screen = np.zeros(SCREEN_BITS // 8, dtype=np.uint8)
    for row in maps.toLocalIterator():
        screen[row["at"] * _BITS_A_ROW // 8:(row["at"] + 1) * _BITS_A_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits.sparkSession.sparkContext.broadcast(screen)


def bit_of(hashes: np.ndarray) -> np.ndarray:
    """The bit that stands for each unsigned hash."""
    return (hashes % np.uint64(SCREEN_BITS)).astype(np.int32)


def passes(screen: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Whether the screen lets each hash pass."""
    at = bit_of(hashes)
    return (screen.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
