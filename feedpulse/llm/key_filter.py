"""A small picture of a large set of keys, to drop other rows before they are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits per key while the set is small, and the most bits in all: 32 MB in each Python worker.
BITS_PER_KEY = 16
MOST_BITS = 1 << 28
LEAST_BITS = 1 << 20


def key_filter(keys: DataFrame, column: str) -> Broadcast:
    """One bit per place that a key of ``column`` (evenly spread longs) falls on.

    Tasks pass rows whose bit is set; a join with the keys themselves must follow. A set too
    large for the most bits lets more other rows through, and never stops a wanted one.
    """
    bits = min(max(1 << (BITS_PER_KEY * keys.count()).bit_length(), LEAST_BITS), MOST_BITS)
    place = F.pmod(F.col(column), F.lit(bits)) + 1
    blocks = (keys.groupBy(F.bitmap_bucket_number(place).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow())
    size = 4096  # bytes of one block
    found = np.zeros((bits // (8 * size), size), np.uint8)
    for block, content in zip(blocks["block"].to_pylist(), blocks["bits"]):
        found[block - 1] = np.frombuffer(content.as_buffer(), np.uint8)
    return keys.sparkSession.sparkContext.broadcast(found.ravel())


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys may be in the set."""
    place = keys.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
