"""Bloom filters of fixed size, built in Spark and used in tasks.

However many hashes go in, a filter stays as large as its number of bits, so
it can be sent to every task. A crowded filter only lets more strangers pass;
whoever uses one must tell them apart later.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25


def bloom_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A filter of 2^``BITS`` bits over a column of well mixed 64-bit hashes."""
    low = (1 << BITS) - 1
    place = F.explode(F.array(F.col(column).bitwiseAND(low), F.shiftrightunsigned(column, 32).bitwiseAND(low)))
    words = (hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits"))).toArrow()
    bits = np.zeros(1 << (BITS - 6), dtype=np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter; never false for one that is."""
    low = np.uint64((1 << BITS) - 1)
    a, b = (hashes & low).astype(np.int64), ((hashes >> np.uint64(32)) & low).astype(np.int64)
    return ((bits[a >> 6] >> (a & 63)) & (bits[b >> 6] >> (b & 63)) & 1).astype(bool)
