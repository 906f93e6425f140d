"""A filter of fixed size for 64-bit hashes, small enough to send to every task.

It never misses a hash that it was made of.  The more it was made of, the more other
hashes it lets through, so it only saves work: whatever uses it decides by itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the filter: 8 MB, whatever the input.
WORD_BITS = 20


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of well-mixed 64-bit hashes.  The driver gets its words, never the hashes."""
    word = F.shiftrightunsigned(column, 64 - WORD_BITS)
    bit = F.expr(f"shiftleft(1L, CAST({column} & 63 AS INT))")
    found = hashes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).where("word IS NOT NULL").toArrow()
    words = np.zeros(1 << WORD_BITS, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return words


def may_hold(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hashes = hashes.view(np.uint64)
    return words[hashes >> np.uint64(64 - WORD_BITS)] >> (hashes & np.uint64(63)) & np.uint64(1) == 1
