"""A blocked Bloom filter over 64-bit hashes, stored as a table of 64-bit words.

Each hash sets four bits, one in each 16-bit lane of a single word, so the filter can be built with
a ``bit_or`` per word and probed with one join or array lookup. The word count is a power of two,
which allows a filter to be folded into a smaller one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright, shiftrightunsigned

LANES = 4

# 16 bits per hash gives a false positive rate of about 0.5%.
HASHES_PER_WORD = 4


def required_word_count(n_hashes: int) -> int:
    return 1 << (n_hashes // HASHES_PER_WORD).bit_length()


def word_index(hash_col: Column, n_words: int) -> Column:
    return shiftrightunsigned(hash_col, 4 * LANES).bitwiseAND(n_words - 1)


def bit_positions(hash_col: Column) -> list[Column]:
    """Return the bit positions that a hash sets within its word."""
    return [
        shiftright(hash_col, 4 * lane).bitwiseAND(15) + 16 * lane
        for lane in range(LANES)
    ]


def bit_at(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def bit_mask(hash_col: Column) -> Column:
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit), map(bit_at, bit_positions(hash_col))
    )


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Probe an in-memory filter for each hash. Both arrays must be unsigned."""
    blocks = words.take(((hashes >> 4 * LANES) & (len(words) - 1)).view(np.int64))
    lanes = (
        blocks >> (((hashes >> 4 * lane) & 15) + 16 * lane) for lane in range(LANES)
    )
    return (reduce(np.bitwise_and, lanes) & 1).astype(bool)
