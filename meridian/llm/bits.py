"""A bit table of 64-bit hashes: a set of bounded size that never misses a member.

It lets a scan drop the rows that can't match before anything is shuffled.  A few others
pass, more as the table fills, so an exact join has to follow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_BITS, MOST_BITS = 24, 28
SHIFTS = (0, 32)


def bits_for(members: int) -> int:
    """The size of a table in which about one other hash in 70 passes, as a power of two, as far as ``MOST_BITS`` allow it."""
    return min(max((16 * members - 1).bit_length(), TABLE_BITS), MOST_BITS)


def bit_table(hashes: DataFrame, column: str, bits: int = TABLE_BITS) -> np.ndarray:
    """Two bits for each hash in a table of ``2**bits``; at most ``2**bits / 64`` rows reach the driver."""
    mask = (1 << bits) - 1
    place = F.explode(F.array(*[F.expr(f"shiftrightunsigned({column}, {shift}) & {mask}") for shift in SHIFTS]))
    filled = (hashes.select(place.alias("bit")).groupBy(F.expr("bit div 64").alias("cell"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow())
    table = np.zeros((1 << bits) // 64, np.uint64)
    table[filled["cell"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return table


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be a member."""
    found = np.ones(len(hashes), bool)
    for shift in SHIFTS:
        bit = (hashes >> np.uint64(shift)) & np.uint64(len(table) * 64 - 1)
        found &= (table[(bit >> np.uint64(6)).astype("i8")] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def may_match(table: np.ndarray, column: Column) -> Column:
    """The same test as a column over long hashes."""

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_table(table, hashes.to_numpy(np.int64).view(np.uint64)))

    return test(column)
