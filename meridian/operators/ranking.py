"""Top-k selections with explicit, total orderings.

``top_k`` keeps the k first rows of a total order and numbers them; Spark plans it
as ``TakeOrderedAndProject`` (a bounded heap per partition, then a merge), so no
task ever sorts the whole input.  ``top_k_per_group`` uses ``row_number`` over a
partitioned window followed by a ``<= k`` filter, which Spark turns into a
partial ``WindowGroupLimit`` before the shuffle: each partition sends at most k
rows per group, however large the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank_col`` = 1..k (int)."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with ``rank_col`` = 1..k (int)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def value_counts(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Occurrences of each non-null value: ``(name, n)``; partial aggregation before the shuffle."""
    name = name or col
    return df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(name)).agg(F.count(F.lit(1)).alias("n"))


def top_values(df: DataFrame, col: str, k: int, name: str | None = None) -> DataFrame:
    """``rank, name, n`` of the k most frequent values; ties by value ascending."""
    name = name or col
    counts = value_counts(df, col, name)
    return top_k(counts, [F.desc("n"), F.asc(name)], k).select("rank", name, "n")
