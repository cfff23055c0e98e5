"""Pairs of members within records, co-occurrence counts and the 2x2 chi-square test.

Pairs are generated inside each record (sorted distinct members, ``posexplode``
and ``slice``), so producing them needs no self-join; the only shuffle is the
``groupBy`` that counts each pair, which aggregates partially before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def empty_strings() -> Column:
    """A typed empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def sorted_distinct(members: Column) -> Column:
    """Distinct non-null members in ascending binary order."""
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(members, empty_strings()), lambda m: m.isNotNull())))


def member_pairs(df: DataFrame, members: str, carry: Sequence[str | Column] = (), a: str = "a",
                 b: str = "b") -> DataFrame:
    """One row per unordered pair of distinct members of a record, ``a < b``, plus ``carry`` columns."""
    carry_cols = [F.col(c) if isinstance(c, str) else c for c in carry]
    prepared = df.select(*carry_cols, sorted_distinct(F.col(members)).alias("_m"))
    carry_names = [c for c in prepared.columns if c != "_m"]
    firsts = prepared.select(*carry_names, "_m", F.posexplode("_m").alias("_i", a))
    return firsts.select(*carry_names, a, F.explode(F.slice("_m", F.col("_i") + 2, F.size("_m"))).alias(b))


def pair_counts(df: DataFrame, members: str, a: str = "a", b: str = "b") -> DataFrame:
    """``a, b, n_ab``: number of records holding both members."""
    return member_pairs(df, members, a=a, b=b).groupBy(a, b).agg(F.count(F.lit(1)).alias("n_ab"))


def record_counts(df: DataFrame, members: str, name: str = "term") -> DataFrame:
    """``name, n``: number of records holding the member (repeats within a record count once)."""
    return (df.select(F.explode(sorted_distinct(F.col(members))).alias(name))
            .groupBy(name).agg(F.count(F.lit(1)).alias("n")))


def occurrence_counts(df: DataFrame, members: str, name: str = "term") -> DataFrame:
    """``name, n``: every occurrence counts, repeats within a record included."""
    return (df.select(F.explode(members).alias(name)).where(F.col(name).isNotNull())
            .groupBy(name).agg(F.count(F.lit(1)).alias("n")))


def chi_square_expr(t: Column, n_ab: Column, n_a: Column, n_b: Column, yates: bool = True) -> Column:
    """Yates-corrected (by default) 2x2 independence statistic in doubles; null for a zero margin."""
    t, n_ab, n_a, n_b = (c.cast("double") for c in (t, n_ab, n_a, n_b))
    deviation = F.abs(t * n_ab - n_a * n_b)
    if yates:
        deviation = F.greatest(F.lit(0.0), deviation - t / F.lit(2.0))
    denominator = n_a * n_b * (t - n_a) * (t - n_b)
    return F.when(denominator != F.lit(0.0), t * deviation * deviation / denominator)


def pair_chi_square(df: DataFrame, members: str, yates: bool = True) -> DataFrame:
    """``a, b, n_ab, n_a, n_b, chi2`` for every co-occurring pair; T counts all records."""
    total = df.count()
    pairs = pair_counts(df, members)
    counts = record_counts(df, members)
    ca = counts.select(F.col("term").alias("a"), F.col("n").alias("n_a"))
    cb = counts.select(F.col("term").alias("b"), F.col("n").alias("n_b"))
    joined = pairs.join(ca, "a").join(cb, "b")
    return joined.select("a", "b", "n_ab", "n_a", "n_b",
                         chi_square_expr(F.lit(total), F.col("n_ab"), F.col("n_a"), F.col("n_b"), yates).alias("chi2"),
                         F.lit(total).cast("bigint").alias("t"))
