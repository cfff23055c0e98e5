"""Portable, partition-independent key hashing.

``uniform_hash(seed, *keys)`` is the integer value of the first eight hex digits
of the lower-case MD5 digest of ``seed:key1:key2...`` divided by 2**32, a number
in [0, 1).  Because it depends only on the key, splits and samples built on it
are reproducible, independent of partitioning and of task retries, and can be
recomputed by any SQL engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(seed: int | str, *keys: Column | str) -> Column:
    """The text that is hashed: ``seed:key1:key2...``."""
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])


def hash_int(seed: int | str, *keys: Column | str) -> Column:
    """Integer of the first eight hex digits of the MD5 digest, 0 .. 2**32 - 1."""
    return F.conv(F.substring(F.md5(hash_key(seed, *keys)), 1, 8), 16, 10).cast("bigint")


def uniform_hash(seed: int | str, *keys: Column | str) -> Column:
    """A uniform number in [0, 1) derived from the key: ``hash_int / 2**32``."""
    return hash_int(seed, *keys) / F.lit(float(2**32))


def split_label(seed: int | str, keys: list[Column | str], weights: list[tuple[str, float]]) -> Column:
    """Name of the side whose cumulative weight range holds the key's uniform hash.

    ``weights`` is a list of ``(name, weight)``; the weights are normalised to sum to 1.
    """
    h = uniform_hash(seed, *keys)
    total = float(sum(w for _, w in weights))
    expr = None
    cumulative = 0.0
    for name, weight in weights[:-1]:
        cumulative += weight / total
        expr = (F.when(h < F.lit(cumulative), F.lit(name)) if expr is None
                else expr.when(h < F.lit(cumulative), F.lit(name)))
    last = F.lit(weights[-1][0])
    return last if expr is None else expr.otherwise(last)
