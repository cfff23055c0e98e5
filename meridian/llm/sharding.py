"""Hilbert-curve shards: rows alike in several metadata columns lie in the same files.

Each dimension is quantised into ``2**bits`` cells at quantiles over all rows, the
cells are mapped to their index on a Hilbert curve, and the rows sorted by that
index are cut into runs of equal row count.  A run covers a compact box of the
metadata space, so file statistics on any of the dimensions let a reader skip files.

Null values and an absent quantile fall into the lowest cell.  Ties on the curve are
ordered by document id, size and text checksum, so one crowded cell is spread over
many sort ranges.  Repeated rows each take a slot.  Columns besides the id, the text
and the dimensions are not carried.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.operators.cumulative import numbered
from meridian.sources.tables import read_table

SHARDS = 8
CELL_BITS = 5
DIMENSIONS = ("lang", "source", "n_chars")
KEY_BYTES = 6  # as many bytes of a string as a double holds exactly


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Index on the Hilbert curve of integer points, one row each, with ``bits`` bits a dimension.

    Gray-code rotations undo each level's reflection; the bits of the result are then
    read across the dimensions, the highest level first.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for axis in x:
            flip = (axis & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for d in range(1, len(x)):
        x[d] ^= x[d - 1]
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= parity
    index = np.zeros_like(parity)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | ((axis >> level) & 1)
    return index


def numeric_keys(df: DataFrame, dimensions: Sequence[str]) -> dict[str, Column]:
    """An order-preserving number for each dimension; strings by the bytes after their common prefix."""
    texts = [d for d in dimensions if isinstance(df.schema[d].dataType, T.StringType)]
    ends = df.agg(*[f(d).alias(f"{name}_{d}") for d in texts for name, f in (("min", F.min), ("max", F.max))],
                  F.lit(0)).first()
    keys = {}
    for d in dimensions:
        if d not in texts:
            keys[d] = F.col(d).cast("double")
            continue
        low, high = (ends[f"{name}_{d}"] or "" for name in ("min", "max"))
        shared = next((i for i, (a, b) in enumerate(zip(low, high, strict=False)) if a != b), min(len(low), len(high)))
        tail = F.substring(F.encode(F.substring(d, shared + 1, KEY_BYTES), "UTF-8"), 1, KEY_BYTES)
        keys[d] = F.conv(F.rpad(F.hex(tail), 2 * KEY_BYTES, "0"), 16, 10).cast("double")
    return keys


def on_curve(df: DataFrame, dimensions: Sequence[str], bits: int, name: str = "curve") -> DataFrame:
    """Add the Hilbert index of each row's quantised dimensions."""
    keys = numeric_keys(df, dimensions)
    fractions = [i / (1 << bits) for i in range(1, 1 << bits)]
    borders = df.agg(*[F.percentile_approx(keys[d], fractions).alias(d) for d in dimensions]).first()

    @F.pandas_udf("long")
    def index(keyed: pd.DataFrame) -> pd.Series:
        cells = [np.searchsorted(np.unique(borders[d] or []), keyed[d].fillna(-np.inf).to_numpy()) for d in dimensions]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return df.withColumn(name, index(F.struct(*[keys[d].alias(d) for d in dimensions])))


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], unique: Sequence[str], shards: int = SHARDS,
                   bits: int = CELL_BITS) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot``: equal runs along the curve; ``unique`` columns order its ties."""
    order = [F.col(c) for c in ("curve", *unique)]
    placed = numbered(on_curve(df, dimensions, bits), order)
    total = df.count()
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("position") - first).drop(
        "position")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Deal all documents into eight shards of equal row count along a language-source-length curve."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", *DIMENSIONS, (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    placed = hilbert_shards(docs, DIMENSIONS, ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
