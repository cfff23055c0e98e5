"""Row numbers and running aggregates over a global order, without a single-task sort.

Spark range-partitions the rows by the order, so the number of ranges follows the
session's shuffle partitions and adaptive execution, and sorts each range.  The
sorted rows are checkpointed, because range borders are sampled and a second run
could draw others.  Each range then adds one row to a small table whose own running
aggregate gives every range its offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import checkpoint_dir

ROW_BITS = 33  # monotonically_increasing_id keeps the row within its partition in the lower 33 bits


def sorted_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows with ``_range`` and ``_place``: number of the sorted range and place inside it."""
    checkpoint_dir(df.sparkSession)
    row = F.col("_row")
    return (df.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("_row", F.monotonically_increasing_id())
            .withColumns({"_range": F.shiftright(row, ROW_BITS), "_place": row.bitwiseAND((1 << ROW_BITS) - 1)})
            .drop("_row").checkpoint())


def with_offsets(ranges: DataFrame, aggregate: Callable[[Column], Column], values: dict[str, Column]) -> DataFrame:
    """Add, for each named value, its aggregate over all ranges before the row's own (null for none)."""
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    each = ranges.groupBy("_range").agg(*[aggregate(value).alias(name) for name, value in values.items()])
    offsets = each.select("_range", *[aggregate(F.col(name)).over(before).alias(name) for name in values])
    return ranges.join(F.broadcast(offsets), "_range")  # one row for each range


def numbered(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 0-based place of every row in the order; end the order with a unique column."""
    placed = with_offsets(sorted_ranges(df, order), F.sum, {"_before": F.lit(1)})
    return placed.withColumn(name, F.coalesce("_before", F.lit(0)) + F.col("_place")).drop(
        "_range", "_place", "_before")


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str], descending: bool = False,
                   prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows at or before this row in the order.

    ``order_col`` must be distinct across rows (aggregate by it first) and non-null.
    """
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = with_offsets(sorted_ranges(df, [order]), F.sum, {f"_o_{c}": F.col(c) for c in sum_cols})
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.coalesce(f"_o_{c}", F.lit(0)) + F.sum(c).over(within))
    return out.drop("_range", "_place", *[f"_o_{c}" for c in sum_cols])


def running_max_before(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Add ``max_before``: the largest ``value_col`` over rows earlier in ``order_col`` (null for none)."""
    within = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    out = with_offsets(sorted_ranges(df, [F.col(order_col)]), F.max, {"_prev": F.col(value_col)})
    return out.withColumn("max_before", F.greatest("_prev", F.max(value_col).over(within))).drop(
        "_range", "_place", "_prev")
