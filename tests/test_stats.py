"""Statistics operators against NumPy on small made-up columns with nulls and repeats."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.operators import cooccurrence as co
from meridian.operators.cumulative import running_totals


def test_chi_square_example(spark):
    value = spark.range(1).select(co.chi_square_expr(F.lit(100), F.lit(15), F.lit(20), F.lit(30)).alias("c")).first()
    assert value["c"] == pytest.approx(21.502976, abs=1e-6)


def test_member_pairs_dedupe_and_order(spark):
    # Repeated and null members inside one record.
    df = spark.createDataFrame([("r1", ["b", "a", "b", None, "c"]), ("r2", []), ("r3", None)],
                               "id string, m array<string>")
    got = sorted((r["a"], r["b"]) for r in co.member_pairs(df, "m", carry=["id"]).collect())
    assert got == [("a", "b"), ("a", "c"), ("b", "c")]


def test_running_totals_match_cumsum(spark):
    rnd = random.Random(8)
    rows = [(float(i) + rnd.random() / 2, rnd.randint(0, 3), rnd.randint(0, 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "s double, x long, y long")
    got = {r["s"]: (r["cum_x"], r["cum_y"]) for r in running_totals(df, "s", ["x", "y"], descending=True).collect()}
    cx = cy = 0
    for s, x, y in sorted(rows, reverse=True):
        cx, cy = cx + x, cy + y
        assert got[s] == (cx, cy)
