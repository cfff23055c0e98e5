"""Text operators on small made-up rows, including odd ones."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from meridian.operators import text as tt
from meridian.operators.recommend import parse_rating_payloads


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_char_ngrams_example_and_unicode(spark):
    df = spark.createDataFrame([(1, "ab c"), (2, "  Ωμέ\tx ")], "id int, t string")
    got = {r["id"]: sorted(r["g"]) for r in df.select("id", tt.char_ngrams_expr("t").alias("g")).collect()}
    assert got[1] == ["a", "ab", "b", "c"]
    assert sorted(got[2]) == sorted(["Ω", "μ", "έ", "Ωμ", "μέ", "Ωμέ", "x"])


def test_hashed_buckets_are_standard_murmur3(spark):
    grams = ["a", "ab", "abc", "Ωμέ", "zz", "日本語", "abcd", "abcde"]
    df = spark.createDataFrame([(1, grams)], "id int, grams array<string>")
    got = collections.Counter({r["bucket"]: r["tf"] for r in tt.hashed_counts(df, "grams", 65536, ["id"]).collect()})
    expected = collections.Counter(murmur3_32(g.encode("utf-8")) % 65536 for g in grams)
    assert got == expected


def test_payload_parsing_example(spark):
    # Made-up payloads with malformed lines.
    df = spark.createDataFrame([(1, 9, "7,4.5\nx,3\n8\n9,nan\n +10 , 2 \r\n11,inf\n12,3,extra"), (2, 9, None)],
                               "payload_id long, user_id long, payload string")
    got = [(r["line_no"], r["business_id"], r["rating"]) for r in parse_rating_payloads(df).orderBy("line_no").collect()]
    assert got == [(1, 7, 4.5), (5, 10, 2.0), (7, 12, 3.0)]


def test_item_counts_match_counter(spark):
    rows = [(1, ["b", "a", "b", None, "c", "b"]), (2, []), (3, ["x"]), (4, None)]
    df = spark.createDataFrame(rows, "id int, items array<string>")
    got = {(r["id"], r["item"]): r["n"] for r in tt.count_items(df, ["id"], F.col("items"), "item").collect()}
    want = {(i, k): v for i, items in rows for k, v in collections.Counter(x for x in (items or []) if x).items()}
    assert got == want


def test_item_counts_shuffle_rows_before_their_items_are_taken(spark):
    df = spark.createDataFrame([(1, "a b a"), (1, "a"), (None, "b")], "id int, text string")
    counts = tt.count_items(df, ["id"], F.split("text", " "), "item")
    assert sorted(counts.collect(), key=str) == [(1, "a", 3), (1, "b", 1), (None, "b", 1)]
    above, _, below = counts._jdf.queryExecution().executedPlan().toString().partition("Generate")
    assert "Exchange" in below and "Exchange" not in above


def test_item_counts_are_dealt_over_more_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(tt, "ROWS_A_TASK", 10)
    rows = spark.range(95).select("id", F.array(F.lit("a")).alias("items"))
    assert "hashpartitioning(id" in (plan := tt.count_items(rows, ["id"], F.col("items"), "item")._jdf.queryExecution().toString())
    assert ", 10), REPARTITION_BY_NUM" in plan
