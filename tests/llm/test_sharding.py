"""Sharding: the curve visits neighbours in turn, and runs are equal, gapless and compact."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from meridian.llm.sharding import hilbert_index, hilbert_shards


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_steps_to_a_neighbour(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_equal_gapless_and_prune(spark):
    rows = [(i, f"src{i % 16}", i * 37 % 1000) for i in range(2000)] + [(None, None, None), (7, "src7", 259)]
    placed = hilbert_shards(spark.createDataFrame(rows, "doc_id long, source string, n long"), ["source", "n"],
                            ["doc_id"], shards=8).collect()
    assert len(placed) == len(rows)
    slots, boxes = defaultdict(list), defaultdict(set)
    for r in placed:
        slots[r.shard].append(r.slot)
        boxes[r.shard].add((r.source, (r.n or 0) // 100))
    counts = [len(s) for s in slots.values()]
    assert len(slots) == 8 and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(b) for b in boxes.values()) < 2 * 160  # of 8 x 160 cells if rows were dealt at random


@pytest.mark.parametrize("n", [0, 3])
def test_few_rows(spark, n):
    df = spark.createDataFrame([(i, None, None) for i in range(n)], "doc_id long, source string, n long")
    assert sorted(r.slot for r in hilbert_shards(df, ["source", "n"], ["doc_id"]).collect()) == [0] * n
