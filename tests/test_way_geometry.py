"""Way geometry against a plain computation on the smallest tables and on made-up ways."""

from __future__ import annotations

import math

import pytest

from meridian.plans.maps.geometry import map_way_geometry, way_geometry
from meridian.sources.tables import read_table


def distance(a, b) -> float:
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    inner = math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(lo - lp)
    return 6_371_008.8 * math.acos(min(1.0, inner))


def test_made_up_ways(spark):
    rows = [(1, "node", 0.0, 0.0, None), (2, "node", 0.0, 1.0, None), (3, "node", None, 1.0, None),
            (1, "way", None, None, [1, 2]), (2, "way", None, None, [2, 3, 9, None, 1, 2]), (3, "way", None, None, None),
            (4, "way", None, None, [3, 3]), (5, "way", None, None, [1]), (6, "way", None, None, [None, None])]
    df = spark.createDataFrame(rows, "id long, kind string, lat double, lon double, node_refs array<long>")
    found = {r.id: tuple(r)[1:] for r in way_geometry(df).collect()}
    degree = pytest.approx(111195.08, abs=0.01)
    assert found[1] == (2, 0, False, [(0.0, 0.0), (0.0, 1.0)], degree, 0.0, 0.5)
    assert found[2] == (6, 3, True, [(0.0, 1.0), (0.0, 0.0), (0.0, 1.0)], pytest.approx(222390.16, abs=0.02), 0.0, 0.5)
    assert found[3] == (0, 0, False, [], 0.0, None, None) and found[4] == (2, 2, True, [], 0.0, None, None)
    assert found[5] == (1, 0, False, [(0.0, 0.0)], 0.0, 0.0, 0.0) and found[6][2] is False


def test_equal_to_plain_computation(spark, small_dir):
    latest = {}
    for r in read_table(spark, small_dir, "map_elements").collect():
        if (r.kind, r.id) not in latest or r.version > latest[r.kind, r.id].version:
            latest[r.kind, r.id] = r
    found = {r.id: r for r in map_way_geometry(spark, small_dir).collect()}
    assert found.keys() == {i for kind, i in latest if kind == "way"}
    for i, way in found.items():
        nodes = [latest.get(("node", ref)) for ref in latest["way", i].node_refs or []]
        points = [(n.lat, n.lon) for n in nodes if n and n.lat is not None and n.lon is not None]
        assert [tuple(p) for p in way.path] == points and way.n_missing == len(nodes) - len(points)
        assert way.length_m == pytest.approx(sum(map(distance, points, points[1:])), abs=1)
