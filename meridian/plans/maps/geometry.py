"""Shape, length and position of map ways, which carry no coordinates themselves.

A way's references are joined with the nodes, and the points that exist are put back in
the way's order.  Ways are gathered one by one, so no group outgrows its own way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.plans.maps.jobs import latest_elements
from meridian.sources.tables import read_table

EARTH_RADIUS_M = 6_371_008.8


def great_circle_m(a: Column, b: Column) -> Column:
    """Distance in metres between two ``lat, lon`` points in degrees, on a sphere."""
    half = lambda name: F.sin(F.radians(b[name] - a[name]) / 2)
    h = half("lat") * half("lat") + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * half("lon") * half("lon")
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def way_geometry(elements: DataFrame) -> DataFrame:
    """``id, n_refs, n_missing, closed, path, length_m, lat, lon`` of each way.

    References to nodes that are absent or lack coordinates count as missing.  Ways without
    any point have an empty path, length 0 and no position.
    """
    ways = elements.where("kind = 'way'").select("id", F.coalesce("node_refs", F.array().cast("array<long>")).alias("refs"))
    nodes = elements.where("kind = 'node' and lat is not null and lon is not null").select(F.col("id").alias("ref"), "lat", "lon")
    placed = ways.select("id", F.posexplode("refs").alias("place", "ref")).join(nodes, "ref")
    points = placed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "lat", "lon"))).alias("points"))
    path = F.transform("points", lambda p: F.struct(p["lat"].alias("lat"), p["lon"].alias("lon")))
    found = ways.join(points, "id", "left").withColumn(
        "path", F.coalesce(path, F.array().cast("array<struct<lat:double,lon:double>>")))
    n, refs = F.size("path"), F.size("refs")
    steps = F.transform(F.sequence(F.lit(1), n - 1), lambda i: great_circle_m(F.get("path", i - 1), F.get("path", i)))
    length = F.when(n > 1, F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)).otherwise(0.0)
    closed = (refs > 1) & F.coalesce(F.get("refs", F.lit(0)) == F.get("refs", refs - 1), F.lit(False))

    def middle(name: str) -> Column:
        values = F.transform("path", lambda p: p[name])
        return ((F.array_min(values) + F.array_max(values)) / 2).alias(name)

    return found.select("id", refs.alias("n_refs"), (refs - n).alias("n_missing"), closed.alias("closed"), "path",
                        length.alias("length_m"), middle("lat"), middle("lon"))


def map_way_geometry(spark: SparkSession, base: str) -> DataFrame:
    """Geometry of the latest version of every way."""
    return way_geometry(latest_elements(read_table(spark, base, "map_elements"), ["lat", "lon", "node_refs"]))
