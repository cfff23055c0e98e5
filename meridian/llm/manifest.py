"""Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The rows of a group, such as a source, are the leaves of a tree in which every run of
``FAN_OUT`` nodes gets a parent; the groups' roots are the leaves of one more tree.  A row
is checked against the dataset's root with nothing but its proof.

Nodes carry the interval of leaf ranks that they cover.  Leaves are dealt into buckets of
``LEVELS`` levels, so all ancestors of a leaf inside its bucket are the nodes whose
interval contains its rank, and the siblings on its way up are the parts of each
ancestor's interval that don't.  The buckets' topmost nodes are the leaves of the next
band of buckets, whose proofs are joined back to the buckets below.  No bucket holds more
than ``FAN_OUT**LEVELS`` nodes, however large a group is.

A null group comes first, like a null key.  Rows that repeat a key are ordered by their
digests, and each is a leaf.  Columns that aren't listed don't count.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators.cumulative import numbered, sorted_ranges
from meridian.session import checkpoint_dir
from meridian.sources.tables import read_table

FAN_OUT, LEVELS = 3, 4
BUCKET = FAN_OUT**LEVELS
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over all values, each with its length in bytes in front; ``-`` stands for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def covers(node: Column, place: Column) -> Column:
    return (node["low"] <= place) & (place < node["high"])


def ranked_leaves(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``tree`` (number of the row's group), ``place`` (rank in it by ``key``) and ``size`` (rows in it)."""
    # Texts are read and hashed once: what follows samples and sorts the digests alone.
    checkpoint_dir(leaves.sparkSession)
    ranges = sorted_ranges(leaves.checkpoint(), [F.col(group).asc_nulls_first(), F.col(key).asc_nulls_first(), F.col("digest")])
    runs = ranges.groupBy("_range", F.col(group).alias("_group")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    same = Window.partitionBy("_group")
    earlier = same.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_group", F.col("_range").alias("_run"), F.sum("_n").over(same).alias("size"),
                       (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    trees = numbered(runs.select(F.col("_group").alias("_tree_group"), "size").distinct(),
                     [F.col("_tree_group").asc_nulls_first()], "tree").drop("size")
    runs = runs.join(trees, F.col("_group").eqNullSafe(F.col("_tree_group")))
    placed = ranges.join(runs, (F.col("_range") == F.col("_run")) & F.col(group).eqNullSafe(F.col("_group")))
    return placed.select(*leaves.columns, "tree", (F.col("_place") + F.col("_shift")).alias("place"), "size")


def bucketed(nodes: DataFrame) -> DataFrame:
    """``tree, bucket, size, digest, members, parents``: buckets of neighbouring nodes with all nodes above them."""
    members = F.array_sort(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "size")])))
    held = nodes.groupBy("tree", "size", F.expr(f"place div {BUCKET}").alias("bucket")).agg(members.alias("members"))
    held = held.withColumn("level0", F.transform("members", lambda m: F.struct(
        m["place"].alias("low"), (m["place"] + 1).alias("high"), m["digest"].alias("digest"))))
    parents = []
    for level in range(1, LEVELS + 1):
        below = f"level{level - 1}"
        runs = F.expr(f"transform(sequence(0, (size({below}) - 1) div {FAN_OUT}), "
                      f"i -> slice({below}, cast(i * {FAN_OUT} + 1 as int), {FAN_OUT}))")
        above = F.transform(runs, lambda run: F.struct(run[0]["low"].alias("low"), F.element_at(run, -1)["high"].alias("high"),
                                                       F.sha2(joined(run), 256).alias("digest"), run.alias("children")))
        # A tree ends with the level that has a single node.
        grows = F.col("size") > FAN_OUT ** (level - 1)
        held = held.withColumn(f"parents{level}", F.when(grows, above))
        held = held.withColumn(f"level{level}", F.when(grows, F.transform(f"parents{level}", lambda n: F.struct(
            n["low"].alias("low"), n["high"].alias("high"), n["digest"].alias("digest")))).otherwise(F.col(below)))
        parents.append(F.coalesce(f"parents{level}", F.array()))
    return held.select("tree", "bucket", "size", F.col(f"level{LEVELS}")[0]["digest"].alias("digest"), "members",
                       F.concat(*parents).alias("parents"))


def with_paths(nodes: DataFrame, largest: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``path`` to nodes of ``tree, place, size, digest``: for each level up, the siblings' digests before and after.

    ``largest`` is the size of the largest tree.  ``above`` gets one row for each tree, and adds
    the ``path`` that goes on from its root and any columns that all its nodes are to carry.
    """
    buckets = bucketed(nodes).checkpoint()
    tops = buckets.select("tree", F.col("bucket").alias("place"), F.ceil(F.col("size") / BUCKET).alias("size"), "digest")
    upper = with_paths(tops, -(-largest // BUCKET), above) if largest > BUCKET else above(tops)
    carried = [c for c in upper.columns if c not in ("tree", "place", "size", "digest", "path")]
    upper = upper.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("path").alias("_path"), *carried)

    def way_up(place: Column) -> Column:
        ancestors = F.filter("parents", lambda node: covers(node, place))
        return F.transform(ancestors, lambda node: F.struct(
            joined(F.filter(node["children"], lambda child: child["high"] <= place)).alias("before"),
            joined(F.filter(node["children"], lambda child: child["low"] > place)).alias("after")))

    found = buckets.join(upper, (F.col("tree") == F.col("_tree")) & (F.col("bucket") == F.col("_place")))
    each = found.select("tree", "size", "parents", "_path", *carried, F.explode("members").alias("member"))
    return each.select("tree", "size", "member.*", F.concat(way_up(F.col("member.place")), "_path").alias("path"), *carried)


def proven(leaves: DataFrame, group: str, key: str) -> DataFrame:
    """Add ``group_root``, ``root`` and ``path`` to rows with a ``digest``."""
    ranked = ranked_leaves(leaves, group, key).drop(group)
    groups, largest = ranked.agg(F.max("tree") + 1, F.max("size")).first()
    no_path = F.array().cast("array<struct<before:string,after:string>>")

    def over_groups(roots: DataFrame) -> DataFrame:
        nodes = roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                             F.lit(groups or 0).cast("long").alias("size"), "digest")
        found = with_paths(nodes, groups or 0, lambda top: top.withColumns({"root": F.col("digest"), "path": no_path}))
        return found.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"),
                            F.col("digest").alias("group_root"), "root", "path")

    return with_paths(ranked, largest or 0, over_groups)


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along a path."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Proof of every document, and whether half of them still verify once their line feeds are deleted."""
    docs = read_table(spark, base, "documents")
    values = {c: F.col(c) for c in COLUMNS}
    tampered = row_digest((values | {"text": F.translate("text", "\n", "")}).values())
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaves = docs.select("doc_id", "source", row_digest(values.values()).alias("digest"), F.when(chosen, tampered).alias("tampered"))
    checked = proven(leaves, "source", "doc_id").withColumn(
        "folded_root", folded(F.coalesce("tampered", "digest"), F.col("path")))
    return checked.select("doc_id", F.col("digest").alias("leaf"), F.col("group_root").alias("subroot"), "root",
                          proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
