"""Near-duplicate join on word shingles with MinHash signature prefixes.

1. Texts with equal shingle sets form a class; only one text of a class goes on, so
   copies are never compared with each other.
2. Each class has one MinHash signature per tree, and classes whose signatures share a
   prefix in some tree are candidates.  All trees use one prefix length: the longest at
   which a pair at the threshold still meets with the wanted recall.
3. Members of a node are tied to its smallest member only, which costs one row each
   rather than all pairs, and the ties are joined into candidate groups.
4. Inside each group the exact Jaccard similarity of every pair of classes is computed
   on the shingles themselves.  Groups are dealt out in blocks of bounded size, so a
   huge group spreads over many tasks, and only link counts and one tie per class leave
   a task.

Words are compared in lower case.  A text with fewer words than a shingle is one
shingle of its own; texts without any word, null included, are alike.  Rows that share
a document id count as one document with all its shingles; rows without an id stay
unlinked.  Columns other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.bits import bit_table, may_match
from meridian.llm.words import ODD, mixed, window_hashes, word_hashes
from meridian.operators.components import connected_components
from meridian.session import work_dir
from meridian.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES, TREE_DEPTH, RECALL = 20, 8, 0.999
BLOCK_CLASSES, BLOCK_SHINGLES = 1024, 1 << 21
TEXTS_A_BATCH, COLUMNS_A_PRODUCT = 512, 4096


def prefix_length(threshold: float, trees: int = TREES, depth: int = TREE_DEPTH, recall: float = RECALL) -> int:
    """Longest signature prefix at which a pair at the threshold still meets in a tree with this recall."""
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words, first = word_hashes(texts)
    shingles = window_hashes(words, range(size))
    sets = []
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin < size:
            sets.append(window_hashes(words[begin:end], range(end - begin), seed=end - begin)
                        if end > begin else np.zeros(1, np.uint64))
        else:
            sets.append(np.unique(shingles[begin:end - size + 1]))
    return sets


def signatures(docs: DataFrame, trees: int, depth: int) -> DataFrame:
    """``doc_id, text_key, digest, n_shingles, nodes``: hash of the text, digest of its shingle set, trie node of each tree."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_A_BATCH):
                rows = batch.slice(at, TEXTS_A_BATCH)
                sets = shingle_sets(rows["text"].to_pylist())
                sizes = np.fromiter(map(len, sets), "i8", len(sets))
                joined, begins = np.concatenate(sets), np.cumsum(sizes) - sizes
                nodes = np.empty((len(sets), trees), np.uint64)
                for tree in range(trees):
                    node = np.full(len(sets), tree, np.uint64)
                    for level in range(depth):
                        low = np.minimum.reduceat((joined * ODD[1024 + tree * TREE_DEPTH + level]) >> np.uint64(24), begins)
                        node = mixed(node * ODD[0] + low)
                    nodes[:, tree] = node
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["text_key"], pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                     pa.array(sizes), pa.ListArray.from_arrays(
                         pa.array(np.arange(0, nodes.size + 1, trees), pa.int32()), nodes.view("i8").ravel())],
                    names=["doc_id", "text_key", "digest", "n_shingles", "nodes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        sign, f"doc_id {kind}, text_key long, digest binary, n_shingles long, nodes array<long>")


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``node, component``: classes tied together by shared trie nodes."""
    posted = classes.select("class", F.explode("nodes").alias("trie_node"))
    shared = (posted.groupBy("trie_node").agg(F.min("class").alias("first"), F.max("class").alias("last"))
              .where("first != last").drop("last"))
    return connected_components(posted.join(shared, "trie_node"), "class", "first")


def dealt_blocks(members: DataFrame) -> DataFrame:
    """Deal groups over cells: small groups share one, large ones are cut into blocks that meet in pairs.

    ``members``: ``class, component, n_shingles``.  A class of a group of b blocks goes to b cells.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_CLASSES), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b")))
    return (members.join(sizes.select("component", blocks.alias("blocks")), "component")
            .withColumn("block", own).withColumn("pair", F.explode(meets))
            .select("class", "component", "block", "pair.a", "pair.b", "blocks"))


def linked_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets have at least this Jaccard similarity, as a square boolean matrix."""
    sizes = np.fromiter(map(len, sets), "i8", len(sets))
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    kept = counts[column] > 1
    row, column = row[kept], (np.cumsum(counts > 1) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_A_PRODUCT):
        begin, end = np.searchsorted(column, [low, low + COLUMNS_A_PRODUCT])
        held = np.zeros((len(sets), COLUMNS_A_PRODUCT), np.float32)
        held[row[begin:end], column[begin:end] - low] = 1
        common += held @ held.T
    alike = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(alike, False)
    return alike


def smallest_tied(alike: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the smallest row it is tied to over any number of links."""
    label = np.arange(len(alike))
    while True:
        near = np.minimum(label, np.where(alike, label, len(alike)).min(axis=1))
        if (near == label).all():
            return label
        label = near[near]


def verified(dealt: DataFrame, threshold: float) -> DataFrame:
    """``class, tie, links`` of each cell: links found there and the smallest class each one is tied to."""

    def verify(cell: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in cell.groupby("component", sort=False):
            texts = group.groupby("class", sort=True).agg({"block": "first", "text": list})
            owner = np.repeat(np.arange(len(texts)), texts["text"].map(len))
            parts = shingle_sets(texts["text"].explode().tolist())
            sets = [np.unique(np.concatenate([parts[i] for i in np.flatnonzero(owner == k)])) if len(owner) > len(texts)
                    else parts[k] for k in range(len(texts))]
            alike = linked_pairs(sets, threshold)
            block = texts["block"].to_numpy()
            if group["a"].iloc[0] != group["b"].iloc[0]:
                alike &= block[:, None] != block
            names, links = texts.index.to_numpy(), alike.sum(axis=1)
            some = links > 0
            out.append(pd.DataFrame({"class": names[some], "tie": names[smallest_tied(alike)[some]], "links": links[some]}))
        return pd.concat(out)

    # Groups of one block share cells; each pair of blocks of a larger group has its own.
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(4096))).otherwise(F.xxhash64("component"))
    kind = dealt.schema["class"].dataType.simpleString()
    return dealt.withColumn("cell", cell).groupBy("cell", "a", "b").applyInPandas(
        verify, f"class {kind}, tie {kind}, links long")


def classified(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``near_duplicates`` with ``text_key, digest``, the hashes of each row's text and shingle set."""
    spark = docs.sparkSession
    path = work_dir(spark, "signatures")
    signatures(docs, TREES, prefix_length(threshold)).write.parquet(path)
    signed = spark.read.parquet(path)
    classes = signed.groupBy("digest").agg(F.min("doc_id").alias("class"), F.count("*").alias("copies"))
    first = signed.join(classes.select("digest", F.col("class").alias("doc_id")), ["digest", "doc_id"]).select(
        F.col("doc_id").alias("class"), "n_shingles", "nodes")
    groups = candidate_groups(first)
    members = groups.withColumnRenamed("node", "class").join(first.select("class", "n_shingles"), "class")
    dealt = dealt_blocks(members.distinct())
    texts = docs.select(F.col("doc_id").alias("class"), "text")
    links = verified(dealt.join(texts, "class"), threshold).checkpoint()
    tied = connected_components(links, "class", "tie").withColumnRenamed("node", "class")
    counted = links.groupBy("class").agg(F.sum("links").alias("links")).join(tied, "class")
    named = classes.join(counted, "class", "left")
    return signed.select("doc_id", "text_key", "digest").join(named, "digest").select(
        "doc_id", "text_key", "digest", F.coalesce("component", "class").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "copies")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, class_id, links, copies`` for every row.

    ``class_id`` is the smallest document id among all texts tied by links, ``links`` counts
    the different texts at or over the threshold, ``copies`` the rows with an equal shingle set.
    """
    return classified(docs, threshold).drop("text_key", "digest")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates, and of each class the one with the smallest id.

    Of rows that share both their id and their shingle set one stays.  Rows without an id all stay,
    and so do different texts that share an id.
    """
    found = classified(docs.select("doc_id", "text"))
    same = found.where("doc_id = class_id and copies > 1").groupBy("doc_id", "digest").agg(
        F.count("*").alias("n"), F.min("text_key").alias("kept"), F.collect_set("text_key").alias("keys")).where("n > 1")
    repeated = same.select("doc_id", "kept", F.explode("keys").alias("text_key")).checkpoint()
    extra = found.where("doc_id != class_id").select("doc_id", "text_key").distinct().union(
        repeated.select("doc_id", "text_key")).toDF("_extra", "_extra_key")
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    single = keyed.join(extra, (F.col("doc_id") == F.col("_extra")) & (F.col("_key") == F.col("_extra_key")), "left_anti")
    # Few rows are repeated: most others are dropped where they are read, not shuffled to the join.
    wanted = repeated.where("text_key = kept").select(F.col("doc_id").alias("_extra"), F.col("kept").alias("_extra_key"))
    both = F.xxhash64("doc_id", "_key")
    near = keyed.where(may_match(bit_table(wanted.select(F.xxhash64("_extra", "_extra_key").alias("key")), "key"), both))
    again = near.join(wanted, (F.col("doc_id") == F.col("_extra")) & (F.col("_key") == F.col("_extra_key")), "left_semi")
    return single.union(again.dropDuplicates(["doc_id", "_key"])).drop("_key")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class and link count of every document."""
    return near_duplicates(read_table(spark, base, "documents"))
