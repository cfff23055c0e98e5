"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a set of pivots, nearest first.
Each block of vectors posts these ranks in one inverted file per pivot.  A query reads
the files of its own nearest pivots, ranks the block by footrule distance (the summed
rank differences), and the nearest share of the block is reranked by exact inner
product.  Every vector is indexed; only the pivots are a sample, at most
``PIVOTS`` of ``PIVOT_SAMPLE`` vectors drawn by a hash of their ids.  The longest vectors
of a block are reranked for every query, as they can win at almost any angle.

Nearness is the largest inner product.  Vectors are lifted by one coordinate that evens
out their lengths, after which the nearest by angle has the largest inner product.

Rows with a null id or a null, zero or non-finite vector take no part, nor do vectors
whose size is not the most frequent one.  Rows that repeat an id count once, with their
smallest vector.  Of equal vectors only those with the smallest ids can be among the
nearest, so further copies are set aside before the search.  Other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.ranking import top_k_per_group
from meridian.sources.tables import read_table

NEAREST = 20
PIVOTS, ASKED_PIVOTS = 128, 96
PIVOT_SAMPLE, ALMOST_EQUAL = 2048, 0.9
RERANKED_SHARE, RERANKED_LEAST, RERANKED_LONGEST = 0.2, 512, 64
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048


def usable(df: DataFrame) -> DataFrame:
    """``vec_id, embedding``: one finite non-zero vector of the common size for each id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = df.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    vectors = sound.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    common = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("embedding") == (common.n if common else 0))


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors whose angles to a query order them by inner product."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
    return np.concatenate([scaled, rest], axis=1)


def spread_pivots(sample: np.ndarray) -> np.ndarray:
    """``PIVOTS`` of the vectors, or all of fewer.

    Those that point almost the same way as one before them come last: a crowd of pivots
    would outweigh the rest.  Lengths don't count, so a very long vector crowds out no other.
    """
    directions = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    apart, crowd = [0], []
    for row in range(1, len(sample)):
        if len(apart) == PIVOTS:
            break
        (apart if (directions[apart] @ directions[row]).max() < ALMOST_EQUAL else crowd).append(row)
    return sample[(apart + crowd)[:PIVOTS]]


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Pivot numbers from the nearest to the farthest for each vector."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")


def inverted_files(order: np.ndarray) -> np.ndarray:
    """For each pivot, its rank with every vector: pivots x vectors."""
    ranks = np.empty(order.shape[::-1], np.uint8)
    ranks[order.T, np.arange(len(order))] = np.arange(order.shape[1], dtype=np.uint8)[:, None]
    return ranks


def search_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray,
                 longest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, vector row and inner product of the ``k`` best reranked vectors for each query."""
    files = inverted_files(pivot_order(lifted(vectors, longest), pivots))
    flat = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1)
    asked = pivot_order(flat, pivots)[:, :ASKED_PIVOTS]
    wanted = np.arange(asked.shape[1], dtype=np.uint8)[:, None]
    reranked = min(len(ids), max(RERANKED_LEAST, int(len(ids) * RERANKED_SHARE)) + RERANKED_LONGEST)
    long = np.argsort(-(vectors**2).sum(axis=1), kind="stable")[:RERANKED_LONGEST]
    rows, found, scores = [], [], []
    for row, (query, pivot) in enumerate(zip(queries, asked, strict=True)):
        ranks = files[pivot]
        footrule = (np.maximum(ranks, wanted) - np.minimum(ranks, wanted)).sum(axis=0, dtype=np.uint16)
        footrule[long] = 0
        # Vectors are in id order, so adding the place breaks ties towards the smaller id.
        near = np.argpartition(footrule * np.int64(len(ids)) + np.arange(len(ids)), reranked - 1)[:reranked]
        near = near[ids[near] != own[row]]
        exact = (vectors[near] * query).sum(axis=1)  # unlike a matrix product, equal for equal vectors wherever they stand
        best = np.lexsort((ids[near], -exact))[:k]
        rows.append(np.full(len(best), row))
        found.append(near[best])
        scores.append(exact[best])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)


def nearest(df: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query, among all other rows."""
    vectors = usable(df).persist()
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    n, longest = vectors.agg(F.count("*"), F.max(length)).first()
    empty = df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not n:
        return empty
    apart = top_k_per_group(vectors, ["embedding"], [F.col("vec_id")], k + 1, "copy").persist()
    sample = apart.where("copy = 1").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()
    pivots = lifted(spread_pivots(np.array([r.embedding for r in sample], np.float64)), longest)

    queries = vectors.where(is_query)
    blocks, parts = -(-n // BLOCK_VECTORS), max(1, -(-queries.count() // BLOCK_QUERIES))
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    each_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    hashed = F.xxhash64("vec_id")
    held = apart.select(F.pmod(hashed, F.lit(blocks)).cast("int").alias("block"), each_part, "vec_id", "embedding")
    asked = queries.select(each_block, F.pmod(hashed, F.lit(parts)).cast("int").alias("part"), "vec_id", "embedding")

    def search(asking: pd.DataFrame, holding: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or holding.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        holding = holding.sort_values("vec_id")
        ids, own = holding["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
        row, found, score = search_block(np.stack(asking["embedding"]).astype(np.float64), own,
                                         np.stack(holding["embedding"]).astype(np.float64), ids, pivots, longest, k)
        return pd.DataFrame({"query_id": own[row], "vec_id": ids[found], "score": score})

    found = asked.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    return top_k_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k).select(*empty.columns)


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)
