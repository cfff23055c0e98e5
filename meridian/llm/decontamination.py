"""Benchmark decontamination with spaced seeds.

A seed is the hash of a 12-word window under a fixed mask that ignores some of its
positions, so a copied passage still hits after a word in an ignored position was
replaced.  Test items and training texts join on their seeds.  Each hit is verified on
the words themselves: at least ``SAME_WORDS`` of the two windows' words must be equal.

Most training windows hit nothing.  They are dropped where they are read, by a bit table
of the test seeds whose size is fixed, so only hits are ever shuffled.  A fuller table
lets more false hits through to the join but never loses one.

Null and empty texts match nothing, nor do items under 12 words, which are too short to
be told from chance.  Rows that share a document or item id count as one.  Columns other
than ids and texts are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.bits import bit_table, in_table
from meridian.llm.words import window_hashes, word_hashes
from meridian.sources.tables import read_table

SPAN = 12
# Every position is ignored by one mask at least, so an item of a single window still hits after any one word changed.
MASKS = ("111011010011", "110100111011", "101110110101", "011110101110")
SAME_WORDS = 10
TEXTS_A_BATCH = 512


def seeds(texts: list[str | None], span: int = SPAN) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each mask: text number, first word, seed of every window inside one text, and all words."""
    words, first = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    starts = np.flatnonzero(owner[:len(owner) - span + 1] == owner[span - 1:]) if len(owner) >= span else np.zeros(0, int)
    for number, mask in enumerate(MASKS):
        taken = [i for i, keep in enumerate(mask) if keep == "1"]
        yield owner[starts], starts, window_hashes(words, taken, number)[starts], words


def windows(df: DataFrame, key: str, text: str, table: np.ndarray | None = None) -> DataFrame:
    """``key, seed, words`` for every seed, or only for those that may be in ``table``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_A_BATCH):
                rows = batch.slice(at, TEXTS_A_BATCH)
                for owner, start, seed, words in seeds(rows[text].to_pylist()):
                    if table is not None:
                        hit = in_table(table, seed)
                        owner, start, seed = owner[hit], start[hit], seed[hit]
                    if not len(seed):
                        continue
                    spans = words[start[:, None] + np.arange(SPAN)].view("i8")
                    yield pa.RecordBatch.from_arrays(
                        [rows[key].take(pa.array(owner)), pa.array(seed.view("i8")),
                         pa.ListArray.from_arrays(pa.array(np.arange(0, spans.size + 1, SPAN), pa.int32()), spans.ravel())],
                        names=[key, "seed", "words"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(find, f"{key} {kind}, seed long, words array<long>")


def contaminated(docs: DataFrame, tests: DataFrame, doc_key: str = "doc_id", test_key: str = "item_id",
                 same: int = SAME_WORDS) -> DataFrame:
    """``doc_key, test_key, n_windows``: documents that hold a passage of a test item."""
    wanted = windows(tests.select(F.col(test_key).alias("_test"), "text"), "_test", "text")
    hits = windows(docs.select(F.col(doc_key).alias("_doc"), "text"), "_doc", "text", bit_table(wanted, "seed"))
    pairs = hits.withColumnRenamed("words", "own").join(wanted, "seed")
    equal = F.size(F.filter(F.zip_with("own", "words", lambda a, b: a == b), lambda x: x))
    return (pairs.where(equal >= same).groupBy(F.col("_doc").alias(doc_key), F.col("_test").alias(test_key))
            .agg(F.count_distinct("own").alias("n_windows")))


def without_contamination(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The documents that hold no passage of a test item."""
    found = contaminated(docs, tests).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_found"]), "left_anti")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item it comes from."""
    return contaminated(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
