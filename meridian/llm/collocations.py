"""Phrase collocations: word sequences that occur together far more than apart.

A first pass finds every phrase that may be frequent.  N-grams are hashed and dealt over
partitions, and each partition keeps one Misra-Gries summary: a bounded number of
counters that, when full, all give up the count of the first one that doesn't fit.  There
are so many partitions that a summary's capacity exceeds its mass divided by the
threshold, so what a counter gives up in all stays under the threshold, and each n-gram
that reaches the threshold survives.  Should more land in a partition than expected, its
summary grows instead.  Phrases of three and four words are looked at only where all
their word pairs survived.

The second pass counts the surviving phrases exactly, and drops those under the
threshold.  Both passes add up each slab of text before anything is shuffled.  A slab sends
each partition one row with all of its hashes in order, stored by their small distances.

Text is compared with A to Z in lower case.  Punctuation and line ends break phrases.
Null texts are empty, a null language is ``und``, and repeated rows count as often as they
occur.  Other columns are not read.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.bits import bit_table, bits_for, in_table
from meridian.llm.words import hashed_runs, mixed, window_hashes
from meridian.operators.ranking import top_k_per_group
from meridian.session import checkpoint_dir
from meridian.sources.tables import read_table

LONGEST, THRESHOLD, LISTED = 4, 30, 2000
MOST_INSIDE = 80  # percent of a phrase's occurrences that may lie inside one longer phrase
SCALE = 2_000_000
CAPACITY = 1 << 20
SLAB_BYTES, ROWS_A_BATCH = 8 << 20, 1 << 16
BREAKS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
WORD, BREAK = np.ones(256, bool), np.zeros(256, bool)
WORD[list(BREAKS + BLANKS)] = False
BREAK[list(BREAKS)] = True


class Slab:
    """Words of many texts, and the hashes of their phrases."""

    def __init__(self, langs: list[str], texts: list[str]):
        encoded = [t.encode("utf-8", "replace").lower() + b"\n" for t in texts]
        codes = np.frombuffer(b"".join(encoded), np.uint8)
        self.words, self.starts, self.ends = hashed_runs(codes, WORD)
        self.piece = np.searchsorted(np.flatnonzero(BREAK[codes]), self.starts)
        self.langs = sorted(set(langs))
        number = np.searchsorted(self.langs, langs)
        borders = np.cumsum([len(e) for e in encoded])
        self.lang = number[np.searchsorted(borders, self.starts, side="right")]
        self.salt = np.array([int.from_bytes(blake2b(x.encode("utf-8", "replace"), digest_size=8).digest()) for x in self.langs], np.uint64)
        self.codes, self.places = codes, np.concatenate([[0], np.cumsum(self.ends - self.starts + 1)])

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``length`` words inside one piece; languages differ in their hashes."""
        last = length - 1
        inside = np.flatnonzero(self.piece[:len(self.piece) - last] == self.piece[last:])
        hashes = window_hashes(self.words, range(length), length)[inside]
        return inside, mixed(hashes ^ self.salt[self.lang[inside]])

    @cached_property
    def plain(self) -> np.ndarray:
        """The bytes of all words, each with one space after it."""
        word = WORD[self.codes]
        after = np.concatenate([[False], word[:-1]])
        return np.where(word, self.codes, np.uint8(32))[word | after]

    def texts(self, first: np.ndarray, length: int) -> pa.StringArray:
        """The phrases of ``length`` words that begin at these words, with one space between words."""
        begin = self.places[first]
        sizes = self.places[first + length] - 1 - begin
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        taken = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], sizes)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype("i4")), pa.py_buffer(self.plain[taken]))


def slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[Slab]:
    langs, texts, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            langs.append(lang.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= SLAB_BYTES:
                yield Slab(langs, texts)
                langs, texts, size = [], [], 0
    if texts:
        yield Slab(langs, texts)


def known_pairs(slab: Slab, pairs: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Which phrases consist of surviving word pairs only."""
    start, hashes = slab.phrases(2)
    known = np.zeros(len(slab.words) + 1, np.int64)
    known[start[in_table(pairs, hashes)] + 1] = 1
    known = np.cumsum(known)
    return known[first + length - 1] - known[first] == length - 1


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def packed(numbers: np.ndarray) -> bytes:
    """The numbers with their bytes sorted by place, so that the zeros of small numbers lie together and compress."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


class Summary:
    """A Misra-Gries summary that undercounts by ``taken`` at most, always under the threshold."""

    def __init__(self, capacity: int, threshold: int):
        self.capacity, self.threshold, self.taken = capacity, threshold, 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        if len(self.keys) > self.capacity:
            least = int(-np.partition(-self.counts, self.capacity)[self.capacity])
            if self.taken + least < self.threshold:
                self.taken += least
                left = self.counts > least
                self.keys, self.counts = self.keys[left], self.counts[left] - least
            else:
                self.capacity *= 2

    def survivors(self) -> np.ndarray:
        return self.keys[self.counts + self.taken >= self.threshold]


def frequent_hashes(docs: DataFrame, lengths: range, partitions: int, threshold: int = THRESHOLD, capacity: int = CAPACITY,
                    pairs: np.ndarray | None = None) -> DataFrame:
    """``gram``: hashes of all phrases of these lengths that reach the threshold, and of some that come near it."""

    # Hashes are spread evenly, so equal ranges of them make equal partitions.
    borders = np.array([(part << 64) // partitions - (1 << 63) for part in range(1, partitions)], np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches):
            for length in lengths:
                first, hashes = slab.phrases(length)
                if pairs is not None:
                    hashes = hashes[known_pairs(slab, pairs, first, length)]
                keys, counts = np.unique(hashes.view(np.int64), return_counts=True)
                ends = np.searchsorted(keys, borders)
                grams, numbers = np.split(keys, ends), np.split(counts, ends)
                filled = [part for part, held in enumerate(grams) if len(held)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(filled, pa.int32()), pa.array([packed(np.diff(grams[part], prepend=0)) for part in filled], pa.binary()),
                    pa.array([packed(numbers[part]) for part in filled], pa.binary())], names=["part", "grams", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, held, size = Summary(capacity, threshold), [], 0
        for batch in batches:
            for grams, counts in zip(batch["grams"], batch["counts"], strict=True):
                held.append((np.cumsum(unpacked(grams.as_py())), unpacked(counts.as_py())))
                size += len(held[-1][0])
                if size >= capacity:
                    summary.merge(*map(np.concatenate, zip(*held, strict=True)))
                    held, size = [], 0
        if held:
            summary.merge(*map(np.concatenate, zip(*held, strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(summary.survivors())], names=["gram"])

    counted = docs.mapInArrow(count, "part int, grams binary, counts binary")
    return counted.repartitionById(partitions, "part").mapInArrow(summarise, "gram long")


def exact_counts(docs: DataFrame, table: np.ndarray, threshold: int = THRESHOLD) -> DataFrame:
    """``lang, words, phrase, n`` of all frequent phrases; the phrase of no words counts all words."""

    def batch(langs: pa.Array, words: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([langs, pa.array(np.full(len(langs), words, "i4")), phrases, pa.array(counts, pa.int64())],
                                          names=["lang", "words", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in slabs(batches):
            names = pa.array(slab.langs, pa.string())
            yield batch(names, 0, pa.array([""] * len(names)), np.bincount(slab.lang, minlength=len(names)))
            for length in range(1, LONGEST + 1):
                first, hashes = slab.phrases(length)
                known = in_table(table, hashes)
                _, place, counts = np.unique(hashes[known], return_index=True, return_counts=True)
                first = first[known][place]
                for at in range(0, len(first), ROWS_A_BATCH):
                    part = first[at:at + ROWS_A_BATCH]
                    yield batch(names.take(pa.array(slab.lang[part])), length, slab.texts(part, length), counts[at:at + ROWS_A_BATCH])

    counted = docs.mapInArrow(count, "lang string, words int, phrase string, n long")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= threshold) | (F.col("words") == 0))


def frequent_phrases(docs: DataFrame, threshold: int = THRESHOLD, capacity: int = CAPACITY) -> DataFrame:
    """Exact counts of all phrases of up to ``LONGEST`` words that reach the threshold in their language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    # Every word takes two bytes at least, so this bounds the mass of two phrase lengths.
    mass = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    partitions = mass // (capacity * threshold) + 1
    short = frequent_hashes(texts, range(1, 3), partitions, threshold, capacity).checkpoint()
    # The tables grow with what they hold: a full one lets every phrase through, and all of their texts would be shuffled.
    pairs = bit_table(short, "gram", bits_for(short.count()))
    grams = short.union(frequent_hashes(texts, range(3, LONGEST + 1), partitions, threshold, capacity, pairs)).checkpoint()
    return exact_counts(texts, bit_table(grams, "gram", bits_for(grams.count())), threshold)


def part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("split", first, length), " ")


def scored(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score``: each phrase of several words with its weakest cut."""
    phrases = counts.where("words > 1").withColumn("split", F.split("phrase", " "))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", part(1, F.col("k")).alias("left"),
        part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    parts = counts.where("words > 0")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr(f"{SCALE} * cast(a as decimal(20)) div (cast(l as decimal(20)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return cuts.groupBy("lang", "phrase", "a").agg(weakest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def inside_longer(counts: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: the count of the most frequent longer phrase around each phrase."""
    phrases = counts.where("words > 2").withColumn("split", F.split("phrase", " "))
    sizes = phrases.withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    places = sizes.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    return places.groupBy("lang", part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, listed: int = LISTED, threshold: int = THRESHOLD, capacity: int = CAPACITY) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the phrases whose parts occur together most, for each language."""
    checkpoint_dir(docs.sparkSession)
    counts = frequent_phrases(docs, threshold, capacity).checkpoint()
    own = F.expr(f"100 * cast(longer as decimal(20)) >= {MOST_INSIDE} * cast(a as decimal(20))")
    kept = scored(counts).join(inside_longer(counts), ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~own)
    best = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], listed)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest collocations of every language in the documents."""
    return collocations(read_table(spark, base, "documents"))
