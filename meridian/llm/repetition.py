"""Quality rules for repetition inside a text, found with suffix arrays over its words.

The suffixes of each text are sorted by prefix doubling.  Neighbours in that order share
the longest common prefixes, and those that no equal word precedes are the maximal
repeated passages.  The union of their spans gives the repeated words of a text, and
their length its longest repeat.  Texts are worked through together in slabs of bounded
size; a text never shares a passage with another one, and none is cut short.

A text fails with fewer than ``LEAST_WORDS`` words, with over ``MOST_REPEATED`` percent of
its words in repeated passages of ``PASSAGE_WORDS`` or more, or with one passage of over
``LONGEST_PASSAGE`` words that stands in it twice.

Null and empty texts have no words and fail.  Repeated rows get equal results.  Columns
other than the id and the text are not read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.words import hashed_runs, mixed, slabs
from meridian.sources.tables import read_table

PASSAGE_WORDS = 5
LEAST_WORDS, MOST_REPEATED, LONGEST_PASSAGE = 10, 20, 200
SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
WORD = np.ones(256, bool)
WORD[list(SPACES.encode())] = False
STEPS_TOGETHER = 32


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; the last symbol must occur once."""
    order = np.argsort(symbols)
    rank = np.empty(len(symbols), np.int64)
    slots = np.arange(len(symbols))
    changed = np.concatenate([[True], symbols[order][1:] != symbols[order][:-1]])
    shared = 1
    while True:
        # A group of suffixes that agree so far is ranked by its first slot.
        first = np.maximum.accumulate(np.where(changed, slots, 0))
        rank[order[slots]] = first
        alone = changed & np.concatenate([changed[1:], [True]])
        slots = slots[~alone]
        if not len(slots):
            return order
        held = order[slots]
        key = rank[held] * len(symbols) + rank[held + shared]
        by_key = np.argsort(key)
        order[slots] = held[by_key]
        key = key[by_key]
        changed = np.concatenate([[True], key[1:] != key[:-1]])
        shared *= 2


def shared_length(symbols: np.ndarray, a: int, b: int, length: int) -> int:
    """Symbols that two different suffixes have in common, at least ``length``."""
    step = STEPS_TOGETHER
    while True:
        ahead = min(step, len(symbols) - max(a, b) - length)
        differ = symbols[a + length:a + length + ahead] != symbols[b + length:b + length + ahead]
        if differ.any():
            return length + int(differ.argmax())
        length, step = length + ahead, 2 * step


def maximal_repeats(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the repeated passages of at least ``least`` symbols that can't be extended."""
    order = suffix_array(symbols)
    a, b = order[:-1], order[1:]
    alike = (symbols[a] == symbols[b]) & ((a == 0) | (b == 0) | (symbols[a - 1] != symbols[b - 1]))
    a, b = a[alike], b[alike]
    length, going = np.ones(len(a), np.int64), np.arange(len(a))
    for step in range(1, STEPS_TOGETHER):
        going = going[symbols[a[going] + step] == symbols[b[going] + step]]
        length[going] += 1
    for i in going:
        length[i] = shared_length(symbols, a[i], b[i], STEPS_TOGETHER)
    long = length >= least
    return np.concatenate([a[long], b[long]]), np.tile(length[long], 2)


def repetition(texts: list[str | None], least: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its words, those that lie in repeated passages, and the length of the longest one."""
    encoded = [(t or "").encode("utf-8", "replace") + b"\n" for t in texts]
    words, starts, _ = hashed_runs(np.frombuffer(b"".join(encoded), np.uint8), WORD)
    numbers = np.arange(len(texts))
    ends = np.searchsorted(starts, np.cumsum([len(e) for e in encoded], dtype="i8"))
    counts = np.diff(ends, prepend=0)
    # A word differs from text to text, and a symbol of its own ends each text.
    own = mixed((numbers + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    symbols = np.insert(mixed(words ^ np.repeat(own, counts)), ends, own)
    last = ends + numbers
    begins, lengths = maximal_repeats(symbols, least)
    border = np.bincount(begins, minlength=len(symbols) + 1) - np.bincount(begins + lengths, minlength=len(symbols) + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(border[:-1]) > 0)])
    repeated = covered[last] - covered[last - counts]
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.searchsorted(last, begins), lengths)
    return counts, repeated, longest


def repetition_stats(text: Column) -> Column:
    """``n_words, n_repeat_words, longest_repeat`` of each text."""

    @F.pandas_udf("n_words long, n_repeat_words long, longest_repeat long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        found = [np.stack(repetition(slab), axis=1) for slab in slabs(texts)]
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 3), "i8"),
                            columns=["n_words", "n_repeat_words", "longest_repeat"])

    return measure(text)


def without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def document_repetition(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: without(line, SPACES) > 0)
    found = read_table(spark, base, "documents").select(
        "doc_id", without(text, SPACES).cast("long").alias("word_chars"),
        (F.length(text) - without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repetition_stats(text).alias("found"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return found.select("doc_id", "found.n_words", "word_chars", "n_symbols", "n_dup_lines", "found.n_repeat_words",
                        "found.longest_repeat").withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("longest_repeat") <= LONGEST_PASSAGE))
