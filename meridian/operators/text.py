"""Text preparation: cleaning, tokens, n-grams, term counts and TF-IDF as DataFrame steps.

Everything here is built from Spark SQL string, regex and higher-order array
functions, so it runs inside the JVM.  Per-document arrays (tokens, grams) are
built row-locally; term tables are produced with ``explode`` and ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions import text as tx

# Character n-grams within words: every run of n non-space code points, for n = 1..n_max.  The
# lookahead captures the run and the match itself consumes one code point, so runs overlap and never
# start inside a surrogate pair.  The JVM regex engine finds them in one pass per n.
CHAR_NGRAM_PATTERN = "(?=(\\\\S{{{n}}}))\\\\S"

ROWS_A_TASK = 1 << 13

VECTOR_JSON_SCHEMA = T.StructType([
    T.StructField("v", T.StructType([
        T.StructField("type", T.ByteType()), T.StructField("size", T.IntegerType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.DoubleType())),
    ])),
])


def default_stop_words(language: str = "english") -> list[str]:
    """The stop list that ships with Spark for ``language``."""
    return StopWordsRemover.loadDefaultStopWords(language)


def clean_corpus_text(line: Column) -> Column:
    """Right-trim, then delete markup spans, Unicode digits, tabs and ASCII punctuation in one pass."""
    return F.regexp_replace(F.regexp_replace(line, r"(?U)\s+$", ""), tx.RX_CORPUS, "")


def char_ngrams_sql(col: str, n_max: int = 3) -> str:
    """SQL for the array of character n-gram occurrences (1..n_max) taken within words."""
    parts = [f"regexp_extract_all({col}, '{CHAR_NGRAM_PATTERN.format(n=n)}', 1)" for n in range(1, n_max + 1)]
    return f"concat({', '.join(parts)})"


def char_ngrams_expr(col: str, n_max: int = 3) -> Column:
    """Array of character n-gram occurrences (1..n_max) taken within words."""
    return F.expr(char_ngrams_sql(col, n_max))


def word_ngrams_expr(words: Column, n: int) -> Column:
    """Array of n consecutive words joined by one space (empty when fewer than n words)."""
    if n == 1:
        return words
    grams = F.transform(F.sequence(F.lit(0), F.size(words) - n),
                        lambda i: F.array_join(F.slice(words, i + 1, n), " "))
    return F.when(F.size(words) >= n, grams).otherwise(F.array().cast("array<string>"))


def count_items(df: DataFrame, keys: Sequence[str], items: Column, name: str) -> DataFrame:
    """``keys..., name, n``: occurrences of each distinct item of a per-row array.

    Rows are dealt by key before their items are taken, so the rows are shuffled and not
    their far more numerous items.  There are so many parts that the counts of one fit in
    a task's memory.
    """
    parts = max(df.count() // ROWS_A_TASK + 1, df.sparkSession.sparkContext.defaultParallelism)
    return (df.repartition(parts, *keys).select(*keys, F.explode(items).alias(name)).where(F.col(name).isNotNull())
            .groupBy(*keys, name).agg(F.count(F.lit(1)).alias("n")))


def hashed_counts(df: DataFrame, items: str, num_features: int, keep: Sequence[str]) -> DataFrame:
    """``keep..., bucket, tf`` from MLlib's hashing of an array of terms (row-local, no shuffle).

    Buckets are the non-negative 32-bit MurmurHash3 (x86, seed 42) of each term's
    UTF-8 bytes modulo ``num_features``.
    """
    hashed = HashingTF(inputCol=items, outputCol="_tf", numFeatures=num_features).transform(df.select(*keep, items))
    as_struct = F.from_json(F.to_json(F.struct(F.col("_tf").alias("v"))), VECTOR_JSON_SCHEMA)
    unpacked = hashed.select(*keep, as_struct["v"].alias("_v"))
    return unpacked.select(*keep, F.explode(F.arrays_zip(F.col("_v.indices").alias("bucket"),
                                                         F.col("_v.values").alias("tf"))).alias("_e")) \
        .select(*keep, F.col("_e.bucket").alias("bucket"), F.col("_e.tf").cast("bigint").alias("tf"))


def remove_words(tokens: Column, words: Sequence[str]) -> Column:
    """Drop tokens found in ``words``, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in sorted(set(words))]) if words else F.array().cast("array<string>")
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))
