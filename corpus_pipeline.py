"""From raw documents to packed training sequences, as five stages.

Documents in no known language go, one of each near-duplicate class stays, documents
that hold benchmark passages go, secrets are masked, and what is left is packed into
token sequences.  Each stage's result is written as Parquet and read again by the next
one, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.llm.decontamination import without_contamination
from meridian.llm.language_id import with_known_language
from meridian.llm.near_duplicates import one_of_each
from meridian.llm.packing import pack
from meridian.llm.secrets import without_secrets
from meridian.llm.tokens import vocabulary_path
from meridian.session import work_dir
from meridian.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return with_known_language(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return one_of_each(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return without_contamination(docs, read_table(spark, base, "benchmark"))


def masked_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return without_secrets(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return pack(docs, vocabulary_path())


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate join", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("secret scan", masked_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``<base>/documents.parquet``; the result is the packed pieces."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
