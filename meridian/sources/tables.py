"""Declared schemas of the input tables and a typed Parquet reader.

Readers always pass a schema: inference costs a second scan and would turn ids
and postcodes into numbers.  ``read_table(spark, base, name)`` reads
``<base>/<name>.parquet``; Parquet column pruning and filter pushdown still
apply because the schema only names the columns and types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "applicants": _struct(
        ("row_id", _L), ("serious_dlq_2yrs", _I), ("revolving_utilization", _D), ("age", _I),
        ("times_30_59_late", _I), ("debt_ratio", _D), ("monthly_income", _D), ("open_credit_lines", _I),
        ("times_90_late", _I), ("real_estate_loans", _I), ("times_60_89_late", _I), ("dependents", _D),
    ),
    "posts": _struct(("post_id", _L), ("posted_at", _TS), ("media_type", _S), ("full_text", _S)),
    "citations": _struct(
        ("pmid", _S),
        ("authors", T.ArrayType(_struct(("last_name", _S), ("fore_name", _S)))),
        ("language", _S),
        ("descriptors", T.ArrayType(_S)),
        ("keywords", T.ArrayType(_S)),
    ),
    "corpus_lines": _struct(("file_path", _S), ("line_no", _I), ("line", _S)),
    "businesses": _struct(("business_id", _L), ("name", _S), ("categories", _S)),
    "ratings": _struct(("rating_id", _S), ("user_id", _L), ("business_id", _L), ("stars", _D), ("rated_at", _TS)),
    "rating_payloads": _struct(("payload_id", _L), ("user_id", _L), ("received_at", _TS), ("payload", _S)),
    "map_elements": _struct(
        ("id", _L), ("kind", _S), ("visible", _S), ("version", _I), ("changeset", _L), ("timestamp", _S),
        ("user", _S), ("uid", _L), ("lat", _D), ("lon", _D),
        ("tags", T.ArrayType(_struct(("k", _S), ("v", _S)))),
        ("node_refs", T.ArrayType(_L)),
    ),
    "postings": _struct(
        ("jobkey", _S), ("jobtitle", _S), ("company", _S), ("city", _S), ("state", _S), ("date", _S),
        ("snippet", _S), ("url", _S), ("latitude", _D), ("longitude", _D), ("formatted_relative_time", _S),
    ),
    "posting_pages": _struct(("url", _S), ("fetched_at", _TS), ("http_status", _I), ("html", _S)),
    "feed_messages": _struct(("seq", _L), ("received_at", _TS), ("body", _S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_files(base: str, name: str) -> str:
    """A glob of the table's files, for streams: they take a glob of one file or one folder, but no path of a file."""
    path = table_path(base, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
