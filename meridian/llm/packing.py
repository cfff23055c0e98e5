"""Concatenate-and-cut packing of documents into fixed token windows.

All documents form one long token stream that is cut every ``window`` tokens, so
only the last sequence of a corpus can be short.  The first pass tokenises each
text once and stores its ids with the position they take inside their input
partition.  The partitions' totals, one small row each, give running offsets into
the whole stream.  The second pass cuts every document at the window borders it
crosses; a piece that ends at a border before its document does is marked
``continues``, which makes it a boundary record.

A null or empty text still takes the one id that ends a document.  Repeated rows
are packed once each.  Columns besides the id and the text are not carried.  An
empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.tokens import text_encoder, vocabulary_path
from meridian.session import work_dir
from meridian.sources.tables import read_table

SEQUENCE_TOKENS = 1024
ROWS_A_BATCH = 4096


def tokenised(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``part, doc_id, start_in_part, doc_tokens, ids`` with ids as packed little-endian integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = text_encoder(vocabulary), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_A_BATCH):
                rows = batch.slice(at, ROWS_A_BATCH)
                ids = [encoder.encode(text.as_py()) for text in rows["text"]]
                lengths = np.fromiter(map(len, ids), "i8", len(ids))
                starts = start + np.cumsum(lengths) - lengths
                start += int(lengths.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows["part"], rows["doc_id"], pa.array(starts), pa.array(lengths),
                     pa.array([x.tobytes() for x in ids], pa.binary())],
                    names=["part", "doc_id", "start_in_part", "doc_tokens", "ids"])

    source = docs.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        encode, f"part int, doc_id {id_type}, start_in_part long, doc_tokens long, ids binary")


def cut(streams: DataFrame, window: int, id_bytes: int) -> DataFrame:
    """Cut each stored document, whose stream position is ``stream_start``, at every multiple of ``window``."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_A_BATCH):
                rows = batch.slice(at, ROWS_A_BATCH)
                begins = rows["stream_start"].to_numpy()
                lengths = rows["doc_tokens"].to_numpy()
                first, last = begins // window, (begins + lengths - 1) // window
                counts = last - first + 1
                doc = np.repeat(np.arange(len(begins)), counts)
                sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                left = np.maximum(begins[doc], sequence * window)
                right = np.minimum(begins[doc] + lengths[doc], (sequence + 1) * window)
                ids = [np.frombuffer(x.as_buffer(), f"<u{id_bytes}") for x in rows["ids"]]
                start = left - begins[doc]
                for lo in range(0, len(doc), ROWS_A_BATCH):
                    some = slice(lo, lo + ROWS_A_BATCH)
                    packed = [ids[d][s:s + n].astype("<u4").tobytes()
                              for d, s, n in zip(doc[some], start[some], (right - left)[some], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [rows["doc_id"].take(pa.array(doc[some])), pa.array(start[some]),
                         pa.array((right - left)[some]), pa.array(packed, pa.binary()),
                         pa.array(lengths[doc[some]]), pa.array(sequence[some]),
                         pa.array((left - sequence * window)[some]),
                         pa.array((right - begins[doc] < lengths[doc])[some])],
                        names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "continues"])

    id_type = streams.schema["doc_id"].dataType.simpleString()
    return streams.select("doc_id", "stream_start", "doc_tokens", "ids").mapInArrow(
        pieces, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
                "offset long, continues boolean")


def pack(docs: DataFrame, vocabulary: str, window: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: its document, place there, ids (little-endian 32-bit), sequence and offset."""
    spark = docs.sparkSession
    path = work_dir(spark, "token-stream")
    tokenised(docs, vocabulary).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    totals = stored.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    # One row for each input partition, so this side stays small however large the texts are.
    streams = stored.join(F.broadcast(offsets), "part").withColumn(
        "stream_start", F.col("part_start") + F.col("start_in_part"))
    return cut(streams, window, text_encoder(vocabulary).type.itemsize)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack every document into 1,024-token sequences; each piece with a checksum of its ids."""
    pieces = pack(read_table(spark, base, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "continues")
