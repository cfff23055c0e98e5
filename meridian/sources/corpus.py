"""Language-corpus files: a folder tree of text files per label, and ``label TAB text`` lines.

``read_corpus_tree`` reads ``<root>/<label>/<file>.txt`` into the ``corpus_lines`` shape.
Many tasks share a large file: each numbers the lines of its blocks, and the line counts of
the blocks before them, one small row each, complete the numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_corpus_tree(spark: SparkSession, root: str, pattern: str = "*/*.txt") -> DataFrame:
    """``file_path, line_no, line`` for every line of ``<root>/<label>/<file>.txt``."""
    lines = spark.read.text(f"{root.rstrip('/')}/{pattern}").select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    counts = lines.groupBy("file_path", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("file_path", "_block", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # One row for each block of a file, so this side stays small beside the text.
    return lines.join(shifts, ["file_path", "_block"]).select("file_path", (F.col("_row") + F.col("_shift")).cast("int").alias("line_no"), "line")


def read_labeled_lines(spark: SparkSession, path: str, min_length: int = 4) -> DataFrame:
    """``label, text`` from ``label TAB text`` lines longer than ``min_length - 1`` characters."""
    raw = spark.read.text(path).where(F.length("value") >= min_length)
    parts = F.split("value", "\t", 2)
    return raw.where(F.size(parts) == 2).select(parts[0].alias("label"), parts[1].alias("text"))
