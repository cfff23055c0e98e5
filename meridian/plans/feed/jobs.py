"""Jobs of the live-feed workflow, plus the streaming rating-update job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.ranking import top_k, top_k_per_group
from meridian.session import work_dir
from meridian.sources.tables import read_table, table_files
from meridian.streaming import feed as fs
from meridian.streaming import ratings as rs

log = logging.getLogger(__name__)

__all__ = ["feed_ingest_stream", "feed_ingest_counts", "feed_raw_text_sample", "feed_word_counts", "feed_count_window_word_counts",
           "feed_time_window_word_counts", "feed_stream_late_messages", "rating_update_stream", "run_ingest"]


def run_ingest(spark: SparkSession, base: str) -> str:
    """Drain the message table through the ingestion stream; returns the sink folder."""
    folder = work_dir(spark, "feed")
    query = fs.ingest(spark, table_files(base, "feed_messages"), f"{folder}/messages", f"{folder}/checkpoint")
    query.awaitTermination()
    metrics = (query.lastProgress or {}).get("observedMetrics", {}).get("ingest")
    log.info("feed ingestion into %s: %s", folder, metrics)
    return f"{folder}/messages"


def feed_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(fs.INGESTED_SCHEMA).parquet(run_ingest(spark, base))


def feed_ingest_counts(spark: SparkSession, base: str) -> DataFrame:
    """One row: messages read, bodies skipped as unparseable, parsed messages without text, messages kept."""
    parsed = fs.parse_messages(read_table(spark, base, "feed_messages"))
    kept = F.col("parsed") & F.col("text").isNotNull() & fs.mentions_any(F.col("text"), fs.TRACKED_WORDS)
    return parsed.agg(F.count(F.lit(1)).alias("n_messages"),
                      F.count_if(~F.col("parsed")).alias("n_unparseable"),
                      F.count_if(F.col("parsed") & F.col("text").isNull()).alias("n_without_text"),
                      F.count_if(kept).alias("n_kept"))


def feed_raw_text_sample(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    parsed = fs.parse_messages(read_table(spark, base, "feed_messages")).where("parsed")
    first = top_k(parsed, [F.asc("seq")], n)
    return first.select("seq", F.coalesce("text", F.lit("")).alias("text"))


def feed_word_counts(spark: SparkSession, base: str, k: int = fs.TOP_WORDS) -> DataFrame:
    counts = fs.word_counts(fs.tracked_messages(read_table(spark, base, "feed_messages")))
    return top_k(counts, [F.desc("n"), F.asc("word")], k).select("rank", "word", "n")


def feed_count_window_word_counts(spark: SparkSession, base: str, k: int = fs.TOP_WORDS) -> DataFrame:
    messages = run_ingest(spark, base)
    folder = work_dir(spark, "feed-count-windows")
    query = fs.count_window_counts(fs.ingested_stream(spark, messages), f"{folder}/updates", f"{folder}/checkpoint")
    query.awaitTermination()
    counts = fs.total_counts(spark, f"{folder}/updates", ["window", "word"])
    return top_k_per_group(counts, ["window"], [F.desc("n"), F.asc("word")], k).select("window", "rank", "word", "n")


def judged_messages(spark: SparkSession, base: str) -> str:
    """Drain the ingested messages through the lateness rule; returns the folder of the judged ones."""
    messages, folder = run_ingest(spark, base), work_dir(spark, "feed-lateness")
    fs.judge_lateness(fs.ingested_stream(spark, messages), f"{folder}/messages", f"{folder}/checkpoint").awaitTermination()
    return f"{folder}/messages"


def feed_stream_late_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages that the event-time word counts leave out as late, to audit the lateness rule."""
    return fs.late_messages(spark, judged_messages(spark, base))


def feed_time_window_word_counts(spark: SparkSession, base: str, k: int = fs.TOP_WORDS) -> DataFrame:
    folder = work_dir(spark, "feed-time-windows")
    sink, checkpoint = f"{folder}/closed", f"{folder}/checkpoint"
    fs.time_window_counts(spark, judged_messages(spark, base), sink, checkpoint).awaitTermination()
    counts = fs.time_window_results(spark, sink, checkpoint)
    return top_k_per_group(counts, ["window_start"], [F.desc("n"), F.asc("word")], k).select(
        "window_start", "rank", "word", "n")


def rating_update_stream(spark: SparkSession, base: str) -> DataFrame:
    folder = work_dir(spark, "rating-updates")
    base_ratings = read_table(spark, base, "ratings")
    query = rs.rating_updates(spark, table_files(base, "rating_payloads"), base_ratings, f"{folder}/store", f"{folder}/checkpoint")
    query.awaitTermination()
    return rs.current_stats(spark, base_ratings, f"{folder}/store")
