"""The live message feed as Structured Streaming queries.

* ``ingest`` parses message bodies with a declared schema, keeps messages that
  mention a tracked word and appends four fields to a checkpointed file sink
  (exactly once); unparseable bodies are counted with an observed metric.
* ``count_window_counts`` counts words per window of consecutive delivery offsets.
  Each micro-batch's counts are written under its batch id, so a replayed batch
  overwrites itself, and are summed when read.
* ``judge_lateness`` finds the messages created more than the allowed lateness before the
  newest earlier message.  It writes all messages with that verdict under their batch id;
  the newest time so far is read back from there, so batch boundaries don't matter.
* ``time_window_counts`` counts the words of the others per event-time window.  Spark holds
  the open windows and emits each once, when the watermark has passed its end.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meridian.functions import text as tx
from meridian.operators import text as tt
from meridian.operators.cumulative import running_max_before
from meridian.sources.tables import SCHEMAS

TRACKED_WORDS = ["python", "programming"]
# Words the feed's word counts leave out besides the stop list (the last three are the feed's own handles).
EXCLUDED_FEED_WORDS = ["retweeted", "basic", "bad", "fuck", "shit", "note", "&amp;", "fart", "#python"]
COUNT_WINDOW = 200
TIME_WINDOW = "5 minutes"
LATENESS_SECONDS = 600
TOP_WORDS = 300
JUDGED = "seq long, text string, created_at timestamp, newest_earlier timestamp, late boolean"
WINDOW_COUNTS = "window_start timestamp, word string, n long"

BODY_SCHEMA = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.DoubleType()),
    T.StructField("geo", T.StructType([T.StructField("type", T.StringType()),
                                       T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
    T.StructField("source", T.StringType()),
])
INGESTED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("geo", T.StructType([T.StructField("type", T.StringType()),
                                       T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
    T.StructField("source", T.StringType()),
])


def parse_messages(messages: DataFrame) -> DataFrame:
    """``seq, parsed, text, created_at, geo, source``; ``parsed`` is false for bodies that are not JSON objects.

    Fields are read one by one, so one of an unexpected type is null and the message stays.
    """
    # Parsers ignore what follows a complete value. A second array entry shows that the body ends where its object does.
    end = F.xxhash64("body")
    pair = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), end, F.lit("]")))
    whole = F.col("body").rlike(r"^\s*\{") & (F.try_variant_get("b", "$[1]", "bigint") == end)
    parsed = messages.withColumn("b", pair).select("seq", F.when(whole, F.col("b")).alias("b"))
    fields = {f.name: F.try_variant_get("b", f"$[0].{f.name}", f.dataType.simpleString()).alias(f.name) for f in BODY_SCHEMA}
    micros = F.round(fields["created_at"] * F.lit(1_000_000.0)).cast("bigint")
    return parsed.select("seq", F.col("b").isNotNull().alias("parsed"), fields["text"],
                         F.timestamp_micros(micros).alias("created_at"), fields["geo"], fields["source"])


def mentions_any(text: Column, words: Sequence[str]) -> Column:
    """True when a lower-cased alphanumeric piece of the text equals one of ``words``."""
    return F.coalesce(F.arrays_overlap(tx.alnum_pieces(text), F.array(*[F.lit(w) for w in words])), F.lit(False))


def tracked_messages(messages: DataFrame, track: Sequence[str] = TRACKED_WORDS) -> DataFrame:
    parsed = parse_messages(messages)
    return parsed.where(F.col("parsed") & F.col("text").isNotNull() & mentions_any(F.col("text"), track)).select(
        "seq", "text", "created_at", "geo", "source")


def feed_words(text: Column, stop_words: Sequence[str] | None = None,
               extra: Sequence[str] = EXCLUDED_FEED_WORDS) -> Column:
    """Lower-cased white-space words, without links, words under 4 characters, stop and excluded words."""
    words = F.split(F.lower(text), r"\s+")
    kept = F.filter(words, lambda w: (F.length(w) >= 4) & ~w.contains("http"))
    unwanted = list(tt.default_stop_words() if stop_words is None else stop_words) + list(extra)
    return tt.remove_words(kept, unwanted)


def word_counts(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return (rows.select(*keys, F.explode(feed_words(F.col("text"))).alias("word"))
            .groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- streams

def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, optionally only files whose name matches ``pattern``."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def message_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, SCHEMAS["feed_messages"], pattern, files_per_trigger)


def ingest(spark: SparkSession, source: str, sink: str, checkpoint: str, track: Sequence[str] = TRACKED_WORDS,
           pattern: str | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Append tracked messages to a Parquet file sink; observed metric ``ingest`` counts skipped bodies."""
    parsed = parse_messages(message_stream(spark, source, pattern, files_per_trigger)).observe(
        "ingest", F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.when(F.col("parsed"), 0).otherwise(1)).alias("n_unparseable"))
    kept = parsed.where(F.col("parsed") & F.col("text").isNotNull() & mentions_any(F.col("text"), track)).select(
        "seq", "text", "created_at", "geo", "source")
    return (kept.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def ingested_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, INGESTED_SCHEMA, None, files_per_trigger)


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def count_window_counts(rows: DataFrame, sink: str, checkpoint: str, size: int = COUNT_WINDOW) -> StreamingQuery:
    """Word counts per window of ``size`` consecutive offsets, kept per micro-batch.

    A replayed batch overwrites its own counts, and no offset is ever too late: its count is
    added to the window's earlier ones by ``total_counts``.
    """
    windowed = rows.withColumn("window", F.floor(F.col("seq") / size).cast("bigint"))
    return (windowed.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: _write_batch(word_counts(df, ["window"]), sink, batch_id))
            .trigger(availableNow=True).start())


def total_counts(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """Counts over all micro-batches written so far."""
    return spark.read.parquet(sink).groupBy(*keys).agg(F.sum("n").alias("n"))


def _newest_before(spark: SparkSession, sink: str, batch_id: int) -> datetime | None:
    """The newest creation time in all batches before this one."""
    newest = F.max(F.greatest("created_at", "newest_earlier"))
    for earlier in [f"{sink}/batch_id={batch_id - 1}", sink] if batch_id else []:  # batches are numbered without gaps
        rows = spark.read.schema(JUDGED + ", batch_id long").parquet(earlier)
        if found := rows.where(F.col("batch_id").isNull() | (F.col("batch_id") < batch_id)).agg(newest).first()[0]:
            return found
    return None


def _judge_batch(df: DataFrame, batch_id: int, sink: str, lateness: int) -> None:
    before = F.lit(_newest_before(df.sparkSession, sink, batch_id)).cast("timestamp")
    ranked = running_max_before(df.select("seq", "text", "created_at"), "seq", "created_at")
    judged = ranked.withColumn("newest_earlier", F.greatest("max_before", before)).drop("max_before")
    late = F.col("created_at") < F.col("newest_earlier") - F.make_interval(secs=F.lit(lateness))
    _write_batch(judged.withColumn("late", F.coalesce(late, F.lit(False))), sink, batch_id)


def judge_lateness(rows: DataFrame, sink: str, checkpoint: str, lateness: int = LATENESS_SECONDS) -> StreamingQuery:
    """Write all messages with ``newest_earlier`` and ``late``; a replayed batch overwrites its own."""
    return (rows.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: _judge_batch(df, batch_id, sink, lateness))
            .trigger(availableNow=True).start())


def time_window_counts(spark: SparkSession, judged: str, sink: str, checkpoint: str, lateness: int = LATENESS_SECONDS,
                       window: str = TIME_WINDOW) -> StreamingQuery:
    """Count the words of the messages in ``judged`` that aren't late; run it whenever ``judge_lateness`` is through.

    A message that isn't late is never behind the watermark, which follows the newest
    message of earlier runs only.
    """
    rows = file_stream(spark, judged, T.StructType.fromDDL(JUDGED)).where(~F.col("late"))
    words = rows.withWatermark("created_at", f"{lateness} seconds").select("created_at", F.explode(feed_words(F.col("text"))).alias("word"))
    counts = words.groupBy(F.window("created_at", window), "word").agg(F.count(F.lit(1)).alias("n"))
    return (counts.select(F.col("window.start").alias("window_start"), "word", "n").writeStream.format("parquet")
            .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())


def late_messages(spark: SparkSession, judged: str) -> DataFrame:
    """The messages that the event-time counts leave out, with how far each was behind the newest earlier one."""
    behind = (F.unix_micros("newest_earlier") - F.unix_micros("created_at")) / 1e6
    return spark.read.schema(JUDGED).parquet(judged).where("late").select(
        "seq", "created_at", "newest_earlier", behind.alias("behind_seconds"))


def closed_windows(spark: SparkSession, sink: str) -> DataFrame:
    """Final counts of the windows emitted so far."""
    return spark.read.schema(WINDOW_COUNTS).parquet(sink)


def time_window_results(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """Counts of all windows, with ``closed`` false for those that Spark still holds open."""
    still_open = spark.read.format("statestore").load(checkpoint).select(
        F.col("key.window.start").alias("window_start"), "key.word", F.col("value.count").alias("n"))
    return closed_windows(spark, sink).withColumn("closed", F.lit(True)).unionByName(still_open.withColumn("closed", F.lit(False)))
