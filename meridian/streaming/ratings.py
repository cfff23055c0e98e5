"""Rating updates as a stream: parse posted payloads, append them, refresh statistics, retrain.

Each micro-batch is handled in ``foreachBatch`` and every write is keyed by the
batch id (overwritten on a replay), so a restarted query neither loses nor
double-counts a payload.  After the batch's ratings are stored, they are added to the
per-business counts and sums that the batch before it left, so statistics cost no more
late in a stream's life than at its start.  The recommender is retrained on all ratings.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meridian.operators import recommend as rc
from meridian.sources.tables import SCHEMAS
from meridian.streaming.feed import file_stream

log = logging.getLogger(__name__)


def payload_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, SCHEMAS["rating_payloads"], pattern, files_per_trigger)


def all_ratings(spark: SparkSession, base_ratings: DataFrame, store: str) -> DataFrame:
    """Base ratings (non-null stars) plus every stored payload rating, as a bag."""
    base = base_ratings.where(F.col("stars").isNotNull()).select("user_id", "business_id", "stars")
    added = spark.read.parquet(f"{store}/ratings").select("user_id", "business_id", F.col("rating").alias("stars"))
    return base.unionByName(added)


def rating_sums(ratings: DataFrame, rating: str) -> DataFrame:
    """``business_id, n, total`` over non-null ratings."""
    rated = ratings.where(F.col(rating).isNotNull())
    return rated.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"), F.sum(rating).alias("total"))


def _update_batch(df: DataFrame, batch_id: int, base_ratings: DataFrame, store: str, retrain: bool) -> None:
    spark = df.sparkSession
    rc.parse_rating_payloads(df).write.mode("overwrite").parquet(f"{store}/ratings/batch_id={batch_id}")
    added = rating_sums(spark.read.parquet(f"{store}/ratings/batch_id={batch_id}"), "rating")
    # Batches are numbered from 0 without gaps.
    before = spark.read.parquet(f"{store}/sums/batch_id={batch_id - 1}") if batch_id else rating_sums(base_ratings, "stars")
    sums = before.unionByName(added).groupBy("business_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    sums.write.mode("overwrite").parquet(f"{store}/sums/batch_id={batch_id}")
    if retrain:
        ratings = all_ratings(spark, base_ratings, store).persist()
        rc.train_recommender(ratings).write().overwrite().save(f"{store}/model")
        ratings.unpersist()
    log.info("rating batch %s stored", batch_id)


def rating_updates(spark: SparkSession, source: str, base_ratings: DataFrame, store: str, checkpoint: str,
                   retrain: bool = True, pattern: str | None = None,
                   files_per_trigger: int | None = None) -> StreamingQuery:
    payloads = payload_stream(spark, source, pattern, files_per_trigger)
    return (payloads.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: _update_batch(df, batch_id, base_ratings, store, retrain))
            .trigger(availableNow=True).start())


def current_stats(spark: SparkSession, base_ratings: DataFrame, store: str) -> DataFrame:
    """``business_id, n_ratings, avg_rating`` after the last stored batch."""
    try:
        sums = spark.read.parquet(f"{store}/sums")
        sums = sums.where(F.col("batch_id") == sums.agg(F.max("batch_id")).first()[0])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        sums = rating_sums(base_ratings, "stars")
    return sums.select("business_id", F.col("n").alias("n_ratings"), (F.col("total") / F.col("n")).alias("avg_rating"))
