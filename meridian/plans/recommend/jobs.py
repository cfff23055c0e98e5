"""Jobs of the recommender workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.hashing import uniform_hash
from meridian.operators import recommend as rc
from meridian.sources.tables import read_table

MIN_RATINGS = 25
TOP_N = 10

__all__ = ["business_rating_stats", "rating_payload_lines", "unrated_candidates", "recommender_model",
           "predicted_ratings", "business_recommendations"]


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ratings").where(F.col("stars").isNotNull())


def business_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    return rc.item_rating_stats(_ratings(spark, base))


def rating_payload_lines(spark: SparkSession, base: str) -> DataFrame:
    return rc.parse_rating_payloads(read_table(spark, base, "rating_payloads"))


def _requesting_users(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rating_payloads").select("user_id").distinct()


def unrated_candidates(spark: SparkSession, base: str) -> DataFrame:
    rated = _ratings(spark, base).select("user_id", "business_id").distinct()
    catalogue = read_table(spark, base, "businesses").select("business_id")
    return rc.unrated_pairs(_requesting_users(spark, base), catalogue, rated)


def recommender_model(spark: SparkSession, base: str, train: float = 0.8) -> DataFrame:
    """ALS fitted on a hash-split 80% of ratings, predicting held-out ratings of known users and businesses."""
    ratings = _ratings(spark, base).withColumn("_h", uniform_hash(42, "rating_id"))
    model = rc.train_recommender(ratings.where(F.col("_h") < train))
    held_out = ratings.where(F.col("_h") >= train).select("rating_id", "user_id", "business_id", "stars")
    return rc.predict_pairs(model, held_out)


def predicted_ratings(spark: SparkSession, base: str) -> DataFrame:
    model = rc.train_recommender(_ratings(spark, base))
    lines = rating_payload_lines(spark, base)
    businesses = read_table(spark, base, "businesses").select("business_id", "name")
    stats = business_rating_stats(spark, base).select("business_id", "n_ratings")
    pairs = lines.join(businesses, "business_id").join(stats, "business_id")
    scored = rc.predict_pairs(model, pairs)
    return scored.select("payload_id", "line_no", "user_id", "business_id", "name", "predicted", "n_ratings")


def business_recommendations(spark: SparkSession, base: str, n: int = TOP_N,
                             min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Top-n unrated businesses with at least ``min_ratings`` ratings for each requesting user."""
    ratings = _ratings(spark, base)
    model = rc.train_recommender(ratings)
    stats = rc.item_rating_stats(ratings)
    # One name for each business, also where its row is repeated.
    names = read_table(spark, base, "businesses").groupBy("business_id").agg(F.min("name").alias("name"))
    eligible = names.join(stats.where(F.col("n_ratings") >= min_ratings), "business_id")
    best = rc.best_unrated(model, _requesting_users(spark, base), eligible, ratings, n)
    return best.join(eligible, "business_id").select("user_id", "rank", "business_id", "name", "predicted", "n_ratings")
