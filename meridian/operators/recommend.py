"""Collaborative filtering on rating tables: statistics, payload parsing, candidates, ALS.

Candidate pairs (every catalogue item for each requesting user, minus what the
user rated) are produced without a cross join: catalogue items are hashed into
buckets, each user row expands the bucket range with ``sequence`` and an
equi-join on the bucket brings the bucket's items as one array.  Seen items are
taken out of the array before it unfolds into pairs.

Recommendations need only a few items per user, so ``best_unrated`` never writes out
all pairs: it scores blocks of users against blocks of items and keeps each block's best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions import text as tx
from meridian.operators.ranking import top_k_per_group


def item_rating_stats(ratings: DataFrame, item: str = "business_id", rating: str = "stars") -> DataFrame:
    """``item, n_ratings, avg_rating`` over non-null ratings (repeats count)."""
    rated = ratings.where(F.col(rating).isNotNull())
    return rated.groupBy(item).agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(rating).alias("avg_rating"))


# A decimal number; a plain cast would also take type suffixes and hexadecimal floats.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_rating_payloads(payloads: DataFrame) -> DataFrame:
    """``payload_id, line_no, user_id, business_id, rating`` from ``item,rating`` lines.

    Lines are numbered from 1; the first two comma-separated fields are trimmed;
    the id must be an optionally signed integer and the rating a finite number.
    """
    lines = payloads.where(F.col("payload").isNotNull()).select(
        "payload_id", "user_id", F.posexplode(F.split("payload", "\n")).alias("pos", "line"))
    fields = lines.select("payload_id", "user_id", (F.col("pos") + 1).cast("int").alias("line_no"),
                          F.split("line", ",").alias("f"))
    fields = fields.where(F.size("f") >= 2).select(
        "payload_id", "line_no", "user_id", tx.strip_outer_space(F.col("f")[0]).alias("id_text"),
        tx.strip_outer_space(F.col("f")[1]).alias("rating_text"))
    typed = fields.select(
        "payload_id", "line_no", "user_id",
        F.when(F.col("id_text").rlike(r"^[+-]?[0-9]+$"), F.expr("try_cast(id_text AS bigint)")).alias("business_id"),
        F.when(F.col("rating_text").rlike(DECIMAL), F.expr("try_cast(rating_text AS double)")).alias("rating"))
    finite = F.col("rating").isNotNull() & ~F.isnan("rating") & (F.abs("rating") != F.lit(float("inf")))
    return typed.where(F.col("business_id").isNotNull() & finite)


def unrated_pairs(users: DataFrame, items: DataFrame, rated: DataFrame, user: str = "user_id",
                  item: str = "business_id", buckets: int = 256) -> DataFrame:
    """``user, item`` for every user and catalogue item that the user has not rated.

    Catalogue items are dealt into ``buckets`` hash buckets, each kept as one array.  A row for
    each user and bucket meets the bucket's array, loses what the user has rated there and only
    then unfolds into pairs.  So the pairs, which grow with users times items, are never
    shuffled, sorted or joined.
    """
    def bucket(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(buckets)).alias("_bucket")

    goods = F.collect_list(item)
    catalogue = items.select(item).distinct().groupBy(bucket(item)).agg(
        F.when(F.bool_or(F.col(item).isNull()), F.array_append(goods, F.lit(None))).otherwise(goods).alias("_items"))
    seen = rated.join(users.select(user).distinct(), user, "left_semi").groupBy(user, bucket(item)).agg(F.collect_set(item).alias("_seen"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint"))).alias("_bucket")
    rows = users.select(user).distinct().select(user, every).join(seen, [user, "_bucket"], "left").join(catalogue, "_bucket")
    left = F.filter("_items", lambda x: x.isNull() | ~F.array_contains("_seen", x))
    return rows.select(user, F.explode(F.when(F.col("_seen").isNull(), F.col("_items")).otherwise(left)).alias(item))


def train_recommender(ratings: DataFrame, rank: int = 8, max_iter: int = 10, reg: float = 0.1, seed: int = 5,
                      user: str = "user_id", item: str = "business_id", rating: str = "stars") -> ALSModel:
    """Explicit-feedback alternating least squares on non-null ratings (ids must fit 32 bits)."""
    data = ratings.where(F.col(rating).isNotNull()).select(
        F.col(user).cast("int").alias(user), F.col(item).cast("int").alias(item), F.col(rating).cast("float").alias(rating))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol=user, itemCol=item, ratingCol=rating,
              implicitPrefs=False, coldStartStrategy="drop")
    return als.fit(data)


def predict_pairs(model: ALSModel, pairs: DataFrame, user: str = "user_id", item: str = "business_id",
                  output: str = "predicted") -> DataFrame:
    """The model's rating for each pair; pairs with an unknown user or item yield no row."""
    casted = pairs.withColumn("_u", F.col(user).cast("int")).withColumn("_i", F.col(item).cast("int"))
    scored = model.setUserCol("_u").setItemCol("_i").setPredictionCol("_p").transform(casted)
    model.setUserCol(user).setItemCol(item).setPredictionCol("prediction")
    return scored.withColumn(output, F.col("_p").cast("double")).drop("_u", "_i", "_p")


def best_unrated(model: ALSModel, users: DataFrame, items: DataFrame, rated: DataFrame, n: int, user: str = "user_id",
                 item: str = "business_id", users_per_block: int = 1024, items_per_block: int = 4096) -> DataFrame:
    """``user, item, predicted, rank``: the ``n`` best items that each user has not rated, ties by item.

    Users and items are dealt into blocks of about the given sizes.  Each pair of blocks is
    one matrix product in one task, which passes on the user's ``n`` best items (more only
    if the last ones tie).  Users and items that the model doesn't know yield no row.
    """
    user_vectors = model.userFactors.join(users.select(F.col(user).alias("id")).distinct(), "id", "left_semi")
    item_vectors = model.itemFactors.join(items.select(F.col(item).alias("id")).distinct(), "id", "left_semi")
    blocks = {"_ub": -(-user_vectors.count() // users_per_block) or 1, "_ib": -(-item_vectors.count() // items_per_block) or 1}

    def block(name: str, key: str) -> Column:
        return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(blocks[name])).alias(name)

    def every(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[name] - 1).cast("long"))).alias(name)

    nothing = F.lit(None).cast("long")
    # Three kinds of rows meet in a pair of blocks: users, items, and pairs to leave out.
    rows = user_vectors.select(block("_ub", "id"), every("_ib"), F.col("id").cast("long").alias("u"), nothing.alias("i"), "features")
    rows = rows.unionByName(item_vectors.select(
        every("_ub"), block("_ib", "id"), nothing.alias("u"), F.col("id").cast("long").alias("i"), "features"))
    rows = rows.unionByName(rated.join(users, user, "left_semi").select(user, item).distinct().select(
        block("_ub", user), block("_ib", item), F.col(user).alias("u"), F.col(item).alias("i"),
        F.lit(None).cast("array<float>").alias("features")))

    def best(group: pd.DataFrame) -> pd.DataFrame:
        owners, goods = group[group["i"].isna()], group[group["u"].isna()]
        seen = group[group["u"].notna() & group["i"].notna()]
        if owners.empty or goods.empty:
            return pd.DataFrame({"u": [], "i": [], "predicted": []})
        scores = (np.stack(owners["features"]).astype("f8") @ np.stack(goods["features"]).astype("f8").T).astype("f4")
        row, column = pd.Index(owners["u"]).get_indexer(seen["u"]), pd.Index(goods["i"]).get_indexer(seen["i"])
        known = (row >= 0) & (column >= 0)
        scores[row[known], column[known]] = -np.inf
        last = np.partition(scores, -n, axis=1)[:, -n, None] if scores.shape[1] > n else -np.inf
        row, column = np.nonzero((scores >= last) & (scores > -np.inf))
        return pd.DataFrame({"u": owners["u"].to_numpy()[row], "i": goods["i"].to_numpy()[column], "predicted": scores[row, column]})

    found = rows.groupBy("_ub", "_ib").applyInPandas(best, "u long, i long, predicted double")
    return top_k_per_group(found.toDF(user, item, "predicted"), [user], [F.desc("predicted"), F.asc(item)], n)
