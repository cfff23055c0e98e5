"""Recommender steps: candidates against brute force, recommendations against their rules."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from meridian.operators.recommend import best_unrated, predict_pairs, train_recommender, unrated_pairs
from meridian.plans.recommend import business_recommendations
from meridian.sources.tables import read_table
from tests.conftest import data_root


def test_unrated_pairs_brute_force(spark):
    users = spark.createDataFrame([(1,), (2,), (2,), (3,)], "user_id long")
    items = spark.createDataFrame([(10,), (11,), (12,)], "business_id long")
    rated = spark.createDataFrame([(1, 10), (1, 12), (2, 11), (9, 10)], "user_id long, business_id long")
    got = sorted(tuple(r) for r in unrated_pairs(users, items, rated).collect())
    want = sorted((u, i) for u in (1, 2, 3) for i in (10, 11, 12) if (u, i) not in {(1, 10), (1, 12), (2, 11)})
    assert got == want


def test_unrated_pairs_unfold_after_every_join(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    items = spark.createDataFrame([(10,), (None,), (12,)], "business_id long")
    rated = spark.createDataFrame([(1, 10), (1, None)], "user_id long, business_id long")
    pairs = unrated_pairs(users, items, rated)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()  # the last step comes first
    assert plan.index("Generate explode") < plan.index("Join")
    assert {tuple(r) for r in pairs.collect()} == {(1, None), (1, 12), (2, 10), (2, None), (2, 12)}


def test_recommendations_follow_rules(spark):
    base = os.path.join(data_root(), "sf0.01")
    recs = business_recommendations(spark, base).persist()
    ratings = read_table(spark, base, "ratings").where(F.col("stars").isNotNull())
    counts = ratings.groupBy("business_id").count()
    assert recs.join(ratings, ["user_id", "business_id"], "left_semi").count() == 0
    assert recs.join(counts.where("count < 25"), "business_id", "left_semi").count() == 0
    assert recs.join(counts, "business_id", "left_anti").count() == 0
    for user_rows in recs.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "predicted")))
                                                 .alias("r")).collect():
        ranks = [x["rank"] for x in user_rows["r"]]
        preds = [x["predicted"] for x in user_rows["r"]]
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
        assert preds == sorted(preds, reverse=True)


def test_best_unrated_equals_scoring_every_pair(spark):
    ratings = spark.createDataFrame([(u, b, float((u * 7 + b * 3) % 5 + 1)) for u in range(30) for b in range(100, 140)
                                     if (u + b) % 3 == 0], "user_id long, business_id long, stars double")
    model = train_recommender(ratings, rank=3, max_iter=3)
    users = spark.createDataFrame([(u,) for u in [*range(0, 30, 2), 0, 999]], "user_id long")  # one repeated, one unknown
    items = spark.createDataFrame([(b,) for b in range(105, 150)], "business_id long")
    pairs = predict_pairs(model, unrated_pairs(users, items, ratings)).collect()
    want = {}
    for u in {r.user_id for r in pairs}:
        best = sorted((-r.predicted, r.business_id) for r in pairs if r.user_id == u)[:4]
        want |= {(u, rank): (b, round(-p, 4)) for rank, (p, b) in enumerate(best, 1)}
    found = best_unrated(model, users, items, ratings, 4, users_per_block=4, items_per_block=9).collect()
    assert {(r.user_id, r["rank"]): (r.business_id, round(r.predicted, 4)) for r in found} == want
    assert len(found) == len(want) == 15 * 4
