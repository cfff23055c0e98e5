"""Jobs of the credit-risk workflow."""

from __future__ import annotations

import json
import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.hashing import split_label
from meridian.operators import evaluation as ev
from meridian.operators import models as md
from meridian.operators.cleaning import drop_duplicate_rows, impute_median
from meridian.operators.stats import profile, profile_segments
from meridian.session import work_dir
from meridian.sources.tables import read_table

log = logging.getLogger(__name__)

SEED = 42
TRAIN_WEIGHT = 0.6
LABEL = "serious_dlq_2yrs"
FEATURES = ["revolving_utilization", "age", "times_30_59_late", "debt_ratio", "monthly_income", "open_credit_lines",
            "times_90_late", "real_estate_loans", "times_60_89_late", "dependents"]
COLUMNS = ["row_id", LABEL] + ["revolving_utilization", "age", "times_30_59_late", "debt_ratio", "monthly_income",
                              "open_credit_lines", "times_90_late", "real_estate_loans", "times_60_89_late",
                              "dependents"]
FOREST_TREES = list(range(1, 20))
BOOSTED_TREES = list(range(30, 60))
BOOSTED_DEPTHS = [1, 2, 3, 4, 5]
FOREST_DEPTH = 4

__all__ = ["applicant_dedup", "applicant_profile", "applicant_segment_profile", "applicant_split",
           "applicant_class_rate", "credit_training_table", "credit_forest_model", "credit_boosted_model",
           "credit_feature_importance", "credit_model_evaluation", "credit_roc_curve", "credit_roc_auc",
           "credit_cost_curve", "applicant_profile_approx", "credit_risk_model", "drop_repeated_rows",
           "fit_credit_model", "credit_risk_report", "credit_cost_threshold"]


def drop_repeated_rows(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Rows equal in every column but ``id_col`` collapse to the one with the smallest id (nulls match)."""
    return drop_duplicate_rows(df.select(*columns), id_col)


def applicant_dedup(spark: SparkSession, base: str) -> DataFrame:
    return drop_repeated_rows(read_table(spark, base, "applicants"), "row_id", COLUMNS)


def applicant_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile(applicant_dedup(spark, base).persist(), COLUMNS[1:])


def applicant_profile_approx(spark: SparkSession, base: str) -> DataFrame:
    return profile(applicant_dedup(spark, base), COLUMNS[1:], exact=False)


def risk_segments() -> list[tuple[str, object]]:
    """The delinquent class and four outlier groups (they overlap)."""
    return [("positive", F.col(LABEL) == 1),
            ("high_utilization", F.col("revolving_utilization") > 1),
            ("late_30_59", F.col("times_30_59_late") > 2),
            ("late_90", F.col("times_90_late") > 0),
            ("late_60_89", F.col("times_60_89_late") > 0)]


def applicant_segment_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile_segments(applicant_dedup(spark, base).persist(), COLUMNS[1:], risk_segments())


def with_split(df: DataFrame, seed: int = SEED, train: float = TRAIN_WEIGHT) -> DataFrame:
    return df.withColumn("split", split_label(seed, ["row_id"], [("train", train), ("test", 1.0 - train)]))


def applicant_split(spark: SparkSession, base: str) -> DataFrame:
    return with_split(applicant_dedup(spark, base)).select("row_id", "split")


def applicant_class_rate(spark: SparkSession, base: str) -> DataFrame:
    rows = with_split(applicant_dedup(spark, base))
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("bigint").alias("positives"),
    ).withColumn("rate", F.col("positives") / F.col("n"))


def training_table(applicants: DataFrame) -> DataFrame:
    """De-duplicated, split, labelled and imputed applicants (medians from training rows only)."""
    rows = with_split(drop_repeated_rows(applicants, "row_id", COLUMNS)).persist()
    imputed = impute_median(rows, ["monthly_income", "dependents"], F.col("split") == "train")
    return imputed.select("row_id", "split", F.when(F.col(LABEL) == 1, 1.0).otherwise(0.0).alias("label"),
                          *[F.col(c).cast("double").alias(c) for c in FEATURES])


def credit_training_table(spark: SparkSession, base: str) -> DataFrame:
    return training_table(read_table(spark, base, "applicants"))


def _prepared(spark: SparkSession, base: str) -> DataFrame:
    table = training_table(read_table(spark, base, "applicants"))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table).persist()


def _fit_and_score(data: DataFrame, kind: str, n_trees: int, depth: int):
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = md.make_estimator(kind, n_trees, depth).fit(train)
    scored = model.transform(test).withColumn("score", md.class_one_probability(None, "probability"))
    return model, scored


def credit_forest_model(spark: SparkSession, base: str) -> DataFrame:
    data = _prepared(spark, base)
    best, _ = md.tree_count_search(data.where(F.col("split") == "train"), "forest", FOREST_TREES, [FOREST_DEPTH])
    _, scored = _fit_and_score(data, "forest", best["n_trees"], FOREST_DEPTH)
    return scored.select("row_id", "label", "score", F.lit(best["n_trees"]).cast("int").alias("n_trees"))


def _boosted(spark: SparkSession, base: str):
    data = _prepared(spark, base)
    best, _ = md.tree_count_search(data.where(F.col("split") == "train"), "boosted", BOOSTED_TREES, BOOSTED_DEPTHS)
    model, scored = _fit_and_score(data, "boosted", best["n_trees"], best["depth"])
    return best, model, scored


def credit_boosted_model(spark: SparkSession, base: str) -> DataFrame:
    best, _, scored = _boosted(spark, base)
    return scored.select("row_id", "label", "score", F.lit(best["n_trees"]).cast("int").alias("n_trees"),
                         F.lit(best["depth"]).cast("int").alias("depth"))


def credit_feature_importance(spark: SparkSession, base: str) -> DataFrame:
    _, model, _ = _boosted(spark, base)
    importances = model.featureImportances.toArray().tolist()
    ordered = sorted(zip(FEATURES, importances), key=lambda t: (-t[1], t[0]))
    rows = [(name, float(value), rank) for rank, (name, value) in enumerate(ordered, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def fit_credit_model(spark: SparkSession, base: str) -> tuple[dict, object, DataFrame]:
    """Search both ensembles on training rows, refit the better one and score test rows."""
    data = _prepared(spark, base)
    train = data.where(F.col("split") == "train")
    forest, _ = md.tree_count_search(train, "forest", FOREST_TREES, [FOREST_DEPTH])
    forest["kind"], forest["depth"] = "forest", FOREST_DEPTH
    boosted, _ = md.tree_count_search(train, "boosted", BOOSTED_TREES, BOOSTED_DEPTHS)
    boosted["kind"] = "boosted"
    best = boosted if boosted["f1"] >= forest["f1"] else forest
    model, scored = _fit_and_score(data, best["kind"], best["n_trees"], best["depth"])
    return best, model, scored


def with_predictions(scored: DataFrame) -> DataFrame:
    return scored.select("row_id", F.col("label").cast("int").alias("label"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("prediction"))


def credit_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Score test applicants; the fitted model and a report of its quality are saved in one folder."""
    best, model, scored = fit_credit_model(spark, base)
    rows, folder = with_predictions(scored).persist(), work_dir(spark, "credit-model")
    model.write().overwrite().save(f"{folder}/model")
    report = json.dumps(best | credit_risk_report(rows))
    spark.createDataFrame([(report,)], "value string").write.text(f"{folder}/report")
    log.info("credit model saved to %s: %s", folder, report)
    return rows


def credit_risk_report(rows: DataFrame) -> dict:
    """AUC, confusion metrics and the cost-minimising threshold of scored applicants."""
    confusion = [r.asDict() for r in ev.confusion_metrics(rows, "label", "prediction", [0, 1]).collect()]
    cheapest = ev.cost_curve(rows, "score", "label").where("is_min").first()
    return {"auc": ev.auc_value(rows, "score", "label"), "confusion": confusion,
            "cost_threshold": cheapest["threshold"] if cheapest else None, "avg_cost": cheapest["avg_cost"] if cheapest else None}


def credit_model_evaluation(spark: SparkSession, base: str) -> DataFrame:
    rows = with_predictions(fit_credit_model(spark, base)[2])
    return ev.confusion_metrics(rows, "label", "prediction", [0, 1])


def _utilization_scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "applicants").select(F.col("revolving_utilization").alias("score"),
                                                        F.col(LABEL).alias("label"))


def credit_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return ev.roc_curve(_utilization_scores(spark, base))


def credit_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return ev.roc_auc(_utilization_scores(spark, base))


def credit_cost_curve(spark: SparkSession, base: str) -> DataFrame:
    return ev.cost_curve(_utilization_scores(spark, base))


def credit_cost_threshold(spark: SparkSession, base: str) -> DataFrame:
    """The chosen model and the flagging threshold of its test scores with the lowest expected cost.

    One row: kind, n_trees, depth, cv_f1, test_auc, threshold, pct_flagged, avg_cost.
    """
    best, _, scored = fit_credit_model(spark, base)
    scored = scored.select("score", F.col("label").cast("int").alias("label")).persist()
    auc = ev.auc_value(scored, "score", "label")
    cheapest = ev.cost_curve(scored, "score", "label").where("is_min").first()
    row = (best["kind"], int(best["n_trees"]), int(best["depth"]), float(best["f1"]), auc,
           cheapest["threshold"] if cheapest else None, cheapest["pct_flagged"] if cheapest else None,
           cheapest["avg_cost"] if cheapest else None)
    return spark.createDataFrame([row], "kind string, n_trees int, depth int, cv_f1 double, test_auc double, "
                                        "threshold double, pct_flagged double, avg_cost double")
