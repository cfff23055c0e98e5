"""Jobs of the citation-network workflow."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.hashing import split_label
from meridian.operators import cooccurrence as co
from meridian.operators import graph as g
from meridian.operators.cumulative import numbered
from meridian.operators.ranking import top_k, top_values
from meridian.operators.stats import histogram, percentile_cutoff
from meridian.sources.tables import read_table

log = logging.getLogger(__name__)

SEED = 42
SIGNIFICANCE_THRESHOLD = 67.0
RANK_DIVISOR = 200

__all__ = [
    "clean_citations", "citation_records", "authors_per_language", "descriptor_counts", "keyword_counts",
    "descriptor_pair_counts", "descriptor_pair_chi_square", "descriptor_top_pairs", "chi_square_histogram",
    "chi_square_cutoff", "chi_square_cutoff_approx", "coauthor_graph", "coauthor_graph_size",
    "language_group_clustering", "significant_descriptor_graph", "descriptor_path_length",
    "citation_graph_split", "author_node_split", "author_pagerank", "top_ranked_authors", "author_pair_overlap",
    "link_pair_features", "link_class_weights", "citation_network_analysis", "side_graph", "pair_features_for_side",
    "citation_link_prediction", "top_pairs_of", "significant_pairs_of", "path_lengths_of", "graph_size_of", "clustering_of",
]


# ---------------------------------------------------------------- records

def clean_citations(raw: DataFrame) -> DataFrame:
    """One clean record per pmid: ``pmid, authors, langs, descriptors, keywords``.

    Copies of a pmid collapse to the one with the most descriptors, then authors,
    then keywords (then the smallest descriptor list); the choice is an aggregate
    (``min_by``), so a pmid repeated many times never gathers in one task.
    Authors become "last fore" (or "last"); the language is cut into 3-letter
    codes when its length divides by 3; records without authors are dropped.
    """
    empty = co.empty_strings()
    descriptors = F.coalesce("descriptors", empty)
    keywords = F.coalesce("keywords", empty)
    n_authors = F.size(F.coalesce("authors", F.array().cast("array<struct<last_name:string,fore_name:string>>")))
    order_key = F.struct(
        (-F.size(descriptors)).alias("d"), (-n_authors).alias("au"), (-F.size(keywords)).alias("k"),
        descriptors.alias("dl"), F.col("authors").alias("al"), F.col("language").alias("l"), keywords.alias("kl"),
    )
    chosen = (raw.groupBy("pmid")
              .agg(F.min_by(F.struct("authors", "language", "descriptors", "keywords"), order_key).alias("r"))
              .select("pmid", "r.*"))
    names = F.transform("authors", lambda a: F.when(a["fore_name"].isNull(), a["last_name"])
                        .otherwise(F.concat(a["last_name"], F.lit(" "), a["fore_name"])))
    langs = F.when(F.length("language") % 3 == 0, F.regexp_extract_all("language", F.lit("(?s)(.{3})"), 1)) \
        .otherwise(empty)
    return (chosen.where(F.col("authors").isNotNull() & (F.size("authors") > 0))
            .select("pmid", names.alias("authors"), F.coalesce(langs, empty).alias("langs"),
                    F.coalesce("descriptors", empty).alias("descriptors"),
                    F.coalesce("keywords", empty).alias("keywords")))


def citation_records(spark: SparkSession, base: str) -> DataFrame:
    return clean_citations(read_table(spark, base, "citations"))


# ---------------------------------------------------------------- counts

def author_languages(records: DataFrame) -> DataFrame:
    """Distinct ``lang, author`` memberships: an author belongs to every code of their records."""
    per_lang = records.select(F.explode(F.array_distinct("langs")).alias("lang"), "authors")
    return per_lang.select("lang", F.explode(F.array_distinct("authors")).alias("author")).distinct()


def authors_per_language(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    counts = author_languages(citation_records(spark, base)).groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_authors"))
    return top_k(counts, [F.desc("n_authors"), F.asc("lang")], k).select("rank", "lang", "n_authors")


def descriptor_counts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    terms = citation_records(spark, base).select(F.explode("descriptors").alias("descriptor"))
    return top_values(terms, "descriptor", k)


def keyword_counts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    terms = citation_records(spark, base).select(F.explode("keywords").alias("keyword"))
    return top_values(terms, "keyword", k)


# ---------------------------------------------------------------- descriptor co-occurrence

def descriptor_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    return co.pair_counts(citation_records(spark, base), "descriptors")


def descriptor_pair_chi_square(spark: SparkSession, base: str) -> DataFrame:
    return co.pair_chi_square(citation_records(spark, base), "descriptors").drop("t")


def descriptor_top_pairs(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return top_pairs_of(citation_records(spark, base), k)


def top_pairs_of(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` descriptor pairs above chance with the largest chi-square."""
    scored = co.pair_chi_square(records, "descriptors")
    above_chance = scored.where((F.col("t") * F.col("n_ab") > F.col("n_a") * F.col("n_b")) & F.col("chi2").isNotNull())
    return top_k(above_chance, [F.desc("chi2"), F.asc("a"), F.asc("b")], k).select("rank", "a", "b", "n_ab", "chi2")


def chi_square_histogram(spark: SparkSession, base: str, bins: int = 10) -> DataFrame:
    return histogram(descriptor_pair_chi_square(spark, base), "chi2", bins)


def chi_square_cutoff(spark: SparkSession, base: str, p: float = 0.8) -> DataFrame:
    return percentile_cutoff(descriptor_pair_chi_square(spark, base), "chi2", p)


def chi_square_cutoff_approx(spark: SparkSession, base: str, p: float = 0.8) -> DataFrame:
    return percentile_cutoff(descriptor_pair_chi_square(spark, base), "chi2", p, exact=False, accuracy=1000)


def significant_descriptor_graph(spark: SparkSession, base: str,
                                 threshold: float = SIGNIFICANCE_THRESHOLD) -> DataFrame:
    return significant_pairs_of(citation_records(spark, base), threshold)


def significant_pairs_of(records: DataFrame, threshold: float = SIGNIFICANCE_THRESHOLD) -> DataFrame:
    scored = co.pair_chi_square(records, "descriptors")
    return scored.where(F.col("chi2") > threshold).select("a", "b", "chi2")


def descriptor_path_length(spark: SparkSession, base: str) -> DataFrame:
    """Mean shortest-path length over reachable ordered pairs, for all pairs and significant pairs."""
    return path_lengths_of(spark, citation_records(spark, base))


def path_lengths_of(spark: SparkSession, records: DataFrame) -> DataFrame:
    all_edges = co.pair_counts(records, "descriptors").select(F.col("a").alias("src"),
                                                              F.col("b").alias("dst")).persist()
    significant = significant_pairs_of(records).select(F.col("a").alias("src"), F.col("b").alias("dst")).persist()
    rows = []
    for name, edges in (("all", all_edges), ("significant", significant)):
        n_edges = edges.count()
        n_vertices = g.arcs(edges).select("node").distinct().count()
        n_pairs, total = g.path_length_stats(edges)
        rows.append((name, n_vertices, n_edges, n_pairs, (total / n_pairs) if n_pairs else None))
    all_edges.unpersist()
    significant.unpersist()
    return spark.createDataFrame(rows, "graph string, n_vertices bigint, n_edges bigint, n_pairs bigint, "
                                       "mean_length double")


# ---------------------------------------------------------------- co-author graph

def coauthor_edges(records: DataFrame) -> DataFrame:
    """``src, dst, n_records, langs`` for every pair of distinct co-authors."""
    pairs = co.member_pairs(records, "authors", carry=["langs"], a="src", b="dst")
    return pairs.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("langs")))).alias("langs"))


def coauthor_graph(spark: SparkSession, base: str) -> DataFrame:
    return coauthor_edges(citation_records(spark, base))


def coauthor_graph_size(spark: SparkSession, base: str) -> DataFrame:
    return graph_size_of(citation_records(spark, base))


def graph_size_of(records: DataFrame) -> DataFrame:
    """``n_vertices`` (all authors, isolated included) and ``n_edges`` of the co-author graph."""
    authors = records.select(F.explode("authors").alias("author"), F.lit(None).cast("int").alias("edge"))
    edges = coauthor_edges(records).select(F.lit(None).cast("string").alias("author"), F.lit(1).alias("edge"))
    return authors.unionByName(edges).agg(F.count_distinct("author").alias("n_vertices"),
                                          F.count("edge").alias("n_edges"))


def language_group_clustering(spark: SparkSession, base: str, min_size: int = 1000, k: int = 10) -> DataFrame:
    return clustering_of(citation_records(spark, base), min_size, k)


def clustering_of(records: DataFrame, min_size: int = 1000, k: int = 10) -> DataFrame:
    """Mean local clustering of each large language group's authors in the whole co-author graph."""
    edges = coauthor_edges(records).select("src", "dst")
    vertices = records.select(F.explode("authors").alias("node"))
    clustering = g.local_clustering(vertices, edges)
    members = author_languages(records)
    groups = (members.join(clustering.select(F.col("node").alias("author"), "clustering"), "author", "left")
              .groupBy("lang").agg(F.count(F.lit(1)).alias("n_members"),
                                   F.avg(F.coalesce("clustering", F.lit(0.0))).alias("avg_clustering"))
              .where(F.col("n_members") > min_size))
    return top_k(groups, [F.desc("avg_clustering"), F.asc("lang")], k).select(
        "rank", "lang", "n_members", "avg_clustering")


# ---------------------------------------------------------------- link prediction

def record_sides(records: DataFrame, train: float = 0.7, seed: int = SEED) -> DataFrame:
    return records.withColumn("side", split_label(seed, ["pmid"], [("train", train), ("validation", 1.0 - train)]))


def weighted_side_edges(records_with_side: DataFrame) -> DataFrame:
    """``side, src, dst, weight``: weight is the author count of the shared record with the largest pmid."""
    prepared = records_with_side.select(
        "side", "authors", F.size(F.array_distinct("authors")).cast("bigint").alias("n_authors"),
        F.struct(F.expr("try_cast(pmid AS bigint)").alias("num"), F.col("pmid").alias("text")).alias("order"))
    pairs = co.member_pairs(prepared, "authors", carry=["side", "n_authors", "order"], a="src", b="dst")
    return pairs.groupBy("side", "src", "dst").agg(F.max_by("n_authors", "order").alias("weight"))


def citation_graph_split(spark: SparkSession, base: str) -> DataFrame:
    return weighted_side_edges(record_sides(citation_records(spark, base))).select("side", "src", "dst", "weight")


def side_graph(spark: SparkSession, base: str, side: str) -> tuple[DataFrame, DataFrame]:
    """``(vertices(node), edges(src, dst, weight))`` of one side of the record split."""
    records = record_sides(citation_records(spark, base)).where(F.col("side") == side)
    vertices = records.select(F.explode("authors").alias("node")).distinct()
    edges = weighted_side_edges(records).select("src", "dst", "weight")
    return vertices, edges


def author_node_split(spark: SparkSession, base: str, validation: float = 0.3, seed: int = SEED) -> DataFrame:
    records = citation_records(spark, base)
    edges = coauthor_edges(records).select("src", "dst")
    authors = records.select(F.explode("authors").alias("node")).distinct()
    sides = authors.withColumn("side", split_label(seed, ["node"], [("validation", validation),
                                                                    ("train", 1.0 - validation)]))
    return g.split_edges_by_node(edges, sides).select("side", "src", "dst")


def author_pagerank(spark: SparkSession, base: str, alpha: float = 0.8) -> DataFrame:
    vertices, edges = side_graph(spark, base, "train")
    return g.pagerank(vertices, edges, "weight", alpha=alpha).select(F.col("node").alias("author"), "pagerank")


def ranked_candidates(ranks: DataFrame, n_vertices: int, divisor: int = RANK_DIVISOR) -> tuple[DataFrame, int]:
    """The floor(N / divisor) best-ranked nodes: ``rank, author, pagerank``."""
    k = n_vertices // divisor
    ordered = [F.desc(g.rank_tie_key(F.col("pagerank"))), F.asc("author")]
    placed = numbered(ranks, ordered).where(F.col("position") < k)  # k grows with the graph: no single-task limit
    return placed.select((F.col("position") + 1).cast("int").alias("rank"), "author", "pagerank"), k


def top_ranked_authors(spark: SparkSession, base: str, divisor: int = RANK_DIVISOR) -> DataFrame:
    ranks = author_pagerank(spark, base).persist()
    top, _ = ranked_candidates(ranks, ranks.count(), divisor)
    return top


def author_pair_overlap(spark: SparkSession, base: str, divisor: int = RANK_DIVISOR) -> DataFrame:
    vertices, edges = side_graph(spark, base, "train")
    ranks = g.pagerank(vertices, edges, "weight").select(F.col("node").alias("author"), "pagerank").persist()
    top, k = ranked_candidates(ranks, ranks.count(), divisor)
    pairs = g.top_node_pairs(top.persist(), k)
    return g.neighbor_overlap(edges.select("src", "dst"), pairs)


def pair_features_for_side(vertices: DataFrame, edges: DataFrame, label_edges: DataFrame | None = None,
                           divisor: int = RANK_DIVISOR) -> DataFrame:
    """Features and labels for all pairs of the top-ranked nodes of one graph.

    ``label_edges`` defaults to the graph's own edges; pass a separate edge table for
    an evaluation whose features do not see the edge being predicted.
    """
    ranks = g.pagerank(vertices, edges, "weight").persist()
    n = ranks.count()
    top, k = ranked_candidates(ranks.select(F.col("node").alias("author"), "pagerank"), n, divisor)
    pairs = g.top_node_pairs(top.persist(), k)
    simple = edges.select("src", "dst")
    overlap = g.neighbor_overlap(simple, pairs)
    labels = simple if label_edges is None else label_edges.select("src", "dst")
    return g.link_features(overlap, ranks, labels)


def link_pair_features(spark: SparkSession, base: str, divisor: int = RANK_DIVISOR) -> DataFrame:
    out = None
    for side in ("train", "validation"):
        vertices, edges = side_graph(spark, base, side)
        edges = edges.persist()
        feats = pair_features_for_side(vertices, edges, divisor=divisor).withColumn("side", F.lit(side))
        out = feats if out is None else out.unionByName(feats)
    return out.select("side", "u", "v", "common_neighbors", "jaccard", "cosine", "adar", "knn1", "knn2", "pagerank",
                      "label")


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """``label, n, weight`` with weight = N / (k n): every class gets equal total weight."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("k")).first()
    total, k = totals["total"] or 0, totals["k"] or 0
    return counts.select(F.col(label).cast("int").alias("label"), "n",
                         (F.lit(float(total)) / (F.lit(float(k)) * F.col("n"))).alias("weight"))


def link_class_weights(spark: SparkSession, base: str) -> DataFrame:
    vertices, edges = side_graph(spark, base, "train")
    return class_weights(pair_features_for_side(vertices, edges.persist()))


# ---------------------------------------------------------------- whole descriptive workflow

def citation_network_analysis(spark: SparkSession, base: str) -> DataFrame:
    """The descriptive workflow as one table of ``section, name, value`` facts.

    Sections: records, co-author graph size, language clustering, top
    descriptor pairs, chi-square cutoff, significant-graph size and path lengths.
    """
    rows: list[tuple[str, str, float | None]] = []
    records = citation_records(spark, base).persist()
    rows.append(("records", "n_records", float(records.count())))
    size = graph_size_of(records).first()
    rows += [("coauthor_graph", "n_vertices", float(size["n_vertices"])),
             ("coauthor_graph", "n_edges", float(size["n_edges"]))]
    for r in clustering_of(records).collect():
        rows.append(("language_clustering", r["lang"], r["avg_clustering"]))
    for r in top_pairs_of(records).collect():
        rows.append(("descriptor_top_pairs", f"{r['a']} | {r['b']}", r["chi2"]))
    cutoff = percentile_cutoff(co.pair_chi_square(records, "descriptors"), "chi2", 0.8).first()
    rows.append(("chi_square", "cutoff_p80", cutoff["cutoff"]))
    for r in path_lengths_of(spark, records).collect():
        rows += [(f"path_length_{r['graph']}", "n_vertices", float(r["n_vertices"])),
                 (f"path_length_{r['graph']}", "n_edges", float(r["n_edges"])),
                 (f"path_length_{r['graph']}", "mean_length", r["mean_length"])]
    records.unpersist()
    return spark.createDataFrame(rows, "section string, name string, value double")


# ---------------------------------------------------------------- whole link-prediction workflow

LINK_FEATURES = ["common_neighbors", "jaccard", "cosine", "adar", "knn1", "knn2", "pagerank"]
# Rows a boosted-tree leaf must hold.  Positive pairs are few and carry large class weights;
# single-row leaves latch onto degree- and rank-scaled features that shift between graphs of
# different sizes, so a small floor keeps the splits on the transferable overlap features.
LINK_MIN_LEAF = 10


def citation_link_prediction(spark: SparkSession, base: str, divisor: int = RANK_DIVISOR) -> DataFrame:
    """Split records, featurise top-ranked author pairs per side, fit a class-balanced boosted
    classifier on training pairs and score validation pairs: ``author_a, author_b, label, score``.

    The pair features of both sides are written as a delimited table; validation
    AUC and accuracy are logged.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    from meridian.operators import evaluation as ev
    from meridian.operators.models import class_one_probability
    from meridian.session import work_dir
    from meridian.sources.delimited import write_delimited

    feats = {}
    for side in ("train", "validation"):
        vertices, edges = side_graph(spark, base, side)
        feats[side] = pair_features_for_side(vertices, edges.persist(), divisor=divisor).withColumn(
            "side", F.lit(side)).persist()
    folder = work_dir(spark, "link-features")
    write_delimited(feats["train"].unionByName(feats["validation"]), folder)
    weights = class_weights(feats["train"]).select("label", "weight")
    train = feats["train"].join(weights, "label")
    assembler = VectorAssembler(inputCols=LINK_FEATURES, outputCol="features")
    valid = assembler.transform(feats["validation"])
    classes = [r["label"] for r in train.select("label").distinct().collect()]
    if len(classes) == 2:
        gbt = GBTClassifier(maxIter=100, maxDepth=5, stepSize=0.01, seed=23, weightCol="weight",
                            minInstancesPerNode=LINK_MIN_LEAF, featuresCol="features", labelCol="label_d")
        model = gbt.fit(assembler.transform(train).withColumn("label_d", F.col("label").cast("double")))
        scored = model.transform(valid).withColumn("score", class_one_probability())
    else:
        constant = float(classes[0]) if classes else 0.0
        scored = valid.withColumn("score", F.lit(constant))
    out = scored.select(F.col("u").alias("author_a"), F.col("v").alias("author_b"), "label", "score").persist()
    auc = ev.roc_auc(out, "score", "label").first()["auc"]
    accuracy = out.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
    log.info("link prediction: validation AUC=%s accuracy=%s features in %s", auc, accuracy, folder)
    return out
