"""Jobs of the job-postings workflow."""

from __future__ import annotations

import html
import logging
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions import text as tx
from meridian.operators import text as tt
from meridian.operators.ranking import top_values
from meridian.session import work_dir
from meridian.sources.delimited import write_delimited
from meridian.sources.tables import read_table

log = logging.getLogger(__name__)

TEXT_FIELDS = ["jobkey", "jobtitle", "company", "city", "state", "date", "snippet", "url", "formatted_relative_time"]
OUTPUT_COLUMNS = ["jobkey", "jobtitle", "company", "city", "state", "posted_at", "snippet", "url", "latitude",
                  "longitude", "formatted_relative_time"]
# Words every kept posting must contain, and words that exclude a posting (lower case).
REQUIRED_WORDS = ["data", "analyst", "python"]
EXCLUDED_WORDS = ["chief", "reporter", "biologist", "iii", "vp", "modelling", "clinical", "programmer", "malware",
                  "billing", "bioinformatics", "genomic", "director", "developer", "principal", "lead", "security",
                  "engineer", "senior", "gis", "architect", "sr", "geospatial", "strategist", "spatial"]
# A small data-analyst skill taxonomy: category -> skills.
SKILL_TAXONOMY = {
    "language": ["R", "Python", "Java", "Ruby", "Perl", "JavaScript"],
    "database": ["SQL", "MySQL", "PostgreSQL", "SQL Server", "NoSQL", "MongoDB"],
    "big_data": ["Hadoop", "MapReduce", "Hive", "Pig", "Spark"],
    "analytics": ["Excel", "SAS", "Tableau"],
}

__all__ = ["clean_postings", "job_postings_cleanup", "first_posting_per_company", "job_title_counts",
           "analyst_title_match_rate", "posting_keyword_filter", "skill_mentions", "posting_page_text",
           "posting_words", "extract_page_text", "SKILL_TAXONOMY", "REQUIRED_WORDS", "EXCLUDED_WORDS"]


def clean_postings(raw: DataFrame) -> DataFrame:
    """Trimmed fields (empty -> null), slashes and pipes sanitised, dates parsed, repeats removed."""
    cols = {}
    for c in TEXT_FIELDS:
        trimmed = tx.strip_outer_space(F.col(c))
        value = F.when(trimmed != "", trimmed)
        if c in ("jobtitle", "company"):
            value = F.translate(value, "/", " ")
        value = F.translate(value, "|", "")
        if c == "snippet":
            value = F.regexp_replace(value, "[\\r\\n]+", " ")
        cols[c] = value
    without_weekday = F.regexp_replace(cols["date"], r"^[A-Za-z]+,\s*", "")
    cols["posted_at"] = F.try_to_timestamp(without_weekday, F.lit("d MMM yyyy HH:mm:ss z"))
    cols["latitude"], cols["longitude"] = F.col("latitude"), F.col("longitude")
    return raw.select(*[cols[c].alias(c) for c in OUTPUT_COLUMNS]).distinct()


def job_postings_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Clean the results and write them as a pipe-delimited table with a header."""
    cleaned = clean_postings(read_table(spark, base, "postings"))
    folder = work_dir(spark, "postings")
    write_delimited(cleaned, folder, sep="|")
    return cleaned


def _cleaned(spark: SparkSession, base: str) -> DataFrame:
    return clean_postings(read_table(spark, base, "postings"))


def first_posting_per_company(spark: SparkSession, base: str) -> DataFrame:
    rows = _cleaned(spark, base).where(F.col("company").isNotNull())
    order = F.struct(F.col("posted_at").isNull().alias("late"), "posted_at", "jobkey", "url", "jobtitle")
    chosen = rows.groupBy("company").agg(F.min_by(F.struct("jobkey", "jobtitle", "posted_at", "url"), order).alias("p"))
    return chosen.select("company", "p.jobkey", "p.jobtitle", "p.posted_at", "p.url")


def job_title_counts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return top_values(_cleaned(spark, base), "jobtitle", k)


def analyst_title_match_rate(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "postings")
    return raw.agg(F.count(F.lit(1)).alias("total"),
                   F.count_if(F.coalesce(F.col("jobtitle").rlike(tx.RX_ANALYST_TITLE), F.lit(False))).alias("matched"))


def posting_words(*fields: Column, strip_markup: bool = False) -> Column:
    """Lower-cased words of the given fields, split at every non letter-or-digit character."""
    parts = [F.regexp_replace(f, "<.*?>", "") if strip_markup else f for f in fields]
    return tx.alnum_pieces(F.concat_ws(" ", *parts))


def posting_keyword_filter(spark: SparkSession, base: str, required=REQUIRED_WORDS,
                           excluded=EXCLUDED_WORDS) -> DataFrame:
    rows = _cleaned(spark, base).withColumn("_words", posting_words(F.col("jobtitle"), F.col("snippet")))
    keep = F.arrays_overlap(F.col("_words"), F.array(*[F.lit(w) for w in excluded])) == F.lit(False)
    for word in required:
        keep = keep & F.array_contains("_words", word)
    return rows.where(keep).select(*OUTPUT_COLUMNS)


def skill_mentions(spark: SparkSession, base: str, taxonomy: dict[str, list[str]] = SKILL_TAXONOMY) -> DataFrame:
    """Distinct postings naming each skill; a skill's words must occur consecutively."""
    rows = _cleaned(spark, base).select(
        "jobkey", posting_words(F.col("jobtitle"), F.col("snippet"), strip_markup=True).alias("w"))
    entries = [(cat, skill, " ".join(p for p in re.split(r"[^0-9A-Za-z]+", skill.lower()) if p))
               for cat, skills in taxonomy.items() for skill in skills]
    catalogue = spark.createDataFrame(entries, "category string, skill string, gram string")
    sizes = sorted({len(gram.split(" ")) for _, _, gram in entries})
    grams = F.array_distinct(F.concat(*[tt.word_ngrams_expr(F.col("w"), n) for n in sizes]))
    wanted = F.filter(grams, lambda g: g.isin([gram for _, _, gram in entries]))
    named = rows.select("jobkey", F.explode(wanted).alias("gram"))
    hits = named.join(F.broadcast(catalogue), "gram").groupBy("category", "skill").agg(
        F.count_distinct("jobkey").alias("n_docs"))
    return catalogue.join(hits, ["category", "skill"], "left").select(
        "category", "skill", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"))


# ---------------------------------------------------------------- page text

def _unescape_batch(texts: pd.Series) -> pd.Series:
    """HTML entity decoding (named and numeric) over an Arrow batch."""
    return texts.map(lambda t: None if t is None else html.unescape(t))


def _unescape(col: Column) -> Column:
    return F.pandas_udf(_unescape_batch, "string")(col)


def extract_page_text(html_col: Column) -> tuple[Column, Column]:
    """``(title, text)`` of a page: main content without scripts, styles, navigation or boilerplate.

    Comments, scripts, styles and the page's head are removed first.  The text of
    ``<article>`` is preferred when present (an unclosed one runs to the end), with any
    ``<header>`` of its own; elsewhere headers are the site's and go.  Navigation, footer,
    aside and form blocks go in either case, and the rest is cut into blocks at block-level
    tags.  Outside an article, blocks whose text is mostly links are dropped.
    """
    def without(text: Column, *tags: str) -> Column:
        for tag in tags:
            text = F.regexp_replace(text, rf"(?is)<{tag}\b.*?</{tag}>", " ")
        return text

    title = F.regexp_extract(html_col, r"(?is)<title[^>]*>(.*?)</title>", 1)
    body = html_col
    for pattern in (r"(?is)<!--.*?-->", r"(?is)<script\b.*?(</script>|$)", r"(?is)<style\b.*?(</style>|$)"):
        body = F.regexp_replace(body, pattern, " ")
    body = without(body, "head")
    article = F.regexp_extract(body, r"(?is)<article\b[^>]*>(.*?)(</article>|$)", 1)
    main = without(F.when(article != "", article).otherwise(without(body, "header")), "nav", "footer", "aside", "form")
    blocks = F.split(main, r"(?i)<\s*/?\s*(p|div|br|li|ul|ol|h[1-6]|section|table|tr|td|main|article|body|html)\b[^>]*>")

    def plain(b: Column) -> Column:
        return F.trim(F.regexp_replace(F.regexp_replace(b, "<[^>]*>", " "), r"\s+", " "))

    unlinked = F.transform(blocks, lambda b: F.struct(plain(b).alias("text"), F.length(plain(
        F.regexp_replace(b, r"(?is)<a\b.*?(</a>|$)", " "))).alias("own")))
    content = F.filter(unlinked, lambda b: (b.text != "") & ((article != "") | (2 * b.own >= F.length(b.text))))
    kept = F.transform(content, lambda b: b.text)
    text = F.array_join(kept, "\n")
    return (F.trim(F.regexp_replace(_unescape(title), r"\s+", " ")), _unescape(text))


def posting_page_text(spark: SparkSession, base: str) -> DataFrame:
    """Title and main text of every fetch: ``url, fetched_at, title, text, n_words``; failed fetches have empty text."""
    pages = read_table(spark, base, "posting_pages").dropDuplicates(["url", "fetched_at"])
    title, text = extract_page_text(F.coalesce("html", F.lit("")))
    out = pages.select("url", "fetched_at", title.alias("title"), text.alias("text"))
    return out.withColumn("n_words", F.size(F.filter(F.split("text", r"\s+"), lambda w: w != "")))
