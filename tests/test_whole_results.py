"""Results that must not depend on size, batch borders or unusual characters."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from meridian.operators.components import connected_components
from meridian.operators.cumulative import numbered
from meridian.operators.recommend import parse_rating_payloads
from meridian.operators.text import char_ngrams_expr
from meridian.plans.feed.jobs import feed_stream_late_messages
from meridian.plans.postings.jobs import extract_page_text, posting_page_text
from meridian.streaming import feed


def test_numbered_follows_the_order(spark):
    rows = numbered(spark.range(500).withColumn("k", F.col("id") % 7), [F.desc("k"), F.col("id")]).collect()
    assert [r.id for r in sorted(rows, key=lambda r: r.position)] == sorted(range(500), key=lambda i: (-(i % 7), i))


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 160)}


def test_ngrams_take_whole_code_points(spark):
    row = spark.createDataFrame([("a😀b c",)], "text string").select(char_ngrams_expr("text").alias("g")).first()
    assert sorted(row.g) == sorted(["a", "😀", "b", "c", "a😀", "😀b", "a😀b"])


def test_only_decimal_ratings_pass(spark):
    # Made-up payload lines: the last five ratings are no decimal numbers.
    texts = ["4", "4.5", "-.5", "1e0", "4.5f", "4d", "0x1p3", "nan", "Infinity"]
    payload = "\n".join(f"{i},{t}" for i, t in enumerate(texts))
    rows = parse_rating_payloads(spark.createDataFrame([(1, 1, payload)], "payload_id long, user_id long, payload string"))
    assert sorted(r.business_id for r in rows.collect()) == [0, 1, 2, 3]


def test_headings_in_an_article_header_stay(spark, tmp_path):
    # A made-up page whose article has a header of its own below the site's.
    page = """<html><head><title>T</title></head><body><header>Site</header><nav>Menu</nav><article><header><h1>Analyst</h1></header>
      <p>We look for you.</p><aside>Ad</aside></article><footer>End</footer></body></html>"""
    rows = [("u", 0, 200, page), ("v", 0, 200, page.replace("article", "div"))]
    df = spark.createDataFrame(rows, "url string, s int, http_status int, html string")
    df.select("url", F.timestamp_seconds("s").alias("fetched_at"), "http_status", "html").write.parquet(f"{tmp_path}/posting_pages.parquet")
    found = {r.url: (r.title, r.text, r.n_words) for r in posting_page_text(spark, str(tmp_path)).collect()}
    assert found == {"u": ("T", "Analyst\nWe look for you.", 5), "v": ("T", "We look for you.", 4)}


def test_late_offsets_are_counted(spark, tmp_path):
    schema = "seq long, text string"
    for part, offsets in enumerate((range(400, 800), range(800, 1200), range(400))):
        spark.createDataFrame([(i, "streaming") for i in offsets], schema).coalesce(1).write.parquet(f"{tmp_path}/in/{part}")
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(f"{tmp_path}/in")
    feed.count_window_counts(rows, f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
    assert {r.window: r.n for r in feed.total_counts(spark, f"{tmp_path}/out", ["window"]).collect()} == dict.fromkeys(range(6), 200)


def test_oddly_typed_fields_keep_the_message(spark):
    # Made-up message bodies.
    bodies = ['{"text": "a", "created_at": "soon"}', '{"text": "b", "created_at": 1.5} junk', '[1]', '{"text": ', '{"text": null}']
    rows = feed.parse_messages(spark.createDataFrame(list(enumerate(bodies)), "seq long, body string")).collect()
    assert [(r.parsed, r.text) for r in rows] == [(True, "a"), (False, None), (False, None), (False, None), (True, None)]


def test_page_text_keeps_short_blocks(spark):
    menu = "<ul><li><a href='/x'>Jobs</a></li></ul>"
    pages = [f"<title>T</title>{menu}<article><h1>Analyst</h1><ul><li>SQL</li></ul></article>", f"{menu}<div><h2>Analyst</h2><p>SQL &amp; R"]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r.text for r in df.select(extract_page_text(df.html)[1].alias("text")).collect()] == ["Analyst\nSQL", "Analyst\nSQL & R"]


def test_late_messages_equal_a_running_maximum(spark, mid_dir):
    kept = sorted((r.seq, r.created_at) for r in feed.tracked_messages(
        spark.read.parquet(f"{mid_dir}/feed_messages.parquet")).collect() if r.created_at)
    newest, late = None, {}
    for seq, created in kept:
        if newest and (newest - created).total_seconds() > 600:
            late[seq] = (newest - created).total_seconds()
        newest = max(newest or created, created)
    found = {r.seq: r.behind_seconds for r in feed_stream_late_messages(spark, mid_dir).collect()}
    assert late and found == late
