"""Streams over several micro-batches, stopped and restarted, equal their batch definitions."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meridian.operators.recommend import item_rating_stats, parse_rating_payloads
from meridian.sources.tables import read_table
from meridian.streaming import feed as fs
from meridian.streaming import ratings as rs
from tests.conftest import data_root


def split_table(source: str, folder: str, order: str, parts: int) -> list[str]:
    """Write the table in ``parts`` files (in ``order``) with increasing modification times."""
    table = pq.read_table(source).sort_by(order)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_600_000_000 + i * 10, 1_600_000_000 + i * 10))
        paths.append(path)
    return paths


def staged(tmp: str, name: str, order: str, parts: int = 4) -> tuple[str, list[str]]:
    all_parts = os.path.join(tmp, f"{name}-all")
    os.makedirs(all_parts)
    files = split_table(os.path.join(data_root(), "sf0.01", f"{name}.parquet"), all_parts, order, parts)
    live = os.path.join(tmp, f"{name}-live")
    os.makedirs(live)
    return live, files


def release(files: list[str], live: str) -> None:
    for path in files:
        target = os.path.join(live, os.path.basename(path))
        with open(path, "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        st = os.stat(path)
        os.utime(target, (st.st_mtime, st.st_mtime))


@pytest.fixture(scope="module")
def ingested(spark):
    tmp = tempfile.mkdtemp(prefix="meridian-stream-")
    live, files = staged(tmp, "feed_messages", "seq")
    sink, ckpt = os.path.join(tmp, "sink"), os.path.join(tmp, "ckpt")
    release(files[:2], live)
    fs.ingest(spark, live, sink, ckpt, files_per_trigger=1).awaitTermination()
    release(files[2:], live)
    query = fs.ingest(spark, live, sink, ckpt, files_per_trigger=1)
    query.awaitTermination()
    return tmp, sink


def test_ingest_restart_equals_batch(spark, ingested):
    _, sink = ingested
    streamed = spark.read.schema(fs.INGESTED_SCHEMA).parquet(sink)
    batch = fs.tracked_messages(read_table(spark, os.path.join(data_root(), "sf0.01"), "feed_messages"))
    assert streamed.count() == streamed.select("seq").distinct().count()
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_only_single_objects_are_messages(spark):
    # Made-up bodies: what follows an object makes it unreadable, an odd field only loses its value.
    good = '{"text": "a python", "created_at": 1.5}'
    bodies = [good, f" {good}\n", '{"text": "b", "created_at": "no"}', f"{good}{good}", f"{good} {{}}", f"{good} junk}}", f"{good}] }}", f"{good},{good}",
              "[1]", "null", "", '{"text": ', f"{good},"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "seq long, body string")
    found = {r["seq"]: r for r in fs.parse_messages(rows).collect()}
    assert [i for i, r in sorted(found.items()) if r["parsed"]] == [0, 1, 2]
    assert found[0]["text"] == "a python" and found[2]["text"] == "b" and found[2]["created_at"] is None


def test_count_windows_restart_equals_batch(spark, ingested):
    tmp, sink = ingested
    out, ckpt = os.path.join(tmp, "cw"), os.path.join(tmp, "cw-ckpt")
    fs.count_window_counts(fs.ingested_stream(spark, sink, files_per_trigger=1), out, ckpt).awaitTermination()
    streamed = {(r["window"], r["word"]): r["n"] for r in fs.total_counts(spark, out, ["window", "word"]).collect()}
    rows = spark.read.schema(fs.INGESTED_SCHEMA).parquet(sink).withColumn("window", F.floor(F.col("seq") / 200))
    batch = {(r["window"], r["word"]): r["n"] for r in fs.word_counts(rows, ["window"]).collect()}
    assert streamed == batch


def _late_filter_brute_force(rows):
    kept, newest = [], None
    for seq, created, text in sorted(rows):
        if created is None:
            continue
        if newest is None or created >= newest - datetime.timedelta(minutes=10):
            kept.append((created, text))
        newest = created if newest is None else max(newest, created)
    return kept


def test_time_windows_restart_equals_brute_force(spark, ingested):
    tmp, sink = ingested
    judged, out, ckpt = (os.path.join(tmp, name) for name in ("judged", "tw", "tw-ckpt"))
    live = os.path.join(tmp, "tw-live")
    os.makedirs(live)
    parts = sorted((f for f in os.scandir(sink) if f.name.endswith(".parquet")), key=lambda f: f.stat().st_mtime)
    emitted = []
    for some in (parts[:2], parts[2:]):  # both streams stop and resume
        release([f.path for f in some], live)
        fs.judge_lateness(fs.ingested_stream(spark, live, files_per_trigger=1), judged, f"{judged}-ckpt").awaitTermination()
        fs.time_window_counts(spark, judged, out, ckpt).awaitTermination()
        emitted.append(fs.closed_windows(spark, out).count())
    streamed = {(r["window_start"], r["word"]): r["n"] for r in fs.time_window_results(spark, out, ckpt).collect()}
    rows = [(r["seq"], r["created_at"], r["text"]) for r in
            spark.read.schema(fs.INGESTED_SCHEMA).parquet(sink).collect()]
    kept = spark.createDataFrame(_late_filter_brute_force(rows), "created_at timestamp, text string")
    windows = kept.withColumn("window_start", F.window("created_at", "5 minutes").start)
    batch = {(r["window_start"], r["word"]): r["n"] for r in fs.word_counts(windows, ["window_start"]).collect()}
    assert len(kept.collect()) < len(rows)
    assert streamed == batch
    # Windows are emitted once, as soon as the newest message is ten minutes past their end.
    end = max(r[1] for r in rows if r[1]) - datetime.timedelta(minutes=15)
    closed = [(r["window_start"], r["word"]) for r in fs.closed_windows(spark, out).collect()]
    assert sorted(closed) == sorted(k for k in batch if k[0] <= end)
    assert 0 < emitted[0] < emitted[1]
    assert fs.late_messages(spark, judged).count() == len([r for r in rows if r[1]]) - kept.count()


def test_rating_updates_restart_equals_batch(spark):
    tmp = tempfile.mkdtemp(prefix="meridian-ratings-")
    live, files = staged(tmp, "rating_payloads", "received_at", parts=3)
    base = read_table(spark, os.path.join(data_root(), "sf0.01"), "ratings")
    store, ckpt = os.path.join(tmp, "store"), os.path.join(tmp, "ckpt")
    release(files[:1], live)
    rs.rating_updates(spark, live, base, store, ckpt, retrain=False, files_per_trigger=1).awaitTermination()
    release(files[1:], live)
    rs.rating_updates(spark, live, base, store, ckpt, retrain=False, files_per_trigger=1).awaitTermination()
    streamed = {r["business_id"]: (r["n_ratings"], round(r["avg_rating"], 9)) for r in
                rs.current_stats(spark, base, store).collect()}
    payloads = parse_rating_payloads(read_table(spark, os.path.join(data_root(), "sf0.01"), "rating_payloads"))
    bag = base.where("stars IS NOT NULL").select("business_id", "stars").unionByName(
        payloads.select("business_id", F.col("rating").alias("stars")))
    batch = {r["business_id"]: (r["n_ratings"], round(r["avg_rating"], 9)) for r in item_rating_stats(bag).collect()}
    assert streamed == batch
