"""The feed jobs read a table in one file and a table in a folder of files alike."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from meridian.plans import feed

MINUTE = 60.0


@pytest.fixture(scope="module")
def bases(spark, tmp_path_factory):
    """The same made-up messages and payloads, once as single files and once as folders."""
    times = [0, 30, 5, 31, 20.5]  # minutes; the third and the last are late
    bodies = [f'{{"text": "python wonders number{i % 2}", "created_at": {t * MINUTE}}}' for i, t in enumerate(times)]
    tables = {
        "feed_messages": spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "seq long, body string")
        .selectExpr("seq", "timestamp_seconds(seq) AS received_at", "body"),
        "ratings": spark.createDataFrame([("a", 1, 7, 2.0)], "rating_id string, user_id long, business_id long, stars double")
        .selectExpr("*", "timestamp_seconds(0) AS rated_at"),
        "rating_payloads": spark.createDataFrame([(1, 2, "7,4"), (2, 3, "7,3\n8,5")], "payload_id long, user_id long, payload string")
        .selectExpr("payload_id", "user_id", "timestamp_seconds(0) AS received_at", "payload"),
    }
    single, folders = (str(tmp_path_factory.mktemp(name)) for name in ("single", "folders"))
    for name, table in tables.items():
        table.repartition(2).write.parquet(f"{folders}/{name}.parquet")
        pq.write_table(pq.read_table(f"{folders}/{name}.parquet"), os.path.join(single, f"{name}.parquet"), coerce_timestamps="us")
    return single, folders


@pytest.mark.parametrize("layout", [0, 1], ids=["file", "folder"])
def test_streams_read_the_whole_table(spark, bases, layout):
    base = bases[layout]
    assert {r.seq for r in feed.feed_ingest_stream(spark, base).collect()} == set(range(5))
    counts = {(r.window, r.word): r.n for r in feed.feed_count_window_word_counts(spark, base).collect()}
    assert counts == {(0, "python"): 5, (0, "wonders"): 5, (0, "number0"): 3, (0, "number1"): 2}
    late = {r.seq: r.behind_seconds for r in feed.feed_stream_late_messages(spark, base).collect()}
    assert late == {2: 25 * MINUTE, 4: 10.5 * MINUTE}
    windows = {(r.window_start.minute, r.word): r.n for r in feed.feed_time_window_word_counts(spark, base).collect()}
    assert {k: n for k, n in windows.items() if k[1] == "python"} == {(0, "python"): 1, (30, "python"): 2}
    stats = {r.business_id: (r.n_ratings, r.avg_rating) for r in feed.rating_update_stream(spark, base).collect()}
    assert stats == {7: (3, 3.0), 8: (1, 5.0)}
