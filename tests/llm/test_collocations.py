"""Collocations: phrases, counts and scores against brute force, and what summaries guarantee."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from meridian.llm.bits import bit_table, bits_for, in_table
from meridian.llm.collocations import Summary, collocations, document_collocations, frequent_hashes, packed, unpacked


def brute(rows, threshold: int, listed: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, lower = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in frequent.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, totals[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:listed], 1)}
    return out


def made_up_texts(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["New", "York", "city", "é", "É", "of", "the", "a|b", "x", "y", "z", "Zoë"]
    ends = [" ", " ", " ", "\t", "  ", ", ", ".\n", "; ", "\r"]
    row = lambda: "".join(rng.choice(words[:rng.choice([3, 12])]) + rng.choice(ends) for _ in range(rng.randrange(60)))
    return [(rng.choice(["en", "de", None, "und"]), rng.choice([None, ""]) if rng.random() < 0.05 else row()) for _ in range(n)]


def test_equal_to_brute_force(spark):
    rows = made_up_texts(1, 400)
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    for threshold, capacity, listed in ((5, 1 << 20, 1000), (12, 64, 40)):
        found = {tuple(r) for r in collocations(docs, listed, threshold, capacity).collect()}
        assert found == brute(rows, threshold, listed)


def test_summaries_keep_all_that_reach_the_threshold():
    rng = np.random.default_rng(3)
    for capacity in (10, 100, 1000):
        summary, exact = Summary(capacity, 30), Counter()
        for _ in range(200):
            keys, counts = np.unique((rng.pareto(0.7, 300) * 5).astype("i8") % 100_000, return_counts=True)
            exact.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
            summary.merge(keys, counts)
        assert summary.taken < 30 and {k for k, n in exact.items() if n >= 30} <= set(summary.survivors().tolist())
        assert capacity < 1000 or len(summary.keys) <= 1000


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, lang string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert document_collocations(spark, str(tmp_path)).collect() == []


def test_tables_of_many_phrases_still_tell_them_apart(spark):
    members = spark.range(3_000_000).selectExpr("xxhash64(id) AS gram")
    table = bit_table(members, "gram", bits_for(3_000_000))
    inside = members.limit(10_000).toPandas()["gram"].to_numpy().view(np.uint64)
    others = np.random.default_rng(1).integers(0, 1 << 63, 100_000, dtype=np.uint64) * np.uint64(2)
    assert in_table(table, inside).all() and in_table(table, others).mean() < 0.03


def test_numbers_survive_packing_in_fewer_bytes_once_compressed():
    keys = np.unique(np.random.default_rng(2).integers(-(1 << 63), (1 << 63) - 1, 100_000))
    for numbers in (keys, keys[:1], keys[:0]):
        assert (np.cumsum(unpacked(packed(np.diff(numbers, prepend=0)))) == numbers).all()
    assert len(zlib.compress(packed(np.diff(keys, prepend=0)), 1)) < 0.85 * keys.nbytes


def test_frequent_hashes_do_not_depend_on_the_partitions(spark):
    docs = spark.createDataFrame(made_up_texts(4, 200), "lang string, text string").fillna("").repartition(3)
    one, many = ([r.gram for r in frequent_hashes(docs, range(1, 3), parts, 5).collect()] for parts in (1, 7))
    assert len(one) > 10 and sorted(one) == sorted(many)
