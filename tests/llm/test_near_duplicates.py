"""Near duplicates against brute-force Jaccard similarity over made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from meridian.llm import near_duplicates as nd


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(rows):
    """Class and links of each document id by comparing all pairs of different texts."""
    sets = {i: shingles(t) for i, t in rows if i is not None}
    distinct = set(sets.values())
    near = {s: [o for o in distinct if o != s and len(s & o) >= 0.8 * len(s | o)] for s in distinct}
    label = {s: min(i for i, o in sets.items() if o == s) for s in distinct}
    while True:
        low = {s: min([label[s], *(label[o] for o in near[s])]) for s in distinct}
        if low == label:
            return {i: (label[s], len(near[s])) for i, s in sets.items()}
        label = low


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 300))) for _ in range(60)]
    for base in texts[:12]:
        for _ in range(rng.randint(1, 12)):
            words = base.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words).upper())
    texts += ["", None, "one", "one", "one two three", "Long " * 20_000]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0])]


@pytest.mark.parametrize("block", [nd.BLOCK_CLASSES, 5])
def test_classes_and_links_equal_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_CLASSES", block)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class string").repartition(4)
    found = nd.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.class_id, r.links) for r in found if r.doc_id is not None} == brute_force(rows)
    kept = nd.one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect() if r.doc_id is not None) == Counter(
        {label for label, _ in brute_force(rows).values()})


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")] * 3 + [(2, "A b c d e f g")], "doc_id long, text string")
    assert {tuple(r) for r in nd.near_duplicates(docs).collect()} == {(1, 1, 0, 4), (2, 1, 0, 4)}
    assert [r.doc_id for r in nd.one_of_each(docs).collect()] == [1]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_only_equal_texts_of_one_id_are_repeats(spark):
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (1, "A b c d e f g!"), (None, "one text here"), (None, "another text there"),
            (None, "another text there"), (2, "first of two texts"), (2, "quite unlike the other"), (3, "quite unlike the other"),
            (4, "a b c d e f g"), (4, "only this row has these words")]
    kept = nd.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(r.doc_id for r in kept) == {1: 1, None: 3, 2: 2, 4: 1}
    assert {r.text for r in kept if r.doc_id == 4} == {"only this row has these words"}


def test_prefix_shrinks_with_the_threshold():
    assert nd.prefix_length(0.95) > nd.prefix_length(0.8) > nd.prefix_length(0.5)
