"""Decontamination: word hashing against plain splitting, and leaks with replaced words."""

from __future__ import annotations

import random
import re

from meridian.llm import words as w
from meridian.llm.decontamination import contaminated, without_contamination

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def made_up_text(rng, n):
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(2, 7))) for _ in range(n))


def test_hashes_follow_words(monkeypatch):
    monkeypatch.setattr(w, "SLAB_BYTES", 16)
    texts = ["One, two; ONE é2", None, "", "...", "two-one " * 30, "longwordlongwordlongword one"]
    hashes, first = w.word_hashes(texts)
    plain = [re.findall(r"[a-z0-9é]+", (t or "").lower()) for t in texts]
    assert list(first[1:] - first[:-1]) == [len(p) for p in plain]
    names = {}
    for word, value in zip(sum(plain, []), hashes, strict=True):
        assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


def test_words_end_at_unicode_spaces_and_in_unspaced_scripts():
    same = [("mot\u00a0: « l’été »—fin", "mot : l'été fin"), ("你好，世界。", "你 好 世 界"), ("テスト・です", "テ ス ト で す"),
            ("ab漢cd\u3000x", "ab 漢 cd x"), ("한국어 말", "한국어, 말"), ("😀 a", "😀\u2003a")]
    for text, plain in same:
        hashes, first = w.word_hashes([text, plain])
        assert list(hashes[:first[1]]) == list(hashes[first[1]:]) and first[1] == len(re.findall(r"[^\s,:']+", plain))


def test_leak_in_chinese_text_is_found(spark):
    rng = random.Random(8)
    item, before, after = ("".join(chr(rng.randrange(0x4e00, 0x9000)) for _ in range(20)) for _ in range(3))
    docs = spark.createDataFrame([(1, f"{before}，{item}。{after}"), (2, before + after)], "doc_id long, text string")
    tests = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated(docs, tests).collect()] == [(1, 5)]


def test_leaks_are_found_and_clean_texts_stay(spark):
    rng = random.Random(3)
    items = [made_up_text(rng, 20) for _ in range(30)]
    changed = items[4].split()
    changed[9] = "other"
    rows = [(1, made_up_text(rng, 40) + "\n" + items[3].upper() + ". " + made_up_text(rng, 40)),
            (2, made_up_text(rng, 5) + " " + " ".join(changed)), (3, made_up_text(rng, 3000)), (4, None), (5, ""),
            (6, " ".join(items[5].split()[:6])), (7, " ".join(items[6].split()[3:17])), (7, "again"), (None, items[7])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, seed int").repartition(3)
    tests = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, tests).collect()}
    assert found == {(1, 3), (2, 4), (7, 6), (None, 7)}
    kept = without_contamination(docs, tests)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert contaminated(docs, tests.limit(0)).count() == 0 == contaminated(docs.limit(0), tests).count()


def test_shortest_item_is_found_after_any_one_word_changed(spark):
    item = "when does the slow grey river reach its widest bend near town".split()
    texts = [(i, " ".join([*item[:i], "other", *item[i + 1:]])) for i in range(12)]
    docs = spark.createDataFrame([*texts, (12, " ".join(reversed(item)))], "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert sorted(r.doc_id for r in contaminated(docs, tests).collect()) == list(range(12))
