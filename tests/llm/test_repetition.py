"""Repetition rules: suffix arrays, repeated passages and counts against brute force."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from meridian.llm.repetition import document_repetition, repetition, suffix_array
from meridian.llm.words import slabs

WORDS = re.compile("[^ \t-\r]+")


def brute(text: str, least: int = 5) -> tuple[int, int, int]:
    words = WORDS.findall(text)
    seen, covered = {}, set()
    for i in range(len(words) - least + 1):
        seen.setdefault(tuple(words[i:i + least]), []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            covered.update(i + k for i in starts for k in range(least))
    longest = 0
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            k = 0
            while j + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest = max(longest, k)
    return len(words), len(covered), longest if longest >= least else 0


@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_sorts_suffixes(symbols):
    symbols = np.array([*symbols, 9])
    assert list(suffix_array(symbols)) == sorted(range(len(symbols)), key=lambda i: list(symbols[i:]))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text("ab é\n\v ", max_size=90), max_size=5))
def test_counts_equal_brute_force(texts):
    found = repetition(texts) if texts else ([], [], [])
    assert list(zip(*map(list, found), strict=True)) == [brute(t) for t in texts]


def test_long_repeats_and_slabs():
    passage = " ".join(f"w{i}" for i in range(300))
    texts = [f"{passage} middle {passage} end", passage, "same " * 5000, None, ""]
    expected = [(602, 600, 300), (300, 0, 0), (5000, 5000, 4999), (0, 0, 0), (0, 0, 0)]
    assert list(zip(*map(list, repetition(texts)), strict=True)) == expected
    assert [len(s) for s in slabs(["abc", None, "abcdef", "a"], 4)] == [3, 1]


def test_query_counts_and_verdicts(spark, tmp_path):
    clean = " ".join(f"word{i}" for i in range(40))
    long = " ".join(f"t{i}" for i in range(250))
    filler = " ".join(f"f{i}" for i in range(3000))
    texts = ["# a|b\n# a|b\n \n \nc", clean, None, clean + "\n" + clean, f"{long} {filler} {long}", "é é\ré"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(1, clean, None), (None, clean, None)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in document_repetition(spark, str(tmp_path)).collect()}
    assert tuple(found[0])[1:6] == (5, 9, 4, 1, 0) and found[0].base_failed
    assert found[1].kept and found[None].kept and found[1].word_chars == len(clean.replace(" ", ""))
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, True, False)
    assert found[3].n_repeat_words == 80 and found[3].n_dup_lines == 1 and found[3].base_failed
    assert not found[4].base_failed and found[4].longest_repeat == 250 and not found[4].kept
    assert found[5].n_words == 2 and found[5].word_chars == 4
