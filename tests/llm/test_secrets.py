"""Secret scans against plain regular expressions, linking of weak parts, and masking."""

from __future__ import annotations

import re

import pytest

from meridian.llm.secrets import scan, without_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
# All credentials here are made up for the test.
BARE = "aB3" + "dE5fG7hJ9k" * 3 + "LmN0pQr"
TEXTS = [
    None, "", "nothing to see", "😀 Password: hunter22 and token = 'abc' api_key=\"x/y+z_9.=-\"",
    "secret=token: abcdefgh password=secret=abcdef", "AKIA" + "Z9" * 8 + " AKIASHORT " + "AKIAAKIA" + "B" * 14,
    "0123456789abcdef" * 2 + " " + "ab" * 11 + " token=" + "0f" * 20,
    f"key AKIA{'Q' * 16} goes with {BARE} at https://db.example.net/x", f"only {BARE} here, https://a.example",
    f"AKIA{'Q' * 16}" + " far" * 400 + f" {BARE} https://db.example.net/x",
    "é password=abcdefg\n" * 1300,
]


def plain_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, strong string, n_chars long")


def test_strong_spans_equal_plain_matches(docs):
    for row in scan(docs.drop("strong")).collect():
        assert [tuple(s) for s in row.strong] == plain_spans(row.text or ""), row.doc_id


def test_weak_parts_need_their_complements(docs):
    linked = {r.doc_id: [r.text[s.start:s.end] for s in r.linked] for r in scan(docs.drop("strong")).collect()}
    assert linked[7] == [BARE, "https://db.example.net/x"]
    assert not any(found for i, found in linked.items() if i != 7)


def test_masking_replaces_only_reported_stretches(docs):
    clean = without_secrets(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert [texts[i] for i in (0, 1, 2, 8)] == [TEXTS[i] for i in (0, 1, 2, 8)]
    assert texts[7] == "key [secret] goes with [secret] at [secret]"
    assert texts[6] == "[secret] " + "ab" * 11 + " [secret]"
    assert texts[10] == "é [secret]\n" * 1300


def test_empty_table(docs):
    assert scan(docs.limit(0).drop("strong")).count() == 0
