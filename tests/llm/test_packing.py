"""Packing: every id lies in exactly one piece and sequences are filled without gaps."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from meridian.llm.packing import pack
from meridian.llm.tokens import text_encoder, vocabulary_path

SCHEMA = "doc_id long, text string, part int"


def test_pieces_rebuild_every_text_and_fill_sequences(spark):
    # Made-up texts: null, empty, repeated, spaces in runs, a spelled special token and one long text.
    rows = [(1, None, 0), (2, "", 0), (3, "a  b \n c", 1), (3, "a  b \n c", 1), (None, "no id", 2),
            (4, "x <|endoftext|> y 😀 ½", 3), (5, "one two three. " * 400, 4), (6, "tail ", 5)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    pieces = pack(docs, vocabulary_path(), window=64).collect()
    whole = Tokenizer.from_file(vocabulary_path())
    expected = sorted(tuple(whole.encode(t or "", add_special_tokens=False).ids) + (0,) for _, t, _ in rows)

    stream = []
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 64 + p.offset == len(stream)
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        if p.start == 0:
            current = []
        assert p.start == len(current)
        current += ids
        stream += ids
        assert p.continues == (len(current) < p.doc_tokens)
        if not p.continues:
            assert tuple(current) in expected
            expected.remove(tuple(current))
    assert not expected


def test_long_runs_of_white_space():
    whole, encoder = Tokenizer.from_file(vocabulary_path()), text_encoder(vocabulary_path())
    for text in (" " * 2_000_000 + "a", "b" + "\n" * 1_500_000 + "c"):
        assert encoder.encode(text).tolist() == [*whole.encode(text, add_special_tokens=False).ids, 0]


def test_empty_table_gives_no_pieces(spark):
    assert pack(spark.createDataFrame([], SCHEMA), vocabulary_path()).count() == 0
