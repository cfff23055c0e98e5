"""Merkle manifest: digests, proofs and tampering against a plain tree in Python."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby
from zlib import crc32

import pytest

from meridian.llm.manifest import document_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, place int"


def h(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in doc[:5]])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root and, for each leaf, the siblings before and after it on every level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf_number in owners[i]:
                    paths[leaf_number].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        owners = [sum((owners[i] for i in run), []) for run in runs]
        nodes = [h(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def expected(docs) -> list[tuple]:
    ordered = sorted(docs, key=lambda d: (d[1] is not None, (d[1] or "").encode(), d[0] is not None, d[0] or 0, leaf(d)))
    groups = [list(g) for _, g in groupby(ordered, key=lambda d: d[1])]
    trees = [climb([leaf(d) for d in g]) for g in groups]
    root, above = climb([t[0] for t in trees])
    rows = []
    for group, (subroot, paths), rest in zip(groups, trees, above, strict=True):
        for doc, path in zip(group, paths, strict=True):
            altered = doc[0] is not None and crc32(str(doc[0]).encode()) % 2 == 0 and doc[4] is not None
            node = leaf((*doc[:4], doc[4].replace("\n", ""))) if altered else leaf(doc)
            for before, after in path + rest:
                node = h(*before, node, *after)
            proof = h(*[x for before, after in path + rest for x in before + after])
            rows.append((doc[0], leaf(doc), subroot, root, proof, node, node == root))
    return rows


@pytest.mark.parametrize("sizes", [[1], [3], [4, 1], [82, 81, 7, 1], [700, 2, 30], [1] * 100])
def test_proofs_equal_a_plain_tree(spark, tmp_path, sizes):
    # Made-up texts; some hold line feeds, so that deleting them breaks the proof.
    docs = [(1000 * s + i, f"sourcé{s}" if s else None, None if i % 5 == 0 else "en", i, None if i % 7 == 0 else f"a{i}\nbé" if i % 2 else "ab",
             "clash", i) for s, n in enumerate(sizes) for i in range(n)]
    docs += [docs[0], (None, docs[0][1], None, None, "x\ny", None, None)]
    path = str(tmp_path / "t")
    spark.createDataFrame(docs, SCHEMA).repartition(7).write.parquet(path + "/documents.parquet")
    found = [tuple(r) for r in document_manifest(spark, path).collect()]
    assert sorted(found, key=repr) == sorted(expected(docs), key=repr)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert document_manifest(spark, str(tmp_path)).collect() == []
