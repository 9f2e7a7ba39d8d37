"""The manifest against a tree built level by level in plain Python, on made-up records."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wagelake.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each node's proof."""
    proofs, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, k in zip(proofs, above):
            run = k - k % fanout
            proof.append(("".join(nodes[run:k]), "".join(nodes[k + 1:run + fanout])))
        nodes = [digest("".join(nodes[k:k + fanout])) for k in range(0, len(nodes), fanout)]
        above = [k // fanout for k in above]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout, levels", [(2, 1), (2, 12), (3, 1)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    sizes = {"en": 37, None: 1, "de": 8, "": 3, "é": 9}
    # Keys out of order, one missing and some repeated.
    rows = [(None if k == 5 else (k * 7) % 29, lang, digest(f"{lang}{k // 2}"), "x")
            for lang, n in sizes.items() for k in range(n)]
    records = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, root string")
    found = merkle.manifest(records, fanout=fanout).withColumn(
        "folded", merkle.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "digest", merkle.proof_digest(F.col("proof"))).collect()
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[lang] = own, *plain_tree([r[2] for r in own], fanout)
    root, over = plain_tree([trees[lang][1] for lang in langs], fanout)
    want = sorted(
        (str(r[0]), str(lang), r[2], trees[lang][1], root,
         digest("".join(a + b for a, b in proof + over[langs.index(lang)])))
        for lang in langs for r, proof in zip(trees[lang][0], trees[lang][2]))
    assert sorted((str(r.doc_id), str(r.lang), r.leaf, r.subroot, r.root, r.digest)
                  for r in found) == want
    assert all(r.folded == root for r in found)


def test_an_empty_table_has_an_empty_manifest(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    found = merkle.manifest(empty)
    assert found.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
    assert found.count() == 0


def test_record_digests_tell_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", None, 12), ("é", "", None)], "a string, b string, c long")
    found = [r[0] for r in rows.select(merkle.record_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert found == [digest("1:a-2:12"), digest("2:é0:-")]
