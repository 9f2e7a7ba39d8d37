"""Toxic passages: the chain against all labellings, and accuracy on made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np

from wagelake.llm import toxic_spans as ts


def test_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    weights, chain = rng.normal(size=9), rng.normal(size=(2, 2))
    first = np.isin(np.arange(9), (0, 4, 5))
    found, pairs = ts.marginals(weights, first, chain)
    for a, b in ((0, 4), (4, 5), (5, 9)):
        total, toxic = 0.0, np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=b - a):
            value = np.exp(sum(w * y for w, y in zip(weights[a:b], labels))
                           + sum(chain[p] for p in zip((0, *labels), labels)))
            total += value
            toxic += value * np.array(labels)
        np.testing.assert_allclose(found[a:b], toxic / total)
    np.testing.assert_allclose(pairs.sum(1)[:, 1], found)


def made_up(seed: int, toxic: bool) -> str:
    """A text of random words; a toxic one has some of two made-up insults."""
    chosen = random.Random(seed)
    words = ["".join(chosen.choices("abcdefgh", k=chosen.randint(2, 6))) for _ in range(60)]
    if toxic:
        for _ in range(4):
            words[chosen.randrange(60)] = chosen.choice(["Zonkish", "zonkishly", "quub"])
    return " ".join(words) + "."


def test_held_out_texts_are_told_apart(spark):
    rows = [(k, made_up(k, k % 5 == 0), int(k % 5 == 0), "x") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, spans string")
    model = ts.fit(docs, docs.where("doc_id < 200").select("doc_id", "toxic"))
    extra = [(1000, None, None, "x"), (1001, "", None, "x"), (1002, "1 2 3 !", None, "x"),
             (1003, "ZONKISH quub 😀 " + "word " * 30_000 + "quub", None, "x")]
    found = {r.doc_id: r for r in ts.score(docs.union(spark.createDataFrame(extra, docs.schema)),
                                           model).collect()}
    assert len(found) == 404
    right = [(found[k].score >= 0.7) == (k % 5 == 0) for k in range(200, 400)]
    assert sum(right) >= 195
    text = rows[395][1]
    tagged = {text[s.start:s.end].lower() for s in found[395].spans}
    assert tagged and all(any(cue in t for cue in ("zonkish", "quub")) for t in tagged)
    assert all(found[k].score < 0.5 and found[k].spans == [] for k in (1000, 1001, 1002))
    assert [(s.start, s.end) for s in found[1003].spans] == [(0, 12), (150_015, 150_019)]


def test_without_labels_nothing_is_toxic(spark):
    rows = spark.createDataFrame([(1, "a b", None), (2, None, 1)], "doc_id long, text string, toxic int")
    for docs in (rows, rows.limit(0)):
        found = ts.score(rows, ts.fit(docs, docs)).collect()
        assert [r.score < 0.01 for r in found] == [True, True]
