"""Distances, copy counts and clashing columns, against numpy and on made-up rows."""

from __future__ import annotations

import math
import time

import numpy as np
from pyspark.sql import functions as F

from wagelake.llm import line_windows, multiset_hash, outlier_rules, source_mixing


def test_columns_named_like_new_ones_are_replaced(spark):
    rows = spark.createDataFrame(
        [(k, "a\nb\nc\n" + "d" * k, "s", 99, "x", "y") for k in range(3)],
        "doc_id long, text string, source string, n_chars long, lines_removed string, copy string")
    found = line_windows.drop_repeated_lines(rows, removed_col="lines_removed", length_col="n_chars")
    assert sorted(found.columns) == sorted(rows.columns)
    assert [(r.text, r.n_chars, r.lines_removed) for r in found.orderBy("doc_id").collect()] == [
        ("a\nb\nc\n", 99, 0), ("d", 1, 3), ("dd", 2, 3)]
    mixed = source_mixing.mix_sources(rows, source_mixing.smoothed_weights(rows), size=5.0)
    assert sorted(mixed.columns) == sorted(rows.columns)
    assert dict(mixed.dtypes)["copy"] == "int"


def test_poisson_tables_equal_the_formula_at_any_rate(spark):
    rates = spark.createDataFrame([("a", 0.3), ("b", 7.5), (None, 50_000.0)], "source string, rate double")
    start = time.monotonic()
    found = {r.source: r.steps for r in source_mixing.poisson_tables(rates).collect()}
    assert time.monotonic() - start < 20
    for source, rate in (("a", 0.3), ("b", 7.5), (None, 50_000.0)):
        logs = [k * math.log(rate) - rate - math.lgamma(k + 1) for k in range(len(found[source]))]
        np.testing.assert_allclose(found[source], np.cumsum(np.exp(logs)), atol=1e-9)
        assert 1 - found[source][-1] < 1e-9


def test_distances_equal_a_plain_version(spark):
    # Made-up texts of three sources of very different sizes; a few are shouted or full of symbols.
    rng, rows = np.random.default_rng(3), []
    for source, n in (("large", 300), ("small", 40), ("tiny", 3)):
        for k in range(n):
            words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(rng.integers(40, 90))]
            text = " ".join(w.capitalize() if rng.random() < 0.1 else w for w in words)
            rows.append((len(rows), text.upper() if k % 37 == 5 else text.replace(" ", "# ") if k % 41 == 7 else text,
                         "en" if source != "tiny" else None, source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = outlier_rules.judged(docs).orderBy("doc_id").toPandas()
    x = found.select_dtypes("number")
    words, chars = np.maximum(x["n_words"], 1), np.maximum(x["word_chars"], 1)
    x = np.stack([np.log(chars / words), np.sqrt(x["n_symbols"] / words), np.sqrt(x["n_capitals"] / chars),
                  np.sqrt(x["n_dup_lines"] / words), np.sqrt(x["n_repeat_words"] / words),
                  np.sqrt(x["n_echoes"] / words)], 1)
    least = np.diag(np.square(outlier_rules.LEAST_SPREAD))

    def squared(rows, mean, covariance):
        off = rows - mean
        return np.einsum("ni,ij,nj->n", off, np.linalg.inv(covariance + least), off)

    def estimate(rows):
        q = np.percentile(rows, [25, 50, 75], axis=0, method="inverted_cdf")
        mean, covariance = q[1], np.diag(np.square((q[2] - q[0]) / 1.349))
        for _ in range(outlier_rules.STEPS):
            band = np.floor(np.log2(squared(rows, mean, covariance) + 1e-3) * outlier_rules.BANDS)
            core = [b for b in np.unique(band) if (band < b).sum() < outlier_rules.CORE * len(rows)]
            near = rows[np.isin(band, core)]
            mean, covariance = near.mean(0), np.cov(near.T, bias=True) * outlier_rules.CORE_SCALE
        return mean, covariance

    source, lang = np.array([r[3] for r in rows]), np.array([str(r[2]) for r in rows])
    for name in ("large", "small", "tiny"):
        own = source == name
        blend = None
        for members in (np.ones(len(rows), bool), lang == lang[own][0], own):
            new, weight = estimate(x[members]), members.sum() / (members.sum() + outlier_rules.HALF_OWN)
            blend = new if blend is None else [weight * a + (1 - weight) * b for a, b in zip(new, blend)]
        n = found["n_words"][own]
        want = np.sqrt(squared(x[own], *blend) * n / (n + outlier_rules.EVIDENCE))
        np.testing.assert_allclose(found["distance"][own], want, rtol=1e-6)
    odd = np.array([r[1].isupper() or "#" in r[1] for r in rows])
    assert (found["kept"].to_numpy() == ~odd).all()


def test_texts_without_sentence_marks_are_alike_in_parts(spark):
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "nrstm"]
    text, other = " ".join(words), " ".join(w[::-1] + "en" for w in words)
    edited = text[:len(text) * 3 // 4] + other[:len(text) // 4]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([text, edited, other])], "doc_id long, text string")
    lanes = {r.doc_id: r.lanes for r in multiset_hash.fingerprints(rows, ["doc_id"]).collect()}
    pair = spark.createDataFrame([tuple(lanes.values())], "a array<long>, b array<long>, c array<long>")
    near, far = pair.select(multiset_hash.likeness(F.col("a"), F.col("b")),
                            multiset_hash.likeness(F.col("a"), F.col("c"))).first()
    assert near > 0.5 > far + 0.2
