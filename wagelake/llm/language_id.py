"""Language identification by the nearest of several centroids per language.

A text is a vector of character trigrams, hashed to a fixed number of features,
weighted by how rare they are and scaled to length one. Each language has a few
centroids, found by clustering, because its texts come in several kinds. A text
takes the language of the centroid with the largest cosine; one that is far from
all of them is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.llm.code_points import LETTER, classes, code_points

FEATURES = 4096
CENTROIDS = 4
ROUNDS = 12
#: Texts per language that its centroids are clustered from, at most.
FIT_PER_LANGUAGE = 600
#: Texts that are compared at once.
GROUP = 256
UNKNOWN = "und"


def trigram_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the hashed trigrams of each text, and whether it has a letter.

    Letters count in lower case; every other character counts as a blank, so
    that numbers and symbols say nothing about the language.
    """
    counts = np.zeros((len(texts), FEATURES), np.float32)
    has_letter = np.zeros(len(texts), bool)
    for k, text in enumerate(texts):
        codes = code_points((text or "").lower()).astype(np.uint64)
        letters = classes(codes) == LETTER
        has_letter[k] = letters.any()
        if not has_letter[k]:
            continue
        codes = np.concatenate([[0], np.where(letters, codes, 0), [0]]).astype(np.uint64)
        codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
        grams = (codes[:-2] << np.uint64(42)) ^ (codes[1:-1] << np.uint64(21)) ^ codes[2:]
        grams = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
        counts[k] = np.bincount(grams.astype(np.int64), minlength=FEATURES)
    return counts, has_letter


def _vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    found = np.log1p(counts) * rarity
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids by language. Its size depends on the number of languages only."""

    languages: list[str]
    centroids: np.ndarray
    rarity: np.ndarray
    nearest_allowed: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether the text is too far away, for each text."""
        counts, has_letter = trigram_counts(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        cosines = _vectors(counts, self.rarity) @ self.centroids.T
        best = cosines.argmax(1)
        score = np.where(has_letter, np.clip(cosines[np.arange(len(texts)), best], 0, 1), 0)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)]
        return names, score.astype(float), ~has_letter | (score < self.nearest_allowed[best])


def _clusters(vectors: np.ndarray) -> np.ndarray:
    """Centroids of length one by spherical k-means, from texts spread over the sample."""
    starts = np.linspace(0, len(vectors) - 1, min(CENTROIDS, len(vectors))).astype(int)
    centroids = vectors[starts]
    for _ in range(ROUNDS):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[nearest == k].sum(0) if (nearest == k).any() else centroids[k]
                         for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows that have a text and a language.

    How rare each feature is comes from all of these rows. Each language is
    clustered in a task of its own from FIT_PER_LANGUAGE of its distinct texts, drawn
    by a hash of the text, so that a text with many copies counts once there. Texts
    without a letter teach nothing. Without any row the model knows no language.
    """
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        F.xxhash64(text_col).alias("place"))

    def present(batches):
        total, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for k in range(0, len(texts), GROUP):
                counts, has_letter = trigram_counts(texts[k:k + GROUP])
                total += (counts > 0).sum(0)
                n += int(has_letter.sum())
        yield pa.RecordBatch.from_pydict({
            "feature": pa.array(np.arange(FEATURES + 1), pa.int32()),
            "n": pa.array(np.append(total, n))})

    found = (rows.select("text").mapInArrow(present, "feature int, n long")
             .groupBy("feature").agg(F.sum("n").alias("n")).toPandas().set_index("feature")["n"])
    n_docs = int(found.get(FEATURES, 0))
    if not n_docs:
        return LanguageModel([], np.zeros((0, FEATURES)), np.ones(FEATURES), np.zeros(0))
    seen = found.reindex(range(FEATURES), fill_value=0).to_numpy()
    rarity = (np.log((1 + n_docs) / (1 + seen)) + 0.1).astype(np.float32)

    def cluster(key, table):
        counts, has_letter = trigram_counts(table.column("text").to_pylist())
        vectors = _vectors(counts[has_letter], rarity)
        centroids = _clusters(vectors) if len(vectors) else np.zeros((0, FEATURES), np.float32)
        cosines = vectors @ centroids.T
        # Farther from a centroid than all but one in a thousand of its own, and by a margin.
        allowed = [0.5 * np.quantile(cosines[cosines.argmax(1) == k, k], 0.001)
                   if (cosines.argmax(1) == k).any() else 0.0 for k in range(len(centroids))]
        return pa.table({"lang": [key[0].as_py()] * len(centroids), "allowed": pa.array(
            allowed, pa.float64()), "centroid": pa.array(
            centroids.astype(np.float32).tolist(), pa.list_(pa.float32()))})

    # A hash leaves about twice as many texts per language as are needed; their order decides.
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(
        F.approx_count_distinct("place").alias("n")).toLocalIterator()}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, (2 * FIT_PER_LANGUAGE + 100) / n))])
    drawn = rows.where(F.pmod("place", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()
    first = Window.partitionBy("lang").orderBy("place", "text")
    sample = drawn.withColumn("__n", F.row_number().over(first)).where(
        F.col("__n") <= FIT_PER_LANGUAGE).select("lang", "text")
    model = sample.groupBy("lang").applyInArrow(
        cluster, "lang string, allowed double, centroid array<float>").toPandas().sort_values(
        "lang", kind="stable")
    centroids = np.array(model["centroid"].tolist(), np.float32).reshape(-1, FEATURES)
    return LanguageModel(model["lang"].tolist(), centroids, rarity, model["allowed"].to_numpy())


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text",
            keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with lang_pred, score and rejected.

    Only the text is looked at. ``lang_pred`` is always a language of the model,
    also where ``rejected`` says that it is far from all of them; it is ``und``
    for texts that are null or have no letter.
    """
    new = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
           T.StructField("rejected", T.BooleanType())]
    keep = [c for c in (keep or docs.columns) if c not in {f.name for f in new}]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text_col).alias("__text"))

    def run(batches):
        for batch in batches:
            texts = batch.column("__text").to_pylist()
            parts = [model.predict(texts[k:k + GROUP]) for k in range(0, len(texts), GROUP)]
            names, scores, rejected = zip(*parts) if parts else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [
                    pa.array([x for part in names for x in part], pa.string()),
                    pa.array(np.concatenate([*scores, np.zeros(0)])),
                    pa.array(np.concatenate([*rejected, np.zeros(0, bool)]))],
                names=[*keep, *[f.name for f in new]])

    return rows.mapInArrow(run, T.StructType([*docs.select(
        *[F.col(f"`{c}`") for c in keep]).schema.fields, *new]))
