"""Quality rules: plain limits, then robust outliers within each language and source.

Every text gets a handful of counts. Texts that are too short or mostly repeat
themselves fail outright. The rest are judged by how unusual their statistics
are together: each language and source has its own centre and covariance,
estimated by the minimum covariance determinant, and texts beyond a Mahalanobis
distance from it are rejected.

The estimate concentrates on the most central share of a group. Each step
measures all texts with the estimate so far and takes new moments from the
closest ones, which never raises the determinant. A step is one aggregate over
all texts: they are counted by bands of distance, so that the closest share can
be read off a few hundred bands, whatever a group's size.

Few texts say little about a covariance. Each group's estimate is therefore
blended with that of its language, and this with that of all texts, with a weight
that grows smoothly with the group's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.llm.stored import stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals",
          "n_echoes")
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\r\x0b\x0c"
CAPITALS = bytes(range(65, 91))
RUN = 8

#: A text needs so many words, and at most this share in repeated runs of words.
LEAST_WORDS = 20
MOST_REPEATED = 0.3
#: Texts of a group that its centre and covariance are taken from.
CORE = 0.6
#: By this much the covariance of that share of normal data in six dimensions falls short.
CORE_SCALE = 1.594
STEPS = 8
#: A group of so many texts gets half of its estimate from its own texts.
HALF_OWN = 100
#: Mahalanobis distance beyond which a text is rejected.
#: Of normal texts, about one in thirty thousand lies so far out.
FARTHEST = 5.5
#: Words that a text needs for half the full weight of its distance.
EVIDENCE = 30
#: Least standard deviation of each statistic: what clean prose varies by anyway.
LEAST_SPREAD = (0.05, 0.08, 0.05, 0.06, 0.12, 0.08)
P = len(LEAST_SPREAD)
#: Bands for each doubling of the squared distance.
BANDS = 12


def text_counts(text: str | None) -> tuple[int, ...]:
    """COUNTS of one text; words are what ASCII white space separates.

    ``n_repeat_words`` counts the words in runs of eight that occur more than
    once in the text, and ``n_dup_lines`` the lines with a word that equal an
    earlier one; ``n_echoes`` counts the words that equal the one before.
    """
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    if len(words) > RUN:
        runs = np.zeros(len(words) - RUN + 1, np.uint64)
        for k in range(RUN):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[k:len(runs) + k]
        order = np.argsort(runs)
        same = runs[order[1:]] == runs[order[:-1]]
        if same.any():
            step = np.zeros(len(words) + 1, np.int64)
            starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
            step[starts] += 1
            step[starts + RUN] -= 1
            repeated = int((np.cumsum(step) > 0).sum())
    return (len(words), len(text) - (len(data) - len(data.translate(None, WHITE))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated, len(data) - len(data.translate(None, CAPITALS)),
            int((codes[1:] == codes[:-1]).sum()))


def with_counts(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and COUNTS of each text."""
    rows = docs.select(*keep, F.col(text_col).alias("__text"))
    schema = T.StructType([*rows.drop("__text").schema.fields,
                           *[T.StructField(c, T.LongType()) for c in COUNTS]])

    def run(batches):
        for batch in batches:
            counts = np.array([text_counts(t.as_py()) for t in batch.column("__text")],
                              np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(c) for c in counts.T.copy()],
                names=[*keep, *COUNTS])

    return rows.mapInArrow(run, schema)


def statistics() -> list[Column]:
    """The statistics that are judged, on scales where clean prose is near normal."""
    words = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    return [F.log(chars / words), F.sqrt(F.col("n_symbols") / words),
            F.sqrt(F.col("n_capitals") / chars), F.sqrt(F.col("n_dup_lines") / words),
            F.sqrt(F.col("n_repeat_words") / words), F.sqrt(F.col("n_echoes") / words)]


def _estimate(mean: np.ndarray, covariance: np.ndarray, n: float = 0.0) -> dict:
    """An estimate from ``n`` texts as a row, with matrices row by row."""
    inverse = np.linalg.inv(covariance + np.diag(np.square(LEAST_SPREAD)))
    return {"n": float(n), "centre": mean.tolist(), "covariance": covariance.reshape(-1).tolist(),
            "inverse": inverse.reshape(-1).tolist()}


def _squared_distance() -> Column:
    """Squared Mahalanobis distance of the columns x0, x1, ... from ``centre``."""
    off = [F.col(f"x{i}") - F.col("centre")[i] for i in range(P)]
    total = F.lit(0.0)
    for i in range(P):
        for j in range(P):
            total = total + off[i] * off[j] * F.col("inverse")[i * P + j]
    return total


MATRICES = ("centre", "covariance", "inverse")
ESTIMATE = f"pool string, n double, {', '.join(f'{m} array<double>' for m in MATRICES)}"


def _first_estimates(rows: DataFrame) -> DataFrame:
    """Medians and quartile ranges of each statistic."""
    quartiles = rows.groupBy("pool").agg(*[
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(P)])

    def run(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                q = np.array([row[f"q{i}"] for i in range(P)])
                out.append({"pool": row["pool"]} | _estimate(
                    q[:, 1], np.diag(np.square((q[:, 2] - q[:, 0]) / 1.349))))
            yield from _batches(out)

    return quartiles.mapInArrow(run, ESTIMATE)


def _batches(rows: list[dict]):
    if rows:
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("pool", pa.string()), ("n", pa.float64())]
            + [(m, pa.list_(pa.float64())) for m in MATRICES]))


def _concentrated(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """New estimates from the texts that the old ones find closest."""
    squares = [(i, j) for i in range(P) for j in range(i, P)]
    band = F.floor(F.log2(_squared_distance() + 1e-3) * BANDS).cast("int")
    bands = rows.join(estimates, "pool").groupBy("pool", band.alias("band")).agg(
        F.count("*").cast("double").alias("n"), *[F.sum(f"x{i}").alias(f"s{i}") for i in range(P)],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i, j in squares])

    def run(key, table):
        values = {c: table.column(c).to_numpy() for c in table.column_names if c != "pool"}
        order = np.argsort(values["band"])
        n = values["n"][order]
        before = np.cumsum(n) - n
        core = order[before < CORE * n.sum()]
        total = values["n"][core].sum()
        mean = np.array([values[f"s{i}"][core].sum() for i in range(P)]) / total
        covariance = np.zeros((P, P))
        for i, j in squares:
            covariance[i, j] = covariance[j, i] = (
                values[f"s{i}_{j}"][core].sum() / total - mean[i] * mean[j])
        return pa.Table.from_batches(_batches([{"pool": key[0].as_py()} | _estimate(
            mean, covariance * CORE_SCALE, n.sum())]))

    return bands.groupBy("pool").applyInArrow(run, ESTIMATE)


def _blended(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """Each group's estimate, blended with those of its language and of all texts."""
    levels = [estimates.select(F.col("pool").alias(level), F.struct("n", "centre", "covariance")
                               .alias(f"{level}_estimate")) for level in LEVELS]
    found = groups.select(*LEVELS)
    for level, known in zip(LEVELS, levels):
        found = found.join(known, level)

    def run(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                blend = None
                for level in reversed(LEVELS):
                    own = row[f"{level}_estimate"]
                    new = np.array(own["centre"] + own["covariance"])
                    weight = own["n"] / (own["n"] + HALF_OWN)
                    blend = new if blend is None else weight * new + (1 - weight) * blend
                out.append({"pool": row[LEVELS[0]]} | _estimate(
                    blend[:P], blend[P:].reshape(P, P)))
            yield from _batches(out)

    return found.mapInArrow(run, ESTIMATE)


#: The texts that an estimate can be taken from: a source's, a language's, all.
LEVELS = ("__group", "__lang", "__all")


def judged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The counts of each text and what the rules say: (id, COUNTS, base_failed, distance, kept).

    Each row of ``docs`` gives one row. A null text counts as empty and fails the
    plain limits. Rows without a language or source form groups of their own.
    Only texts within the plain limits take part in the estimates.
    """
    counted = with_counts(docs, text_col, list(dict.fromkeys([id_col, lang_col, source_col])))
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = stored(counted.select(
        F.col(id_col), F.to_json(F.array(lang_col)).alias("__lang"),
        F.to_json(F.array(lang_col, source_col)).alias("__group"), *COUNTS,
        base_failed.alias("base_failed"), *[x.alias(f"x{i}") for i, x in enumerate(statistics())]),
        "text_counts")
    groups = stored(rows.where("not base_failed").select("__group", "__lang").distinct()
                    .withColumn("__all", F.lit("all")), "text_groups")
    # Every text counts on each level.
    sound = rows.where("not base_failed").withColumn(
        "pool", F.explode(F.array("__group", "__lang", F.lit("all"))))
    estimates = stored(_first_estimates(sound), "estimates")
    for _ in range(STEPS):
        estimates = stored(_concentrated(sound, estimates), "estimates")
    blended = stored(_blended(groups, estimates), "blended_estimates")

    evidence = F.col("n_words") / (F.col("n_words") + EVIDENCE)
    distance = F.sqrt(_squared_distance() * evidence)
    found = rows.join(blended.withColumnRenamed("pool", "__group"), "__group", "left").withColumn(
        "distance", F.when(~F.col("base_failed"), distance))
    return found.select(
        id_col, *COUNTS, "base_failed", "distance",
        F.coalesce(~F.col("base_failed") & (F.col("distance") <= FARTHEST), F.lit(False))
        .alias("kept"))
