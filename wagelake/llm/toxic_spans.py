"""Toxic passages, tagged by a linear-chain conditional random field.

The field gives every word of a text a label, toxic or not. A word speaks for
the first label by itself and by how it begins, which also covers inflected
forms; the chain lets neighbours support each other. Forward-backward sums over
all labellings of a text yield each word's probability of being toxic. These
add up to the text's expected number of toxic words, from which its score
comes, and the probable ones are the passages to show.

Labels exist for whole texts only. The labelled words that the field learns from
are made from them: in a toxic text, the words that occur in toxic texts far more
often than in clean ones. All words of clean texts count as clean, also those.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.llm.slices import slices
from wagelake.llm.stored import stored

WORD = re.compile(r"[^\W\d_]+")
#: Word beginnings of these lengths are features, beside the whole word.
BEGINNINGS = (4, 5, 6, 7)
FEATURES = 1 << 18
#: A feature tells of toxic texts if it is so many times as frequent in them as in clean
#: ones, if chance is an unlikely reason (a G statistic), and if it occurs in at least this
#: share of the toxic texts: what only a few have in common may come from copies.
LIFT = 6.0
LEAST_G = 9.0
LEAST_SHARE = 0.03
#: Labelled texts of each kind that telling features are found in, at most, drawn by a
#: hash, and how many of them the field is fitted to.
DRAWN_TEXTS = 3000
FIT_TEXTS = 600
STEPS = 60
#: Probability from which a word belongs to a passage, and from which it counts for the score.
TAGGED = 0.5
COUNTED = 0.02
#: Bytes of text that are worked through at once, and words whose weights are kept.
GROUP_BYTES = 1 << 21
KNOWN_WORDS = 500_000


def features(word: str) -> list[int]:
    """Hashed features of a word: itself and its beginnings."""
    word = word.lower()
    names = [word + "$", *(word[:k] for k in BEGINNINGS if len(word) >= k)]
    return [crc32(name.encode("utf-8", "replace")) % FEATURES for name in names]


def _vectors(start: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """start @ steps[0], start @ steps[0] @ steps[1] and so on, each scaled to sum 1.

    The chain is cut into as many blocks as a block has steps, so that all
    blocks advance together. First comes each block's product, then what enters it.
    """
    size = int(np.ceil(np.sqrt(len(steps)))) or 1
    grid = np.tile(np.eye(2), (size * size, 1, 1))
    grid[:len(steps)] = steps
    grid = grid.reshape(size, size, 2, 2).transpose(1, 2, 3, 0).copy()
    product = np.tile(np.eye(2)[:, :, None], (1, 1, size))
    for step in grid:
        product = product[:, 0, None] * step[None, 0] + product[:, 1, None] * step[None, 1]
        product /= product.sum((0, 1))
    entering = np.empty((2, size))
    for block in range(size):
        entering[:, block] = start
        start = start @ product[:, :, block]
        start = start / start.sum()
    found = np.empty((size, 2, size))
    for k, step in enumerate(grid):
        entering = entering[0] * step[0] + entering[1] * step[1]
        entering = entering / entering.sum(0)
        found[k] = entering
    return found.transpose(2, 0, 1).reshape(-1, 2)[:len(steps)]


def marginals(weights: np.ndarray, first: np.ndarray, chain: np.ndarray) -> tuple:
    """Each word's probability of being toxic, and of each pair of labels with the word before.

    ``weights`` speak for the toxic label, ``first`` marks the first word of each
    text and ``chain`` holds the weights of label pairs. Texts follow each other;
    what comes before a first word has no influence on it.
    """
    n = len(weights)
    if not n:
        return np.zeros(0), np.zeros((0, 2, 2))
    steps = np.tile(np.exp(chain), (n, 1, 1))
    steps[first, 1] = steps[first, 0]
    steps[:, :, 1] *= np.exp(np.clip(weights, -30, 30))[:, None]
    ahead = _vectors(np.array([1.0, 0.0]), steps)
    back = np.full((n, 2), 0.5)
    back[:-1] = _vectors(np.array([0.5, 0.5]), steps[:0:-1].transpose(0, 2, 1))[::-1]
    both = ahead * back
    before = np.vstack([[1.0, 0.0], ahead[:-1]])
    before[first] = (1.0, 0.0)
    pairs = before[:, :, None] * steps * back[:, None, :]
    return both[:, 1] / both.sum(1), pairs / pairs.sum((1, 2), keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the telling features, of label pairs and of the text score."""

    weights: dict[int, float]
    bias: float
    chain: np.ndarray
    score_weights: np.ndarray

    def tag(self, texts: list[str], known: dict[str, float]) -> tuple:
        """Toxic probabilities of all words of ``texts``, where each text ends, and its summary.

        ``known`` remembers words between calls.
        """
        words, found, ends = [], [], []
        for text in texts:
            own = WORD.findall(text)
            if len(known) > KNOWN_WORDS:
                known.clear()
            for word in set(own).difference(known):
                known[word] = self.bias + sum(self.weights.get(f, 0.0) for f in features(word))
            words += own
            found.extend(map(known.__getitem__, own))
            ends.append(len(found))
        ends = np.array(ends, np.int64)
        toxic = marginals(np.array(found), _first_words(ends), self.chain)[0]
        return toxic, ends, _summary(words, toxic, ends)

    def scores(self, summary: np.ndarray) -> np.ndarray:
        """A score from 0 to 1 for each text."""
        return _sigmoid(summary @ self.score_weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _first_words(ends: np.ndarray) -> np.ndarray:
    """Marks the first word of each text, given where texts end."""
    first = np.zeros(ends[-1] + 1 if len(ends) else 1, bool)
    first[0] = True
    first[ends] = True
    return first[:-1]


def _summary(words: list[str], toxic: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What a text's score depends on: its expected toxic words, and its length.

    A word that a text repeats counts with its highest probability, and each
    repetition adds less.
    """
    best: dict[tuple, tuple] = {}
    hits = np.flatnonzero(toxic >= COUNTED)
    for k, text in zip(hits.tolist(), np.searchsorted(ends, hits, "right").tolist()):
        key = text, words[k].lower()
        high, times = best.get(key, (0.0, 0))
        best[key] = max(high, toxic[k]), times + 1
    expected = np.bincount(np.array([text for text, _ in best], np.int64),
                           np.array([high * (1 + np.log(n)) for high, n in best.values()], float),
                           len(ends))
    return np.stack([np.ones(len(ends)), np.log(expected + 0.05),
                     np.log(np.diff(ends, prepend=0) + 20)], 1)


def _ascend(gradient, size: int, steps: int, rate: float) -> np.ndarray:
    """Climb along ``gradient`` with a step size of its own for each weight (Adam)."""
    x, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for k in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x + rate * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-8)
    return x


def _telling_features(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """The features that tell of toxic texts, by the number of texts that have them."""
    seen = np.zeros((2, FEATURES))
    for text, label in zip(texts, toxic.astype(int)):
        seen[label, list({f for w in set(WORD.findall(text)) for f in features(w)})] += 1
    clean, bad = seen
    n_clean, n_bad = (toxic == 0).sum(), (toxic == 1).sum()
    lift = bad / n_bad / ((clean + 0.5) / n_clean)
    # What chance would give each kind, were the feature equally frequent in both.
    fair = (bad + clean) / len(texts)
    g = 2 * (bad * np.log(np.maximum(bad, 1e-9) / np.maximum(fair * n_bad, 1e-9))
             + clean * np.log(np.maximum(clean, 1e-9) / np.maximum(fair * n_clean, 1e-9)))
    return np.flatnonzero((bad > 1) & (bad >= LEAST_SHARE * n_bad) & (lift >= LIFT) & (g >= LEAST_G))


def _fitted(texts: list[str], toxic: np.ndarray, odds: float) -> ToxicityModel:
    """Fit the field to the words of labelled texts, then the score to the texts.

    ``odds`` are those of toxic to clean among all texts, which the score returns to.
    """
    telling = _telling_features(texts, toxic)
    chosen = np.sort(np.concatenate([np.flatnonzero(toxic == k)[:FIT_TEXTS] for k in (0, 1)]))
    texts, toxic = [texts[k] for k in chosen], toxic[chosen]
    place = {f: k for k, f in enumerate(telling.tolist())}
    known: dict[str, list[int]] = {}
    at, which, labels, ends, n = [], [], [], [], 0
    for text, label in zip(texts, toxic):
        for word in WORD.findall(text):
            if word not in known:
                known[word] = [place[f] for f in features(word) if f in place]
            which += known[word]
            at += [n] * len(known[word])
            labels.append(bool(label and known[word]))
            n += 1
        ends.append(n)
    at, which, labels = np.array(at, np.int64), np.array(which, np.int64), np.array(labels, float)
    first, size = _first_words(np.array(ends, np.int64)), len(telling)
    before = np.where(first, 0, np.concatenate([[0], labels[:-1]])) if n else labels
    seen = np.bincount((2 * before + labels).astype(int), minlength=4)

    def gradient(x):
        weights = x[size] + np.bincount(at, x[which], n)
        found, pairs = marginals(weights, first, x[size + 1:].reshape(2, 2))
        off = labels - found
        return np.concatenate([np.bincount(which, off[at], size), [off.sum()],
                               seen - pairs.sum(0).reshape(-1)]) - 0.1 * x

    x = _ascend(gradient, size + 5, STEPS, 0.3)
    field = ToxicityModel(dict(zip(telling.tolist(), x[:size].tolist())), float(x[size]),
                          x[size + 1:].reshape(2, 2), np.zeros(3))
    rows = field.tag(texts, {})[2]
    scale = np.maximum(np.abs(rows).max(0), 1)
    score = _ascend(lambda w: (toxic - _sigmoid(rows / scale @ w)) @ (rows / scale) - 0.01 * w,
                    3, 1500, 0.1)
    score = score / scale
    score[0] += np.log(odds * (toxic == 0).sum() / (toxic == 1).sum())
    return ToxicityModel(field.weights, field.bias, field.chain, score)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel:
    """Learn from the texts that have a label, 1 for toxic and 0 for clean.

    DRAWN_TEXTS labels of each kind are drawn by a hash of the id, so that their
    texts are found in one pass without moving any others, and one task learns
    from them; equal texts count once. The share of toxic texts comes from all
    labels. Without texts of both kinds, every text scores 0.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__toxic"))
    n = {r["__toxic"]: r["count"] for r in marked.groupBy("__toxic").count().collect()}
    odds = n.get(1, 0) / n.get(0, 1)
    drawn = [marked.where(F.col("__toxic") == label).orderBy(F.xxhash64("__id"), "__id")
             .limit(DRAWN_TEXTS) for label in (0, 1)]
    # A stored table of bounded size: Spark sends it to the documents.
    drawn = stored(drawn[0].union(drawn[1]), "drawn_labels")

    def learn(table):
        rows = sorted({(crc32(text.encode("utf-8", "replace")), text, label) for text, label in zip(
            table.column("text").to_pylist(), table.column("toxic").to_pylist())})
        toxic = np.array([label for *_, label in rows], float)
        if len(set(toxic)) < 2:
            return pa.table({f.name: pa.array([], f.type) for f in MODEL})
        model = _fitted([text for _, text, _ in rows], toxic, odds)
        return pa.Table.from_pylist([{
            "features": list(model.weights), "weights": list(model.weights.values()),
            "bias": model.bias, "chain": model.chain.reshape(-1).tolist(),
            "score": model.score_weights.tolist()}], MODEL)

    rows = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("__id"), F.col(text_col).alias("text"))
    found = rows.join(drawn, "__id").select("text", F.col("__toxic").alias("toxic")).groupBy(
        ).applyInArrow(learn, "features array<long>, weights array<double>, bias double, "
                              "chain array<double>, score array<double>").first()
    if found is None:
        return ToxicityModel({}, -30.0, np.zeros((2, 2)), np.array([-30.0, 0.0, 0.0]))
    return ToxicityModel(dict(zip(found["features"], found["weights"])), found["bias"],
                         np.array(found["chain"]).reshape(2, 2), np.array(found["score"]))


MODEL = pa.schema([("features", pa.list_(pa.int64())), ("weights", pa.list_(pa.float64())),
                   ("bias", pa.float64()), ("chain", pa.list_(pa.float64())),
                   ("score", pa.list_(pa.float64()))])
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def _spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Runs of neighbouring tagged words as ranges of code points."""
    tagged = toxic >= TAGGED
    if not tagged.any():
        return []
    found = []
    for k, word in enumerate(WORD.finditer(text)):
        if tagged[k] and k and tagged[k - 1]:
            found[-1]["end"] = word.end()
        elif tagged[k]:
            found.append({"start": word.start(), "end": word.end()})
    return found


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
          keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with score and spans, the toxic passages.

    Only the text is looked at. A null text counts as empty; texts without a
    word get the score of a text in which nothing toxic is expected. Columns
    named like the new ones are replaced.
    """
    new = [T.StructField("score", T.DoubleType()), T.StructField("spans", SPANS)]
    keep = [c for c in (keep or docs.columns) if c not in {f.name for f in new}]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text_col).alias("__text"))
    schema = T.StructType([*rows.drop("__text").schema.fields, *new])

    def run(batches):
        known: dict[str, float] = {}
        for batch in batches:
            for part in slices(batch, "__text", GROUP_BYTES):
                texts = [text or "" for text in part.column("__text").to_pylist()]
                toxic, ends, summary = model.tag(texts, known)
                starts = [0, *ends[:-1].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + [
                        pa.array(model.scores(summary)),
                        pa.array([_spans(t, toxic[a:b]) for t, a, b in zip(texts, starts, ends)],
                                 pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    names=schema.names)

    return rows.mapInArrow(run, schema)
