"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a
text's word shingles. Two texts are linked when their fingerprints differ in few
bits, and a group is whatever links connect.

Close fingerprints are found with vantage-point trees. An inner node holds a
vantage point and a radius: what lies within the radius goes to one branch, what
lies beyond to the other. By the triangle inequality two close fingerprints part
there only if the inner one lies near the boundary, so those near it go to both
branches, and each pair meets in some leaf.

Random fingerprints are all about equally far apart, which makes boundaries
crowded. The trees therefore measure distance on one half of the bits each: of
two fingerprints within ``d`` bits, one half differs in at most ``d // 2``. The
leaves check the distance over all bits, so the links are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.llm.components import components
from wagelake.llm.stored import stored

#: Hash seed of the shingles.
SEED = 42
#: The upper trees are fitted to so many fingerprints, or to one in FIT_SHARE if that is
#: more, so that shards stay of one size; all fingerprints are then routed.
FIT_ON = 32_768
FIT_SHARE = 4096
#: Fingerprints of the fit per shard.
FIT_PER_SHARD = 32
#: Fingerprints compared with each other in a leaf.
LEAF = 768
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of ``text`` over shingles of so many words, repeats counted.

    Words are what ASCII white space separates, with A-Z in lower case. A text
    with fewer words is one shingle; one without any has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    last = ends[min(words, len(parts)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, words: int, text_col: str = "text",
                     fingerprint_col: str = "fingerprint") -> DataFrame:
    """``docs`` with each text's fingerprint as a signed 64-bit integer."""
    schema = T.StructType([f for f in docs.schema.fields if f.name != fingerprint_col]
                          + [T.StructField(fingerprint_col, T.LongType())])

    def run(batches):
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(text_col)),
                                 np.uint64, batch.num_rows)
            new = pa.array(values.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [new if f.name == fingerprint_col else batch.column(f.name)
                 for f in schema.fields], names=schema.names)

    return docs.mapInArrow(run, schema)


def _half(codes: np.ndarray, half: int) -> np.ndarray:
    return (codes.view(np.uint64) >> np.uint64(32 * half)).astype(np.uint32)


def _distance(codes: np.ndarray, vantage) -> np.ndarray:
    return np.bitwise_count(codes ^ vantage)


def _split(codes: np.ndarray, reach: int) -> tuple | None:
    """A vantage point and radius that part ``codes``, or None where they are too close."""
    for k in (0, len(codes) // 2, len(codes) - 1):
        distance = _distance(codes, codes[k])
        radius = int(np.median(distance))
        for r in (radius, radius - 1):
            inner = int((distance <= r).sum())
            outer = int((distance > r - reach).sum())
            if 0 < max(inner, outer) <= 0.8 * len(codes):
                return codes[k], r
    return None


def _fit(codes: np.ndarray, reach: int, size: int) -> tuple | None:
    """A tree over ``codes`` as nested (vantage, radius, inner, outer); None is a shard."""
    found = _split(codes, reach) if len(codes) > size else None
    if found is None:
        return None
    distance = _distance(codes, found[0])
    return (*found, _fit(codes[distance <= found[1]], reach, size),
            _fit(codes[distance > found[1]], reach, size))


def _route(tree: tuple | None, codes: np.ndarray, rows: np.ndarray, reach: int, name: int):
    """Yield each shard's number and the rows that belong to it or to its boundary."""
    if not len(rows):
        return
    if tree is None:
        yield name, rows
        return
    vantage, radius, inner, outer = tree
    distance = _distance(codes[rows], vantage)
    yield from _route(inner, codes, rows[distance <= radius], reach, 2 * name)
    yield from _route(outer, codes, rows[distance > radius - reach], reach, 2 * name + 1)


def _leaves(codes: np.ndarray, half: np.ndarray, reach: int):
    """Go on dividing a shard until its leaves are small or can't be parted."""
    todo = [np.arange(len(codes))]
    while todo:
        rows = todo.pop()
        found = _split(half[rows], reach) if len(rows) > LEAF else None
        if found is None:
            yield rows
        else:
            distance = _distance(half[rows], found[0])
            todo.append(rows[distance <= found[1]])
            todo.append(rows[distance > found[1] - reach])


def _links(codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all codes within ``bits`` of each other: to the group's first.

    Groups grow from their first member and leave the search as they are found,
    so that a dense group costs few comparisons and gives one link per member.
    """
    near = np.ones(len(codes), bool)
    if len(codes) <= 4 * LEAF:  # leave out what is alone, all at once
        for k in range(0, len(codes), 256):
            close = _distance(codes[k:k + 256, None], codes[None, :]) <= bits
            near[k:k + 256] = close.sum(1) > 1
    left = np.flatnonzero(near)
    member, first = [], []
    while len(left):
        start, left = left[0], left[1:]
        edge = np.array([start])
        while len(edge) and len(left):
            now, edge = edge[:64], edge[64:]
            close = (_distance(codes[now, None], codes[None, left]) <= bits).any(0)
            new, left = left[close], left[~close]
            edge = np.concatenate([edge, new])
            member.append(new)
            first.append(np.full(len(new), start))
    none = [np.zeros(0, np.int64)]
    return np.concatenate(member or none), np.concatenate(first or none)


def near_links(codes: DataFrame, bits: int) -> DataFrame:
    """Links between fingerprints that differ in at most ``bits`` bits: (a, b).

    ``codes`` holds distinct ``fingerprint`` values. The links connect the same
    groups as all pairs would, but a group of n has about n of them.
    """
    reach = bits // 2
    size = max(FIT_ON, codes.count() // FIT_SHARE)
    sample = codes.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(size)
    fit = sample.toPandas()["fingerprint"].to_numpy(np.int64)
    trees = [_fit(_half(fit, h), reach, FIT_PER_SHARD) for h in (0, 1)]

    def route(batches):
        for batch in batches:
            values = batch.column(0).to_numpy()
            for h in (0, 1):
                for name, rows in _route(trees[h], _half(values, h), np.arange(len(values)),
                                         reach, 1):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), 2 * name + h)), pa.array(values[rows])],
                        names=["shard", "fingerprint"])

    def search(key, table):
        values = np.unique(table.column("fingerprint").to_numpy())
        half = _half(values, key[0].as_py() % 2)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for rows in _leaves(values, half, reach):
            member, first = _links(values[rows].view(np.uint64), bits)
            a.append(values[rows][member])
            b.append(values[rows][first])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    shards = codes.select("fingerprint").mapInArrow(route, "shard long, fingerprint long")
    return shards.groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Each document's fingerprint and group: (id, fingerprint bigint, component_id).

    ``component_id`` is the smallest id that links of at most ``bits`` differing
    bits reach, the document's own included. Null and empty texts share
    fingerprint 0. Equal fingerprints are searched once, however many documents
    have them. Each row of ``docs`` gives a row, so repeated ids stay repeated.
    """
    rows = stored(with_fingerprint(docs.select(F.col(id_col), F.col(text_col)), words, text_col)
                  .select(id_col, "fingerprint"), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")),
                      "distinct_fingerprints")
    links = stored(near_links(distinct, bits).distinct(), "near_links")
    ids = distinct.select(F.col("fingerprint").alias("__f"), F.col("first_id"))
    edges = (links.join(ids, links.a == ids["__f"]).select("b", F.col("first_id").alias("u"))
             .join(ids, F.col("b") == F.col("__f")).select("u", F.col("first_id").alias("v")))
    groups = components(edges).select(F.col("node").alias("first_id"), "component")
    found = stored(distinct.join(groups, "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")),
        "fingerprint_groups")
    return rows.join(found, "fingerprint").select(id_col, "fingerprint", "component_id")
