"""Finding licence notices in documents, also where their wording differs a little.

Templates are cut into runs of three words, and of every three runs in a row the
one with the smallest hash is kept ("winnowing"). An inverted index maps these
hashes to templates and positions. Texts are winnowed alike, so any five words in
common give a hit, which proposes a template and where it would start. Only there
the two are aligned word by word, within a band around that start.

Related licences share most of their words. Of overlapping matches the one with
most words in common, less those that the text lacks, is kept: what they share
counts alike for all, so the words that tell them apart decide.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.llm.license_texts import NOTICES

RUN = 3
WINDOW = 3
#: Share of a template's words that a text must have, in order.
LEAST_COVERAGE = 0.8

#: Keeps letters and digits, with A-Z in lower case, and all of any non-ASCII character.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

MATCHES = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()),
    T.StructField("first_char", T.LongType()), T.StructField("end_char", T.LongType())]))


def words_of(text: str) -> tuple[bytes, list[bytes]]:
    """The text's bytes with everything but words blank, and its words."""
    data = text.encode("utf-8", "replace").translate(_WORD_BYTES)
    return data, data.split()


def winnowed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the selected runs of words."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = len(codes) - RUN + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(RUN):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
    if n <= WINDOW:
        chosen = np.flatnonzero(runs == runs.min())
        return chosen, runs[chosen]
    windows = n - WINDOW + 1
    least = np.minimum.reduce([runs[k:k + windows] for k in range(WINDOW)])
    kept = np.zeros(n, bool)
    for k in range(WINDOW):
        kept[k:k + windows] |= runs[k:k + windows] == least
    chosen = np.flatnonzero(kept)
    return chosen, runs[chosen]


@dataclass
class Alignment:
    """Words in common and the span of words they lie in."""

    matched: int
    first: int
    end: int


#: A cell of the alignment holds its score, words matched and first word in one integer,
#: so that the larger integer is the better cell.
FIELD = 21
MATCHED = 1 << FIELD
SCORE = 1 << 2 * FIELD


def align(template: np.ndarray, near: np.ndarray) -> Alignment:
    """Best local alignment of ``template`` with ``near``, the words around where it may start.

    Both hold words as numbers. Equal words score 1, different, missing and extra
    ones -1. ``near`` is longer than the template by twice the band: cell (i, k)
    pairs template word i with word i + k of ``near``.
    """
    width = len(near) - len(template) + 1
    places = np.arange(width)
    skips = places * SCORE
    best, found = 0, Alignment(0, 0, 0)
    above = np.zeros(width + 1, np.int64)
    for i, word in enumerate(template.tolist()):
        before = above[:-1]
        cells = np.where(near[i:i + width] == word,
                         np.where(before > 0, before, places + i) + (SCORE + MATCHED),
                         before - SCORE)
        np.maximum(cells, above[1:] - SCORE, out=cells)
        cells[cells < SCORE] = 0
        # Extra words: each cell may go on from any one to its left.
        cells = np.maximum.accumulate(cells + skips) - skips
        cells[cells < SCORE] = 0
        k = int(cells.argmax())
        cell = int(cells[k])
        if cell // SCORE > best:
            best = cell // SCORE
            found = Alignment(cell // MATCHED % MATCHED, cell % MATCHED, i + k + 1)
        above[:-1] = cells
    return found


class LicenseIndex:
    """Templates and the inverted index of their winnowed runs.

    Each notice is a name, a text, and any number of phrases that a match has to hold.
    """

    def __init__(self, notices=NOTICES):
        self.names = [name for name, *_ in notices]
        self.telling = [[b" %b " % b" ".join(words_of(phrase)[1]) for phrase in phrases]
                        for _, _, *phrases in notices]
        self.places, self.numbers = defaultdict(list), {}
        self.templates, self.needs = [], []
        for t, (_, text, *_) in enumerate(notices):
            words = words_of(text)[1]
            for position, code in zip(*(x.tolist() for x in winnowed(words))):
                self.places[code].append((t, position))
            self.templates.append(np.array(
                [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64))
            self.needs.append(np.unique(self.templates[-1], return_counts=True))
        self.codes = np.array(sorted(self.places), np.uint64)

    def scan(self, text: str | None) -> list[dict]:
        """Matches in the order of the text; where several overlap, the one that fits best."""
        data, words = words_of(text or "")
        positions, codes = winnowed(words)
        if not len(codes) or not len(self.codes):
            return []
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        hits = np.flatnonzero(self.codes[at] == codes)
        if not len(hits):
            return []
        starts = defaultdict(Counter)
        for position, code in zip(positions[hits].tolist(), codes[hits].tolist()):
            for t, place in self.places[code]:
                starts[t][position - place] += 1
        numbers = np.fromiter((self.numbers.get(w, 0) for w in words), np.int64, len(words))
        found = []
        for t, votes in starts.items():
            found += self._matches(t, votes, words, numbers)
        return self._spans(data, text, words, found)

    def _matches(self, t: int, votes: Counter, words: list[bytes], numbers: np.ndarray):
        """Where template ``t`` stands, looking first where most runs agree on its start."""
        size = len(self.templates[t])
        band, least = 2 + size // 10, LEAST_COVERAGE * size
        done = set()
        for start, _ in votes.most_common():
            first, end = start - band, start + size + band
            if start in done or min(end, len(words)) - max(first, 0) < least:
                continue
            done.update(range(start - band // 2, start + band // 2 + 1))  # within the band
            near = numbers[max(first, 0):end]
            # No alignment can match more words than both have in any order.
            kinds, needed = self.needs[t]
            have = np.bincount(near, minlength=len(self.numbers) + 1)[kinds]
            if np.minimum(have, needed).sum() < least or not self._told(
                    t, words[max(first, 0):end]):
                continue
            near = np.pad(near, (max(-first, 0), max(end - len(words), 0)))
            a = align(self.templates[t], near)
            a.first, a.end = a.first + first, a.end + first
            if a.matched >= least and self._told(t, words[a.first:a.end]):
                done.update(range(start - size // 2, start + size // 2 + 1))  # would overlap
                yield 2 * a.matched - size, a.matched / size, t, a.first, a.end

    def _told(self, t: int, words: list[bytes]) -> bool:
        if not self.telling[t]:
            return True
        own = b" %b " % b" ".join(words)
        return all(phrase in own for phrase in self.telling[t])

    def _spans(self, data: bytes, text: str, words: list[bytes], found: list[tuple]) -> list[dict]:
        found.sort(key=lambda m: (-m[0], -m[1], m[3], m[2]))
        taken, kept = np.zeros(len(words) + 1, bool), []
        for _, coverage, t, first, end in found:
            if not taken[first:end].any():
                taken[first:end] = True
                kept.append((first, end, coverage, self.names[t]))
        if not kept:
            return []
        # Words start where a blank is followed by none; bytes count as characters by their lead.
        filled = np.frombuffer(b" " + data + b" ", np.uint8) != 32
        filled &= ~np.isin(np.frombuffer(b" " + data + b" ", np.uint8), [9, 10, 11, 12, 13])
        begins = np.flatnonzero(filled[1:] & ~filled[:-1])
        ends = np.flatnonzero(~filled[1:] & filled[:-1])
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        return [{"license": name, "coverage": coverage, "first_char": int(chars[begins[first]]),
                 "end_char": int(chars[ends[end - 1]])}
                for first, end, coverage, name in sorted(kept)]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices=NOTICES) -> DataFrame:
    """One row per notice found: (id, license, coverage, first_char, end_char, matched_text).

    ``coverage`` is the share of the template's words that the text has in order.
    The span counts code points from 0, its end excluded. Texts without a notice,
    null and empty ones give no row. Templates are a parameter and small; the
    index is built from them in each task.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    schema = T.StructType([*rows.schema.fields, T.StructField("__found", MATCHES)])

    def run(batches):
        index = LicenseIndex(notices)
        for batch in batches:
            found = [index.scan(t.as_py()) for t in batch.column("__text")]
            some = pa.array([bool(f) for f in found], pa.bool_())
            kept = batch.filter(some)
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([f for f in found if f], pa.list_(pa.struct(
                    [("license", pa.string()), ("coverage", pa.float64()),
                     ("first_char", pa.int64()), ("end_char", pa.int64())])))],
                names=schema.names)

    found = rows.mapInArrow(run, schema).withColumn("m", F.explode("__found"))
    return found.select(id_col, "m.*", F.substring(
        "__text", F.col("m.first_char").cast("int") + 1,
        (F.col("m.end_char") - F.col("m.first_char")).cast("int")).alias("matched_text"))
