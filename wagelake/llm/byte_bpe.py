"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are cut into pieces (words, numbers, punctuation, white space) and each
piece is merged on its own. The cuts come from a finite automaton over classes
of code points. Its transition functions are composed by a prefix scan, since
composition is associative, so that the automaton runs over an array of
characters without a loop over them. Merging runs over all new pieces of a
batch at once and its results are kept for later batches.

The pieces are those of the pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import heapq
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagelake.llm.code_points import LETTER, NUMBER, SPACE, classes, code_points
from wagelake.llm.slices import slices

# Characters as the automaton reads them: the classes of code_points, then a blank and any
# other white space before a visible character, and an apostrophe that begins a
# contraction with one or two letters.
BLANK_LAST, SPACE_LAST, SHORT, LONG = range(4, 8)
SYMBOLS = 8
# What was read last: a run of letters, numbers, others or white space, a blank
# that belongs to what follows, a contraction with letters to come, a finished one.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, AFTER_BLANK, TWO_LEFT, ONE_LEFT, DONE = range(8)
STATES = 8

NO_RANK = np.iinfo(np.int64).max

#: Pieces longer than this many bytes are merged with a heap, one by one.
LONG_PIECE = 64
#: Merged pieces that a task keeps; beyond it starts anew.
KEPT_PIECES = 250_000
#: Characters encoded at once.
BATCH_CHARS = 1 << 20
#: Tokens decoded at once.
BATCH_TOKENS = 1 << 19


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state and whether a piece begins at this character."""
    if state in (TWO_LEFT, ONE_LEFT):
        return state + 1, False
    if symbol == BLANK_LAST:
        return AFTER_BLANK, True
    if symbol == SPACE_LAST:
        return DONE, True
    if symbol == SPACE:
        return IN_SPACE, state != IN_SPACE
    if symbol in (SHORT, LONG) and state not in (IN_OTHERS, AFTER_BLANK):
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(symbol, IN_OTHERS)
    return run, state not in (run, AFTER_BLANK)


#: The automaton, made on first use; functions that go to tasks can carry it.
_MADE: dict[str, tuple] = {}


def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Transition functions closed under composition.

    Returns the function of each symbol and of each symbol at a text's start,
    the table of compositions, each function's state from the start, and where
    pieces begin by (state, symbol).
    """
    steps = [tuple(_step(s, c)[0] for s in range(STATES)) for c in range(SYMBOLS)]
    firsts = [(f[DONE],) * STATES for f in steps]
    known = {f: i for i, f in enumerate(dict.fromkeys(steps + firsts))}
    functions = list(known)
    for f in functions:  # grows while it runs
        for g in steps + firsts:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(functions)
                functions.append(h)
    table = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions],
                     np.uint16)
    return (np.array([known[f] for f in steps + firsts], np.uint16), table,
            np.array([f[DONE] for f in functions], np.uint8),
            np.array([[_step(s, c)[1] for c in range(SYMBOLS)] for s in range(STATES)]))


def _scan(functions: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The composition of each function with all before it."""
    n = len(functions)
    if n < 64:
        out = functions.copy()
        for i in range(1, n):
            out[i] = table[out[i - 1], out[i]]
        return out
    width = int(n ** 0.5)
    rows = -(-n // width)
    grid = np.zeros(rows * width, functions.dtype)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)  # a row's steps lie apart
    for k in range(1, width):
        grid[k] = table[grid[k - 1], grid[k]]
    before = _scan(grid[-1, :-1], table)
    grid[:, 1:] = table[before[None, :], grid[:, 1:]]
    return grid.T.reshape(-1)[:n]


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces begin in the code points of several non-empty texts in a row."""
    symbols = classes(codes)
    first = np.zeros(len(codes), bool)
    first[text_starts] = True
    last = np.append(first[1:], True)
    following = np.append(symbols[1:], SPACE)
    ends_space = (symbols == SPACE) & (following != SPACE) & ~last
    symbols[ends_space] = np.where(codes[ends_space] == 0x20, BLANK_LAST, SPACE_LAST)

    quotes = np.flatnonzero((codes == ord("'")) & ~last)
    if len(quotes):
        one = codes[quotes + 1]
        two = np.where(last[quotes + 1], 0, codes[np.minimum(quotes + 2, len(codes) - 1)])
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            pairs |= (one == ord(a)) & (two == ord(b))
        symbols[quotes[pairs]] = LONG

    if "automaton" not in _MADE:
        _MADE["automaton"] = _automaton()
    functions, table, state_of, begins = _MADE["automaton"]
    after = state_of[_scan(functions[symbols + SYMBOLS * first], table)]
    before = np.append(np.uint8(DONE), after[:-1])
    return np.flatnonzero(begins[before, symbols] | first)


class Merger:
    """Byte-pair merging of pieces by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        #: Each piece's ids as 32-bit integers in a row.
        self.kept: dict[str, bytes] = {}
        # All splits of a token into two tokens: merging looks up pairs of ids.
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                a, b = ranks.get(token[:k]), ranks.get(token[k:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, or NO_RANK."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.merged[at], NO_RANK)

    def _merge_long(self, piece: bytes) -> bytes:
        """Lowest rank first, leftmost first, with a heap over linked tokens."""
        ids = self.bytes_ids[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(n - 1)
                if (r := self.pairs.get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has merged meanwhile
            ids[i], ids[j] = rank, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0:
                    r = self.pairs.get(ids[left] << 32 | ids[right])
                    if r is not None:
                        heapq.heappush(heap, (r, left, ids[left], ids[right]))
        return np.array([x for x in ids if x >= 0], np.int32).tobytes()

    def _merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Merge short pieces together: each round merges the best pair of every piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        ids = np.full((len(pieces), width + 1), -1, np.int64)
        ids[np.arange(width + 1) < lengths[:, None]] = self.bytes_ids[
            np.frombuffer(b"".join(pieces), np.uint8)]
        rows = np.flatnonzero(lengths > 1)
        now = ids[rows]
        ranks = self._ranks_of(now[:, :-1], now[:, 1:])
        while True:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            go = best < NO_RANK
            ids[rows[~go], :now.shape[1]] = now[~go]
            rows, now, ranks, at, best = rows[go], now[go], ranks[go], at[go], best[go]
            if not len(rows):
                break
            # The merged token takes the place of two, and what follows moves up.
            each, column = np.arange(len(rows)), np.arange(now.shape[1] - 1)
            after = column[None, :] > at[:, None]
            now = np.where(after, now[:, 1:], now[:, :-1])
            now[each, at] = best
            ids[rows, now.shape[1]:] = -1
            ranks = np.where(after[:, :-1], ranks[:, 1:], ranks[:, :-1])
            if not ranks.shape[1]:
                ids[rows, :now.shape[1]] = now
                break
            # Only the pairs with the new token have changed.
            for k in (at - 1, at):
                ok = (k >= 0) & (k < ranks.shape[1])
                i, k = each[ok], k[ok]
                ranks[i, k] = self._ranks_of(now[i, k], now[i, k + 1])
        lengths = (ids >= 0).sum(1)
        data = ids[ids >= 0].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(lengths)).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, as 32-bit integers in a row."""
        if len(self.kept) > KEPT_PIECES:
            self.kept = {}
        kept, short = self.kept, {}
        found = list(map(kept.get, pieces))
        if None not in found:
            return found
        for piece in {p for p, ids in zip(pieces, found) if ids is None}:
            data = piece.encode("utf-8", "replace")
            whole = self.ranks.get(data)
            if whole is not None:
                kept[piece] = whole.to_bytes(4, sys.byteorder)
            elif len(data) > LONG_PIECE:
                kept[piece] = self._merge_long(data)
            else:
                short.setdefault(len(data) // 4, {})[piece] = data
        for group in short.values():  # of like length, so that little is padding
            kept.update(zip(group, self._merge_all(list(group.values()))))
        return [kept[p] if ids is None else ids for p, ids in zip(pieces, found)]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from a vocabulary file: a token in base 64 and its rank on each line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in data.splitlines() if line.strip())}


def encode_texts(texts: list[str], merger: Merger, lengths: np.ndarray
                 ) -> tuple[pa.ListArray, pa.ListArray]:
    """Ids and end offsets in bytes of the tokens of each text.

    ``lengths`` holds the number of bytes of each token.
    """
    joined = "".join(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    bounds, data = np.zeros(len(texts) + 1, np.int64), b""
    if joined:
        at = np.concatenate([[0], np.cumsum(sizes)])
        starts = piece_starts(code_points(joined), at[:-1][sizes > 0])
        cuts = [*starts.tolist(), len(joined)]
        found = merger.encode([joined[a:b] for a, b in zip(cuts, cuts[1:])])
        data = b"".join(found)
        tokens = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64))]) // 4
        bounds = tokens[np.searchsorted(starts, at)]
    ids = np.frombuffer(data, np.int32)
    ends = np.concatenate([[0], np.cumsum(lengths[ids])])
    ends = ends[1:] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
    offsets = pa.array(bounds.astype(np.int32))
    return (pa.ListArray.from_arrays(offsets, pa.array(ids)),
            pa.ListArray.from_arrays(offsets, pa.array(ends.astype(np.int32))))


class Decoder:
    """Turns lists of ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        tokens, offsets = self.tokens, ids.offsets.to_numpy()
        values = ids.values.to_numpy()[offsets[0]:offsets[-1]].tolist()
        pieces = list(map(tokens.__getitem__, values))
        ends = (offsets - offsets[0]).tolist()
        return [b"".join(pieces[a:b]) for a, b in zip(ends, ends[1:])]


def encode(docs: DataFrame, vocabulary_path: str, text_col: str = "text",
           ids_col: str = "ids", ends_col: str = "ends", keep: list[str] | None = None
           ) -> DataFrame:
    """The token ids of each text and where each token ends in its UTF-8 bytes.

    All rows stay, with the columns ``keep`` (default: all); columns named like
    the new ones are replaced. A null text encodes as an empty one, to an empty
    list. The vocabulary is read once, on the driver, and sent to the tasks; its
    size does not depend on the corpus. A task's memory depends on the longest
    text and the bounded store of merged pieces.
    """
    spark = docs.sparkSession
    with open(vocabulary_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    keep = [c for c in (docs.columns if keep is None else keep) if c not in (ids_col, ends_col)]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text_col).alias("__text"))
    ids = T.ArrayType(T.IntegerType(), False)
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(ids_col, ids),
                           T.StructField(ends_col, ids)])

    def run(batches):
        ranks = read_ranks(vocabulary.value)
        merger, lengths = Merger(ranks), np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        for batch in batches:
            for part in slices(batch, "__text", BATCH_CHARS):
                texts = [t or "" for t in part.column("__text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *encode_texts(texts, merger, lengths)],
                    names=schema.names)

    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary_path: str, ids_col: str = "ids",
           bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that each list of ids stands for; a null list gives none."""
    spark = encoded.sparkSession
    with open(vocabulary_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    keep = [c for c in encoded.columns if c != bytes_col]
    rows = encoded.select(*[F.col(f"`{c}`") for c in keep])
    schema = T.StructType([*rows.schema.fields, T.StructField(bytes_col, T.BinaryType())])

    def run(batches):
        decoder = Decoder(read_ranks(vocabulary.value))
        for batch in batches:
            for part in slices(batch, ids_col, BATCH_TOKENS):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(decoder.decode(part.column(ids_col)), pa.binary())],
                    names=schema.names)

    return rows.mapInArrow(run, schema)
