"""Classes of Unicode code points, looked up for whole arrays at once."""

from __future__ import annotations

import unicodedata

import numpy as np

LETTER, NUMBER, SPACE, OTHER = range(4)

#: Unicode's White_Space property: first and last code points of its ranges.
WHITE_SPACE = ((0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
               (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
               (0x3000, 0x3000))


def _class_of(code: int) -> int:
    if any(a <= code <= b for a, b in WHITE_SPACE):
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(code))[0], OTHER)


#: Made on first use; a plain dictionary, as functions that go to tasks can carry it.
_MADE: dict[str, np.ndarray] = {}


def _basic_plane() -> np.ndarray:
    if "plane" not in _MADE:
        _MADE["plane"] = np.fromiter(map(_class_of, range(1 << 16)), np.uint8, 1 << 16)
    return _MADE["plane"]


def code_points(text: str) -> np.ndarray:
    """The code points of ``text``; unpaired surrogates stay as they are."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def classes(codes: np.ndarray) -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for each code point."""
    table = _basic_plane()
    high = codes >= len(table)
    if not high.any():
        return table[codes]
    found = table[np.where(high, 0, codes)]
    values, where = np.unique(codes[high], return_inverse=True)
    found[high] = np.fromiter(map(_class_of, values.tolist()), np.uint8, len(values))[where]
    return found
