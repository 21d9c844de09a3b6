"""Splitting many texts into pre-tokens at once, on arrays of code points.

Byte-pair tokenizers first split a text by a pattern into pre-tokens
(words, numbers, punctuation runs, English contractions), then merge
symbols inside each. Here the split is found for a whole batch of texts by
comparing neighbouring characters' classes, and the pre-tokens are kept as
one Arrow array whose equal entries are found by ``dictionary_encode``.
Each distinct pre-token is then handled once.

A single space before a pre-token belongs to it (``" word"``); other white
space is a pre-token of its own. Together the pre-tokens are the text.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

SPACE, LETTER, NUMBER, OTHER = range(4)

#: Unicode's White_Space characters, as ranges with both ends included.
WHITE_SPACE = [
    (0x09, 0x0D),
    (0x20, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
]
WHITE_SPACE_CHARACTERS = "".join(chr(c) for first, last in WHITE_SPACE for c in range(first, last + 1))


@cache
def character_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    major = "".join(unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1))
    codes = np.frombuffer(major.encode("ascii"), np.uint8)
    classes = np.full(len(codes), OTHER, np.uint8)
    classes[codes == ord("L")] = LETTER
    classes[codes == ord("N")] = NUMBER
    for first, last in WHITE_SPACE:
        classes[first : last + 1] = SPACE
    return classes


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


@dataclass
class Pretokens:
    """Pre-tokens of a list of pieces: piece ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    words: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def split_pieces(
    pieces: list[str], whole: np.ndarray, single_digits: bool, contraction_after_space: bool
) -> Pretokens:
    """Split each piece; a piece marked in ``whole`` stays one pre-token.

    ``single_digits`` makes each number character its own pre-token.
    ``contraction_after_space`` says whether ``'s`` after a space is still a
    contraction, which depends on whether the tokenizer's pattern lets a
    space join the punctuation that follows it.
    """
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    first = np.cumsum(lengths) - lengths
    text = "".join(pieces)
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(points)
    if not n:
        return Pretokens([], np.zeros(0, np.int64), np.zeros(len(pieces) + 1, np.int64))
    kind = character_classes()[points]
    border = np.zeros(n + 3, bool)
    border[first] = True
    border[n:] = True
    start = border[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    if single_digits:
        start |= kind == NUMBER
    _mark_contractions(points, border, start, contraction_after_space)
    space = kind == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~border[1:n])
    start[last] = True
    start[last[points[last] == ord(" ")] + 1] = False
    for i in np.flatnonzero(whole):
        start[first[i] + 1 : first[i] + lengths[i]] = False
    at = np.flatnonzero(start)
    offsets = np.append(np.searchsorted(at, first), len(at))
    data = text.encode("utf-8")
    if len(data) > n:
        more = (points > 0x7F).view(np.uint8) + (points > 0x7FF) + (points > 0xFFFF)
        at = at + np.cumsum(more, dtype=np.int32)[at] - more[at]
    bounds = np.append(at, len(data)).astype(np.int64)
    array = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
    return Pretokens(array.dictionary.to_pylist(), array.indices.to_numpy(), offsets)


def _mark_contractions(points: np.ndarray, border: np.ndarray, start: np.ndarray, after_space: bool) -> None:
    """Keep 's, 't, 'm, 'd, 're, 've and 'll together and start anew behind them."""
    quotes = np.flatnonzero((points == ord("'")) & start)
    if not after_space:
        quotes = quotes[border[quotes] | (points[quotes - 1] != ord(" "))]
    padded = np.append(points, np.zeros(2, np.uint32))
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~border[quotes + 1]
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    long &= ~border[quotes + 1] & ~border[quotes + 2]
    for found, size in ((quotes[short], 2), (quotes[long], 3)):
        start[found + 1] = False
        after = found + size
        start[after[after < len(start)]] = True
