"""Finding credentials in texts by patterns and by compressed novelty.

Three patterns catch assigned secrets, cloud access keys and long runs of
hex digits. Secrets of other forms show by their context and by how little
they repeat: each string near a sensitive word, or near a secret found so
(as the lines of a private key are), is compressed together with
the text around it, primed with a dictionary of common identifiers. The
bytes that it adds per character are few for names and words, and many for
random strings, which are reported.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from textmood.llm.batches import strings

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
#: What an assigned value goes on with behind the characters of the pattern.
REST = re.compile(r"[A-Za-z0-9+/_.=~$!@%^&*-]+")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED, LEAST_ACCESS = 12, 18

#: Words that make the strings around them suspicious, and how far they reach.
SENSITIVE = re.compile(
    r"passw(?:or)?d|secret|token|credential|api[ _-]?key|private[ _-]?key|authorization|bearer|signature|connection[ _-]?string",
    re.ASCII | re.IGNORECASE,
)
REACH = 80
LEAST_CANDIDATE = 12
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=~$!@%^&*-]{12,}")
#: A sensitive name that the candidate behind it is assigned to.
NAME = re.compile(rf"[\w.-]*?(?:{SENSITIVE.pattern})[\w.-]*=", re.ASCII | re.IGNORECASE)
#: The last line of a key block, which can be shorter than a candidate.
LAST_LINE = re.compile(r"\s{1,2}[A-Za-z0-9+/]+={0,2}(?=\s{1,2}-----END)")
#: Text on each side that a candidate is compressed with.
AROUND = 200
#: Added bytes per character from which a string counts as random.
NOVELTY = 0.68

#: What names, settings and source code around secrets are commonly made of.
IDENTIFIERS = """
abstract access account action address admin algorithm amount application argument array async attribute
authentication authorization backend balance base64 bearer boolean browser buffer bucket builder button bytes
cache callback catalog category certificate channel character class client cluster collection column command
comment commit component config configuration connection console constant constructor container content context
controller cookie count counter create credential currency current customer database dataset default delete
description destination developer device dictionary directory document domain download driver element email
enabled encoding endpoint engine environment error event example exception execute expires export expression
extension factory false feature field file filename filter folder format function gateway generate global group
handler hash header height history host http https identifier image implementation import index information
initialize input insert instance integer interface internal invalid item javascript json keyword label language
length library license limit link listener loader local localhost location logger login logout machine manager
mapping maximum memory message metadata method middleware migration minimum model module monitor name namespace
network node notification number object offset operation option order organization output package page parameter
parent partition password path pattern payload payment permission pipeline placeholder platform plugin policy port
position prefix preview primary priority private process processor product production profile progress project
property protected protocol provider proxy public publisher query queue random range reader record redirect
reference region register registry release remote repository request required resource response result return
role route router runtime sample schedule schema scope script search secret section secure security select sender
sequence serializer server service session setting setup signature size snapshot source staging standard start
state statement static status storage stream string structure style subject submit subscription success suffix
summary support switch symbol system table target template temporary test text thread timeout timestamp title
token total trace transaction transform translation trigger true type undefined unique update upload user username
util validate validation value variable vendor version view virtual volume warning website widget window worker
workspace wrapper writer your_password_here changeme example.com https://www. .json .yaml .config
""".replace("\n", " ")


@cache
def _compressor() -> zstandard.ZstdCompressor:
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(
        level=19, dict_data=primer, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def novelty(candidate: str, before: str, after: str) -> float:
    """Compressed bytes that ``candidate`` adds to its surroundings, per character."""
    around = len(_compressor().compress((before + after).encode()))
    # The candidate goes last, so that everything around it is known by then.
    return (len(_compressor().compress((before + after + candidate).encode())) - around) / len(candidate)


def _patterns(text: str) -> Iterator[tuple[int, int, int]]:
    for match in ASSIGN.finditer(text):
        if match.end(1) - match.start(1) >= LEAST_ASSIGNED:
            yield match.start(), 0, match.end()
    for match in ACCESS.finditer(text):
        if match.end() - match.start() >= LEAST_ACCESS:
            yield match.start(), 1, match.end()
    for match in HEX.finditer(text):
        yield match.start(), 2, match.end()


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    for match in CANDIDATE.finditer(text):
        name = NAME.match(text, *match.span())
        yield name.end() if name and match.end() - name.end() >= LEAST_CANDIDATE else match.start(), match.end()


def _follow(words: list[tuple[int, int]], candidates: list[tuple[int, int]], secret: Callable[[int], bool]) -> None:
    """Ask ``secret`` about each candidate behind a word, or behind another one that is secret."""
    reach, at = -math.inf, 0
    for i, (start, end) in enumerate(candidates):
        while at < len(words) and words[at][0] < end:
            reach = max(reach, words[at][1] + REACH)
            at += 1
        if start < reach and secret(i):
            reach = max(reach, end + REACH)


def _mirrored(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    return [(-end, -start) for start, end in reversed(spans)]


def _novel(text: str, words: list[tuple[int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of random strings around sensitive words, on both sides, that no known span covers."""
    candidates = list(_candidates(text))
    starts = [start for start, _, _ in known]
    ends = list(accumulate((end for _, _, end in known), max))
    spans = []

    @cache
    def secret(i: int) -> bool:
        start, end = candidates[i]
        before = bisect_right(starts, start)
        if before and ends[before - 1] >= end:
            return True
        word = SENSITIVE.search(text, start, end)
        for begin in [start, word.end()] if word else [start]:
            around = text[max(0, begin - AROUND) : begin], text[end : end + AROUND]
            if end - begin >= LEAST_CANDIDATE and novelty(text[begin:end], *around) >= NOVELTY:
                last = LAST_LINE.match(text, end)
                spans.append((begin, 3, last.end() if last else end))
                return True
        return False

    _follow(words, candidates, secret)
    _follow(_mirrored(words), _mirrored(candidates), lambda i: secret(len(candidates) - 1 - i))
    return spans


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start, in characters."""
    spans = sorted(_patterns(text))
    words = [word.span() for word in SENSITIVE.finditer(text)]
    if words:
        spans += _novel(text, words, spans)
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def secret_spans(text: Column) -> Column:
    """All secrets of ``text``: an array of ``kind``, ``start`` and ``end`` (exclusive), by start.

    Positions count characters. Null and empty texts have none. Spans of
    different kinds may overlap.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([find_secrets(text) for text in strings(texts)], pa.list_(kind))

    return spans(text)


def redacted(text: Column, mask: str = "[secret]") -> Column:
    """``text`` with every secret replaced by ``mask``, assigned values to their end; null stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([None if text is None else _masked(text, mask) for text in texts.to_pylist()], pa.string())

    return clean(text)


def _masked(text: str, mask: str) -> str:
    parts, done = [], 0
    for kind, start, end in find_secrets(text):
        # A value can go on with characters that the pattern doesn't know. Random or not, no part of it may stay.
        if kind == "assign" and (rest := REST.match(text, end)):
            end = rest.end()
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])
