"""Counting a text's tokens by merging symbol pairs on arrays.

The tokenizer's file gives byte-pair merges in order of rank. Distinct
pre-tokens of a batch are held as one ragged array of symbols. In each
step every pre-token's lowest-ranked pair is merged wherever it occurs in
it, in all pre-tokens at once, until no pair has a rank. The symbols left
are the tokens.

Merging all occurrences of a pair together gives the same symbols as
merging them one by one, because a merge never outranks those that made
its parts; ``MergeTable`` checks this for the file it reads.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from textmood.llm.batches import strings, text_slices
from textmood.llm.pretokens import WHITE_SPACE_CHARACTERS, byte_symbols, split_pieces

#: Distinct pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 500_000
UNRANKED = np.iinfo(np.int64).max


class MergeTable:
    """Byte-pair merges of a tokenizer file, as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary: dict[str, int] = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        suffix = model.get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        self.special = [token["content"] for token in spec["added_tokens"]]
        self.inner = np.array([vocabulary[s] for s in symbols], np.int64)
        self.final = np.array([vocabulary[s + suffix] for s in symbols], np.int64)
        left, right, merged = (
            np.array([vocabulary[text] for text in texts], np.int64)
            for texts in ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs])
        )
        rank = np.arange(len(pairs))
        made = np.full(max(vocabulary.values()) + 1, -1)
        made[merged] = rank
        if len(np.unique(merged)) < len(merged) or (np.maximum(made[left], made[right]) >= rank).any():
            raise ValueError(f"{path}: a merge is ranked before those that make its parts")
        self.ranks, self.merged = np.append(rank, UNRANKED), np.append(merged, -1)
        self._fill(left << 32 | right)

    def _fill(self, keys: np.ndarray) -> None:
        """Put the pairs into an open-addressed table that is at most a sixteenth full."""
        self.bits = int(len(keys) * 16).bit_length()
        self.keys = np.full(1 << self.bits, -1)
        self.entry = np.full(1 << self.bits, len(keys))
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[left[free]]
            self.entry[slot[free]] = left[free]
            missed = self.keys[slot] != keys[left]
            left, slot = left[missed], (slot[missed] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair (``UNRANKED`` if it has none) and the symbol it makes."""
        key = left << 32 | right
        slot = self._slot(key)
        there = self.keys[slot]
        entry = np.where(there == key, self.entry[slot], len(self.ranks) - 1)
        open_ = np.flatnonzero((there != key) & (there != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            there = self.keys[slot[open_]]
            found = there == key[open_]
            entry[open_[found]] = self.entry[slot[open_[found]]]
            open_ = open_[~found & (there != -1)]
        return self.ranks[entry], self.merged[entry]

    def count(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each word once no pair can be merged."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbol = self.inner[data]
        ends = np.cumsum(counts)[counts > 0] - 1
        symbol[ends] = self.final[data[ends]]
        owner = np.repeat(np.arange(len(words)), counts)
        while len(symbol) > 1:
            rank, merged = self.find(symbol[:-1], symbol[1:])
            rank[owner[1:] != owner[:-1]] = UNRANKED
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(np.append(rank, UNRANKED), first)
            sizes = np.diff(np.append(first, len(symbol)))
            hit = (rank == np.repeat(lowest, sizes)[:-1]) & (rank < UNRANKED)
            at = np.flatnonzero(hit)
            if not len(at):
                break
            # In a run such as "aaa" hits overlap: every second one counts, from the left.
            run = np.append(True, np.diff(at) > 1)
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            symbol[at] = merged[at]
            keep = np.repeat(lowest < UNRANKED, sizes)
            keep[at + 1] = False
            np.subtract.at(counts, owner[at], 1)
            symbol, owner = symbol[keep], owner[keep]
        return counts


class TokenCounter:
    """Token counts of texts; distinct pre-tokens seen before are looked up."""

    def __init__(self, path: str):
        self.table = MergeTable(path)
        self.special = re.compile("(" + "|".join(map(re.escape, self.table.special)) + ")")
        self.known: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> np.ndarray:
        pieces, owner, found = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = [text]
            if any(token in text for token in self.table.special):
                parts = self.special.split(text)
                found[i] = len(parts) // 2
                parts = parts[::2]
            for part in parts:
                pieces.append(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
                owner.append(i)
        split = split_pieces(pieces, np.zeros(len(pieces), bool), True, True)
        before = np.append(0, np.cumsum(self.word_counts(split.words)[split.codes]))
        per_piece = before[split.offsets[1:]] - before[split.offsets[:-1]]
        np.add.at(found, owner, per_piece)
        return found

    def word_counts(self, words: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        bare = [word.strip(WHITE_SPACE_CHARACTERS).encode() for word in new]
        self.known.update(zip(new, self.table.count(bare).tolist()))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


@cache
def token_counter(path: str) -> TokenCounter:
    """One counter per worker process and file."""
    return TokenCounter(path)


def count_tokens(text: Column, tokenizer_file: str) -> Column:
    """Tokens of ``text`` under a lower-casing byte-pair tokenizer with word ends.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that normalises by NFC
    and lower case, drops white space and marks word ends by a suffix; every
    worker reads it. Special tokens' strings inside a text count as one token
    each. Null and empty texts have no tokens.
    """

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = token_counter(tokenizer_file)
        parts = [counter(strings(texts[a:b])) for a, b in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64))

    return tokens(text)
