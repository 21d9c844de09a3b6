"""Packing documents' tokens into fixed-length training sequences.

Every document is encoded and cut into pieces whose lengths are reciprocal
fractions of the capacity: full sequences first, then at most one piece of
each length capacity/2, capacity/4, ..., 1. A piece of length capacity/k
belongs to the harmonic class k, whose sequences always take k pieces. Each
worker fills the sequences of its own rows, so nothing is shuffled and no
sequence needs padding. When a worker has read all its rows, the pieces
left in a class are too few for a whole sequence; they go into sequences of
a power-of-two number of pieces, which are shorter and need no padding
either.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmood.llm.batches import strings, text_slices
from textmood.llm.pretokens import byte_symbols, split_pieces

#: Distinct pre-tokens whose ids a worker remembers before it starts afresh.
REMEMBERED = 500_000


class Encoder:
    """Token ids of texts under a byte-level tokenizer file; each distinct pre-token is encoded once.

    The file's vocabulary numbers tokens in the order of their merges, so
    ``tiktoken``, which merges by number, gives the file's own ids. It takes
    a fifth of the time that ``tokenizers`` takes for single pre-tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        if (np.diff([vocabulary[a + b] for a, b in merges]) <= 0).any():
            raise ValueError(f"{path}: the vocabulary isn't in the order of its merges")
        byte = {symbol: bytes([b]) for b, symbol in enumerate(byte_symbols())}
        ranks = {b"".join(map(byte.__getitem__, token)): number for token, number in vocabulary.items()}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.encoding = tiktoken.Encoding(
            "pretokens", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens=special
        )
        self.special = list(special)
        self.pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.known: dict[str, bytes] = {
            token: array("I", [number]).tobytes() for token, number in special.items()
        }
        self.fixed = dict(self.known)

    def __call__(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's closed by ``end_id``, and the offsets of the texts."""
        pieces, whole, last = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = [text]
            if any(token in text for token in self.special):
                parts = self.pattern.split(text)
            pieces += parts
            whole += [k % 2 == 1 for k in range(len(parts))]
            last[i] = len(pieces)
        split = split_pieces(pieces, np.array(whole, bool), False, False)
        ids = self.word_ids(split.words)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        table = np.frombuffer(b"".join(ids), np.uint32)
        each = sizes[split.codes]
        ends = np.cumsum(each)
        place = np.repeat(starts[split.codes] - ends + each, each) + np.arange(ends[-1] if len(ends) else 0)
        until = np.append(0, ends)[split.offsets[last]]
        closed = np.insert(table[place], until, end_id).astype("<u4")
        return closed, np.append(0, until + np.arange(1, len(texts) + 1))

    def word_ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = dict(self.fixed)
        known, encode = self.known, self.encoding.encode_ordinary
        for word in words:
            if word not in known:
                known[word] = array("I", encode(word)).tobytes()
        return [known[word] for word in words]


@cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path)


def cut(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents of ``sizes`` tokens: each piece's document, start and length."""
    full = sizes // capacity
    lengths = [capacity >> bit for bit in range(1, capacity.bit_length())]
    counts = np.column_stack([full, *((sizes & length) > 0 for length in lengths)])
    owner = np.repeat(np.arange(len(sizes)), counts.sum(axis=1))
    every = np.tile([capacity, *lengths], len(sizes))
    length = np.repeat(every, counts.ravel())
    before = np.cumsum(length) - length
    start = before - (np.cumsum(sizes) - sizes)[owner]
    return owner, start, length


class HarmonicBins:
    """Sequences of one worker, class by class; an open sequence's pieces wait here."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity = capacity
        self.next_id = first_id
        self.waiting: dict[int, pa.Table] = {}

    def add(self, pieces: pa.Table) -> Iterator[pa.Table]:
        """Take pieces in; give back those whose sequences are full."""
        lengths = pieces["length"].to_numpy()
        for length in np.unique(lengths):
            own = pieces.filter(pa.array(lengths == length))
            if length in self.waiting:
                own = pa.concat_tables([self.waiting.pop(length), own])
            count = self.capacity // length
            done = len(own) - len(own) % count
            yield self._placed(own.slice(0, done), length, count)
            if done < len(own):
                self.waiting[length] = own.slice(done).combine_chunks()

    def finish(self) -> Iterator[pa.Table]:
        """Sequences of a power-of-two number of pieces for what still waits."""
        for length, own in self.waiting.items():
            at = 0
            for bit in reversed(range(len(own).bit_length())):
                if len(own) >> bit & 1:
                    yield self._placed(own.slice(at, 1 << bit), length, 1 << bit)
                    at += 1 << bit

    def _placed(self, pieces: pa.Table, length: int, count: int) -> pa.Table:
        order = np.arange(len(pieces))
        sequence = self.next_id + order // count
        self.next_id += len(pieces) // count
        return pieces.append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(order % count * length)
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    key: str = "doc_id",
    capacity: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Cut and pack every document of ``docs`` into sequences of ``capacity`` tokens.

    ``capacity`` is a power of two. A document is its text's ids by the
    ``tokenizers`` file, then ``end_id``; a null text counts as empty. One
    row per piece: ``key``, ``start`` and ``length`` within its document,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and
    ``token_ids``, little-endian unsigned 32-bit ids. Rows are packed where
    they are, so repeated and null keys are allowed.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    key_type = docs.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            keys, texts = batch.columns
            for a, b in text_slices(texts):
                ids, offsets = encode(strings(texts[a:b]), end_id)
                sizes = np.diff(offsets)
                owner, start, length = cut(sizes, capacity)
                # Pieces follow each other as the ids do, so their bytes need no copying.
                bounds = np.append(0, np.cumsum(length)) * 4
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(length), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)]
                )
                pieces = pa.table(
                    {
                        "key": keys[a:b].take(pa.array(owner)),
                        "start": start,
                        "length": length,
                        "doc_tokens": sizes[owner],
                        "token_ids": data.cast(pa.binary()),
                    }
                )
                for placed in bins.add(pieces):
                    yield from placed.to_batches()
        for placed in bins.finish():
            yield from placed.to_batches()

    schema = f"key {key_type}, start long, length long, doc_tokens long, token_ids binary, sequence_id long, offset long"
    packed = docs.select(F.col(key), F.col(text)).mapInArrow(pack, schema)
    return packed.withColumnRenamed("key", key)
