"""Mixing documents of several sources to target weights.

Each source's words are laid end to end and cut into blocks of one length.
A source gets as many slots in the mix as its target asks for. Every slot
falls into one of the output shards at random, which draws the shards'
source counts from a multinomial distribution given the sources' totals. A
source's slots run through a pseudorandom permutation of its blocks, again
and again, so no block is taken twice before all others were taken once.
Joining slots with blocks by index gives the mix.

All steps are DataFrame operations. Offsets within a source are summed in
two levels, so that a source with a large part of all documents is spread
over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmood.functions.arrays import let
from textmood.llm.batches import matched_once

#: Words are separated by ASCII white space.
WORD = "[^ \\t-\\r]+"
#: Places in a text where a word begins behind white space.
WORD_START = "(?<=[ \\t-\\r])(?=[^ \\t-\\r])"
#: Words of a block.
BLOCK_WORDS = 128
#: Slots of an output shard, on average.
SHARD_SLOTS = 4096
#: Rounds of the permutation.
ROUNDS = 12
WEIGHTS = (5.0, 2.0, 1.0)


@dataclass(frozen=True)
class Mix:
    """``documents``: each with its place, size and target; ``pieces``: what the mix takes of them."""

    documents: DataFrame
    pieces: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[float, ...], amount: float, most: float) -> DataFrame:
    """Number the sources and give each the words that the mix should take of it.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources
    are numbered by code point, null last, and take ``weights`` in turn.
    They share ``amount`` times all words by weight, but none gets over
    ``most`` times its size; what a full source leaves goes to the others by
    weight. The result has a row per source, few enough for one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    shares = F.array(*map(F.lit, weights))
    turn = (F.col("number") % len(weights)).cast("int")
    # Sources fill up in the order of limit / weight; the rest share what those before them leave.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(amount) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sizes.withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(shares, turn))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "number", "level"))).over(everything)["level"])
        .select(
            "source",
            "number",
            "source_size",
            F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"),
        )
    )


def permuted(index: Column, size: Column, key: Column, rounds: int = ROUNDS) -> Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1, chosen by ``key``, sends ``index``.

    Swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs
    every index with another one and swaps half of the pairs.
    """

    def swap(at: Column, step: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, step), size) + size - at, size)
        return F.when(F.xxhash64(key, step, F.greatest(at, other)) % 2 == 0, at).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap)


def mix_sources(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    amount: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> Mix:
    """Take ``amount`` times as many words as ``docs`` has, by source weights.

    ``documents``: ``key``, ``text_hash``, ``source_number``, ``place`` (together
    unique), ``size`` in words, ``source_size`` and ``target``. ``pieces``:
    ``source_number``, ``place``, ``epoch``, ``first_word`` and ``words`` of every
    taken piece, with its ``shard`` and ``slot``. A document is taken ``most``
    times at most. Null sources are one source; null texts have no words.
    The result depends on the rows and ``seed`` alone.
    """
    sized = docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(text).alias("text_hash"),
    ).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sizes, weights, amount, most).checkpoint()
    placed = _placed(sized.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))), isqrt(sized.count()) + 1)
    # There are more slots than the optimizer expects, so it must not broadcast them.
    pieces = _pieces(placed).join(_slots(sources, seed).hint("merge"), ["number", "block"])
    return Mix(
        placed.select(F.col("key").alias(key), "text_hash", F.col("number").alias("source_number"), "place", "size", "source_size", "target"),
        pieces.select(F.col("number").alias("source_number"), "place", "epoch", "first_word", "words", "shard", "slot"),
    )


def mixed_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", **settings: str) -> DataFrame:
    """The mix as rows with the columns of ``docs``: a document's text once for each time it is taken.

    Where the mix takes only some blocks of a document, each run of
    neighbouring blocks is a row of its own, so every text is a contiguous
    part of its document. ``n_chars``, if there is such a column, follows the
    text. Rows that repeat key and text are taken one by one, like others;
    documents without words aren't taken, and an empty table gives no rows.
    """
    mix = mix_sources(docs, text, key, **settings)
    runs = mix.pieces.groupBy("source_number", "place", "epoch").agg(
        neighbour_runs(F.array_sort(F.collect_list(F.struct("first_word", "words")))).alias("runs")
    )
    chosen = mix.documents.join(runs, ["source_number", "place"]).select(
        F.col(key).alias("_key"), F.col("text_hash").alias("_hash"), F.col("size").alias("_size"), F.explode("runs").alias("_run")
    )
    words = F.split(F.regexp_replace(text, "^[ \\t-\\r]+", ""), WORD_START)
    part = F.array_join(F.slice(words, F.col("_run.first_word").cast("int") + 1, F.col("_run.words").cast("int")), "")
    whole = F.col("_run.words") == F.col("_size")
    taken = matched_once(docs, chosen, text, key).withColumn(text, F.when(whole, F.col(text)).otherwise(part))
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return taken.select(*docs.columns)


def neighbour_runs(pieces: Column) -> Column:
    """Join the (``first_word``, ``words``) pieces of a sorted list that follow each other without a gap."""

    def end(at: Column) -> Column:
        return F.get(pieces, at)["first_word"] + F.get(pieces, at)["words"]

    indexes = F.sequence(F.lit(0), F.size(pieces) - 1)
    first = F.filter(indexes, lambda i: (i == 0) | (F.get(pieces, i)["first_word"] != end(i - 1)))

    def joined(first: Column) -> Column:
        def run(at: Column, i: Column) -> Column:
            start = F.get(pieces, at)["first_word"]
            last = F.coalesce(F.get(first, i + 1), F.size(pieces)) - 1
            return F.struct(start.alias("first_word"), (end(last) - start).alias("words"))

        return F.transform(first, run)

    return let(first, joined)


def _placed(docs: DataFrame, buckets: int) -> DataFrame:
    """Give every document its ``place`` and the words ``before`` it in its source."""
    docs = docs.withColumn("bucket", F.pmod(F.xxhash64("key", "text_hash"), F.lit(buckets)))
    sums = docs.groupBy("number", "bucket").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "number",
        "bucket",
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("number", "bucket").orderBy("key", "text_hash")
    return (
        docs.withColumn("row", F.row_number().over(inside))
        .withColumn("until", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .join(starts, ["number", "bucket"])
        .withColumn("place", F.col("rows_before") + F.col("row"))
        .withColumn("before", F.col("words_before") + F.col("until") - F.col("size"))
    )


def _pieces(docs: DataFrame) -> DataFrame:
    """The parts of each document that lie in one block."""
    first, last = F.col("before"), F.col("before") + F.col("size")
    begin, end = F.greatest("before", F.col("block") * BLOCK_WORDS), F.least(last, (F.col("block") + 1) * BLOCK_WORDS)
    blocks = F.sequence(F.floor(first / BLOCK_WORDS), F.floor((last - 1) / BLOCK_WORDS))
    return (
        docs.where("size > 0")
        .select("number", "place", "before", "size", F.explode(blocks).alias("block"))
        .select("number", "place", "block", (begin - first).alias("first_word"), (end - begin).alias("words"))
    )


def _slots(sources: DataFrame, seed: int) -> DataFrame:
    """Every slot of the mix with the block it takes and its output shard."""
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    wanted = F.round(F.col("target") / F.col("source_size") * blocks).cast("long")
    counted = sources.where("source_size > 0").select("number", blocks.alias("blocks"), wanted.alias("slots")).where("slots > 0")
    shards = F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_SLOTS)
    # Slots are numbered in runs, which are spread before they are written out.
    runs = counted.withColumn("shards", shards).select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SHARD_SLOTS))).alias("run"))
    last = F.least(F.col("slots"), (F.col("run") + 1) * SHARD_SLOTS) - 1
    parts = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = runs.repartition(parts, "number", "run").select("*", F.explode(F.sequence(F.col("run") * SHARD_SLOTS, last)).alias("slot"))
    key = F.xxhash64(F.lit(seed), "number")
    return slots.select(
        "number",
        "slot",
        F.floor(F.col("slot") / F.col("blocks")).alias("epoch"),
        permuted(F.pmod("slot", "blocks"), F.col("blocks"), key).alias("block"),
        F.pmod(F.xxhash64(key, "slot"), "shards").alias("shard"),
    )
