"""Web captures as WARC archives, and a globally ordered index of them.

Captures are written as WARC 1.1 records through Spark's text writer. Of
captures with equal payloads only one is stored in full; the others are
revisit records that refer to it. Reading the archives back gives an index
entry per record. The entries are split by ranges of URL key and time; in every
range groups of archives form sorted runs, which a loser tree merges block by
block, so that the parts in order hold each URL's captures in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Captures of one archive, at most.
ARCHIVE_RECORDS = 2_000
#: Ends a record.
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX_SCHEMA = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, offset long"
)
#: What the index is ordered by.
ORDER = ("url_key", "captured_at", "page_id", "archive", "offset")
#: Sorted runs of a range of the index, and entries of a run that are held while runs are merged.
RUNS, BLOCK = 64, 256
Item = TypeVar("Item")


def base32(digest: Column) -> Column:
    """Base32 of a digest given in hex digits, whose number is a multiple of five."""

    def letters(part: Column) -> Column:
        value = F.conv(part, 16, 10).cast("int")
        return F.concat(*(F.substr(F.lit(BASE32), F.shiftright(value, bits).bitwiseAND(31) + 1, F.lit(1)) for bits in (15, 10, 5, 0)))

    return F.array_join(F.transform(F.regexp_extract_all(digest, F.lit("(.{5})")), letters), "")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, records: int = ARCHIVE_RECORDS) -> None:
    """Write ``page_id``, ``url``, ``html`` and ``captured_at`` of ``pages`` as gzipped archives.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the largest ``page_id`` is written in full. Rows that repeat its id are too.
    Null texts are empty, and null ids count as -1.
    """
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    captures = pages.select(
        F.coalesce("page_id", F.lit(-1)).alias("page_id"),
        # Header lines end at a line break, so control characters are written as spaces.
        F.regexp_replace(url, "[\\x00-\\x1F]", " ").alias("url"),
        F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        html.alias("html"),
        F.sha1(html).alias("digest"),
    )
    full = captures.groupBy("digest").agg(F.max("page_id").alias("first")).checkpoint()
    size = F.octet_length("html")
    again = (size >= least_bytes) & (F.col("page_id") < F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.col("page_id"),
        F.lit(">\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit("\r\nWARC-Date: "),
        F.coalesce("date", F.lit("1970-01-01T00:00:00Z")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        base32(F.col("digest")),
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("http") + F.when(again, 0).otherwise(size),
        F.lit("\r\n\r\n"),
    )
    stored = captures.join(full, "digest").withColumn("http", http)
    (
        stored.select(F.concat(header, "http", F.when(again, "").otherwise(F.col("html"))).alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records)
        .text(folder)
    )


def url_key(url: str) -> str:
    """A sort key that keeps a site's pages together: ``com,example,www)/path``."""
    _, _, rest = url.partition("://")
    host, slash, path = rest.partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


def _number(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn else None


def read_records(archive: io.BufferedIOBase) -> Iterator[dict[str, object]]:
    """Index entries of an archive's records; payloads are read one by one and checked."""
    offset = 0
    while archive.readline():
        fields = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        http, _, payload = archive.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
        archive.read(len(RECORD_END))
        yield {
            "url_key": url_key(fields["WARC-Target-URI"]),
            "captured_at": fields["WARC-Date"],
            "page_id": _number(fields["WARC-Record-ID"]),
            "record_type": fields["WARC-Type"],
            "refers_to": _number(fields.get("WARC-Refers-To")),
            "payload_bytes": int(http.rpartition(b": ")[2]),
            "payload_digest": digest,
            "offset": offset,
        }
        offset = archive.tell()


#: An entry's place among all others.
_order = itemgetter(*ORDER)


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = (part.split() for part in columns.split(", "))
    return pa.schema([(name, pa.int64() if kind == "long" else pa.string()) for name, kind in kinds])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _in_batches(rows: Iterable[dict], schema: pa.Schema, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(part, schema)


def merge_runs(runs: list[Iterable[Item]], key) -> Iterator[Item]:
    """Merge sorted runs by a loser tree.

    Inner nodes hold the run that lost there, node 0 the winner. After the
    winner's item is taken, its run plays again along one path to the top.
    """
    sources = [iter(run) for run in runs]
    heads = [next(source, None) for source in sources]
    ranks = [(head is None, None if head is None else key(head), i) for i, head in enumerate(heads)]
    count = len(sources)
    tree = [-1] * max(1, count)

    def replay(run: int) -> None:
        node = (run + count) // 2
        while node:
            if tree[node] == -1:
                tree[node] = run
                return
            if ranks[tree[node]] < ranks[run]:
                tree[node], run = run, tree[node]
            node //= 2
        tree[0] = run

    for run in range(count):
        replay(run)
    while count and heads[winner := tree[0]] is not None:
        yield heads[winner]
        heads[winner] = head = next(sources[winner], None)
        ranks[winner] = (head is None, None if head is None else key(head), winner)
        replay(winner)


def cut_runs(entries: Iterable[dict], block: int) -> Iterator[dict]:
    """Cut sorted runs, which follow each other, into blocks of ``block`` entries.

    A block that isn't its run's last also ends with a copy of the next one's first
    entry, so whoever merges the runs knows when that block will be needed. Entries
    name their block by the order of its ``first``; a run's first block isn't ``later``.
    """
    for _, run in groupby(entries, itemgetter("run")):
        first, filled, later = None, 0, False
        for entry in run:
            first = first or _order(entry)
            yield entry | {"later": later, "first": first}
            filled += 1
            if filled > block:
                first, filled, later = _order(entry), 1, True
                yield entry | {"later": later, "first": first}


def merge_blocks(entries: Iterable[dict], block: int) -> Iterator[dict]:
    """Merge the runs of ``cut_runs``, whose blocks come in order: first ones, then by ``first``.

    Only one block of each run is held. When the copy at a block's end has been
    merged, the next block to arrive is the one that it announced.
    """
    blocks = (list(part) for _, part in groupby(entries, itemgetter("later", "first")))

    def run(part: list[dict]) -> Iterator[dict]:
        yield from part
        while len(part) > block:
            part = next(blocks)
            yield from part[1:]

    starts = []
    for part in blocks:
        if part[0]["later"]:
            blocks = chain([part], blocks)
            break
        starts.append(run(part))
    return merge_runs(starts, _order)


def read_index(spark: SparkSession, folder: str, runs: int = RUNS, block: int = BLOCK) -> DataFrame:
    """One entry per record of all archives in ``folder``, ordered by URL key and time.

    The result's partitions follow each other in that order; ranges end within
    a URL's captures where one URL has very many. In every range the entries of
    ``runs`` groups of archives are sorted by Spark, which spills what doesn't fit in
    memory, and merged while they stream by: a task holds ``runs`` blocks of
    ``block`` entries, however long its range. No archives give an empty index.
    """
    schema = _arrow_schema(INDEX_SCHEMA)
    place = pa.struct([schema.field(name) for name in ORDER])
    cut_schema = schema.append(pa.field("later", pa.bool_())).append(pa.field("first", place))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(column for column in batch.columns)):
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_py())) as archive:
                    yield from _in_batches((entry | {"archive": path.as_py()} for entry in read_records(archive)), schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = (entry | {"first": dict(zip(ORDER, entry["first"]))} for entry in cut_runs(_rows(batches), block))
        return _in_batches(named, cut_schema)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(merge_blocks(_rows(batches), block), schema)

    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    index = archives.mapInArrow(entries, INDEX_SCHEMA).checkpoint()
    ranges = index.repartitionByRange(*ORDER).withColumn("run", F.pmod(F.xxhash64("archive"), F.lit(runs)))
    kinds = dict(part.split() for part in INDEX_SCHEMA.split(", "))
    first = ", ".join(f"{name}: {kinds[name]}" for name in ORDER)
    blocks = ranges.sortWithinPartitions("run", *ORDER).mapInArrow(cut, f"{INDEX_SCHEMA}, later boolean, first struct<{first}>")
    return blocks.sortWithinPartitions("later", "first", *ORDER).mapInArrow(merged, INDEX_SCHEMA)
