"""The operators applied to the shared tables of one folder.

Each function takes ``(spark, folder)``, reads whole tables and returns one
row per input row (or piece) with digest columns that are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmood.llm import (
    filter_audit,
    graph_links,
    mixing,
    packing,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    url_filter,
    warc,
    whitening,
)
from textmood.llm.url_filter import Rule
from textmood.session import fresh_folder
from textmood.sources.tables import read_table

#: Documents whose key has this remainder are kept from the toxicity model, to measure it.
HELD_OUT, PARTS = 2, 4
#: The same for the quality model.
QUALITY_HELD_OUT, QUALITY_PARTS = 0, 5
#: Score from which a document counts as toxic.
TOXIC = 0.3
#: Score from which a document counts as good.
GOOD = 0.3
#: Sequences longer than this don't fit one training example.
TOKEN_LIMIT = 2048
#: Verdicts that are known beforehand: host and beginning of the path.
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
#: Pages carry no capture time; they count as captured one by one from this second on.
FIRST_CAPTURE = 1_767_225_600


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and its component of near copies."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training example."""
    text = F.col("text")
    counted = read_table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(text, tokenizer_file("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its ids."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, all spans and a checksum of the patterns' spans."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s.kind != "novel")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def held_out(key: Column, part: int = HELD_OUT, parts: int = PARTS) -> Column:
    """Whether a document is kept from training, by a checksum of its key."""
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model learned from the labelled documents that aren't held out."""
    return toxicity.learn(toxicity.labelled_sample(docs, labels.where(~held_out(F.col("doc_id")))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the held-out part marked."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    taken = mix.pieces.groupBy("source_number", "place").agg(F.sum("words").alias("taken"))
    return mix.documents.join(taken, ["source_number", "place"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the model."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder and return the archives' index."""
    archives = fresh_folder(spark, "archives")
    seconds = F.lit(FIRST_CAPTURE) + F.coalesce("page_id", F.lit(0))
    warc.write_archives(read_table(spark, folder, "pages").withColumn("captured_at", F.timestamp_seconds(seconds)), archives)
    return warc.read_index(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every embedding within its label, and which one of each component to keep."""
    found = graph_links.link_embeddings(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the held-out part marked."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    apart = held_out(F.col("doc_id"), QUALITY_HELD_OUT, QUALITY_PARTS)
    model = quality.learn(docs, labels.where(~apart))
    scored = docs.select("doc_id", apart.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions of most variance, in standard deviations."""
    return whitening.whiten_embeddings(read_table(spark, folder, "embeddings"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source, in every order of applying them.

    A: under 200 words. B: under half of the words are distinct. C: over 2% of
    the characters are capitals. D: holds special marks. E: a document with a
    smaller id has the same text.
    """
    text = F.col("text")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("text_hash"), filter_audit.text_measures(text).alias("of")
    )
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = filter_audit.with_earlier_copies(docs, "text_hash", "doc_id").join(labels, "doc_id", "left")
    fails = {
        "A": F.col("of.words") < 200,
        "B": 100 * F.col("of.distinct_words") < 50 * F.col("of.words"),
        "C": 100 * F.col("of.capitals") > 2 * F.col("of.characters"),
        "D": F.col("of.marks") > 0,
        "E": F.col("repeats"),
    }
    found = filter_audit.audit(rows, fails, F.col("source"), F.col("quality") == 1, F.col("toxic") == 1)
    return found.select("part", "filter_order", "step", *filter_audit.MEASURES)
