"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the next one's
documents; ``folder`` holds the tables that a stage looks things up in.
``run`` writes every stage's result to the shared folder and reads it back,
so a lost executor never sends the work back beyond the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmood.llm import mixing, packing, queries, secret_scan, simhash, toxicity
from textmood.session import fresh_folder
from textmood.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a model learned from the folder's labels finds toxic."""
    model = queries.toxicity_model(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < queries.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    masked = docs.withColumn("text", secret_scan.redacted(F.col("text")))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents until the sources have their target weights."""
    return mixing.mixed_texts(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into pieces and place them in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
