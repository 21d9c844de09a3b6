"""From delivered post rows to the per-batch analysis corpus.

A *batch* is one uploaded CSV file (a ``datasets`` row). Its corpus is the
set of distinct, usable body texts: null, empty and header-repeat bodies
are dropped, and exact copies collapse to one row identified by the
smallest ``post_id`` that carried the text (``doc_id``).

Deduplication runs before any cleaning, so texts that only become equal
after cleaning stay separate rows (see ``cleaned_collisions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmood.functions.text import clean_text, clean_text_sql, has_word_char, is_blank


def _headers(datasets: DataFrame) -> DataFrame:
    return datasets.select("dataset_id", "header")


def body_groups(posts: DataFrame) -> DataFrame:
    """One row per (dataset_id, body) with its row count and smallest post_id.

    Map-side partial aggregation collapses exact copies and reposts before
    the shuffle, so a body repeated millions of times costs one row per
    map task.
    """
    return posts.groupBy("dataset_id", "body").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("post_id").alias("doc_id")
    )


def prepare_corpus(posts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Distinct usable texts per batch: ``dataset_id, doc_id, text``.

    Rows whose ``dataset_id`` is not in ``datasets`` are left out.
    Comparison is exact: case, white space and Unicode form all count.
    The texts are spread evenly afterwards: a join on ``dataset_id`` alone
    would leave a large batch, and all later work on it, to one task.
    """
    usable = posts.where(F.col("body").isNotNull() & (F.col("body") != ""))
    groups = body_groups(usable)
    return (
        groups.join(_headers(datasets), "dataset_id")
        .where(F.col("body") != F.col("header"))
        .select("dataset_id", "doc_id", F.col("body").alias("text"))
        .hint("rebalance")
    )


def dataset_ingest_stats(posts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per batch: delivered, rejected and corpus row counts.

    One row per ``datasets`` row, batches without posts included (zeros).
    """
    groups = body_groups(posts).join(_headers(datasets), "dataset_id")
    body, n = F.col("body"), F.col("n_rows")
    valid = body.isNotNull() & (body != "") & (body != F.col("header"))
    per_batch = groups.groupBy("dataset_id").agg(
        F.sum(n).alias("delivered_rows"),
        F.sum(F.when(body.isNull(), n).otherwise(0)).alias("null_rows"),
        F.sum(F.when(body == F.col("header"), n).otherwise(0)).alias("header_rows"),
        F.sum(F.when(body == "", n).otherwise(0)).alias("empty_rows"),
        F.count_if(valid).alias("corpus_rows"),
    )
    ids = (
        posts.select("dataset_id", "post_id")
        .distinct()
        .groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("distinct_posts"))
    )
    counts = ["delivered_rows", "null_rows", "header_rows", "empty_rows", "corpus_rows"]
    return (
        datasets.select("dataset_id", "name", "header")
        .join(per_batch, "dataset_id", "left")
        .join(ids, "dataset_id", "left")
        .select(
            "dataset_id",
            "name",
            "header",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
            F.coalesce(F.col("distinct_posts"), F.lit(0)).cast("bigint").alias("distinct_posts"),
        )
    )


QUARANTINE_REASONS = ("unknown_dataset", "null_body", "header_repeat", "blank_body", "no_words")


def check_posts(posts: DataFrame, datasets: DataFrame) -> DataFrame:
    """All posts rows with ``reason``: the first failing check, or null.

    Checks in order: unknown dataset, null body, header repeat, empty or
    white-space-only body, body without any letter or number.
    """
    body = F.col("body")
    reason = (
        F.when(F.col("_header").isNull(), F.lit("unknown_dataset"))
        .when(body.isNull(), F.lit("null_body"))
        .when(body == F.col("_header"), F.lit("header_repeat"))
        .when(is_blank(body), F.lit("blank_body"))
        .when(~has_word_char(body), F.lit("no_words"))
    )
    headers = datasets.select("dataset_id", F.col("header").alias("_header"))
    return posts.join(headers, "dataset_id", "left").withColumn("reason", reason).drop("_header")


def quarantine_invalid_posts(posts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Posts rows that cannot be analysed, each with its first failing reason."""
    return (
        check_posts(posts.select("post_id", "dataset_id", "received_at", "body"), datasets)
        .where(F.col("reason").isNotNull())
        .select("post_id", "dataset_id", "received_at", "reason")
    )


def write_checked_posts(posts: DataFrame, datasets: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write passing rows to ``clean_path`` and failing rows, with reason, to ``quarantine_path``.

    The checked rows are kept (memory, spilling to disk) for the two
    writes, so ``posts`` is scanned and checked once.
    """
    from pyspark import StorageLevel

    checked = check_posts(posts, datasets).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()


def preview(corpus: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` corpus rows per batch by (doc_id, text), with cleaned text."""
    w = Window.partitionBy("dataset_id").orderBy("doc_id", "text")
    return (
        corpus.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "dataset_id",
            F.col("rank").cast("int").alias("rank"),
            "doc_id",
            "text",
            clean_text(F.col("text")).alias("cleaned_text"),
        )
    )


def cleaned_collisions(corpus: DataFrame) -> DataFrame:
    """Groups of two or more distinct raw texts of a batch that clean alike."""
    return (
        corpus.withColumn("cleaned_text", clean_text(F.col("text")))
        .groupBy("dataset_id", "cleaned_text")
        .agg(F.count(F.lit(1)).alias("n_texts"), F.min("doc_id").alias("min_doc_id"))
        .where(F.col("n_texts") >= 2)
    )


# Reference SQL (DuckDB) for the corpus reports, used to test them.
PREPARE_CORPUS_SQL = """
SELECT p.dataset_id, min(p.post_id) AS doc_id, p.body AS text
FROM posts p JOIN datasets d ON p.dataset_id = d.dataset_id
WHERE p.body IS NOT NULL AND p.body <> '' AND p.body <> d.header
GROUP BY p.dataset_id, p.body
"""

DATASET_INGEST_STATS_SQL = """
SELECT d.dataset_id, d.name, d.header,
       CAST(count(p.dataset_id) AS BIGINT) AS delivered_rows,
       CAST(count(*) FILTER (WHERE p.dataset_id IS NOT NULL AND p.body IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE p.body = d.header) AS BIGINT) AS header_rows,
       CAST(count(*) FILTER (WHERE p.body = '') AS BIGINT) AS empty_rows,
       CAST(count(DISTINCT p.body) FILTER (WHERE p.body <> '' AND p.body <> d.header) AS BIGINT) AS corpus_rows,
       CAST(count(DISTINCT p.post_id) AS BIGINT) AS distinct_posts
FROM datasets d LEFT JOIN posts p ON p.dataset_id = d.dataset_id
GROUP BY d.dataset_id, d.name, d.header
"""

QUARANTINE_INVALID_POSTS_SQL = """
SELECT p.post_id, p.dataset_id, p.received_at,
       CASE WHEN d.dataset_id IS NULL THEN 'unknown_dataset'
            WHEN p.body IS NULL THEN 'null_body'
            WHEN p.body = d.header THEN 'header_repeat'
            WHEN regexp_matches(p.body, '^[\\t-\\r\\x{1c}-\\x{1f}\\x{85}\\p{Z}]*$') THEN 'blank_body'
            WHEN NOT regexp_matches(p.body, '[\\p{L}\\p{N}]') THEN 'no_words'
       END AS reason
FROM posts p LEFT JOIN datasets d ON p.dataset_id = d.dataset_id
WHERE d.dataset_id IS NULL OR p.body IS NULL OR p.body = d.header
   OR regexp_matches(p.body, '^[\\t-\\r\\x{1c}-\\x{1f}\\x{85}\\p{Z}]*$')
   OR NOT regexp_matches(p.body, '[\\p{L}\\p{N}]')
"""

_CORPUS_SQL = """
  SELECT p.dataset_id, min(p.post_id) AS doc_id, p.body AS text
  FROM posts p JOIN datasets d ON p.dataset_id = d.dataset_id
  WHERE p.body IS NOT NULL AND p.body <> '' AND p.body <> d.header
  GROUP BY p.dataset_id, p.body
"""

PREVIEW_SQL = f"""
SELECT dataset_id, CAST(rank AS INTEGER) AS rank, doc_id, text, {clean_text_sql('text')} AS cleaned_text
FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY doc_id, text) AS rank
  FROM ({_CORPUS_SQL})
) WHERE rank <= 5
"""

CLEANED_COLLISIONS_SQL = f"""
SELECT dataset_id, cleaned_text, CAST(count(*) AS BIGINT) AS n_texts, min(doc_id) AS min_doc_id
FROM (SELECT dataset_id, doc_id, {clean_text_sql('text')} AS cleaned_text FROM ({_CORPUS_SQL}))
GROUP BY dataset_id, cleaned_text
HAVING count(*) >= 2
"""

# The uploads hold exactly the usable bodies of each batch, repeats kept.
CSV_INGEST_SQL = """
SELECT p.dataset_id, p.body AS text
FROM posts p JOIN datasets d ON p.dataset_id = d.dataset_id
WHERE p.body IS NOT NULL AND p.body <> '' AND p.body <> d.header
"""
