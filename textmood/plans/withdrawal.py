"""Taking a faulty upload back out of stored results, as if it had never been delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmood.functions.numbers import ratio
from textmood.operators import posts, reports
from textmood.operators.posts import scored_posts_sql
from textmood.plans.analysis import Analysis
from textmood.sources.models import save_model
from textmood.sources.results import BATCH, Run, published_tables, read_published
from textmood.sources.tables import POSTS_COLUMNS


def store_all_batches(analysis: Analysis, folder: str) -> DataFrame:
    """Publish current posts, their scores, reports and models of all batches; return the scored posts."""
    with Run(analysis.spark, folder) as results:
        current = results.store("post_versions", analysis.current_posts)
        valid = posts.valid_posts(current, analysis.datasets)
        scored = results.store("scored_posts", posts.score_posts(valid, analysis.lexicon).select(*posts.SCORED_POST_COLUMNS))
        results.store("topic_sentiment", posts.topic_sentiment(scored))
        results.store("sentiment_counts", reports.sentiment_counts(analysis.scored))
        save_model(results, analysis.vocabulary, analysis.model)
    return scored


def withdraw_batch(analysis: Analysis, folder: str, batch: int) -> DataFrame:
    """Publish the tables of ``folder`` anew without ``batch``; return the scored posts that remain.

    Only posts whose current version came with the batch change: they return to
    their newest version among the other batches' rows, or disappear. Readers see
    the old tables until all new ones are there. A withdrawal that was stopped, or
    has been made before, can be made again.
    """
    spark = analysis.spark

    def others(table: DataFrame) -> DataFrame:
        return table.where(~F.col(BATCH).eqNullSafe(F.lit(batch)))

    with Run(spark, folder) as results:
        current = read_published(spark, folder, "post_versions").select(*POSTS_COLUMNS)
        replaced = current.where(F.col(BATCH) == batch).select("post_id")
        back = posts.latest_post_versions(others(analysis.posts).join(replaced, "post_id", "left_semi")).checkpoint()
        results.store("post_versions", others(current).unionByName(back))
        rescored = posts.score_posts(posts.valid_posts(back, others(analysis.datasets)), analysis.lexicon).select(*posts.SCORED_POST_COLUMNS)
        scored = results.store("scored_posts", others(read_published(spark, folder, "scored_posts")).unionByName(rescored))
        results.store("topic_sentiment", posts.topic_sentiment(scored))
        # The other tables hold each batch by itself.
        for name in published_tables(spark, folder):
            if name not in results.tables:
                results.store(name, others(read_published(spark, folder, name)))
    return scored


def batch_withdrawal_job(analysis: Analysis, folder: str, withdrawn: int | None = None) -> DataFrame:
    """Store the results of all batches, withdraw one, and compare the topics' posts and negative shares.

    By default the batch that was uploaded last is withdrawn, of several the one with the greatest id.
    """
    before = store_all_batches(analysis, folder)
    if withdrawn is None:
        newest = analysis.datasets.orderBy(F.desc_nulls_last("uploaded_at"), F.desc(BATCH)).first()
        withdrawn = newest and newest[BATCH]
    after = before if withdrawn is None else withdraw_batch(analysis, folder, withdrawn)

    def count(late: bool, negative: bool = False) -> Column:
        return F.count_if((F.col("late") == late) & ((F.col("label") == "Negative") | F.lit(not negative)))

    both = before.select("topic", "label", F.lit(False).alias("late")).unionByName(after.select("topic", "label", F.lit(True).alias("late")))
    return both.groupBy("topic").agg(
        count(False).alias("posts_before"),
        count(True).alias("posts_after"),
        ratio(count(False, negative=True), count(False)).alias("negative_share_before"),
        ratio(count(True, negative=True), count(True)).alias("negative_share_after"),
    )


# Reference SQL (DuckDB): both states are made from the delivered rows.
BATCH_WITHDRAWAL_JOB_SQL = f"""
WITH w AS (SELECT dataset_id AS id FROM main.datasets ORDER BY uploaded_at DESC NULLS LAST, dataset_id DESC LIMIT 1),
b AS (SELECT topic, label FROM ({scored_posts_sql()})),
a AS (
  WITH posts AS (SELECT * FROM main.posts WHERE dataset_id IS DISTINCT FROM (SELECT id FROM w)),
  datasets AS (SELECT * FROM main.datasets WHERE dataset_id IS DISTINCT FROM (SELECT id FROM w))
  SELECT topic, label FROM ({scored_posts_sql()})
)
SELECT topic, count(*) FILTER (WHERE NOT late) AS posts_before, count(*) FILTER (WHERE late) AS posts_after,
  count(*) FILTER (WHERE NOT late AND label = 'Negative') / nullif(count(*) FILTER (WHERE NOT late), 0) AS negative_share_before,
  count(*) FILTER (WHERE late AND label = 'Negative') / nullif(count(*) FILTER (WHERE late), 0) AS negative_share_after
FROM (SELECT *, false AS late FROM b UNION ALL SELECT *, true FROM a) GROUP BY topic
"""
