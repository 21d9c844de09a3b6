"""What changes over time: words that rise in a topic, and daily reports that late posts revise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmood.operators import posts, words
from textmood.operators.sentiment import Lexicon, scores_sql
from textmood.operators.words import Lemmatizer


def daily_sentiment_revisions(rows: DataFrame, datasets: DataFrame, lexicon: Lexicon, revisions: int = 7) -> DataFrame:
    """Each UTC day's report as it stood at the day's end and 1 to ``revisions`` days later.

    A revision knows the rows that had arrived by its end and reads each post's
    newest version among them. A version is therefore current from the day it
    arrives until the day before a newer one does. It is scored once and counts
    for the revisions in between, so no revision reads the posts again.
    """
    arrived, day = posts.utc_date(F.col("received_at")), posts.utc_date(F.col("posted_at"))
    rest = ("body", "dataset_id", "topic", "author", "lang", "posted_at", "retweet_of")
    versions = Window.partitionBy("post_id").orderBy("received_at", *(F.col(name).desc_nulls_first() for name in rest))
    spans = (
        rows.where(F.col("received_at").isNotNull())
        .withColumn("day", day)
        .withColumn("first", F.greatest(F.date_diff(arrived, "day"), F.lit(0)))
        .withColumn("last", F.least(F.date_diff(F.lead(arrived).over(versions), "day") - 1, F.lit(revisions)))
        .where("first <= last")
    )
    scored = posts.score_posts(posts.valid_posts(spans.select("day", "first", "last", "dataset_id", "body"), datasets), lexicon)
    # Days, spans and labels are few, so hardly any rows are left to repeat for each revision.
    counted = scored.groupBy("day", "first", "last", "label").agg(F.count("*").alias("n"))
    report = (
        counted.select("day", F.explode(F.sequence("first", "last")).alias("revision"), "label", "n")
        .groupBy("day", "revision")
        .agg(
            F.sum("n").alias("posts"),
            *(F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(name) for name, label in (("n_positive", "Positive"), ("n_negative", "Negative"))),
        )
    )
    return report.withColumn("negative_share", F.col("n_negative") / F.col("posts"))


def weekly_word_posts(scored: DataFrame, lemmatizer: Lemmatizer, stopwords: list[str]) -> DataFrame:
    """Per topic, week and lemma: posts with the lemma, each counted once, and those of earlier weeks.

    Rows with a null ``lemma`` count all posts of the topic and week.
    """
    day = posts.utc_date(F.col("posted_at"))
    texts = words.with_tokens(scored.where(F.col("posted_at").isNotNull()), stopwords).select(
        "post_id", "topic", F.date_sub(day, F.weekday(day)).alias("week_start"), "label", F.array_distinct("tokens").alias("tokens")
    )
    every = F.array(F.lit(None).cast("string"))
    keys = ["topic", "week_start", "label"]
    dictionary = lemmatizer.dictionary
    if dictionary:
        lemmas = F.array_distinct(F.transform("tokens", dictionary.lemma))
        found = texts.select(*keys, F.explode(F.concat(lemmas, every)).alias("lemma"))
    else:
        tokens = texts.select("post_id", *keys, F.explode(F.concat("tokens", every)).alias("token"))
        found = lemmatizer.add_lemma(tokens).dropDuplicates(["post_id", "lemma"])
    counted = found.groupBy("topic", "week_start", "lemma").agg(
        F.count("*").alias("posts"), F.count_if(F.col("label") == "Positive").alias("n_positive"), F.count_if(F.col("label") == "Negative").alias("n_negative")
    )
    earlier = Window.partitionBy("topic", "lemma").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("before", F.coalesce(F.sum("posts").over(earlier), F.lit(0)))


def emerging_words(weekly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lemmas of each topic and week that rise most clearly against the topic's earlier weeks.

    ``weekly`` are ``weekly_word_posts``. They are read twice, so they should be
    stored or checkpointed. A lemma rises if a larger share of posts has it than
    before; log-likelihood ratios order the risen ones.
    """
    totals = weekly.where("lemma IS NULL").select(F.col("topic").alias("_topic"), F.col("week_start").alias("_week"), F.col("posts").alias("_now"), F.col("before").alias("_past"))
    same = F.col("topic").eqNullSafe(F.col("_topic")) & (F.col("week_start") == F.col("_week"))
    now, past, n, before = (F.col(name) for name in ("_now", "_past", "posts", "before"))
    risen = weekly.where("lemma IS NOT NULL").join(totals, same).where((past > 0) & (n * past > before * now))
    rated = risen.withColumn("g2", F.round(words.log_likelihood_ratio(n, now, n + before, now + past), 3))
    ranked = words.top_k(rated, ["topic", "week_start"], [F.desc("g2"), F.asc("lemma")], k)
    return ranked.select("topic", "week_start", "rank", "lemma", "posts", "before", "n_positive", "n_negative", "g2")


def _revisions_sql() -> str:
    from textmood.functions.text import clean_text_sql

    known = f"""
  SELECT k.*, {clean_text_sql('k.body')} AS cleaned_text FROM (
    SELECT p.*, d.day, r.revision, row_number() OVER (
      PARTITION BY d.post_id, d.day, r.revision
      ORDER BY received_at DESC, body NULLS LAST, dataset_id NULLS LAST, topic NULLS LAST, author NULLS LAST,
        lang NULLS LAST, posted_at NULLS LAST, retweet_of NULLS LAST) AS v
    FROM (SELECT DISTINCT post_id, CAST(timezone('UTC', posted_at) AS DATE) AS day FROM posts) d
    CROSS JOIN (SELECT CAST(unnest(range(8)) AS INTEGER) AS revision) r
    JOIN posts p ON p.post_id = d.post_id AND timezone('UTC', p.received_at) < d.day + r.revision + 1
  ) k LEFT JOIN datasets s ON k.dataset_id = s.dataset_id
  WHERE v = 1 AND CAST(timezone('UTC', posted_at) AS DATE) = day AND body <> '' AND (s.header IS NULL OR body <> s.header)"""
    return scores_sql(known, ["post_id", "day", "revision"])


# Reference SQL (DuckDB): every revision is made anew from the rows known by then.
DAILY_SENTIMENT_REVISIONS_SQL = f"""
SELECT day, revision, CAST(count(*) AS BIGINT) AS posts,
  CAST(count(*) FILTER (WHERE label = 'Positive') AS BIGINT) AS n_positive,
  CAST(count(*) FILTER (WHERE label = 'Negative') AS BIGINT) AS n_negative,
  count(*) FILTER (WHERE label = 'Negative') / count(*) AS negative_share
FROM ({_revisions_sql()}) GROUP BY day, revision
"""


def _emerging_sql() -> str:
    scored = f"SELECT *, date_trunc('week', timezone('UTC', posted_at))::DATE AS week_start FROM ({posts.scored_posts_sql()}) WHERE posted_at IS NOT NULL"
    tokens = words.tokens_of_sql("SELECT * FROM s", "post_id, topic, week_start, label")
    counts = f"SELECT post_id, topic, week_start, label, unnest(tokens) AS token, 1 AS n FROM ({tokens})"
    lemmas = words.lemma_sql(counts, "c.post_id, c.topic, c.week_start, c.label")
    g2 = words.log_likelihood_ratio_sql("c12", "c1", "c2", "nw")
    return f"""
WITH s AS ({scored}),
l AS MATERIALIZED (SELECT DISTINCT post_id, topic, week_start, label, lemma FROM ({lemmas})),
t AS (
  SELECT a.topic, a.week_start, count(*) FILTER (WHERE b.week_start = a.week_start) AS now, count(*) FILTER (WHERE b.week_start < a.week_start) AS past
  FROM (SELECT DISTINCT topic, week_start FROM s) a JOIN s b ON a.topic IS NOT DISTINCT FROM b.topic GROUP BY ALL
),
w AS (
  SELECT topic, week_start, lemma, count(*) AS posts,
    count(*) FILTER (WHERE label = 'Positive') AS n_positive, count(*) FILTER (WHERE label = 'Negative') AS n_negative
  FROM l GROUP BY ALL
),
b AS (
  SELECT w.*, coalesce((SELECT sum(o.posts) FROM w o WHERE o.topic IS NOT DISTINCT FROM w.topic AND o.lemma = w.lemma AND o.week_start < w.week_start), 0) AS before
  FROM w
),
g AS (
  SELECT *, round(CASE WHEN nw = c1 OR nw = c2 THEN 0.0 ELSE {g2} END, 3) AS g2 FROM (
    SELECT b.*, b.posts::DOUBLE AS c12, t.now::DOUBLE AS c1, (b.posts + b.before)::DOUBLE AS c2, (t.now + t.past)::DOUBLE AS nw
    FROM b JOIN t ON b.topic IS NOT DISTINCT FROM t.topic AND b.week_start = t.week_start
    WHERE t.past > 0 AND b.posts * t.past > b.before * t.now
  )
)
SELECT topic, week_start, CAST(rank AS INTEGER) AS rank, lemma, CAST(posts AS BIGINT) AS posts, CAST(before AS BIGINT) AS before,
  CAST(n_positive AS BIGINT) AS n_positive, CAST(n_negative AS BIGINT) AS n_negative, g2
FROM (SELECT *, row_number() OVER (PARTITION BY topic, week_start ORDER BY g2 DESC, lemma) AS rank FROM g) WHERE rank <= 10
"""


# Reference SQL (DuckDB) for rising words.
EMERGING_WORDS_SQL = _emerging_sql()
