"""Current posts: the newest version of each post, scored and summarised.

Posts can be delivered more than once (exact copies, redeliveries, edits).
The *current* version of a post is its row with the latest
``received_at``; every topic, time, author and stream report reads the
current versions, each post counted once and scored on its own body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmood.functions.numbers import ratio
from textmood.functions.text import clean_text
from textmood.operators.sentiment import Lexicon, add_scores
from textmood.sources.tables import POSTS_COLUMNS

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def _version_order() -> list[Column]:
    rest = ["body", "dataset_id", "topic", "author", "lang", "posted_at", "retweet_of"]
    return [F.col("received_at").desc()] + [F.col(c).asc_nulls_last() for c in rest]


def latest_post_versions(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: its row with the greatest ``received_at``.

    Ties on ``received_at`` go to the smallest body, then dataset_id,
    topic, author, lang, posted_at, retweet_of (nulls last). The result
    does not depend on input order, so loading rows in any number of
    batches and merging gives the same table (see ``merge_post_versions``).
    ``row_number() = 1`` is planned as a window group limit that keeps one
    row per post on each side of the shuffle.
    """
    w = Window.partitionBy("post_id").orderBy(*_version_order())
    return (
        posts.select(*POSTS_COLUMNS)
        .withColumn("_v", F.row_number().over(w))
        .where(F.col("_v") == 1)
        .drop("_v")
    )


def merge_post_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` rows into a current-versions table.

    Newer ``received_at`` replaces the stored version; merging the same rows
    again changes nothing.
    """
    return latest_post_versions(current.select(*POSTS_COLUMNS).unionByName(incoming.select(*POSTS_COLUMNS)))


def valid_posts(rows: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows whose body is non-null, non-empty and not their batch's header."""
    headers = datasets.select("dataset_id", F.col("header").alias("_header"))
    body = F.col("body")
    return (
        rows.where(body.isNotNull() & (body != ""))
        .join(headers, "dataset_id", "left")
        .where(F.col("_header").isNull() | (body != F.col("_header")))
        .drop("_header")
    )


def score_posts(rows: DataFrame, lexicon: Lexicon, keep_heads: bool = False) -> DataFrame:
    """Clean and score each post body on its own."""
    cleaned = rows.withColumn("cleaned_text", clean_text(F.col("body")))
    return add_scores(cleaned, "cleaned_text", lexicon, keep_heads=keep_heads)


SCORED_POST_COLUMNS = [
    "post_id",
    "dataset_id",
    "topic",
    "posted_at",
    "received_at",
    "polarity",
    "subjectivity",
    "label",
]


def scored_current_posts(posts: DataFrame, datasets: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Current, valid posts with their scores (all posts columns kept)."""
    return score_posts(valid_posts(latest_post_versions(posts), datasets), lexicon)


def _label_counts() -> list[Column]:
    label = F.col("label")
    return [
        F.count_if(label == "Positive").alias("n_positive"),
        F.count_if(label == "Neutral").alias("n_neutral"),
        F.count_if(label == "Negative").alias("n_negative"),
    ]


def topic_sentiment(scored_posts: DataFrame) -> DataFrame:
    """Per topic as stored: post and label counts, mean scores."""
    return scored_posts.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_posts"),
        *_label_counts(),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
    )


def daily_sentiment_trend(scored_posts: DataFrame) -> DataFrame:
    """Per (UTC posting day, label): posts and mean scores."""
    return scored_posts.groupBy(utc_date(F.col("posted_at")).alias("day"), "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
    )


def author_sentiment_profile(scored_posts: DataFrame) -> DataFrame:
    """Per author (exact, non-null): post and label counts, mean polarity, span."""
    label = F.col("label")
    return (
        scored_posts.where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(label == "Positive").alias("n_positive"),
            F.count_if(label == "Negative").alias("n_negative"),
            F.avg("polarity").alias("avg_polarity"),
            F.min("posted_at").alias("first_posted"),
            F.max("posted_at").alias("last_posted"),
        )
    )


def language_sentiment(scored_posts: DataFrame) -> DataFrame:
    """Per source language tag: label counts and the share of posts with no lexicon head."""
    return scored_posts.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        *_label_counts(),
        ratio(F.count_if(F.col("n_heads") == 0), F.count(F.lit(1))).alias("no_head_share"),
    )


def repost_amplification(scored_posts: DataFrame) -> DataFrame:
    """Per original post: its reposts, how many merely repeat its text, and the reposts' labels.

    A repost is a copy if its body, without a leading ``RT @handle: ``, is a
    non-empty beginning of the original's body. Reposts are first counted per
    original and body, so a post that was repeated a million times meets its
    original as a few rows.
    """
    own_words = F.regexp_replace("body", r"\ART @[A-Za-z0-9_]+: ", "")
    bodies = (
        scored_posts.where(F.col("retweet_of").isNotNull())
        .groupBy(F.col("retweet_of").alias("original_id"), own_words.alias("words"))
        .agg(F.count(F.lit(1)).alias("reposts"), *_label_counts())
    )
    originals = scored_posts.select(F.col("post_id").alias("original_id"), F.col("label").alias("original_label"), "body")
    copied = (F.col("words") != "") & F.startswith("body", "words")
    return (
        bodies.join(originals, "original_id", "left")
        .groupBy("original_id")
        .agg(
            F.first("original_label").alias("original_label"),
            F.sum("reposts").alias("reposts"),
            F.sum(F.when(copied, F.col("reposts")).otherwise(0)).alias("copies"),
            *[F.sum(name).alias(name) for name in ("n_positive", "n_neutral", "n_negative")],
        )
    )


def author_topic_matrix(scored_posts: DataFrame) -> DataFrame:
    """Per (author, topic), both as stored: posts, mean polarity and the author's share of the topic's posts.

    Posts without an author count towards the topic only.
    """
    pairs = scored_posts.groupBy("author", "topic").agg(F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("avg_polarity"))
    topics = pairs.groupBy("topic").agg(F.sum("posts").alias("_all"))
    named = pairs.where(F.col("author").isNotNull()).join(topics, "topic")
    return named.select("author", "topic", "posts", "avg_polarity", (F.col("posts") / F.col("_all")).alias("topic_share"))


def agreement_by_week(judged: DataFrame, since: Column) -> DataFrame:
    """Per span of seven days from ``since``: posts, and how many have ``predicted`` equal to ``target``."""
    week = F.floor((F.unix_micros("posted_at") - F.unix_micros(since)) / F.lit(7 * MICROS_PER_DAY))
    counted = judged.groupBy(week.alias("week")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("predicted") == F.col("target")).alias("agreeing")
    )
    start = F.date_add(utc_date(since), (F.col("week") * 7).cast("int"))
    return counted.select(start.alias("week_start"), "posts", "agreeing", (F.col("agreeing") / F.col("posts")).alias("agreement"))


def approx_distinct_authors(current_posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: exact post count and a HyperLogLog++ distinct-author estimate.

    ``rsd`` is the relative standard deviation of the estimate; memory per
    group is fixed by it, whatever the number of authors.
    """
    return (
        current_posts.where(F.col("author").isNotNull())
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.approx_count_distinct("author", rsd).alias("authors"),
        )
    )


def approx_polarity_quantiles(scored_posts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per topic: median and 90th percentile polarity from a quantile sketch.

    The rank error is at most ``posts / accuracy``, and each estimate is a
    polarity value that occurs in the topic.
    """
    q = F.percentile_approx("polarity", [0.5, 0.9], accuracy)
    return (
        scored_posts.groupBy("topic")
        .agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
        .select("topic", "posts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def sample_posts(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Seeded Bernoulli sample by ``post_id``: the same on every run and partitioning."""
    buckets = 1_000_000_000
    h = F.pmod(F.xxhash64(F.col("post_id"), F.lit(seed)), F.lit(buckets))
    return rows.where(h < F.lit(fraction * buckets))


def sampled_sentiment_shares(scored_sample: DataFrame) -> DataFrame:
    """Per (topic, label) of a sample: count and share of the topic's sample."""
    counts = scored_sample.groupBy("topic", "label").agg(F.count(F.lit(1)).alias("sampled"))
    total = F.sum("sampled").over(Window.partitionBy("topic"))
    return counts.select("topic", "label", "sampled", (F.col("sampled") / total).alias("share"))


def negative_spike_alerts(scored_posts: DataFrame, min_posts: int = 20, factor: int = 2) -> DataFrame:
    """Topic-days whose negative share is at least ``factor`` x the topic's share.

    Shares are compared by integer cross-multiplication, so borderline
    days are decided exactly.
    """
    daily = scored_posts.groupBy("topic", utc_date(F.col("posted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("label") == "Negative").alias("negatives"),
    )
    per_topic = Window.partitionBy("topic")
    t_posts = F.sum("posts").over(per_topic)
    t_neg = F.sum("negatives").over(per_topic)
    withtot = daily.withColumn("_tp", t_posts).withColumn("_tn", t_neg)
    spike = (F.col("negatives") * F.col("_tp")) >= (F.lit(factor) * F.col("_tn") * F.col("posts"))
    return withtot.where((F.col("posts") >= min_posts) & (F.col("_tn") > 0) & spike).select(
        "topic",
        "day",
        "posts",
        "negatives",
        (F.col("negatives") / F.col("posts")).alias("day_share"),
        (F.col("_tn") / F.col("_tp")).alias("overall_share"),
    )


def late_arrival_report(posts: DataFrame, late_after_seconds: int = 7200) -> DataFrame:
    """Per UTC posting day: rows, rows arriving late and the largest delay."""
    delay = F.unix_micros("received_at") - F.unix_micros("posted_at")
    return (
        posts.select(utc_date(F.col("posted_at")).alias("day"), delay.alias("_d"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_d") > F.lit(late_after_seconds * 1_000_000)).alias("late_rows"),
            F.max("_d").alias("_max"),
        )
        .select("day", "rows", "late_rows", F.floor(F.col("_max") / F.lit(1e6)).cast("bigint").alias("max_delay_seconds"))
    )


# Reference SQL (DuckDB) for the current-post reports, used to test them.
LATEST_POST_VERSIONS_SQL = """
SELECT post_id, dataset_id, body, author, topic, lang, posted_at, received_at, retweet_of
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY post_id
    ORDER BY received_at DESC, body ASC NULLS LAST, dataset_id ASC NULLS LAST, topic ASC NULLS LAST,
             author ASC NULLS LAST, lang ASC NULLS LAST, posted_at ASC NULLS LAST, retweet_of ASC NULLS LAST
  ) AS v
  FROM posts
) WHERE v = 1
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(posted_at) > 7200000000) AS BIGINT) AS late_rows,
       CAST(floor(max(epoch_us(received_at) - epoch_us(posted_at)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM posts
GROUP BY 1
"""


def scored_posts_sql() -> str:
    from textmood.functions.text import clean_text_sql
    from textmood.operators.sentiment import scores_sql

    current = f"""
  SELECT c.*, {clean_text_sql('c.body')} AS cleaned_text
  FROM ({LATEST_POST_VERSIONS_SQL}) c LEFT JOIN datasets d ON c.dataset_id = d.dataset_id
  WHERE c.body IS NOT NULL AND c.body <> '' AND (d.header IS NULL OR c.body <> d.header)"""
    return scores_sql(current, ["post_id"])


def _over_scored_posts(body: str) -> str:
    return f"WITH scored AS ({scored_posts_sql()}) {body}"


TOPIC_SENTIMENT_SQL = _over_scored_posts("""
SELECT topic, CAST(count(*) AS BIGINT) AS n_posts,
  CAST(count(*) FILTER (WHERE label = 'Positive') AS BIGINT) AS n_positive,
  CAST(count(*) FILTER (WHERE label = 'Neutral') AS BIGINT) AS n_neutral,
  CAST(count(*) FILTER (WHERE label = 'Negative') AS BIGINT) AS n_negative,
  avg(polarity) AS avg_polarity, avg(subjectivity) AS avg_subjectivity
FROM scored GROUP BY topic
""")

DAILY_SENTIMENT_TREND_SQL = _over_scored_posts("""
SELECT CAST(timezone('UTC', posted_at) AS DATE) AS day, label, CAST(count(*) AS BIGINT) AS n,
  avg(polarity) AS avg_polarity, avg(subjectivity) AS avg_subjectivity
FROM scored GROUP BY 1, 2
""")

AUTHOR_SENTIMENT_PROFILE_SQL = _over_scored_posts("""
SELECT author, CAST(count(*) AS BIGINT) AS posts,
  CAST(count(*) FILTER (WHERE label = 'Positive') AS BIGINT) AS n_positive,
  CAST(count(*) FILTER (WHERE label = 'Negative') AS BIGINT) AS n_negative,
  avg(polarity) AS avg_polarity, min(posted_at) AS first_posted, max(posted_at) AS last_posted
FROM scored WHERE author IS NOT NULL GROUP BY author
""")

LANGUAGE_SENTIMENT_SQL = _over_scored_posts("""
SELECT lang, CAST(count(*) AS BIGINT) AS posts,
  CAST(count(*) FILTER (WHERE label = 'Positive') AS BIGINT) AS n_positive,
  CAST(count(*) FILTER (WHERE label = 'Neutral') AS BIGINT) AS n_neutral,
  CAST(count(*) FILTER (WHERE label = 'Negative') AS BIGINT) AS n_negative,
  count(*) FILTER (WHERE n_heads = 0) / count(*) AS no_head_share
FROM scored GROUP BY lang
""")

NEGATIVE_SPIKE_ALERTS_SQL = _over_scored_posts("""
SELECT topic, day, posts, negatives, negatives / posts AS day_share, tn / tp AS overall_share
FROM (
  SELECT *, sum(posts) OVER (PARTITION BY topic) AS tp, sum(negatives) OVER (PARTITION BY topic) AS tn
  FROM (
    SELECT topic, CAST(timezone('UTC', posted_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS posts,
      CAST(count(*) FILTER (WHERE label = 'Negative') AS BIGINT) AS negatives
    FROM scored GROUP BY 1, 2
  )
)
WHERE posts >= 20 AND tn > 0 AND negatives * tp >= 2 * tn * posts
""")

SCORED_POSTS_UPSERT_SQL = _over_scored_posts("""
SELECT post_id, dataset_id, topic, posted_at, received_at, polarity, subjectivity, label FROM scored
""")
