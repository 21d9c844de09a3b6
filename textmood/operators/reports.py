"""Label counts, shares and score summaries of scored corpus rows.

Each report aggregates once per batch with map-side partial aggregation;
the per-batch results are a handful of rows, so reshaping them (label
rows, ranks) happens on arrays inside one row, not with joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmood.functions.numbers import percent_text, ratio

LABELS = ("Positive", "Neutral", "Negative")


def label_totals(scored: DataFrame) -> DataFrame:
    """Per batch: ``total, positive, neutral, negative`` corpus row counts."""
    label = F.col("label")
    return scored.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(label == "Positive").alias("positive"),
        F.count_if(label == "Neutral").alias("neutral"),
        F.count_if(label == "Negative").alias("negative"),
    )


def _label_rows(totals: DataFrame) -> DataFrame:
    """Explode per-batch totals to one row per label, ranked by (n desc, label)."""
    entries = F.array(
        *[
            F.struct((-F.col(c)).alias("neg_n"), F.lit(lab).alias("label"), F.col(c).alias("n"))
            for lab, c in zip(LABELS, ("positive", "neutral", "negative"))
        ]
    )
    return totals.select(
        "dataset_id", "total", F.posexplode(F.array_sort(entries)).alias("pos", "e")
    ).select(
        "dataset_id",
        "total",
        F.col("e.label").alias("label"),
        F.col("e.n").alias("n"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def sentiment_counts(scored: DataFrame) -> DataFrame:
    """Rows per label for each batch with a corpus, all three labels, ranked."""
    return _label_rows(label_totals(scored)).select("dataset_id", "label", "n", "rank")


def sentiment_distribution(scored: DataFrame) -> DataFrame:
    """Each label's share of its batch, as a fraction and a one-decimal percent."""
    return _label_rows(label_totals(scored)).select(
        "dataset_id",
        "label",
        "n",
        ratio(F.col("n"), F.col("total")).alias("share"),
        percent_text("n", "total", 1).alias("share_text"),
    )


def sentiment_shares(scored: DataFrame, datasets: DataFrame) -> DataFrame:
    """Positive and negative share of all corpus rows, one row per batch."""
    totals = datasets.select("dataset_id").join(label_totals(scored), "dataset_id", "left")
    zero = F.lit(0).cast("bigint")
    totals = totals.select(
        "dataset_id",
        F.coalesce("total", zero).alias("total"),
        F.coalesce("positive", zero).alias("positive"),
        F.coalesce("negative", zero).alias("negative"),
    )
    return totals.select(
        "dataset_id",
        "total",
        "positive",
        "negative",
        (ratio(F.col("positive"), F.col("total")) * 100).alias("positive_pct"),
        (ratio(F.col("negative"), F.col("total")) * 100).alias("negative_pct"),
        percent_text("positive", "total", 1).alias("positive_share"),
        percent_text("negative", "total", 1).alias("negative_share"),
    )


def texts_by_label(scored: DataFrame, label: str = "Negative") -> DataFrame:
    """Cleaned texts of one label (exact match)."""
    return scored.where(F.col("label") == F.lit(label)).select("dataset_id", "doc_id", "cleaned_text")


def score_points(scored: DataFrame) -> DataFrame:
    """Distinct (polarity, subjectivity) pairs per batch with their counts."""
    return scored.groupBy("dataset_id", "polarity", "subjectivity").agg(
        F.count(F.lit(1)).alias("n")
    )


def score_point_bins(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Counts on a bounded grid: ``bins`` cells per unit of score.

    ``polarity_bin = floor(polarity * bins)`` with 1 put in the top bin,
    so polarity bins run ``-bins .. bins-1`` and subjectivity bins
    ``0 .. bins-1``. The output has at most ``2 * bins * bins`` rows per
    batch whatever its size.
    """
    top = F.lit(bins - 1)
    pbin = F.least(F.floor(F.col("polarity") * bins), top).cast("int")
    sbin = F.least(F.floor(F.col("subjectivity") * bins), top).cast("int")
    return (
        scored.select("dataset_id", pbin.alias("polarity_bin"), sbin.alias("subjectivity_bin"))
        .groupBy("dataset_id", "polarity_bin", "subjectivity_bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def lexicon_hits(scored_with_heads: DataFrame) -> DataFrame:
    """Per (batch, lexicon word): head occurrences, negated ones, rows with it.

    Needs the ``heads`` column of ``add_scores(..., keep_heads=True)``.
    Each row contributes one record per head plus one per distinct head
    word, so a single explode and a single aggregation give all counts.
    """
    heads = F.col("heads")
    per_head = F.transform(
        heads,
        lambda h: F.struct(
            h["word"].alias("word"),
            h["kind"].alias("kind"),
            F.lit(1).alias("heads"),
            h["negated"].cast("int").alias("negated"),
            F.lit(0).alias("docs"),
        ),
    )
    per_doc = F.transform(
        F.array_distinct(F.transform(heads, lambda h: F.struct(h["word"].alias("w"), h["kind"].alias("k")))),
        lambda d: F.struct(
            d["w"].alias("word"),
            d["k"].alias("kind"),
            F.lit(0).alias("heads"),
            F.lit(0).alias("negated"),
            F.lit(1).alias("docs"),
        ),
    )
    return (
        scored_with_heads.select("dataset_id", F.explode(F.concat(per_head, per_doc)).alias("h"))
        .groupBy("dataset_id", F.col("h.word").alias("word"))
        .agg(
            F.max("h.kind").alias("kind"),
            F.sum("h.heads").cast("bigint").alias("heads"),
            F.sum("h.negated").cast("bigint").alias("negated"),
            F.sum("h.docs").cast("bigint").alias("docs"),
        )
    )


def run_summary(scored: DataFrame, datasets: DataFrame, vocabulary_sizes: DataFrame) -> DataFrame:
    """One typed summary row per batch.

    ``vocabulary_sizes`` has ``dataset_id, trained_words`` for batches that
    trained a model; other batches report 0 trained words.
    """
    shares = sentiment_shares(scored, datasets)
    return shares.join(vocabulary_sizes, "dataset_id", "left").select(
        "dataset_id",
        F.col("total").alias("total_rows"),
        "positive_pct",
        "negative_pct",
        "positive_share",
        "negative_share",
        F.coalesce(F.col("trained_words"), F.lit(0)).cast("bigint").alias("trained_words"),
    )


def reupload_sentiment_drift(shares: DataFrame, datasets: DataFrame) -> DataFrame:
    """Each batch's label shares next to the previous upload of the same name.

    Uploads that reuse a name are ordered by ``uploaded_at`` (then id); the
    change columns are this batch's share minus the previous one, null for
    a first upload or when either batch has no corpus rows. ``shares`` is
    the output of ``sentiment_shares``.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("name").orderBy("uploaded_at", "dataset_id")
    pos = ratio(F.col("positive"), F.col("total"))
    neg = ratio(F.col("negative"), F.col("total"))
    rows = datasets.select("dataset_id", "name", "uploaded_at").join(shares, "dataset_id", "left").select(
        "dataset_id", "name", "uploaded_at", "total", pos.alias("positive_share"), neg.alias("negative_share")
    )
    return rows.select(
        "dataset_id",
        "name",
        "uploaded_at",
        "total",
        "positive_share",
        "negative_share",
        F.lag("dataset_id").over(w).alias("previous_dataset_id"),
        (F.col("positive_share") - F.lag("positive_share").over(w)).alias("positive_change"),
        (F.col("negative_share") - F.lag("negative_share").over(w)).alias("negative_change"),
    )


# Reference SQL (DuckDB) for label reports, over the scored corpus SQL.
def _over_scored(body: str) -> str:
    from textmood.operators.sentiment import SCORE_SENTIMENT_SQL

    return f"WITH scored AS ({SCORE_SENTIMENT_SQL}) {body}"


SENTIMENT_COUNTS_SQL = _over_scored("""
SELECT dataset_id, label, n, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, label) AS INTEGER) AS rank
FROM (
  SELECT s.dataset_id, l.label, CAST(count(x.label) AS BIGINT) AS n
  FROM (SELECT DISTINCT dataset_id FROM scored) s
  CROSS JOIN (VALUES ('Positive'), ('Neutral'), ('Negative')) l(label)
  LEFT JOIN scored x ON x.dataset_id = s.dataset_id AND x.label = l.label
  GROUP BY s.dataset_id, l.label
)
""")

SCORE_POINTS_SQL = _over_scored("""
SELECT dataset_id, polarity, subjectivity, CAST(count(*) AS BIGINT) AS n FROM scored GROUP BY 1, 2, 3
""")

SCORE_POINT_BINS_SQL = _over_scored("""
SELECT dataset_id,
  CAST(least(floor(polarity * 10), 9) AS INTEGER) AS polarity_bin,
  CAST(least(floor(subjectivity * 10), 9) AS INTEGER) AS subjectivity_bin,
  CAST(count(*) AS BIGINT) AS n
FROM scored GROUP BY 1, 2, 3
""")

TEXTS_BY_LABEL_SQL = _over_scored("SELECT dataset_id, doc_id, cleaned_text FROM scored WHERE label = 'Negative'")


def _percent_sql(part: str, total: str, decimals: int) -> str:
    scale, unit = 10 ** (decimals + 2), 10**decimals
    q = f"(({part}) * {scale} // ({total}))"
    r = f"(({part}) * {scale} - {q} * ({total}))"
    rounded = f"({q} + CASE WHEN 2 * {r} > ({total}) OR (2 * {r} = ({total}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (
        f"CASE WHEN ({total}) > 0 THEN CAST({rounded} // {unit} AS VARCHAR) || '.' || "
        f"lpad(CAST({rounded} % {unit} AS VARCHAR), {decimals}, '0') || '%' END"
    )


SENTIMENT_SHARES_SQL = _over_scored(f"""
SELECT dataset_id, total, positive, negative,
  CASE WHEN total > 0 THEN 100.0 * positive / total END AS positive_pct,
  CASE WHEN total > 0 THEN 100.0 * negative / total END AS negative_pct,
  {_percent_sql('positive', 'total', 1)} AS positive_share,
  {_percent_sql('negative', 'total', 1)} AS negative_share
FROM (
  SELECT d.dataset_id, CAST(count(s.text) AS BIGINT) AS total,
    CAST(count(*) FILTER (WHERE s.label = 'Positive') AS BIGINT) AS positive,
    CAST(count(*) FILTER (WHERE s.label = 'Negative') AS BIGINT) AS negative
  FROM datasets d LEFT JOIN scored s ON s.dataset_id = d.dataset_id
  GROUP BY d.dataset_id
)
""")

SENTIMENT_DISTRIBUTION_SQL = _over_scored(f"""
SELECT dataset_id, label, n, n / total AS share, {_percent_sql('n', 'total', 1)} AS share_text
FROM (
  SELECT s.dataset_id, l.label, CAST(count(x.label) AS BIGINT) AS n,
    CAST(sum(count(x.label)) OVER (PARTITION BY s.dataset_id) AS BIGINT) AS total
  FROM (SELECT DISTINCT dataset_id FROM scored) s
  CROSS JOIN (VALUES ('Positive'), ('Neutral'), ('Negative')) l(label)
  LEFT JOIN scored x ON x.dataset_id = s.dataset_id AND x.label = l.label
  GROUP BY s.dataset_id, l.label
)
""")

SENTIMENT_BATCH_JOB_SQL = _over_scored("""
SELECT dataset_id, CAST(count(*) AS BIGINT) AS total,
  CAST(count(*) FILTER (WHERE label = 'Positive') AS BIGINT) AS positive,
  CAST(count(*) FILTER (WHERE label = 'Neutral') AS BIGINT) AS neutral,
  CAST(count(*) FILTER (WHERE label = 'Negative') AS BIGINT) AS negative
FROM scored GROUP BY dataset_id
""")

def _heads_sql() -> str:
    from textmood.functions.text import WS, clean_text_sql

    corpus = f"""
  SELECT dataset_id, text, {clean_text_sql('text')} AS cleaned_text FROM (
    SELECT p.dataset_id, p.body AS text
    FROM posts p JOIN datasets d ON p.dataset_id = d.dataset_id
    WHERE p.body IS NOT NULL AND p.body <> '' AND p.body <> d.header
    GROUP BY p.dataset_id, p.body
  )"""
    return f"""
  WITH toks AS (
    SELECT dataset_id, text, unnest(t) AS word, generate_subscripts(t, 1) AS pos
    FROM (SELECT dataset_id, text, regexp_extract_all(lower(cleaned_text), '[^{WS}]+') AS t FROM ({corpus}))
  ),
  hits AS (SELECT t.*, l.kind FROM toks t JOIN lexicon l ON t.word = l.word),
  ctx AS (
    SELECT *,
      CASE WHEN lag(pos) OVER w = pos - 1 THEN lag(kind) OVER w END AS pk,
      CASE WHEN lag(pos) OVER w = pos - 1 AND lag(pos, 2) OVER w = pos - 2 THEN lag(kind, 2) OVER w END AS ppk,
      CASE WHEN lead(pos) OVER w = pos + 1 THEN lead(kind) OVER w END AS nk
    FROM hits WINDOW w AS (PARTITION BY dataset_id, text ORDER BY pos)
  )
  SELECT dataset_id, text, word, kind,
    coalesce(pk = 'negator', false) OR (coalesce(pk = 'modifier', false) AND coalesce(ppk = 'negator', false)) AS negated
  FROM ctx
  WHERE kind = 'word' OR (kind = 'modifier' AND NOT coalesce(nk IN ('word', 'modifier'), false))"""


LEXICON_HITS_SQL = f"""
SELECT dataset_id, word, any_value(kind) AS kind, CAST(count(*) AS BIGINT) AS heads,
  CAST(count(*) FILTER (WHERE negated) AS BIGINT) AS negated, CAST(count(DISTINCT text) AS BIGINT) AS docs
FROM ({_heads_sql()}) GROUP BY dataset_id, word
"""

REUPLOAD_SENTIMENT_DRIFT_SQL = f"""
WITH sh AS ({SENTIMENT_SHARES_SQL}),
r AS (
  SELECT d.dataset_id, d.name, d.uploaded_at, sh.total,
    CASE WHEN sh.total > 0 THEN sh.positive / sh.total END AS positive_share,
    CASE WHEN sh.total > 0 THEN sh.negative / sh.total END AS negative_share
  FROM datasets d LEFT JOIN sh ON sh.dataset_id = d.dataset_id
)
SELECT dataset_id, name, uploaded_at, total, positive_share, negative_share,
  lag(dataset_id) OVER w AS previous_dataset_id,
  positive_share - lag(positive_share) OVER w AS positive_change,
  negative_share - lag(negative_share) OVER w AS negative_change
FROM r WINDOW w AS (PARTITION BY name ORDER BY uploaded_at, dataset_id)
"""
