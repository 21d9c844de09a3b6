"""Training rows, the seeded split and TF-IDF features.

Term frequencies are computed inside each row (sort the terms, then
run-length count them), so a row's terms are exploded once as distinct
(term, count) pairs and no shuffle is keyed by the long row text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmood.functions.arrays import let
from textmood.functions.lookup import is_within
from textmood.functions.text import terms
from textmood.operators.words import top_k

SEED = "26105111"
TEST_FRACTION = 0.05
MIN_TRAIN_ROWS = 200
MAX_TERMS = 500_000
# Terms of all batches' vocabularies together that are sent to every task, at about 165 bytes each.
MAX_BROADCAST_TERMS = 2_000_000
# Characters by which tied terms are told apart before the few with the same beginning are ranked.
TIE_PREFIX = 6


ROW_KEY = ["dataset_id", "_k1", "_k2"]


def with_row_key(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``_k1, _k2``: a 128-bit key of ``text_col`` within its batch.

    Exploded per-term rows are shuffled and grouped by this key instead of
    the text itself, so a long text is not copied once per distinct term.
    Two independent 64-bit hashes make a collision between two texts of
    one batch negligible even for billions of rows.
    """
    return df.withColumn("_k1", F.xxhash64(F.col(text_col))).withColumn(
        "_k2", F.xxhash64(F.lit("textmood"), F.col(text_col))
    )


def training_set(scored: DataFrame) -> DataFrame:
    """Non-neutral scored rows with a binary target from their polarity.

    ``source_text`` is the corpus text (row identity within a batch),
    ``text`` the cleaned text the model reads, ``target`` 1 when the
    polarity is above 0, else 0.
    """
    return scored.where(F.col("polarity") != 0).select(
        "dataset_id",
        F.col("text").alias("source_text"),
        F.col("cleaned_text").alias("text"),
        (F.col("polarity") > 0).cast("int").alias("target"),
    )


def training_gate(training: DataFrame, datasets: DataFrame, min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Per batch: non-neutral row count and whether it exceeds ``min_rows``."""
    counts = training.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("non_neutral"))
    return (
        datasets.select("dataset_id")
        .join(counts, "dataset_id", "left")
        .select("dataset_id", F.coalesce("non_neutral", F.lit(0)).cast("bigint").alias("non_neutral"))
        .withColumn("passes", F.col("non_neutral") > F.lit(min_rows))
    )


def passing(gate: DataFrame) -> DataFrame:
    """Batch ids that pass the training gate."""
    return gate.where("passes").select("dataset_id")


def text_hash(text: Column, seed: str = SEED) -> Column:
    """First 8 hex digits of the MD5 of ``seed:text``, as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_column(text_col: str = "text", seed: str = SEED, test_fraction: float = TEST_FRACTION):
    """``'test'`` or ``'train'`` from the MD5 of ``seed:text``.

    A row is a test row when the first 8 hex digits of the digest, as an
    unsigned integer, are below ``test_fraction * 2^32``. The rule looks at
    the text only, so it does not depend on row order or partitioning, and
    equal texts land on the same side.
    """
    return F.when(text_hash(F.col(text_col), seed) < F.lit(test_fraction * 2**32), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(
    training: DataFrame, gate: DataFrame | None = None, seed: str = SEED, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Training rows with a ``split`` column; only passing batches when ``gate`` is given."""
    # One id per batch is sent to every task, so no text is shuffled for this.
    rows = training if gate is None else training.join(F.broadcast(passing(gate)), "dataset_id", "left_semi")
    return rows.withColumn("split", split_column("text", seed, test_fraction))


def term_counts(text: Column) -> Column:
    """The distinct terms of a text with their counts, sorted by term.

    Terms are lower-cased runs of 2+ letters, numbers or ``_`` (stopwords
    kept). Counting sorts the terms and measures each run of equal terms,
    O(n log n) per row.
    """

    def count_runs(s: Column) -> Column:
        n = F.size(s)
        idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        starts = F.filter(idx, lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)))
        return let(
            starts,
            lambda st: F.transform(
                st,
                lambda b, j: F.struct(
                    F.get(s, b).alias("term"),
                    (F.coalesce(F.get(st, j + 1), n) - b).cast("int").alias("tf"),
                ),
            ),
        )

    return let(F.sort_array(terms(text)), count_runs)


def add_term_counts(df: DataFrame, text_col: str = "text", out: str = "tf") -> DataFrame:
    """Add ``out``: ``term_counts`` of ``text_col``."""
    return df.withColumn(out, term_counts(F.col(text_col)))


def term_stats(rows_with_tf: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, term): ``n`` occurrences and ``df`` rows containing it."""
    return (
        rows_with_tf.select(*keys, F.explode("tf").alias("e"))
        .groupBy(*keys, F.col("e.term").alias("term"))
        .agg(F.sum("e.tf").cast("bigint").alias("n"), F.count(F.lit(1)).alias("df"))
    )


def _idf(df_col: str, n_col: str):
    return F.log((F.lit(1.0) + F.col(n_col)) / (F.lit(1.0) + F.col(df_col))) + F.lit(1.0)


def cap_terms(stats: DataFrame, max_terms: int, keys: list[str] | None = None) -> DataFrame:
    """Keep the ``max_terms`` terms of each batch with the highest ``n``, ties by term.

    Exact, without ranking a whole vocabulary in one task: a histogram of
    ``n`` per batch (one row per distinct count) gives the cutoff count
    ``n*`` of the last kept term. Terms above it are kept as they are; the
    terms tied at ``n*`` fill the remaining places, see ``_first_ties``.
    Batches with at most ``max_terms`` terms keep all of them. ``keys`` name a
    batch, ``dataset_id`` by default.
    """
    keys = keys or ["dataset_id"]
    hist = stats.groupBy(*keys, "n").agg(F.count(F.lit(1)).alias("c"))
    cut = _cut(hist, keys, F.col("n").desc(), F.lit(max_terms)).select(*keys, F.col("n").alias("n_cut"), "room")
    tagged = stats.join(cut, keys, "left")
    clear = tagged.where(F.col("n_cut").isNull() | (F.col("n") > F.col("n_cut")))
    ties = tagged.where(F.col("n") == F.col("n_cut")).drop("n_cut")
    return clear.drop("n_cut", "room").unionByName(_first_ties(ties, keys))


def _cut(hist: DataFrame, keys: list[str], order: Column, room: Column) -> DataFrame:
    """The value of each group at which its running count ``c`` reaches ``room``, and the ``room`` left for that value."""
    running = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = hist.withColumn("upto", F.sum("c").over(running)).withColumn("room", room)
    return reached.where((F.col("upto") >= F.col("room")) & (F.col("upto") - F.col("c") < F.col("room"))).withColumn(
        "room", F.col("room") - (F.col("upto") - F.col("c"))
    )


def _first_ties(ties: DataFrame, keys: list[str], step: int = TIE_PREFIX) -> DataFrame:
    """The first ``room`` terms of each group in code point order.

    A histogram of the terms' beginnings shows where the last place falls.
    Terms before it are in, those behind it are out, and only terms with that
    very beginning are ranked, so a group's ties are never ranked in one task.
    """
    ties = ties.withColumn("_start", F.left("term", F.lit(step)))
    hist = ties.groupBy(*keys, "_start", "room").agg(F.count(F.lit(1)).alias("c"))
    cut = _cut(hist, keys, F.col("_start").asc(), F.col("room")).select(*keys, F.col("_start").alias("_last"), F.col("room").alias("_left"))
    placed = ties.join(cut, keys, "left")
    inside = placed.where(F.col("_last").isNull() | (F.col("_start") < F.col("_last")))
    ranked = placed.where(F.col("_start") == F.col("_last")).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys, "_start").orderBy("term"))
    )
    added = ["_start", "_last", "_left", "room"]
    return inside.drop(*added).unionByName(ranked.where(F.col("_rank") <= F.col("_left")).drop("_rank", *added))


def fit_vocabulary(train_rows: DataFrame, max_terms: int | None = MAX_TERMS) -> DataFrame:
    """Vocabulary with IDF per batch from ``train_rows`` (which carry ``tf``).

    Keeps the ``max_terms`` terms with the highest count, ties by term;
    ``idf = ln((1 + N) / (1 + df)) + 1`` with ``N`` the batch's row count.
    ``max_terms=None`` keeps every term.
    """
    stats = term_stats(train_rows, ["dataset_id"])
    if max_terms is not None:
        stats = cap_terms(stats, max_terms)
    sizes = train_rows.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return stats.join(sizes, "dataset_id").select(
        "dataset_id", "term", "n", "df", _idf("df", "n_rows").alias("idf")
    )


def tfidf_weights(
    rows_with_tf: DataFrame, vocabulary: DataFrame, row_keys: list[str], max_broadcast: int = MAX_BROADCAST_TERMS
) -> DataFrame:
    """L2-normalised TF-IDF weight per (row, vocabulary term present).

    Terms outside the vocabulary are ignored; rows without a vocabulary
    term give no output. Rows are dealt by their key before their terms are
    exploded, so with a vocabulary of at most ``max_broadcast`` terms, which is sent
    to every task, no per-term row is shuffled.
    """
    idf = vocabulary.select("dataset_id", "term", "idf")
    if is_within(idf, max_broadcast):
        rows_with_tf, idf = rows_with_tf.repartition(*row_keys), F.broadcast(idf)
    raw = (
        rows_with_tf.select(*row_keys, F.explode("tf").alias("e"))
        .select(*row_keys, F.col("e.term").alias("term"), F.col("e.tf").alias("tf"))
        .join(idf, ["dataset_id", "term"])
        .withColumn("raw", F.col("tf") * F.col("idf"))
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*row_keys)))
    return raw.select(*row_keys, "term", (F.col("raw") / norm).alias("weight"))


def label_encoding(split_rows: DataFrame) -> DataFrame:
    """Class code per distinct target of a batch's train rows, in sorted order."""
    targets = split_rows.where(F.col("split") == "train").select("dataset_id", "target").distinct()
    w = Window.partitionBy("dataset_id").orderBy("target")
    return targets.select("dataset_id", "target", (F.row_number().over(w) - 1).cast("int").alias("code"))


def text_terms(cleaned_corpus: DataFrame) -> DataFrame:
    """Corpus rows with their row key and term counts ``tf``."""
    rows = with_row_key(cleaned_corpus.select("dataset_id", "doc_id", "text", "cleaned_text"), "text")
    return add_term_counts(rows, "cleaned_text").drop("cleaned_text")


def document_keywords(rows: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest TF-IDF terms of every corpus text, given the ``text_terms`` of the corpus.

    IDF is fitted on all corpus rows of the batch; rows without terms give
    no output. Per-term rows carry only the row key; the text and doc_id
    are joined back to the ``k`` kept terms of each row.
    """
    stats = term_stats(rows, ["dataset_id"]).drop("n")
    sizes = rows.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_rows"))
    vocab = stats.join(sizes, "dataset_id").select("dataset_id", "term", _idf("df", "n_rows").alias("idf"))
    weights = tfidf_weights(rows, vocab, ROW_KEY)
    ranked = top_k(weights, ROW_KEY, [F.col("weight").desc(), F.col("term").asc()], k)
    return ranked.join(rows.select(*ROW_KEY, "doc_id", "text"), ROW_KEY).select(
        "dataset_id", "doc_id", "text", "rank", "term", "weight"
    )


# Reference SQL (DuckDB) for the training rows and the gate.
def _over_scored(body: str) -> str:
    from textmood.operators.sentiment import SCORE_SENTIMENT_SQL

    return f"WITH scored AS ({SCORE_SENTIMENT_SQL}) {body}"


TRAINING_SET_SQL = _over_scored("""
SELECT dataset_id, text AS source_text, cleaned_text AS text, CAST(polarity > 0 AS INTEGER) AS target
FROM scored WHERE polarity <> 0
""")

TRAINING_GATE_SQL = _over_scored("""
SELECT d.dataset_id, CAST(count(s.text) AS BIGINT) AS non_neutral, count(s.text) > 200 AS passes
FROM datasets d LEFT JOIN scored s ON s.dataset_id = d.dataset_id AND s.polarity <> 0
GROUP BY d.dataset_id
""")

TRAIN_TEST_SPLIT_SQL = _over_scored("""
SELECT s.dataset_id, s.text AS source_text,
  CASE WHEN ('0x' || substr(md5('26105111:' || s.cleaned_text), 1, 8))::UBIGINT < 0.05 * 4294967296
       THEN 'test' ELSE 'train' END AS split
FROM scored s
WHERE s.polarity <> 0
""")


def _train_rows_sql(side: str = ">=") -> str:
    from textmood.operators.sentiment import SCORE_SENTIMENT_SQL

    return f"""
  SELECT s.dataset_id, s.text AS source_text, s.cleaned_text AS text, CAST(s.polarity > 0 AS INTEGER) AS target
  FROM ({SCORE_SENTIMENT_SQL}) s
  JOIN (SELECT dataset_id FROM ({SCORE_SENTIMENT_SQL}) WHERE polarity <> 0 GROUP BY dataset_id HAVING count(*) > 200) g
    ON s.dataset_id = g.dataset_id
  WHERE s.polarity <> 0
    AND ('0x' || substr(md5('26105111:' || s.cleaned_text), 1, 8))::UBIGINT {side} 0.05 * 4294967296"""


def _vocabulary_sql(max_terms: int | None = MAX_TERMS) -> str:
    return f"""
  WITH tr AS ({_train_rows_sql()}),
  occ AS (
    SELECT dataset_id, source_text, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM tr
  ),
  stats AS (
    SELECT dataset_id, term, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT source_text) AS BIGINT) AS df
    FROM occ GROUP BY 1, 2
  ),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, term) AS r FROM stats),
  sizes AS (SELECT dataset_id, count(*) AS nrows FROM tr GROUP BY 1)
  SELECT r.dataset_id, r.term, r.n, r.df, ln((1.0 + s.nrows) / (1.0 + r.df)) + 1.0 AS idf
  FROM ranked r JOIN sizes s ON r.dataset_id = s.dataset_id WHERE {'true' if max_terms is None else f'r.r <= {max_terms}'}"""


# Reference SQL (DuckDB) for the vocabulary and the naive Bayes model.
TFIDF_VOCABULARY_SQL = _vocabulary_sql()

def _model_sql(max_terms: int | None) -> str:
    return f"""
WITH tr AS ({_train_rows_sql()}),
vocab AS ({_vocabulary_sql(max_terms)}),
classes AS (
  SELECT dataset_id, target AS class, count(*) AS n_class, count(*) / sum(count(*)) OVER (PARTITION BY dataset_id) AS prior
  FROM tr GROUP BY 1, 2
),
present AS (
  SELECT DISTINCT dataset_id, source_text, target, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term
  FROM tr
),
dfc AS (SELECT dataset_id, target AS class, term, count(*) AS df FROM present GROUP BY 1, 2, 3)
SELECT v.dataset_id, CAST(c.class AS INTEGER) AS class, v.term, CAST(coalesce(d.df, 0) AS BIGINT) AS df,
  CAST(c.n_class AS BIGINT) AS n_class, (coalesce(d.df, 0) + 1.0) / (c.n_class + 2.0) AS theta, c.prior
FROM vocab v JOIN classes c ON v.dataset_id = c.dataset_id
LEFT JOIN dfc d ON d.dataset_id = v.dataset_id AND d.class = c.class AND d.term = v.term
"""


NB_MODEL_SQL = _model_sql(MAX_TERMS)

# The merged incremental model equals the model on all train rows without a term cap.
INCREMENTAL_MODEL_UPDATE_SQL = _model_sql(None)

def _predict_sql(rows_sql: str) -> str:
    return f"""
WITH te AS ({rows_sql}),
model AS ({NB_MODEL_SQL}),
const AS (SELECT dataset_id, class, ln(any_value(prior)) + sum(ln(1.0 - theta)) AS c FROM model GROUP BY 1, 2),
present AS (
  SELECT DISTINCT dataset_id, source_text, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term
  FROM te
),
sums AS (
  SELECT p.dataset_id, p.source_text, m.class, sum(ln(m.theta) - ln(1.0 - m.theta)) AS s
  FROM present p JOIN model m ON p.dataset_id = m.dataset_id AND p.term = m.term
  GROUP BY 1, 2, 3
),
scores AS (
  SELECT te.dataset_id, te.source_text, te.target, c.class, c.c + coalesce(s.s, 0.0) AS score
  FROM te JOIN const c ON te.dataset_id = c.dataset_id
  LEFT JOIN sums s ON s.dataset_id = te.dataset_id AND s.source_text = te.source_text AND s.class = c.class
)
SELECT dataset_id, source_text, CAST(target AS INTEGER) AS actual, CAST(class AS INTEGER) AS predicted
FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id, source_text ORDER BY score DESC, class) AS r FROM scores)
WHERE r = 1
"""


NB_PREDICT_SQL = _predict_sql(_train_rows_sql("<"))


def _probability_sql(rows_sql: str, keys: str) -> str:
    return f"""
WITH te AS ({rows_sql}),
model AS ({NB_MODEL_SQL}),
const AS (SELECT dataset_id, class, ln(any_value(prior)) + sum(ln(1.0 - theta)) AS c FROM model GROUP BY 1, 2),
present AS (
  SELECT DISTINCT {keys}, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM te
),
sums AS (
  SELECT {", ".join("p." + k for k in keys.split(", "))}, m.class, sum(ln(m.theta) - ln(1.0 - m.theta)) AS s
  FROM present p JOIN model m ON p.dataset_id = m.dataset_id AND p.term = m.term
  GROUP BY ALL
),
scores AS (
  SELECT {", ".join("te." + k for k in keys.split(", "))}, c.class, c.c + coalesce(s.s, 0.0) AS score
  FROM te JOIN const c ON te.dataset_id = c.dataset_id
  LEFT JOIN sums s ON {" AND ".join(f"s.{k} = te.{k}" for k in keys.split(", "))} AND s.class = c.class
)
SELECT {keys},
  CAST(min(class) FILTER (WHERE score = top) AS INTEGER) AS predicted,
  sum(CASE WHEN class = 1 THEN exp(score - top) ELSE 0 END) / sum(exp(score - top)) AS p_positive
FROM (SELECT *, max(score) OVER (PARTITION BY {keys}) AS top FROM scores)
GROUP BY {keys}
"""

# Reference SQL (DuckDB) for the evaluation built on the predictions above.

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({NB_PREDICT_SQL}),
g AS (SELECT dataset_id FROM ({TRAINING_GATE_SQL}) WHERE passes),
cells AS (SELECT * FROM (VALUES ('TN', 0, 0), ('FP', 0, 1), ('FN', 1, 0), ('TP', 1, 1)) v(cell, actual, predicted)),
counts AS (
  SELECT g.dataset_id, c.cell, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
    CAST(count(p.source_text) AS BIGINT) AS n
  FROM g CROSS JOIN cells c
  LEFT JOIN p ON p.dataset_id = g.dataset_id AND p.actual = c.actual AND p.predicted = c.predicted
  GROUP BY 1, 2, 3, 4
)
SELECT dataset_id, cell, actual, predicted, n,
  CASE WHEN total > 0 THEN n / total END AS share,
  CASE WHEN total > 0 THEN
    CAST(((n * 10000 // total) + CASE WHEN 2 * (n * 10000 - (n * 10000 // total) * total) > total
      OR (2 * (n * 10000 - (n * 10000 // total) * total) = total AND (n * 10000 // total) % 2 = 1) THEN 1 ELSE 0 END) // 100 AS VARCHAR)
    || '.' || lpad(CAST(((n * 10000 // total) + CASE WHEN 2 * (n * 10000 - (n * 10000 // total) * total) > total
      OR (2 * (n * 10000 - (n * 10000 // total) * total) = total AND (n * 10000 // total) % 2 = 1) THEN 1 ELSE 0 END) % 100 AS VARCHAR), 2, '0') || '%'
  END AS share_text
FROM (SELECT *, sum(n) OVER (PARTITION BY dataset_id) AS total FROM counts)
"""

ROC_AUC_SQL = f"""
WITH c AS (SELECT dataset_id, cell, n FROM ({CONFUSION_MATRIX_SQL})),
w AS (
  SELECT dataset_id,
    sum(n) FILTER (WHERE cell = 'TP') AS tp, sum(n) FILTER (WHERE cell = 'FN') AS fn,
    sum(n) FILTER (WHERE cell = 'FP') AS fp, sum(n) FILTER (WHERE cell = 'TN') AS tn
  FROM c GROUP BY dataset_id
)
SELECT dataset_id,
  CASE WHEN tp + fn > 0 AND fp + tn > 0 THEN (1.0 + tp / (tp + fn) - fp / (fp + tn)) / 2.0 END AS auc
FROM w
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS (SELECT dataset_id, cell, n FROM ({CONFUSION_MATRIX_SQL})),
w AS (
  SELECT dataset_id,
    sum(n) FILTER (WHERE cell = 'TP') AS tp, sum(n) FILTER (WHERE cell = 'FN') AS fn,
    sum(n) FILTER (WHERE cell = 'FP') AS fp, sum(n) FILTER (WHERE cell = 'TN') AS tn
  FROM c GROUP BY dataset_id
)
SELECT dataset_id, CAST(tn + fp + fn + tp AS BIGINT) AS test_rows,
  CASE WHEN tn + fp + fn + tp > 0 THEN (tn + tp) / (tn + fp + fn + tp) END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN tp + fp > 0 AND tp + fn > 0 AND tp / (tp + fp) + tp / (tp + fn) > 0
       THEN 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / (tp / (tp + fp) + tp / (tp + fn)) END AS f1
FROM w
"""

LABEL_ENCODING_SQL = f"""
SELECT dataset_id, target, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY target) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT dataset_id, target FROM ({_train_rows_sql()}))
"""

RUN_SUMMARY_SQL = f"""
WITH sh AS ({{shares}}),
v AS (SELECT dataset_id, count(*) AS trained_words FROM ({_vocabulary_sql()}) GROUP BY dataset_id)
SELECT sh.dataset_id, sh.total AS total_rows, sh.positive_pct, sh.negative_pct, sh.positive_share, sh.negative_share,
  CAST(coalesce(v.trained_words, 0) AS BIGINT) AS trained_words
FROM sh LEFT JOIN v ON sh.dataset_id = v.dataset_id
"""


def _split_rows_sql() -> str:
    return f"""
  SELECT *, CASE WHEN ('0x' || substr(md5('26105111:' || text), 1, 8))::UBIGINT < 0.05 * 4294967296
                 THEN 'test' ELSE 'train' END AS split
  FROM ({_train_rows_sql("<").replace("AND ('0x' || substr(md5('26105111:' || s.cleaned_text), 1, 8))::UBIGINT < 0.05 * 4294967296", "")})"""


MODEL_LEXICON_DISAGREEMENT_SQL = f"""
WITH s AS ({_split_rows_sql()}),
p AS ({_predict_sql(_split_rows_sql())})
SELECT p.dataset_id, p.source_text, s.split, p.actual AS target, p.predicted
FROM p JOIN s ON p.dataset_id = s.dataset_id AND p.source_text = s.source_text
WHERE p.actual <> p.predicted
"""

DISCRIMINATIVE_TERMS_SQL = f"""
WITH m AS ({NB_MODEL_SQL}),
b AS (
  SELECT z.dataset_id, z.term, z.theta AS t0, o.theta AS t1
  FROM m z JOIN m o ON z.dataset_id = o.dataset_id AND z.term = o.term AND z.class = 0 AND o.class = 1
),
odds AS (
  SELECT dataset_id, 0 AS class, term, ln(t0 / t1) AS log_odds FROM b
  UNION ALL SELECT dataset_id, 1 AS class, term, ln(t1 / t0) AS log_odds FROM b
)
SELECT dataset_id, CAST(class AS INTEGER) AS class, CAST(rank AS INTEGER) AS rank, term, log_odds FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, class ORDER BY log_odds DESC, term) AS rank FROM odds
) WHERE rank <= 20
"""

TFIDF_WEIGHTS_SQL = f"""
WITH s AS ({_split_rows_sql()}),
v AS ({_vocabulary_sql()}),
occ AS (
  SELECT dataset_id, source_text, split, term, count(*) AS tf
  FROM (SELECT dataset_id, source_text, split, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM s)
  GROUP BY ALL
),
raw AS (SELECT o.dataset_id, o.source_text, o.split, o.term, o.tf * v.idf AS raw FROM occ o JOIN v ON o.dataset_id = v.dataset_id AND o.term = v.term)
SELECT dataset_id, source_text, split, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY dataset_id, source_text)) AS weight FROM raw
"""

ROC_CURVE_SQL = f"""
WITH p AS ({NB_PREDICT_SQL}),
g AS (SELECT dataset_id FROM ({TRAINING_GATE_SQL}) WHERE passes),
tot AS (SELECT dataset_id, count(*) FILTER (WHERE actual = 1) AS pp, count(*) FILTER (WHERE actual = 0) AS qq FROM p GROUP BY 1),
ps AS (
  SELECT dataset_id, CAST(predicted AS DOUBLE) AS threshold,
    count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg
  FROM p GROUP BY 1, 2
),
pts AS (
  SELECT ps.dataset_id, CAST(row_number() OVER (PARTITION BY ps.dataset_id ORDER BY threshold DESC) AS INTEGER) AS point, threshold,
    CASE WHEN qq > 0 THEN sum(neg) OVER (PARTITION BY ps.dataset_id ORDER BY threshold DESC) / qq END AS fpr,
    CASE WHEN pp > 0 THEN sum(pos) OVER (PARTITION BY ps.dataset_id ORDER BY threshold DESC) / pp END AS tpr
  FROM ps JOIN tot ON ps.dataset_id = tot.dataset_id
)
SELECT dataset_id, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM g
UNION ALL SELECT dataset_id, point, threshold, fpr, tpr FROM pts
"""

NB_PROBABILITY_SQL = f"""
SELECT dataset_id, source_text, p_positive FROM ({_probability_sql(_train_rows_sql("<"), "dataset_id, source_text")})
"""

SCORE_POSTS_WITH_MODEL_SQL = f"""
SELECT post_id, predicted, p_positive FROM ({_probability_sql(f"""
  SELECT c.post_id, m.dataset_id, {{clean}} AS text
  FROM ({{current}}) c LEFT JOIN datasets d ON c.dataset_id = d.dataset_id
  CROSS JOIN (
    SELECT dataset_id FROM ({_train_rows_sql()}) GROUP BY dataset_id ORDER BY count(*) DESC, dataset_id LIMIT 1
  ) m
  WHERE c.body IS NOT NULL AND c.body <> '' AND (d.header IS NULL OR c.body <> d.header)""", "dataset_id, post_id")})
"""

CLASSIFIER_JOB_SQL = f"""
WITH s AS ({_split_rows_sql()}),
sizes AS (
  SELECT dataset_id, CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) AS train_rows,
    CAST(count(*) FILTER (WHERE split = 'test') AS BIGINT) AS test_rows
  FROM s GROUP BY dataset_id
),
v AS (SELECT dataset_id, CAST(count(*) AS BIGINT) AS vocabulary FROM ({_vocabulary_sql()}) GROUP BY dataset_id),
c AS (
  SELECT dataset_id,
    CAST(sum(n) FILTER (WHERE cell = 'TN') AS BIGINT) AS tn, CAST(sum(n) FILTER (WHERE cell = 'FP') AS BIGINT) AS fp,
    CAST(sum(n) FILTER (WHERE cell = 'FN') AS BIGINT) AS fn, CAST(sum(n) FILTER (WHERE cell = 'TP') AS BIGINT) AS tp
  FROM ({CONFUSION_MATRIX_SQL}) GROUP BY dataset_id
)
SELECT c.dataset_id, coalesce(sizes.train_rows, 0) AS train_rows, coalesce(sizes.test_rows, 0) AS test_rows,
  coalesce(v.vocabulary, 0) AS vocabulary, c.tn, c.fp, c.fn, c.tp, a.auc
FROM c LEFT JOIN sizes ON sizes.dataset_id = c.dataset_id LEFT JOIN v ON v.dataset_id = c.dataset_id
LEFT JOIN ({ROC_AUC_SQL}) a ON a.dataset_id = c.dataset_id
"""


def _corpus_cleaned_sql() -> str:
    from textmood.functions.text import clean_text_sql

    return f"""
  SELECT dataset_id, doc_id, text, {clean_text_sql('text')} AS cleaned_text FROM (
    SELECT p.dataset_id, min(p.post_id) AS doc_id, p.body AS text
    FROM posts p JOIN datasets d ON p.dataset_id = d.dataset_id
    WHERE p.body IS NOT NULL AND p.body <> '' AND p.body <> d.header
    GROUP BY p.dataset_id, p.body
  )"""


DOCUMENT_KEYWORDS_SQL = f"""
WITH c AS ({_corpus_cleaned_sql()}),
occ AS (
  SELECT dataset_id, doc_id, text, term, count(*) AS tf
  FROM (SELECT dataset_id, doc_id, text, unnest(regexp_extract_all(lower(cleaned_text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM c)
  GROUP BY ALL
),
n AS (SELECT dataset_id, count(*) AS nrows FROM c GROUP BY 1),
df AS (SELECT dataset_id, term, count(*) AS df FROM occ GROUP BY 1, 2),
raw AS (
  SELECT o.dataset_id, o.doc_id, o.text, o.term, o.tf * (ln((1.0 + n.nrows) / (1.0 + df.df)) + 1.0) AS raw
  FROM occ o JOIN df ON o.dataset_id = df.dataset_id AND o.term = df.term JOIN n ON o.dataset_id = n.dataset_id
),
w AS (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY dataset_id, text)) AS weight FROM raw)
SELECT dataset_id, doc_id, text, CAST(rank AS INTEGER) AS rank, term, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, text ORDER BY weight DESC, term) AS rank FROM w
) WHERE rank <= 3
"""
