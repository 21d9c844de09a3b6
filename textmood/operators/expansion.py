"""Opinion words that the lexicon lacks, learned from the texts they occur in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmood.operators import posts, words
from textmood.operators.sentiment import LEXICON_COLUMNS

#: A word is adopted if it leans at least this far from the average text, with a log-likelihood ratio above ``LEAST_G2``.
LEAST_POLARITY, LEAST_G2 = 0.1, 30.0


def word_counts(scored_texts: DataFrame, stopwords: list[str]) -> DataFrame:
    """Per content word: distinct texts that aren't neutral and have it, and the positive ones among them.

    The row with a null ``word`` counts all these texts.
    """
    opinions = words.with_tokens(scored_texts.where(F.col("label") != "Neutral"), stopwords)
    found = F.filter(F.array_distinct("tokens"), lambda token: token.rlike(r"\p{L}"))
    each = opinions.select("label", F.explode(F.concat(found, F.array(F.lit(None).cast("string")))).alias("word"))
    return each.groupBy("word").agg(F.count("*").alias("texts"), F.count_if(F.col("label") == "Positive").alias("n_positive"))


def opinion_words(counted: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Rate every word of ``word_counts`` that isn't in ``lexicon``, and mark those worth adopting.

    ``polarity`` is how much more often than the average text those with the word are
    positive. ``counted`` is read twice, so it should be stored or checkpointed.
    """
    every = counted.where("word IS NULL").first()
    if every is None:
        every = {"texts": 0, "n_positive": 0}
    n, positive = every["texts"], every["n_positive"]
    polarity = F.col("n_positive") / F.col("texts") - F.lit(positive / max(n, 1))
    g2 = words.log_likelihood_ratio(F.col("n_positive"), F.col("texts"), F.lit(positive), F.lit(n))
    rated = counted.where("word IS NOT NULL").join(lexicon.select("word"), "word", "left_anti")
    rated = rated.withColumns({"polarity": polarity, "g2": F.round(g2, 3)})
    return rated.withColumn("adopted", (F.col("g2") > LEAST_G2) & (F.abs("polarity") >= LEAST_POLARITY))


def enlarged_lexicon(lexicon: DataFrame, rated: DataFrame) -> DataFrame:
    """The old entries unchanged, and the adopted words; the more one-sided a word, the more subjective."""
    new = rated.where("adopted").select("word", "polarity", F.abs("polarity").alias("subjectivity"), F.lit(1.0).alias("intensity"), F.lit("word").alias("kind"))
    return lexicon.select(*LEXICON_COLUMNS).unionByName(new)


def _expansion_sql() -> str:
    texts = f"SELECT DISTINCT cleaned_text, label FROM ({posts.scored_posts_sql()}) WHERE label <> 'Neutral'"
    g2 = words.log_likelihood_ratio_sql("c12", "c1", "c2", "nw")
    return f"""
WITH s AS ({texts}),
k AS (
  SELECT word, count(*) AS texts, count(*) FILTER (WHERE label = 'Positive') AS n_positive
  FROM (SELECT label, unnest(list_distinct(tokens)) AS word FROM ({words.tokens_of_sql('SELECT * FROM s', 'label')}))
  WHERE regexp_matches(word, '\\p{{L}}') AND word NOT IN (SELECT word FROM lexicon) GROUP BY word
),
c AS (
  SELECT *, n_positive::DOUBLE AS c12, texts::DOUBLE AS c1,
    (SELECT count(*) FILTER (WHERE label = 'Positive') FROM s)::DOUBLE AS c2, (SELECT count(*) FROM s)::DOUBLE AS nw
  FROM k
)
SELECT word, texts, n_positive, polarity, g2, g2 > 30 AND abs(polarity) >= 0.1 AS adopted FROM (
  SELECT word, texts, n_positive, c12 / c1 - c2 / nw AS polarity, round(CASE WHEN nw = c1 OR nw = c2 THEN 0.0 ELSE {g2} END, 3) AS g2 FROM c
)
"""


# Reference SQL (DuckDB) for words learned from texts.
LEXICON_EXPANSION_JOB_SQL = _expansion_sql()
