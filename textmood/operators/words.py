"""Word statistics: lemmas, frequencies, top words, cloud weights, phrases.

Counting happens on exploded tokens with one partial aggregation per
statistic. Lemmas are computed once per distinct token, after the first
count, never per occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmood.functions.arrays import let
from textmood.functions.lookup import TableTooLarge, collect_bounded
from textmood.functions.text import clean_text, content_tokens, word_tokens

# Plural endings tried when a token has no irregular form:
# (ending, replacement), e.g. "wolves" -> "wolf", "cities" -> "city".
SUFFIX_RULES = [
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
]

# Largest noun dictionary inlined into expressions; larger ones are joined.
MAX_INLINE_NOUNS = 100_000


def _rule_candidates(token: Column) -> Column:
    return F.array(
        *[
            F.when(
                token.endswith(end),
                F.concat(token.substr(F.lit(1), F.length(token) - len(end)), F.lit(rep)),
            )
            for end, rep in SUFFIX_RULES
        ]
    )


@dataclass(frozen=True)
class NounDictionary:
    """Noun base forms plus irregular forms, small enough to inline."""

    nouns: tuple
    exceptions: tuple  # (form, lemma) pairs; a form may have several lemmas

    @classmethod
    def from_tables(
        cls, nouns: DataFrame, exceptions: DataFrame, max_nouns: int = MAX_INLINE_NOUNS
    ) -> "NounDictionary":
        rows = collect_bounded(nouns.select("lemma").distinct(), max_nouns, "nouns")
        exc = collect_bounded(exceptions.select("form", "lemma").distinct(), max_nouns, "noun_exceptions")
        return cls(tuple(sorted(r[0] for r in rows if r[0] is not None)), tuple(sorted(tuple(r) for r in exc)))

    def lemma(self, token: Column) -> Column:
        """Noun lemma of a lower-case token; the token itself when none fits."""
        return F.coalesce(self.noun(token), token)

    def noun(self, token: Column) -> Column:
        """The noun that a lower-case token is a form of; null when none fits.

        Candidates are the token plus its irregular lemmas, or, without an
        irregular entry, the plural-ending rewrites. Candidates found in the
        dictionary compete; the shortest wins, ties by code point order.
        """
        forms: dict[str, list[str]] = {}
        for form, lem in self.exceptions:
            forms.setdefault(form, []).append(lem)
        rules = _rule_candidates(token)
        if forms:
            table = F.map_from_arrays(
                F.array(*[F.lit(f) for f in forms]),
                F.array(*[F.array(*[F.lit(x) for x in v]) for v in forms.values()]),
            )
            extra = F.when(token.isin(list(forms)), table[token]).otherwise(rules)
        else:
            extra = rules
        candidates = F.concat(F.array(token), extra)
        nouns = list(self.nouns)
        kept = F.filter(candidates, lambda c: c.isNotNull() & c.isin(nouns))
        best = F.array_min(F.transform(kept, lambda c: F.struct(F.length(c).alias("n"), c.alias("c"))))
        return best["c"]


def lemma_table_by_join(tokens: DataFrame, nouns: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``token, lemma`` for distinct tokens, joining the dictionary tables.

    Same rule as ``NounDictionary.lemma``, for dictionaries too large to
    inline: candidates are exploded and joined to the nouns, and the best
    candidate is chosen per token with one aggregation.
    """
    return noun_table_by_join(tokens, nouns, exceptions).select("token", F.coalesce("noun", "token").alias("lemma"))


def noun_table_by_join(tokens: DataFrame, nouns: DataFrame, exceptions: DataFrame) -> DataFrame:
    """``token, noun`` for distinct tokens; ``noun`` is null for a token that is no form of a noun."""
    distinct = tokens.select("token").distinct()
    exc = exceptions.select(F.col("form").alias("token"), F.col("lemma").alias("cand"))
    has_exc = exc.select("token").distinct().withColumn("_has_exc", F.lit(True))
    rule = distinct.join(has_exc, "token", "left").where(F.col("_has_exc").isNull())
    rule_cands = rule.select("token", F.explode(_rule_candidates(F.col("token"))).alias("cand"))
    cands = (
        distinct.select("token", F.col("token").alias("cand"))
        .unionByName(distinct.join(exc, "token"))
        .unionByName(rule_cands)
        .where(F.col("cand").isNotNull())
    )
    found = cands.join(nouns.select(F.col("lemma").alias("cand")).distinct(), "cand")
    best = found.groupBy("token").agg(
        F.min(F.struct(F.length("cand").alias("n"), F.col("cand").alias("c")))["c"].alias("noun")
    )
    return distinct.join(best, "token", "left")


class Lemmatizer:
    """Adds lemmas to a frame of distinct tokens, inlined or by join."""

    def __init__(self, nouns: DataFrame, exceptions: DataFrame, max_inline: int = MAX_INLINE_NOUNS):
        self._nouns = nouns
        self._exceptions = exceptions
        self._inline = None
        try:
            self._inline = NounDictionary.from_tables(nouns, exceptions, max_inline)
        except TableTooLarge:
            self._inline = None

    @property
    def dictionary(self) -> NounDictionary | None:
        """The inlined dictionary, or None when lemmas are found by join."""
        return self._inline

    def add_lemma(self, df: DataFrame, token_col: str = "token") -> DataFrame:
        if self._inline is not None:
            return df.withColumn("lemma", self._inline.lemma(F.col(token_col)))
        table = lemma_table_by_join(
            df.select(F.col(token_col).alias("token")), self._nouns, self._exceptions
        )
        return df.join(table.withColumnRenamed("token", token_col), token_col, "left")

    def add_noun(self, df: DataFrame, token_col: str = "token") -> DataFrame:
        """Add ``noun``, the noun that the token is a form of, or null."""
        if self._inline is not None:
            return df.withColumn("noun", self._inline.noun(F.col(token_col)))
        table = noun_table_by_join(df.select(F.col(token_col).alias("token")), self._nouns, self._exceptions)
        return df.join(table.withColumnRenamed("token", token_col), token_col, "left")


def with_tokens(df: DataFrame, stopwords: list[str], cleaned_col: str = "cleaned_text") -> DataFrame:
    """Add ``tokens``, the content tokens of ``cleaned_col``."""
    return df.withColumn("tokens", content_tokens(F.col(cleaned_col), stopwords))


def format_text(corpus: DataFrame, stopwords: list[str]) -> DataFrame:
    """Cleaned corpus text as content tokens and their space-joined form."""
    cleaned = corpus.withColumn("cleaned_text", clean_text(F.col("text")))
    tokens = content_tokens(F.col("cleaned_text"), stopwords)
    return cleaned.select(
        "dataset_id", "text", tokens.alias("tokens")
    ).withColumn("formatted", F.array_join("tokens", " "))


def token_counts(df: DataFrame, keys: list[str], tokens_col: str = "tokens") -> DataFrame:
    """Occurrences per (keys, token), repeats within a row counted."""
    return (
        df.select(*keys, F.explode(tokens_col).alias("token"))
        .groupBy(*keys, "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def lemmatize(token_rows: DataFrame, lemmatizer: Lemmatizer, keys: list[str]) -> DataFrame:
    """Per (keys, token): its lemma and occurrence count."""
    counts = token_counts(token_rows, keys)
    return lemmatizer.add_lemma(counts).select(*keys, "token", "lemma", "n")


def lemma_counts(lemmatized: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, lemma): occurrences of all tokens with that lemma."""
    return lemmatized.groupBy(*keys, "lemma").agg(F.sum("n").cast("bigint").alias("n"))


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows per group of ``keys`` in ``order``, with ``rank`` 1..k.

    ``row_number() <= k`` is planned as a window group limit, which trims
    each group to ``k`` rows before and after the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_lemmas(counts: DataFrame, keys: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent lemmas per group, ties by lemma."""
    ranked = top_k(counts, keys, [F.col("n").desc(), F.col("lemma").asc()], k)
    return ranked.select(*keys, "rank", "lemma", "n")


def label_term_weights(tokens_by_label: DataFrame, k: int = 200) -> DataFrame:
    """Word-cloud weights of Positive and Negative texts per batch.

    ``tokens_by_label`` has ``dataset_id, label, tokens``. A token ending
    in ``s`` (not ``ss``) is counted under its singular when that singular
    also occurs under the same batch and label. The ``k`` most frequent
    terms are kept, ties by term, and weighted by ``n / max n``.
    """
    keys = ["dataset_id", "label"]
    counts = token_counts(tokens_by_label, keys)
    plural = F.col("token").endswith("s") & ~F.col("token").endswith("ss")
    single = F.when(plural, F.expr("substring(token, 1, length(token) - 1)")).otherwise(F.col("token"))
    # At most two tokens share a singular: itself, which sorts first, and its plural.
    folded = counts.groupBy(*keys, single.alias("_single")).agg(F.min("token").alias("term"), F.sum("n").cast("bigint").alias("n"))
    ranked = top_k(folded, keys, [F.col("n").desc(), F.col("term").asc()], k)
    top = F.max("n").over(Window.partitionBy(*keys))
    return ranked.select(*keys, "rank", "term", "n", (F.col("n") / top).alias("weight"))


def _llr(k: Column, n: Column, x: Column) -> Column:
    lo = F.lit(1e-10)
    return k * F.log(F.greatest(x, lo)) + (n - k) * F.log(F.greatest(F.lit(1.0) - x, lo))


def log_likelihood_ratio(together: Column, first: Column, second: Column, total: Column) -> Column:
    """Dunning's G2 of two things that occur ``first`` and ``second`` times among ``total``, and ``together`` times both."""
    c12, a, b, N = (count.cast("double") for count in (together, first, second, total))
    p = F.try_divide(b, N)
    p1 = F.try_divide(c12, a)
    p2 = F.try_divide(b - c12, N - a)
    g2 = F.lit(2.0) * (
        _llr(c12, a, p1) + _llr(b - c12, N - a, p2) - _llr(c12, a, p) - _llr(b - c12, N - a, p)
    )
    return F.when((N == a) | (N == b), F.lit(0.0)).otherwise(g2)


def pair_counts(texts_by_label: DataFrame, stopwords: list[str]) -> DataFrame:
    """Occurrences of words (``w2`` null) and of adjacent word pairs per (batch, label).

    ``texts_by_label`` has ``dataset_id, label, cleaned_text``. Tokens keep
    stopwords for adjacency; a pair counts only when neither word is a
    stopword, and pairs never span two texts.
    """
    keys = ["dataset_id", "label"]
    stop = stopwords or [""]

    def items(t: Column) -> Column:
        n = F.size(t)
        pairs = F.filter(
            F.arrays_zip(F.slice(t, 1, F.greatest(n - 1, F.lit(0))), F.slice(t, 2, F.greatest(n - 1, F.lit(0)))),
            lambda p: ~p["0"].isin(stop) & ~p["1"].isin(stop),
        )
        unigrams = F.transform(
            F.filter(t, lambda w: ~w.isin(stop)),
            lambda w: F.struct(w.alias("w1"), F.lit(None).cast("string").alias("w2")),
        )
        return F.concat(F.transform(pairs, lambda p: F.struct(p["0"].alias("w1"), p["1"].alias("w2"))), unigrams)

    return (
        texts_by_label.select(*keys, F.explode(let(word_tokens(F.col("cleaned_text")), items)).alias("e"))
        .groupBy(*keys, F.col("e.w1").alias("w1"), F.col("e.w2").alias("w2"))
        .agg(F.count(F.lit(1)).alias("c"))
    )


def label_collocations(counted: DataFrame, min_g2: float = 30.0) -> DataFrame:
    """Significant adjacent word pairs per (batch, label) by log-likelihood ratio.

    ``counted`` are ``pair_counts``. They are read four times, so they should be
    stored or checkpointed. ``G2`` follows Dunning (1993).
    """
    keys = ["dataset_id", "label"]
    unigrams = counted.where(F.col("w2").isNull()).select(*keys, F.col("w1").alias("word"), "c")
    totals = unigrams.groupBy(*keys).agg(F.sum("c").alias("n_words"))
    bigrams = counted.where(F.col("w2").isNotNull()).select(
        *keys, F.col("w1").alias("word1"), F.col("w2").alias("word2"), F.col("c").alias("n")
    )
    c1 = unigrams.select(*keys, F.col("word").alias("word1"), F.col("c").alias("c1"))
    c2 = unigrams.select(*keys, F.col("word").alias("word2"), F.col("c").alias("c2"))
    j = bigrams.join(c1, keys + ["word1"]).join(c2, keys + ["word2"]).join(totals, keys)
    g2 = log_likelihood_ratio(*(F.col(x) for x in ("n", "c1", "c2", "n_words")))
    return (
        j.withColumn("g2", g2)
        .where(F.col("g2") > min_g2)
        .select(*keys, "word1", "word2", "n", "g2")
    )


def unknown_frequent_words(token_rows: DataFrame, lexicon_words: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent content words per batch that the lexicon lacks.

    ``token_rows`` has ``dataset_id, tokens`` (one row per corpus text);
    ``lexicon_words`` has a ``word`` column. Tokens must hold a letter.
    ``docs`` counts rows containing the token. Each row contributes one
    record per occurrence and one per distinct token, so one explode, one
    anti-join with the lexicon and one aggregation give both counts.
    """

    def has_letter(t: Column) -> Column:
        return t.rlike(r"\p{L}")

    occ = F.transform(
        F.filter("tokens", has_letter), lambda t: F.struct(t.alias("token"), F.lit(1).alias("n"), F.lit(0).alias("d"))
    )
    docs = F.transform(
        F.array_distinct(F.filter("tokens", has_letter)),
        lambda t: F.struct(t.alias("token"), F.lit(0).alias("n"), F.lit(1).alias("d")),
    )
    known = lexicon_words.select(F.col("word").alias("token"))
    counts = (
        token_rows.select("dataset_id", F.explode(F.concat(occ, docs)).alias("e"))
        .select("dataset_id", "e.token", "e.n", "e.d")
        .join(known, "token", "left_anti")
        .groupBy("dataset_id", "token")
        .agg(F.sum("n").cast("bigint").alias("n"), F.sum("d").cast("bigint").alias("docs"))
    )
    ranked = top_k(counts, ["dataset_id"], [F.col("n").desc(), F.col("token").asc()], k)
    return ranked.select("dataset_id", "rank", "token", "n", "docs")


def misra_gries_counts(items: DataFrame, column: str, counters: int) -> DataFrame:
    """Approximate counts of ``column`` values in one pass of bounded memory.

    Each partition keeps at most ``counters`` counters (Misra and Gries,
    1982): Arrow batches are counted with pandas, added to the summary,
    and whenever the summary exceeds ``counters`` entries the
    ``counters + 1``-th largest count is subtracted from all and
    non-positive counters are dropped. Partition summaries are merged by
    adding counts. Every estimate is at most the true count and at least
    the true count minus ``T / (counters + 1)`` for ``T`` items in total.
    Output: ``value, n_estimate``.
    """
    import pandas as pd

    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            counts = counts.add(pdf[column].value_counts(), fill_value=0).astype("int64")
            if len(counts) > counters:
                cut = counts.nlargest(counters + 1).iloc[-1]
                counts = counts - cut
                counts = counts[counts > 0]
        yield pd.DataFrame({"value": counts.index.astype(str), "c": counts.values.astype("int64")})

    partial = items.select(column).where(F.col(column).isNotNull()).mapInPandas(summarise, "value string, c long")
    return partial.groupBy("value").agg(F.sum("c").cast("bigint").alias("n_estimate"))


def heavy_hitter_lemmas(
    token_rows: DataFrame, lemmatizer: "Lemmatizer", k: int = 20, counters: int = 2000
) -> DataFrame:
    """The ``k`` most frequent lemmas over all rows of ``token_rows`` (``tokens``).

    Lemmas are summarised by ``misra_gries_counts`` as they stream by (error at
    most ``T / (counters + 1)``), whether the dictionary is inlined or joined.
    """
    if lemmatizer.dictionary is not None:
        lemma = lemmatizer.dictionary.lemma
        stream = token_rows.select(F.explode(F.transform("tokens", lambda t: lemma(t))).alias("lemma"))
    else:
        stream = lemmatizer.add_lemma(token_rows.select(F.explode("tokens").alias("token")))
    counts = misra_gries_counts(stream, "lemma", counters).withColumnRenamed("value", "lemma")
    top = counts.orderBy(F.col("n_estimate").desc(), F.col("lemma").asc()).limit(k)
    ranked = Window.orderBy(F.col("n_estimate").desc(), F.col("lemma").asc())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "lemma", "n_estimate")


def _format_sql() -> str:
    from textmood.functions.text import WS, clean_text_sql

    return f"""
  SELECT dataset_id, text, list_filter(
      regexp_extract_all(lower(regexp_replace({clean_text_sql('text')}, '[[:punct:]]', '', 'g')), '[^{WS}]+'),
      lambda t: NOT list_contains(sw, t)) AS tokens
  FROM (
    SELECT p.dataset_id, p.body AS text
    FROM posts p JOIN datasets d ON p.dataset_id = d.dataset_id
    WHERE p.body IS NOT NULL AND p.body <> '' AND p.body <> d.header
    GROUP BY p.dataset_id, p.body
  ) CROSS JOIN (SELECT list(word) AS sw FROM stopwords)"""


# Reference SQL (DuckDB) for the content tokens.
FORMAT_TEXT_SQL = f"SELECT dataset_id, text, tokens, array_to_string(tokens, ' ') AS formatted FROM ({_format_sql()})"


def lemma_sql(counts_sql: str, keys: str) -> str:
    """Lemma of every token of ``counts_sql`` (``keys``, token, n) in DuckDB."""
    rules = ", ".join(
        f"CASE WHEN suffix(token, '{end}') THEN left(token, length(token) - {len(end)}) || '{rep}' END"
        for end, rep in SUFFIX_RULES
    )
    return f"""
  WITH counts AS ({counts_sql}),
  tok AS (SELECT DISTINCT token FROM counts),
  cands AS (
    SELECT token, token AS cand FROM tok
    UNION ALL SELECT t.token, e.lemma FROM tok t JOIN noun_exceptions e ON e.form = t.token
    UNION ALL SELECT token, cand FROM (
      SELECT token, unnest([{rules}]) AS cand FROM tok
      WHERE token NOT IN (SELECT form FROM noun_exceptions)
    ) WHERE cand IS NOT NULL
  ),
  best AS (
    SELECT token, cand AS lemma FROM (
      SELECT c.token, c.cand, row_number() OVER (PARTITION BY c.token ORDER BY length(c.cand), c.cand) AS r
      FROM cands c JOIN nouns n ON n.lemma = c.cand
    ) WHERE r = 1
  )
  SELECT {keys}, c.token, coalesce(b.lemma, c.token) AS lemma, c.n
  FROM counts c LEFT JOIN best b ON b.token = c.token"""


def _token_counts_sql(keys: str) -> str:
    return f"SELECT {keys}, token, CAST(count(*) AS BIGINT) AS n FROM (SELECT {keys}, unnest(tokens) AS token FROM ({_format_sql()})) GROUP BY ALL"


# Reference SQL (DuckDB) for lemmas and lemma counts.
LEMMATIZE_SQL = lemma_sql(_token_counts_sql("dataset_id"), "c.dataset_id")

WORD_FREQUENCIES_SQL = f"""
SELECT dataset_id, lemma, CAST(sum(n) AS BIGINT) AS n FROM ({LEMMATIZE_SQL}) GROUP BY dataset_id, lemma
"""

TOP_WORDS_SQL = f"""
SELECT dataset_id, CAST(rank AS INTEGER) AS rank, lemma, n FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, lemma) AS rank FROM ({WORD_FREQUENCIES_SQL})
) WHERE rank <= 10
"""


def tokens_of_sql(rows_sql: str, cols: str) -> str:
    """``cols`` plus ``tokens`` (content tokens of ``cleaned_text``) in DuckDB."""
    from textmood.functions.text import WS

    return f"""
  SELECT {cols}, list_filter(
      regexp_extract_all(lower(regexp_replace(cleaned_text, '[[:punct:]]', '', 'g')), '[^{WS}]+'),
      lambda t: NOT list_contains(sw, t)) AS tokens
  FROM ({rows_sql}) CROSS JOIN (SELECT list(word) AS sw FROM stopwords)"""


def _top_lemmas_sql(tokens_sql: str, keys: list[str], k: int = 10) -> str:
    key_list = ", ".join(keys)
    counts = f"SELECT {key_list}, token, CAST(count(*) AS BIGINT) AS n FROM (SELECT {key_list}, unnest(tokens) AS token FROM ({tokens_sql})) GROUP BY ALL"
    lem = lemma_sql(counts, ", ".join(f"c.{c}" for c in keys))
    return f"""
SELECT {key_list}, CAST(rank AS INTEGER) AS rank, lemma, n FROM (
  SELECT *, row_number() OVER (PARTITION BY {key_list} ORDER BY n DESC, lemma) AS rank
  FROM (SELECT {key_list}, lemma, CAST(sum(n) AS BIGINT) AS n FROM ({lem}) GROUP BY ALL)
) WHERE rank <= {k}
"""


def _scored_rows_sql() -> str:
    from textmood.operators.sentiment import SCORE_SENTIMENT_SQL

    return SCORE_SENTIMENT_SQL


TOP_WORDS_BY_LABEL_SQL = _top_lemmas_sql(tokens_of_sql(_scored_rows_sql(), "dataset_id, label"), ["dataset_id", "label"])


def _current_tokens_sql() -> str:
    from textmood.functions.text import clean_text_sql
    from textmood.operators.posts import LATEST_POST_VERSIONS_SQL

    rows = f"""
  SELECT c.topic, {clean_text_sql('c.body')} AS cleaned_text
  FROM ({LATEST_POST_VERSIONS_SQL}) c LEFT JOIN datasets d ON c.dataset_id = d.dataset_id
  WHERE c.body IS NOT NULL AND c.body <> '' AND (d.header IS NULL OR c.body <> d.header)"""
    return tokens_of_sql(rows, "topic")


TOP_WORDS_BY_TOPIC_SQL = _top_lemmas_sql(_current_tokens_sql(), ["topic"])

UNKNOWN_FREQUENT_WORDS_SQL = f"""
WITH t AS (
  SELECT dataset_id, rid, unnest(tokens) AS token
  FROM (SELECT row_number() OVER () AS rid, * FROM ({_format_sql()}))
),
c AS (
  SELECT dataset_id, token, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT rid) AS BIGINT) AS docs
  FROM t WHERE regexp_matches(token, '\\p{{L}}') AND token NOT IN (SELECT word FROM lexicon)
  GROUP BY 1, 2
)
SELECT dataset_id, CAST(rank AS INTEGER) AS rank, token, n, docs FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY n DESC, token) AS rank FROM c
) WHERE rank <= 20
"""

LABEL_TERM_WEIGHTS_SQL = f"""
WITH tk AS ({tokens_of_sql(_scored_rows_sql() + " WHERE label IN ('Positive', 'Negative')", "dataset_id, label")}),
c AS (SELECT dataset_id, label, token, count(*) AS n FROM (SELECT dataset_id, label, unnest(tokens) AS token FROM tk) GROUP BY ALL),
f AS (
  SELECT c.dataset_id, c.label,
    CASE WHEN suffix(c.token, 's') AND NOT suffix(c.token, 'ss') AND s.token IS NOT NULL THEN s.token ELSE c.token END AS term,
    c.n
  FROM c LEFT JOIN c s ON s.dataset_id = c.dataset_id AND s.label = c.label
    AND suffix(c.token, 's') AND NOT suffix(c.token, 'ss') AND s.token = left(c.token, length(c.token) - 1)
),
t AS (SELECT dataset_id, label, term, CAST(sum(n) AS BIGINT) AS n FROM f GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id, label ORDER BY n DESC, term) AS rank,
             max(n) OVER (PARTITION BY dataset_id, label) AS top FROM t)
SELECT dataset_id, label, CAST(rank AS INTEGER) AS rank, term, n, n / top AS weight FROM r WHERE rank <= 200
"""


def _llr_sql(k: str, n: str, x: str) -> str:
    return f"(({k}) * ln(greatest({x}, 1e-10)) + (({n}) - ({k})) * ln(greatest(1.0 - ({x}), 1e-10)))"


def log_likelihood_ratio_sql(c12: str, c1: str, c2: str, n: str) -> str:
    p, p1, p2 = f"({c2} / {n})", f"({c12} / {c1})", f"(({c2} - {c12}) / ({n} - {c1}))"
    return (
        f"2.0 * ({_llr_sql(c12, c1, p1)} + {_llr_sql(f'{c2} - {c12}', f'{n} - {c1}', p2)}"
        f" - {_llr_sql(c12, c1, p)} - {_llr_sql(f'{c2} - {c12}', f'{n} - {c1}', p)})"
    )


def _collocations_sql() -> str:
    from textmood.functions.text import WS
    from textmood.operators.sentiment import SCORE_SENTIMENT_SQL

    toks = f"""
  SELECT dataset_id, label, regexp_extract_all(lower(regexp_replace(cleaned_text, '[[:punct:]]', '', 'g')), '[^{WS}]+') AS t
  FROM ({SCORE_SENTIMENT_SQL}) WHERE label IN ('Positive', 'Negative')"""
    g2 = log_likelihood_ratio_sql("c12", "c1", "c2", "nw")
    return f"""
WITH tk AS ({toks}),
sw AS (SELECT list(word) AS sw FROM stopwords),
uni AS (
  SELECT dataset_id, label, w AS word, count(*) AS c
  FROM (SELECT dataset_id, label, unnest(t) AS w FROM tk) CROSS JOIN sw
  WHERE NOT list_contains(sw.sw, w) GROUP BY ALL
),
tot AS (SELECT dataset_id, label, sum(c) AS nw FROM uni GROUP BY ALL),
pairs AS (
  SELECT dataset_id, label, t[i] AS word1, t[i + 1] AS word2
  FROM (SELECT dataset_id, label, t, unnest(range(1, len(t))) AS i FROM tk)
),
bi AS (
  SELECT dataset_id, label, word1, word2, count(*) AS n FROM pairs CROSS JOIN sw
  WHERE NOT list_contains(sw.sw, word1) AND NOT list_contains(sw.sw, word2) GROUP BY ALL
),
j AS (
  SELECT b.dataset_id, b.label, b.word1, b.word2, b.n, CAST(b.n AS DOUBLE) AS c12,
    CAST(u1.c AS DOUBLE) AS c1, CAST(u2.c AS DOUBLE) AS c2, CAST(t.nw AS DOUBLE) AS nw
  FROM bi b
  JOIN uni u1 ON u1.dataset_id = b.dataset_id AND u1.label = b.label AND u1.word = b.word1
  JOIN uni u2 ON u2.dataset_id = b.dataset_id AND u2.label = b.label AND u2.word = b.word2
  JOIN tot t ON t.dataset_id = b.dataset_id AND t.label = b.label
)
SELECT dataset_id, label, word1, word2, CAST(n AS BIGINT) AS n, g2 FROM (
  SELECT *, CASE WHEN nw = c1 OR nw = c2 THEN 0.0 ELSE {g2} END AS g2 FROM j
) WHERE g2 > 30
"""


# Reference SQL (DuckDB) for significant phrases.
LABEL_COLLOCATIONS_SQL = _collocations_sql()
