"""Lexicon scoring: polarity, subjectivity and a three-way label per text.

Scoring model (adjacent-token context):

* Tokens are the lower-cased cleaned text split on white space. A token
  equal to a lexicon word is a *hit*; any other token breaks adjacency.
* A *head* is a hit of kind ``word``, or a ``modifier`` not directly
  followed by a ``word`` or ``modifier`` hit.
* ``k`` is the intensity of a modifier directly before the head, else 1.
* The head is negated when a negator is directly before it, or directly
  before that modifier; in the second case ``k`` becomes ``1/k``.
* Head polarity is ``clamp(polarity * k, -1, 1)``, times -0.5 when negated;
  head subjectivity is ``min(1, subjectivity * k)``. Both are rounded to
  integer millionths (halves up) and summed per text, then divided by the
  head count. A text without heads scores (0, 0).

Summing integers keeps the result independent of evaluation order, which
matters because the label and the training set test for exactly zero.

The whole computation is a per-row projection over arrays: no explode,
no join and no shuffle. The lexicon is inlined as a hash-set test plus a
literal map after a size check (see ``Lexicon.from_table``).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmood.functions.arrays import let
from textmood.functions.lookup import TableTooLarge, collect_bounded, is_within
from textmood.functions.text import WS, clean_text, lower_simple, split_ws

KINDS = ("word", "modifier", "negator")

# Largest lexicon inlined into expressions.
LISTED_PROBLEMS = 20
MAX_LEXICON_ENTRIES = 50_000


class LexiconError(ValueError):
    """The lexicon has entries that would make scores wrong or ambiguous."""


def validate_lexicon(lexicon: DataFrame) -> DataFrame:
    """Every (lexicon row, problem) pair; a clean lexicon gives no rows.

    Problems: ``bad_word`` (null, empty, or not equal to its lower-cased,
    trimmed form), ``duplicate`` (another row has the same lower-cased,
    trimmed word; every such row is reported), ``bad_kind``,
    ``bad_polarity`` (null or outside [-1, 1]), ``bad_subjectivity`` (null
    or outside [0, 1]) and ``bad_intensity`` (null or not above 0).
    """
    word = F.col("word")
    norm = F.regexp_replace(lower_simple(word), f"^[{WS}]+|[{WS}]+\\z", "")
    checked = lexicon.withColumn("_norm", norm).withColumn(
        "_dups", F.count("*").over(_by_norm())
    )
    problems = F.array(
        F.when(word.isNull() | (word == "") | (word != F.col("_norm")), F.lit("bad_word")),
        F.when(F.col("_norm").isNotNull() & (F.col("_dups") > 1), F.lit("duplicate")),
        F.when(~F.coalesce(F.col("kind").isin(*KINDS), F.lit(False)), F.lit("bad_kind")),
        F.when(
            ~F.coalesce(F.col("polarity").between(-1.0, 1.0), F.lit(False)), F.lit("bad_polarity")
        ),
        F.when(
            ~F.coalesce(F.col("subjectivity").between(0.0, 1.0), F.lit(False)),
            F.lit("bad_subjectivity"),
        ),
        F.when(~F.coalesce(F.col("intensity") > 0, F.lit(False)), F.lit("bad_intensity")),
    )
    return (
        checked.select("word", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
    )


def _by_norm():
    from pyspark.sql import Window

    return Window.partitionBy("_norm")


LEXICON_COLUMNS = ["word", "polarity", "subjectivity", "intensity", "kind"]
ENTRY_TYPE = "struct<kind:string,polarity:double,subjectivity:double,intensity:double>"


@dataclass(frozen=True)
class Lexicon:
    """A validated opinion lexicon.

    Up to ``max_entries`` words it is inlined into expressions (``entries``)
    and every row is scored by a projection; a larger lexicon stays a table
    (``table``) and is joined to the distinct cleaned texts instead.
    """

    entries: tuple  # (word, polarity, subjectivity, intensity, kind)
    table: DataFrame | None = None

    @property
    def inline(self) -> bool:
        return self.table is None

    @classmethod
    def from_table(cls, lexicon: DataFrame, max_entries: int = MAX_LEXICON_ENTRIES) -> "Lexicon":
        """Validate the lexicon table and load it; refuse to score on problems."""
        bad = validate_lexicon(lexicon).limit(LISTED_PROBLEMS + 1).collect()
        if bad:
            listed = ", ".join(f"{r['word']!r}: {r['problem']}" for r in bad[:LISTED_PROBLEMS])
            raise LexiconError(f"lexicon has problems: {listed}{' and more' * (len(bad) > LISTED_PROBLEMS)}")
        table = lexicon.select(*LEXICON_COLUMNS)
        if not is_within(table, max_entries):
            return cls((), table)
        rows = collect_bounded(table, max_entries, "lexicon")
        return cls(tuple(sorted(tuple(r) for r in rows)))

    @property
    def words(self) -> list[str]:
        if not self.inline:
            raise TableTooLarge("the lexicon is too large to list; join its table instead")
        return [e[0] for e in self.entries]

    def holds(self, token: Column) -> Column:
        """Whether the token is a lexicon word."""
        return token.isin(self.words) if self.entries else F.lit(False)

    def entry(self, token: Column) -> Column:
        """Struct (kind, polarity, subjectivity, intensity) of a lexicon word."""
        if not self.entries:
            return F.lit(None).cast(ENTRY_TYPE)
        # One literal for the whole lexicon: the plan is built in one step however many words it has.
        entries = {
            word: {"kind": kind, "polarity": float(pol), "subjectivity": float(subj), "intensity": float(k)}
            for word, pol, subj, k, kind in self.entries
        }
        table = F.from_json(F.lit(json.dumps(entries)), f"map<string,{ENTRY_TYPE}>")
        return table[token]


def _head(hits: Column):
    """Lambda turning the ``j``-th hit of a text into a head record, or null when it is no head.

    ``hits`` holds only the lexicon hits of the text, each with its token
    position ``pos``, ``word`` and lexicon entry ``e``; two hits are adjacent when
    their positions differ by one.
    """

    def fn(h: Column, j: Column) -> Column:
        prev = F.get(hits, j - 1)
        prev2 = F.get(hits, j - 2)
        nxt = F.get(hits, j + 1)
        pos, e = h["pos"], h["e"]
        prev2_kind = F.when(prev2["pos"] == pos - 2, prev2["e"]["kind"])
        next_kind = F.when(nxt["pos"] == pos + 1, nxt["e"]["kind"])
        is_head = (e["kind"] == "word") | (
            (e["kind"] == "modifier") & ~F.coalesce(next_kind.isin("word", "modifier"), F.lit(False))
        )

        def weigh(before: Column) -> Column:
            mod_before = F.coalesce(before["kind"] == "modifier", F.lit(False))
            neg_direct = F.coalesce(before["kind"] == "negator", F.lit(False))
            neg_via_mod = mod_before & F.coalesce(prev2_kind == "negator", F.lit(False))
            k = F.when(neg_via_mod, F.lit(1.0) / before["intensity"]).when(mod_before, before["intensity"]).otherwise(F.lit(1.0))
            return let(F.struct(k.alias("k"), (neg_direct | neg_via_mod).alias("negated")), value)

        def value(context: Column) -> Column:
            pol = F.least(F.greatest(e["polarity"] * context["k"], F.lit(-1.0)), F.lit(1.0))
            pol = F.when(context["negated"], pol * F.lit(-0.5)).otherwise(pol)
            subj = F.least(F.lit(1.0), e["subjectivity"] * context["k"])
            return F.struct(
                pos.alias("pos"),
                h["word"].alias("word"),
                e["kind"].alias("kind"),
                context["negated"].alias("negated"),
                F.floor(pol * F.lit(1e6) + F.lit(0.5)).alias("pol_m"),
                F.floor(subj * F.lit(1e6) + F.lit(0.5)).alias("subj_m"),
            )

        return F.when(is_head, let(F.when(prev["pos"] == pos - 1, prev["e"]), weigh))

    return fn


def label_of(pol_sum: Column) -> Column:
    """Negative below 0, Neutral at exactly 0, else Positive; null stays null."""
    return (
        F.when(pol_sum < 0, F.lit("Negative"))
        .when(pol_sum == 0, F.lit("Neutral"))
        .when(pol_sum > 0, F.lit("Positive"))
    )


def sentiment_of(cleaned: Column, lexicon: Lexicon, keep_heads: bool = False) -> Column:
    """Struct of the integer score sums and head count of a text.

    Fields: ``pol_m`` and ``subj_m`` (sums of head values in millionths),
    ``n_heads`` and, with ``keep_heads``, ``heads`` (pos, word, kind, negated, pol_m per head).
    """

    def with_hits(hits: Column) -> Column:
        return let(F.filter(F.transform(hits, _head(hits)), lambda h: h.isNotNull()), summarise)

    def summarise(heads: Column) -> Column:
        fields = [
            F.aggregate(heads, F.lit(0).cast("bigint"), lambda a, h: a + h["pol_m"]).alias("pol_m"),
            F.aggregate(heads, F.lit(0).cast("bigint"), lambda a, h: a + h["subj_m"]).alias("subj_m"),
            F.size(heads).alias("n_heads"),
        ]
        if keep_heads:
            kept = ("pos", "word", "kind", "negated", "pol_m")
            fields.append(F.transform(heads, lambda h: F.struct(*[h[name].alias(name) for name in kept])).alias("heads"))
        return F.struct(*fields)

    # Most tokens are no hits, so entries are looked up only for those that are.
    found = F.filter(
        F.transform(
            split_ws(lower_simple(cleaned)),
            lambda t, i: F.when(lexicon.holds(t), F.struct(i.alias("pos"), t.alias("word"))),
        ),
        lambda x: x.isNotNull(),
    )
    hits = F.transform(found, lambda x: F.struct(x["pos"].alias("pos"), x["word"].alias("word"), lexicon.entry(x["word"]).alias("e")))
    return let(hits, with_hits)


def add_scores(
    df: DataFrame,
    cleaned_col: str,
    lexicon: Lexicon,
    keep_heads: bool = False,
) -> DataFrame:
    """Add ``polarity``, ``subjectivity``, ``label`` and ``n_heads`` columns.

    With ``keep_heads`` the array ``heads`` of (pos, word, kind, negated,
    pol_m) records is kept for per-word reports.
    """
    if not lexicon.inline:
        return _add_scores_by_join(df, cleaned_col, lexicon.table, keep_heads)
    n = F.col("_n_heads")
    # The score struct comes out of a one-row generator. A later filter on
    # the label or polarity then stays above it; through a plain projection
    # the optimizer would push the filter down by copying the whole scoring
    # expression into it, computing every score twice.
    heads = ",_heads:array<struct<pos:int,word:string,kind:string,negated:boolean,pol_m:bigint>>" if keep_heads else ""
    fields = F.inline(
        F.array(sentiment_of(F.col(cleaned_col), lexicon, keep_heads)).cast(
            f"array<struct<_pol_m:bigint,_subj_m:bigint,_n_heads:int{heads}>>"
        )
    )
    out = df.select("*", fields)
    cols = [
        F.when(n > 0, F.col("_pol_m") / n / F.lit(1e6)).otherwise(F.lit(0.0)).alias("polarity"),
        F.when(n > 0, F.col("_subj_m") / n / F.lit(1e6)).otherwise(F.lit(0.0)).alias("subjectivity"),
        label_of(F.col("_pol_m")).alias("label"),
        n.alias("n_heads"),
    ]
    if keep_heads:
        cols.append(F.col("_heads").alias("heads"))
    return out.select("*", *cols).drop("_pol_m", "_subj_m", "_n_heads", "_heads")


def _score_columns(n: Column, pol_m: Column, subj_m: Column) -> list[Column]:
    return [
        F.when(n > 0, pol_m / n / F.lit(1e6)).otherwise(F.lit(0.0)).alias("polarity"),
        F.when(n > 0, subj_m / n / F.lit(1e6)).otherwise(F.lit(0.0)).alias("subjectivity"),
        label_of(pol_m).alias("label"),
        n.alias("n_heads"),
    ]


def _add_scores_by_join(df: DataFrame, cleaned_col: str, lexicon: DataFrame, keep_heads: bool) -> DataFrame:
    """Same scores for a lexicon too large to inline.

    Scores depend on the cleaned text only, so the distinct texts are
    scored once: their tokens (with positions) are joined to the lexicon,
    neighbours come from ``lag``/``lead`` over the hits of one text (a hit
    is adjacent when its position differs by one), and head values are
    summed per text and joined back.
    """
    from pyspark.sql import Window

    texts = df.select(F.col(cleaned_col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    toks = texts.select("_t", F.posexplode(split_ws(lower_simple(F.col("_t")))).alias("pos", "word"))
    hits = toks.join(lexicon, "word")
    w = Window.partitionBy("_t").orderBy("pos")
    prev_adj = F.lag("pos").over(w) == F.col("pos") - 1
    prev2_adj = prev_adj & (F.lag("pos", 2).over(w) == F.col("pos") - 2)
    next_adj = F.lead("pos").over(w) == F.col("pos") + 1
    prev_kind = F.when(prev_adj, F.lag("kind").over(w))
    prev2_kind = F.when(prev2_adj, F.lag("kind", 2).over(w))
    next_kind = F.when(next_adj, F.lead("kind").over(w))
    kind = F.col("kind")
    ctx = hits.select(
        "_t", "pos", "word", "kind", "polarity", "subjectivity",
        prev_kind.alias("pk"), prev2_kind.alias("ppk"), next_kind.alias("nk"),
        F.lag("intensity").over(w).alias("pint"),
    )
    is_head = (kind == "word") | ((kind == "modifier") & ~F.coalesce(F.col("nk").isin("word", "modifier"), F.lit(False)))
    mod_before = F.coalesce(F.col("pk") == "modifier", F.lit(False))
    neg_via = mod_before & F.coalesce(F.col("ppk") == "negator", F.lit(False))
    negated = F.coalesce(F.col("pk") == "negator", F.lit(False)) | neg_via
    k0 = F.when(mod_before, F.col("pint")).otherwise(F.lit(1.0))
    k = F.when(neg_via, F.lit(1.0) / k0).otherwise(k0)
    pol = F.least(F.greatest(F.col("polarity") * k, F.lit(-1.0)), F.lit(1.0))
    pol = F.when(negated, pol * F.lit(-0.5)).otherwise(pol)
    subj = F.least(F.lit(1.0), F.col("subjectivity") * k)
    heads = ctx.where(is_head).select(
        "_t", "pos", "word", "kind", negated.alias("negated"),
        F.floor(pol * F.lit(1e6) + F.lit(0.5)).alias("pm"),
        F.floor(subj * F.lit(1e6) + F.lit(0.5)).alias("sm"),
    )
    per_text = heads.groupBy("_t").agg(
        F.sum("pm").alias("_pol_m"),
        F.sum("sm").alias("_subj_m"),
        F.count(F.lit(1)).cast("int").alias("_n_heads"),
        F.sort_array(F.collect_list(F.struct("pos", "word", "kind", "negated", F.col("pm").alias("pol_m")))).alias("_heads"),
    )
    out = df.join(per_text, df[cleaned_col] == per_text["_t"], "left")
    null_text = F.col(cleaned_col).isNull()
    n = F.when(null_text, F.lit(None)).otherwise(F.coalesce("_n_heads", F.lit(0)))
    pol_m = F.when(null_text, F.lit(None)).otherwise(F.coalesce("_pol_m", F.lit(0).cast("bigint")))
    cols = _score_columns(n, pol_m, F.coalesce("_subj_m", F.lit(0).cast("bigint")))
    if keep_heads:
        empty = F.array().cast("array<struct<pos:int,word:string,kind:string,negated:boolean,pol_m:bigint>>")
        cols.append(F.coalesce("_heads", empty).alias("heads"))
    return out.select(*df.columns, *cols)


def score_sentiment(corpus: DataFrame, lexicon: Lexicon, keep_heads: bool = False) -> DataFrame:
    """Clean and score every corpus row.

    Input columns: ``dataset_id, doc_id, text``. Output adds
    ``cleaned_text, polarity, subjectivity, label`` (plus ``n_heads`` and,
    on request, ``heads``).
    """
    cleaned = corpus.withColumn("cleaned_text", clean_text(F.col("text")))
    return add_scores(cleaned, "cleaned_text", lexicon, keep_heads=keep_heads)


SCORED_COLUMNS = [
    "dataset_id",
    "doc_id",
    "text",
    "cleaned_text",
    "polarity",
    "subjectivity",
    "label",
]


def scores_sql(rows_sql: str, keys: list[str]) -> str:
    """DuckDB SQL adding scores to ``rows_sql`` (reference SQL for tests).

    ``rows_sql`` yields the ``keys`` columns (unique together), any other
    columns and ``cleaned_text``. Written relationally: tokens are unnested
    with their positions, joined to the lexicon, and neighbours come from
    ``lag``/``lead`` over a row's hits, which checks the array-based scorer
    with a different method.
    """
    k = ", ".join(keys)
    on = " AND ".join(f"r.{c} IS NOT DISTINCT FROM t.{c}" for c in keys)
    return f"""
WITH rows_ AS ({rows_sql}),
toks AS (
  SELECT {k}, unnest(t) AS word, generate_subscripts(t, 1) AS pos
  FROM (SELECT {k}, regexp_extract_all(lower(cleaned_text), '[^{WS}]+') AS t FROM rows_)
),
hits AS (SELECT t.*, l.kind, l.polarity, l.subjectivity, l.intensity FROM toks t JOIN lexicon l ON t.word = l.word),
ctx AS (
  SELECT *,
    CASE WHEN lag(pos) OVER w = pos - 1 THEN lag(kind) OVER w END AS pk,
    CASE WHEN lag(pos) OVER w = pos - 1 AND lag(pos, 2) OVER w = pos - 2 THEN lag(kind, 2) OVER w END AS ppk,
    CASE WHEN lead(pos) OVER w = pos + 1 THEN lead(kind) OVER w END AS nk,
    lag(intensity) OVER w AS pint
  FROM hits
  WINDOW w AS (PARTITION BY {k} ORDER BY pos)
),
flags AS (
  SELECT *,
    coalesce(pk = 'modifier', false) AS modb,
    coalesce(pk = 'modifier', false) AND coalesce(ppk = 'negator', false) AS negvia
  FROM ctx
  WHERE kind = 'word' OR (kind = 'modifier' AND NOT coalesce(nk IN ('word', 'modifier'), false))
),
heads AS (
  SELECT {k},
    CASE WHEN negvia THEN 1.0 / (CASE WHEN modb THEN pint ELSE 1.0 END) ELSE (CASE WHEN modb THEN pint ELSE 1.0 END) END AS k,
    coalesce(pk = 'negator', false) OR negvia AS negated,
    polarity, subjectivity
  FROM flags
),
per_row AS (
  SELECT {k},
    CAST(sum(floor(CASE WHEN negated THEN least(greatest(polarity * k, -1.0), 1.0) * -0.5
                        ELSE least(greatest(polarity * k, -1.0), 1.0) END * 1e6 + 0.5)) AS BIGINT) AS pm,
    CAST(sum(floor(least(1.0, subjectivity * k) * 1e6 + 0.5)) AS BIGINT) AS sm,
    count(*) AS n
  FROM heads GROUP BY {k}
)
SELECT r.*,
  CASE WHEN coalesce(n, 0) > 0 THEN pm / n / 1e6 ELSE 0.0 END AS polarity,
  CASE WHEN coalesce(n, 0) > 0 THEN sm / n / 1e6 ELSE 0.0 END AS subjectivity,
  CASE WHEN coalesce(pm, 0) < 0 THEN 'Negative' WHEN coalesce(pm, 0) = 0 THEN 'Neutral' ELSE 'Positive' END AS label,
  CAST(coalesce(n, 0) AS INTEGER) AS n_heads
FROM rows_ r LEFT JOIN per_row t ON {on}
"""


def scored_corpus_sql() -> str:
    """DuckDB SQL of the scored corpus (reference SQL for tests)."""
    from textmood.functions.text import clean_text_sql

    corpus = f"""
  SELECT dataset_id, doc_id, text, {clean_text_sql('text')} AS cleaned_text FROM (
    SELECT p.dataset_id, min(p.post_id) AS doc_id, p.body AS text
    FROM posts p JOIN datasets d ON p.dataset_id = d.dataset_id
    WHERE p.body IS NOT NULL AND p.body <> '' AND p.body <> d.header
    GROUP BY p.dataset_id, p.body
  )"""
    scored = scores_sql(corpus, ["dataset_id", "text"])
    return f"SELECT dataset_id, doc_id, text, cleaned_text, polarity, subjectivity, label FROM ({scored})"


# Reference SQL (DuckDB) for the scored corpus and reports built on it.
SCORE_SENTIMENT_SQL = scored_corpus_sql()

LEXICON_VALIDATION_SQL = f"""
SELECT word, problem FROM (
  SELECT word, unnest([
    CASE WHEN word IS NULL OR word = '' OR word <> regexp_replace(lower(word), '^[{WS}]+|[{WS}]+$', '', 'g') THEN 'bad_word' END,
    CASE WHEN word IS NOT NULL AND count(*) OVER (PARTITION BY regexp_replace(lower(word), '^[{WS}]+|[{WS}]+$', '', 'g')) > 1 THEN 'duplicate' END,
    CASE WHEN kind IS NULL OR kind NOT IN ('word', 'modifier', 'negator') THEN 'bad_kind' END,
    CASE WHEN polarity IS NULL OR polarity < -1 OR polarity > 1 THEN 'bad_polarity' END,
    CASE WHEN subjectivity IS NULL OR subjectivity < 0 OR subjectivity > 1 THEN 'bad_subjectivity' END,
    CASE WHEN intensity IS NULL OR intensity <= 0 THEN 'bad_intensity' END
  ]) AS problem
  FROM lexicon
) WHERE problem IS NOT NULL
"""
