"""Which things opinions are about: every opinion word is credited to the noun nearest to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmood.functions.text import lower_simple, split_ws
from textmood.operators.sentiment import Lexicon
from textmood.operators.words import Lemmatizer


def aspect_sentiment(scored: DataFrame, lexicon: Lexicon, lemmatizer: Lemmatizer, stopwords: list[str], group: str = "topic", key: str = "post_id") -> DataFrame:
    """Per ``group`` and noun lemma: the opinion words credited to it and how favourable they are.

    ``scored`` has one row per ``key``, with ``cleaned_text`` and ``heads``. An
    aspect is a token that is neither stopword nor lexicon word and has a
    lemma among the nouns. An opinion word goes to the aspect fewest tokens
    away, of two to the earlier one; texts without an aspect give nothing.

    Both lists of positions are merged by sorting a text's tokens once in each
    direction, so a long text costs no more per word than a short one.
    """
    heads = F.transform("heads", lambda h: F.struct(h["pos"].alias("pos"), F.lit(None).cast("string").alias("token"), h["pol_m"].alias("pol_m")))
    tokens = F.transform(
        split_ws(lower_simple(F.col("cleaned_text"))),
        lambda token, i: F.struct(i.alias("pos"), token.alias("token"), F.lit(None).cast("bigint").alias("pol_m")),
    )
    known = [*stopwords, *(lexicon.words if lexicon.inline else ())]
    content = F.filter(tokens, lambda t: ~t["token"].isin(known)) if known else tokens
    places = scored.where(F.size("heads") > 0).select(key, group, F.inline(F.concat(heads, content)))
    if not lexicon.inline:
        places = places.join(lexicon.table.select(F.col("word").alias("token")), "token", "left_anti")
    places = lemmatizer.add_noun(places).where(F.col("pol_m").isNotNull() | F.col("noun").isNotNull())
    aspect = F.when(F.col("noun").isNotNull(), F.struct("pos", "noun"))

    def nearest(order: Column) -> Column:
        return F.last(aspect, ignorenulls=True).over(Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))

    before, behind, pos = F.col("before"), F.col("behind"), F.col("pos")
    closer = behind.isNull() | (pos - before["pos"] <= behind["pos"] - pos)
    credited = (
        places.withColumn("before", nearest(F.asc("pos")))
        .withColumn("behind", nearest(F.desc("pos")))
        .where("pol_m IS NOT NULL")
        .withColumn("lemma", F.when(before.isNotNull() & closer, before["noun"]).otherwise(behind["noun"]))
        .where("lemma IS NOT NULL")
    )
    # Counted per text first, which needs no shuffle: distinct texts are then rows.
    polarity = F.col("pol_m")
    per_text = credited.groupBy(key, group, "lemma").agg(
        F.count("*").alias("heads"), F.count_if(polarity > 0).alias("positive"), F.count_if(polarity < 0).alias("negative"), F.sum(polarity).alias("pol_m")
    )
    return per_text.groupBy(group, "lemma").agg(
        F.sum("heads").alias("heads"),
        F.count("*").alias("posts"),
        F.sum("positive").alias("n_positive"),
        F.sum("negative").alias("n_negative"),
        (F.sum("pol_m") / F.sum("heads") / 1e6).alias("avg_polarity"),
    )
