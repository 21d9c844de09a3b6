"""Telling languages apart by the letters and words of tagged texts.

A multinomial naive Bayes model over hashed character triples and words,
trained and applied by Spark's own machine learning library. Its size is
fixed by the number of hash buckets, so it is sent to every task however
many texts it was learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmood.functions.text import lower_simple, split_ws

LANGUAGES = ("en", "es", "fr", "de")
BUCKETS = 1 << 16


def letters_and_words(cleaned: Column) -> Column:
    """Overlapping character triples of a text, word ends included, and its words."""
    text = lower_simple(cleaned)
    triples = F.regexp_extract_all(F.concat(F.lit(" "), text, F.lit(" ")), F.lit("(?s)(?=(...))"), 1)
    return F.concat(triples, split_ws(text))


@dataclass(frozen=True)
class LanguageModel:
    """Predicts one of ``languages`` for a cleaned text."""

    languages: tuple[str, ...]
    model: NaiveBayesModel

    def add_language(self, rows: DataFrame, cleaned: str = "cleaned_text", out: str = "predicted") -> DataFrame:
        """Add ``out``. It depends on the text alone, so equal texts get the same language."""
        found = self.model.transform(_vectors(rows, cleaned))
        names = F.array(*map(F.lit, self.languages))
        return found.select(*rows.columns, F.get(names, F.col("_language").cast("int")).alias(out))


def _vectors(rows: DataFrame, cleaned: str) -> DataFrame:
    terms = rows.withColumn("_terms", letters_and_words(F.coalesce(cleaned, F.lit(""))))
    return HashingTF(inputCol="_terms", outputCol="_vector", numFeatures=BUCKETS).transform(terms)


def learn_languages(tagged: DataFrame, cleaned: str = "cleaned_text", tag: str = "lang", languages: tuple[str, ...] = LANGUAGES) -> LanguageModel:
    """Learn from texts tagged with one of ``languages``; others are left out.

    Copies of a text count once per language. Every language starts with one
    empty text, so one without tagged texts is merely unlikely.
    """
    spark = tagged.sparkSession
    known = tagged.where(F.col(tag).isin(*languages) & F.col(cleaned).isNotNull()).select(F.col(cleaned).alias("text"), F.col(tag).alias("language")).distinct()
    rows = known.unionByName(spark.createDataFrame([("", language) for language in languages], "text string, language string"))
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("language")) - 1
    bayes = NaiveBayes(featuresCol="_vector", labelCol="_label", predictionCol="_language", rawPredictionCol="_raw", probabilityCol="_chances")
    return LanguageModel(languages, bayes.fit(_vectors(rows, "text").withColumn("_label", number.cast("double"))))


def fill_languages(posts: DataFrame, held_out: Column, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """Predicted language of every post that has no tag of ``languages``, and of held-out tagged ones.

    ``posts`` have ``post_id``, ``lang`` and ``cleaned_text``. The model learns from
    tagged posts that aren't held out, so the others show how good it is.
    """
    tagged = F.coalesce(F.col("lang").isin(*languages), F.lit(False))
    rows = posts.select("post_id", "lang", "cleaned_text", (tagged & held_out).alias("held_out"))
    model = learn_languages(rows.where(tagged & ~F.col("held_out")), languages=languages)
    return model.add_language(rows.where(~tagged | F.col("held_out"))).select("post_id", "lang", "held_out", "predicted")
