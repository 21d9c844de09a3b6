"""Built-in English word tables, for texts that come without tables of their own.

They are small and general. A lexicon made for a subject scores it better.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Opinion words by polarity and subjectivity.
OPINIONS = {
    (0.9, 0.9): "awesome brilliant excellent fantastic outstanding perfect superb wonderful",
    (0.7, 0.8): "amazing beautiful delicious delighted fabulous great impressive love loved lovely",
    (0.5, 0.6): "best better comfortable enjoy enjoyed friendly fun glad good happy helpful like liked nice pleasant pleased recommend recommended",
    (0.3, 0.4): "clean correct easy fair fast fine fresh quick reliable safe smooth useful works",
    (0.0, 0.2): "average normal ordinary usual",
    (-0.3, 0.4): "cheap difficult dirty expensive hard late loud missing noisy old slow unclear weak",
    (-0.5, 0.6): "annoyed annoying bad boring broken complaint confusing disappointed disappointing fail failed fails poor problem rude sad unhappy useless wrong",
    (-0.7, 0.8): "angry awful disaster dreadful garbage hate hated nasty ridiculous scam ugly worse",
    (-0.9, 0.9): "disgusting horrible terrible worst",
}
# Words that strengthen or weaken the opinion word behind them, by factor.
MODIFIERS = {
    1.4: "absolutely completely extremely incredibly totally",
    1.2: "highly really so too very",
    0.7: "fairly quite rather somewhat",
    0.5: "barely hardly slightly",
}
NEGATORS = "not no never cannot cant dont doesnt didnt isnt wasnt arent wont without"

# Words that carry no subject of their own, without apostrophes.
STOPWORDS = """
a an the this that these those
i me my mine you your yours he him his she her hers it its we us our ours they them their theirs who whom whose which what
am is are was were be been being have has had do does did can could will would shall should may might must
and or but if because while as until than so though although nor
at by for from in into of off on onto out over to under up with about after again against before between during through
here there when where why how then once just only also too very not no yes all any both each few more most other some such own same
im ive id ill youre youve theyre weve thats whats dont doesnt didnt isnt wasnt arent cant wont
"""

# Common things that posts speak about, in the singular.
NOUNS = """
account address airport amount answer app apple area arm baby bag ball bank bar battery beach bed bill bird boat book bottle box boy brand bread
bridge brother bus business button cable cake call camera car card case cat chair change charger child church city class clock coffee colour
company computer cook country course cup customer dance day deal delivery device dinner doctor dog door dress driver email engine evening event
experience eye face family farm father feature film fire fish flight floor flower food foot friend game garden gift girl glass group guest hair
hand head heart holiday home hospital hotel hour house idea issue job journey key kitchen lake lamp law leader leaf lesson letter life light
line list lunch machine manager map market meal meeting member menu message mistake moment money month morning mother mouse movie music name
night noise office option order page paper parcel park part party person phone photo picture place plan plane player price product question
"""
NOUN_EXCEPTIONS = "children:child feet:foot knives:knife leaves:leaf lives:life men:man mice:mouse people:person teeth:tooth women:woman"


def word_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """``lexicon``, ``stopwords``, ``nouns`` and ``noun_exceptions`` for English."""
    lexicon = [(word, polarity, subjectivity, 1.0, "word") for (polarity, subjectivity), words in OPINIONS.items() for word in words.split()]
    lexicon += [(word, 0.0, 0.3, factor, "modifier") for factor, words in MODIFIERS.items() for word in words.split()]
    lexicon += [(word, 0.0, 0.0, 1.0, "negator") for word in NEGATORS.split()]

    def listed(words: str, column: str) -> DataFrame:
        return spark.createDataFrame([(word,) for word in sorted(set(words.split()))], f"{column} string")

    return {
        "lexicon": spark.createDataFrame(lexicon, "word string, polarity double, subjectivity double, intensity double, kind string"),
        "stopwords": listed(STOPWORDS, "word"),
        "nouns": listed(NOUNS, "lemma"),
        "noun_exceptions": spark.createDataFrame([tuple(pair.split(":")) for pair in NOUN_EXCEPTIONS.split()], "form string, lemma string"),
    }
