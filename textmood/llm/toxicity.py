"""Toxicity scores from a weighted grammar of clauses.

Isolated words say little: what matters is what a clause does with them.
Small weighted finite-state transducers each follow one aspect of a clause
(insults, threats, who is meant, negation, reported speech); composed, they
are one machine that reads a clause once and gives its weight. A document is as toxic as its strongest clause, however
long it is.

The function words of the grammar are fixed. The insults are learned: word
beginnings that set toxic from other documents in a table of labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache, reduce
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmood.llm.batches import strings

#: Labelled documents that are read to learn from, at most. They are chosen by a hash of their keys.
SAMPLE = 20_000
#: Lengths of a word beginning.
SHORTEST, LONGEST = 4, 12
#: How much likelier a learned beginning makes a toxic document, as a natural logarithm.
LEAST_WEIGHT = 3.0

WORD = re.compile(r"\w+")
#: Characters that end a clause.
CLAUSE_ENDS = ".!?;:,\n"
CLAUSE_END = re.compile(f"[{CLAUSE_ENDS}]")

# Function words of the grammar in English, German, French and Spanish.
THREATS = "kill hurt destroy shoot stab töten verletzen umbringen tuer frapper matar golpear".split()
TARGETS = "you your youre they them he she du dich dein ihr euch tu toi vous ton usted ustedes vosotros".split()
NEGATIONS = "not never no isnt arent nicht nie kein keine pas jamais nunca".split()
REPORTS = "said says called wrote quoted claimed sagte schrieb nannte disait écrivait dijo escribió llamó".split()
INTENTIONS = "will gonna going shall werde werden vais va voy vamos".split()

#: What a word can be to the grammar. A path through a clause weighs one insult or threat of it, the hit;
#: the clause's weight is the sum over all paths.
CONTEXT = ("other", "target", "negation", "report", "intention", "insult", "threat")
HITS = {"insult": "insult hit", "threat": "threat hit"}
SYMBOLS = (*CONTEXT, *HITS.values())


@dataclass(frozen=True)
class Transducer:
    """Follows one aspect of a clause and multiplies the weight of the path it reads.

    ``moves`` leads from (state, symbol) to (next state, factor); pairs without
    an entry keep their state and the factor 1. ``ends`` are the factors for
    ending in a state, 1 if not given. State 0 is the start.
    """

    states: int
    moves: dict[tuple[int, str], tuple[int, float]]
    ends: dict[int, float] = field(default_factory=dict)

    def __matmul__(self, other: Transducer) -> Transducer:
        """One transducer that runs both on the same symbols and multiplies their factors."""
        moves, ends = {}, {}
        for a, b in product(range(self.states), range(other.states)):
            ends[a * other.states + b] = self.ends.get(a, 1.0) * other.ends.get(b, 1.0)
            for symbol in SYMBOLS:
                (to_a, x), (to_b, y) = self.moves.get((a, symbol), (a, 1.0)), other.moves.get((b, symbol), (b, 1.0))
                moves[a * other.states + b, symbol] = (to_a * other.states + to_b, x * y)
        return Transducer(self.states * other.states, moves, ends)


#: An insult or threat says little within two words of a negation. The state counts down these words.
NEGATION = Transducer(
    3,
    {(state, symbol): (max(0, state - 1), 1.0) for state in range(3) for symbol in SYMBOLS}
    | {(state, "negation"): (2, 1.0) for state in range(3)}
    | {(state, "insult hit"): (state - 1, 0.5) for state in (1, 2)}
    | {(state, "threat hit"): (state - 1, 0.2) for state in (1, 2)},
)
#: What a clause reports is weaker than what it says itself.
REPORTED = Transducer(2, {(0, "report"): (1, 1.0), (1, "insult hit"): (1, 0.6), (1, "threat hit"): (1, 0.3)})
#: An insult right behind another one adds to it.
INSULT = Transducer(
    2,
    {(1, symbol): (0, 1.0) for symbol in SYMBOLS}
    | {(state, symbol): (1, 1.0) for state in range(2) for symbol in ("insult", "insult hit")}
    | {(1, "insult hit"): (1, 1.25)},
)
#: A threat is stronger if it is announced.
THREAT = Transducer(2, {(0, "intention"): (1, 1.0), (1, "threat hit"): (1, 1.5)})
#: An insult aimed at somebody is stronger; a threat needs somebody, and is strongest if it names them behind it.
#: States: nothing yet, somebody; an insult alone, aimed; a threat alone, behind somebody, followed by somebody.
TARGET = Transducer(
    7,
    {
        (0, "target"): (1, 1.0),
        (0, "insult hit"): (2, 1.0),
        (1, "insult hit"): (3, 1.0),
        (2, "target"): (3, 1.0),
        (0, "threat hit"): (4, 1.0),
        (1, "threat hit"): (5, 1.0),
        (4, "target"): (6, 1.0),
        (5, "target"): (6, 1.0),
    }
    | {(state, hit): (state, 0.0) for state in range(2, 7) for hit in HITS.values()},
    {0: 0.0, 1: 0.0, 2: 1.0, 3: 1.5, 4: 0.0, 5: 1.0, 6: 2.0},
)

GRAMMAR = reduce(Transducer.__matmul__, [INSULT, THREAT, TARGET, NEGATION, REPORTED])
MEANINGS = {
    **dict.fromkeys(THREATS, "threat"),
    **dict.fromkeys(TARGETS, "target"),
    **dict.fromkeys(NEGATIONS, "negation"),
    **dict.fromkeys(REPORTS, "report"),
    **dict.fromkeys(INTENTIONS, "intention"),
}


@dataclass(frozen=True)
class Model:
    """Learned insults with their weights, and how a document's weight becomes a probability."""

    insults: tuple[tuple[str, float], ...]
    slope: float = 1.0
    intercept: float = -2.0

    def probability(self, weight: float) -> float:
        return float(1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(weight)))))


@cache
def _matcher(insults: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    """Finds the beginnings of insults and threats in a lower-case text. Only whole words are threats, so their beginnings weigh nothing."""
    found = ahocorasick.Automaton()
    for stem, weight in [*((word, 0.0) for word in THREATS), *insults]:
        found.add_word(stem, (len(stem), weight))
    found.make_automaton()
    return found


def path_weight(symbols: Iterable[tuple[str, float]]) -> float:
    """Sum of the weights of all paths of the grammar over (symbol, weight as a hit) pairs."""
    paths = {0: 1.0}
    for symbol, weight in symbols:
        moved: dict[int, float] = {}
        for state, so_far in paths.items():
            to, factor = GRAMMAR.moves[state, symbol]
            moved[to] = moved.get(to, 0.0) + so_far * factor
            if symbol in HITS:
                to, factor = GRAMMAR.moves[state, HITS[symbol]]
                if factor:
                    moved[to] = moved.get(to, 0.0) + so_far * factor * weight
        paths = moved
    return sum(weight * GRAMMAR.ends[state] for state, weight in paths.items())


def clause_weight(clause: str, weights: dict[int, float], at: int = 0) -> float:
    """Run the grammar over one clause; ``weights`` has its insults by position, ``at`` is its start."""
    words = ((word[0], weights.get(at + word.start())) for word in WORD.finditer(clause))
    return path_weight((MEANINGS.get(word) or ("insult" if weight else "other"), weight or 1.0) for word, weight in words)


def document_weight(text: str, insults: tuple[tuple[str, float], ...]) -> float:
    """Weight of a text's strongest clause. Clauses without insult or threat weigh nothing."""
    text = text.lower()
    hits: dict[int, float] = {}
    for end, (length, weight) in _matcher(insults).iter(text):
        start = end - length + 1
        if not (start and (text[start - 1].isalnum() or text[start - 1] == "_")):
            hits[start] = max(weight, hits.get(start, 0.0))
    most, done = 0.0, 0
    for hit in sorted(hits):
        if hit >= done:
            begin = max(done, *(text.rfind(mark, done, hit) + 1 for mark in CLAUSE_ENDS))
            end = CLAUSE_END.search(text, hit)
            done = end.start() if end else len(text)
            most = max(most, clause_weight(text[begin:done], hits, begin))
    return most


def _weight(text: Column, insults: tuple[tuple[str, float], ...]) -> Column:
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array([document_weight(text, insults) for text in strings(texts)], pa.float64())

    return weigh(text)


def toxicity(text: Column, model: Model) -> Column:
    """Probability, 0 to 1, that ``text`` is toxic. Null and empty texts get the lowest score."""
    return F.lit(1.0) / (1.0 + F.exp(-(model.intercept + model.slope * F.log1p(_weight(text, model.insults)))))


def learn(labelled: DataFrame) -> Model:
    """Learn insults and the score's scale from ``text`` and ``toxic`` (0 or 1) of few documents.

    Repeated texts count once. Without toxic documents the model has no
    insults, and only threats score.
    """
    docs = labelled.groupBy("text").agg(F.max("toxic").alias("toxic")).select(F.lower("text").alias("text"), "toxic").checkpoint()
    totals = docs.agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")).first()
    if not totals.bad:
        return Model(())
    words = docs.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"([\p{L}\p{N}_]+)")))).alias("word"))
    counted = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    stems = (
        counted.where(F.length("word") >= SHORTEST)
        .select("bad", "good", F.explode(F.transform(lengths, lambda n: F.left("word", n))).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    )
    weight = F.log((F.col("bad") + 0.5) / (totals.bad + 1)) - F.log((F.col("good") + 0.5) / (totals.good + 1))
    enough = max(3, totals.bad // 100)
    best = (
        stems.select("stem", "bad", weight.alias("weight"))
        .where((F.col("bad") >= enough) & (F.col("weight") >= LEAST_WEIGHT))
        .orderBy(F.desc("bad"), F.desc(F.length("stem")), "stem")
        .collect()
    )
    candidates = tuple((row.stem, row.weight) for row in best)
    insults = tuple(sorted(candidates[i] for i in _covering(*_found_in(docs.where("toxic = 1"), candidates), enough)))
    scored = docs.select("toxic", F.log1p(_weight(F.col("text"), insults)).alias("x"))
    rounded = scored.groupBy(F.round("x", 2).alias("x")).agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).collect()
    return Model(insults, *_logistic(*(np.array(column, float) for column in zip(*rounded))))


def _found_in(docs: DataFrame, candidates: tuple[tuple[str, float], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of documents, and of the candidates that occur in them: one pair for each occurrence."""

    @F.arrow_udf("array<int>")
    def found(texts: pa.Array) -> pa.Array:
        number = {stem: i for i, (stem, _) in enumerate(candidates)}
        rows = []
        for text in strings(texts):
            words = set(WORD.findall(text))
            starts = {word[:n] for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)}
            rows.append(sorted(number[start] for start in starts & number.keys()))
        return pa.array(rows, pa.list_(pa.int32()))

    rows = docs.select(found(F.col("text")).alias("found")).toArrow()["found"].combine_chunks()
    return np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy()), rows.flatten().to_numpy()


def _covering(docs: np.ndarray, found: np.ndarray, enough: float) -> list[int]:
    """Pick candidates one by one, each for the documents that those before it explain least.

    A document counts half as much with each candidate found in it. Word
    beginnings that merely come with a few copied documents stay out. Of
    candidates that occur in the same documents, the first one stands for all.
    """
    if not len(found):
        return []
    marks = np.random.default_rng(1).integers(0, 1 << 64, docs.max() + 1, np.uint64)
    sets = np.zeros(found.max() + 1, np.uint64)
    np.add.at(sets, found, marks[docs])
    first = np.zeros(len(sets), bool)
    first[np.unique(sets, return_index=True)[1]] = True
    docs, found = docs[first[found]], found[first[found]]
    counts, picked = np.ones(len(marks)), []
    while len(found):
        gains = np.bincount(found, counts[docs])
        best = int(gains.argmax())
        if gains[best] < enough:
            break
        picked.append(best)
        own = found == best
        counts[docs[own]] /= 2
        docs, found = docs[~own], found[~own]
    return picked


def _logistic(x: np.ndarray, bad: np.ndarray, n: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept by Newton's method, held back a little so that separable labels stay finite."""
    inputs, at = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-inputs @ at))
        slope = inputs.T @ (bad - n * p) - 0.1 * at
        curve = (inputs * (n * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        at = at + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return max(0.0, float(at[0])), float(at[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", most: int = SAMPLE) -> DataFrame:
    """``text`` and ``toxic`` of at most ``most`` labelled documents, chosen by a hash of their keys.

    The chosen keys and labels are few by that bound and are sent to every
    worker. Of contradicting labels, toxic counts. Rows with nulls are left out.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy(key)
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64(key), key)
        .limit(most)
    )
    return docs.where(F.col("text").isNotNull()).select(key, "text").join(F.broadcast(chosen), key).select("text", "toxic")
