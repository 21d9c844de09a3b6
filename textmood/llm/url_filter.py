"""Allowing and blocking URLs by rules and, where none fits, by a learned model.

A rule names a host and the beginning of a path, such as ``example.com/en/``;
it covers the host's subdomains too, and the longest fitting rule decides.
Other URLs are judged by logistic regression on hashed character n-grams
of host and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmood.llm.batches import strings, text_slices

ALLOW, BLOCK = "allow", "block"
#: Lengths of the n-grams, and how many features they are hashed to.
GRAMS = (3, 4, 5)
FEATURES = 1 << 16
#: Labelled URLs that the model is trained on, at most.
SAMPLE = 5_000
STEPS, RATE, PENALTY = 300, 0.5, 1e-4

#: Words in the names of sites whose pages are no use as training text: gambling, pills, adults only, advertising,
#: link spam, quick money, pirated copies and fraud.
UNWANTED = """
casino casinos poker slot slots jackpot roulette blackjack baccarat bingo bet bets betting sportsbook bookmaker gamble
gambling lottery lotto wager win winner winners prize prizes sweepstakes
pill pills pharmacy meds viagra cialis levitra steroid steroids diet weightloss slimming enlargement
adult adults porn porno xxx sex sexy nude nudes erotic escort escorts webcam camgirls hookup milf fetish
ad ads adserver adserving adclick advert adverts banner banners popup popunder tracker trackers tracking pixel clickbait
clicks affiliate affiliates doubleclick retargeting
spam spammer farm linkfarm seo backlink backlinks traffic-exchange buy-followers buy-likes autoblog spun-content
payday loan loans quick-cash easy-money get-rich crypto-doubler bitcoin-profit forex-signals free freebies giveaway cheap
cheapest coupon-deals replica replicas fake-watches outlet-bags
warez crack cracked keygen torrent torrents nulled serials free-movies stream-free mp3-download apk-mod
malware phishing verify-account login-secure hack hacks cheats
""".split()
#: Words in the names of ordinary sites.
WANTED = """
news weather library school college university museum recipes garden science history travel music sports football tennis
cycling wiki docs manual forum health hospital clinic doctors city council parliament court law economy finance energy
railway airport hotel restaurant bakery brewery vineyard cinema theatre opera gallery photo design architecture software
hardware research physics chemistry biology medicine astronomy geology mathematics philosophy linguistics archaeology
ocean forest mountain river lake island village town market books journal magazine press radio television people family
children teachers students engineers farmers writers artists nature animals birds plants insects water climate archive
museum-shop open-data north south east west river-side old-town new-town market-hall reading-room blog community
foundation institute academy society association church charity volunteers police fire-brigade post-office bank
insurance furniture kitchen garden-tools bicycles cars trains ships aviation space maps atlas dictionary translation
poetry literature education learning courses kindergarten exhibition heritage castle theatre-club choir orchestra
jobs careers company factory workshop carpenter electric solar wind-power recycling transport logistics
""".split()


@dataclass(frozen=True)
class Rule:
    """``verdict`` for URLs at ``host`` or below whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def example_urls(spark: SparkSession) -> DataFrame:
    """A small labelled table, ``host``, ``path`` and ``verdict``, made from the words above."""
    rows = []
    for verdict, words in ((BLOCK, UNWANTED), (ALLOW, WANTED)):
        for i, word in enumerate(words):
            other = words[(7 * i + 3) % len(words)]
            end, lang = ("com", "org", "net")[i % 3], ("en", "de", "fr", "es")[i % 4]
            sites = [f"{word}.{end}", *(f"{part}.{word}-{other}.{end}" for part in ("www", "m", "blog"))]
            rows += [(site, f"/{lang}/{i}", verdict) for site in sites]
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The part behind the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts and the text that each belongs to."""
    framed = [f"^{text}$" for text in texts]
    points = np.frombuffer("".join(framed).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, framed), np.int64, len(framed))
    owner = np.repeat(np.arange(len(texts)), lengths)
    features, owners = [], []
    for size in GRAMS:
        count = max(0, len(points) - size + 1)
        value = np.full(count, size, np.uint64)
        for i in range(size):
            value = (value ^ points[i : i + count]) * np.uint64(0x100000001B3)
            value ^= value >> np.uint64(29)
        inside = owner[:count] == owner[size - 1 :][:count]
        features.append((value[inside] % np.uint64(FEATURES)).astype(np.int64))
        owners.append(owner[:count][inside])
    return np.concatenate(features), np.concatenate(owners)


def _scores(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Log-odds of ``block``: the mean weight of a text's n-grams, plus the intercept."""
    features, owner = _features(texts)
    count = np.maximum(1, np.bincount(owner, minlength=len(texts)))
    return np.bincount(owner, weights[features], len(texts)) / np.sqrt(count) + weights[FEATURES]


def train(labelled: DataFrame, most: int = SAMPLE) -> np.ndarray:
    """Weights from ``host``, ``path`` and ``verdict`` of at most ``most`` labelled URLs, chosen by hash.

    Without labelled URLs all weights are zero, and everything is allowed.
    """
    rows = labelled.distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(most).collect()
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    if not rows:
        return weights
    blocked = np.array([row.verdict == BLOCK for row in rows], float)
    features, owner = _features([row.host + row.path for row in rows])
    scale = 1 / np.sqrt(np.maximum(1, np.bincount(owner, minlength=len(rows))))
    for _ in range(STEPS):
        odds = np.bincount(owner, weights[features], len(rows)) * scale + weights[FEATURES]
        error = (1 / (1 + np.exp(-odds)) - blocked) / len(rows)
        slope = np.append(np.bincount(features, (error * scale)[owner], FEATURES), error.sum()) + PENALTY * weights
        squares += slope**2
        weights -= RATE * slope / np.sqrt(squares)
    return weights


def block_score(host: Column, path: Column, weights: np.ndarray) -> Column:
    """The model's log-odds that a URL should be blocked."""

    @F.arrow_udf("double")
    def score(urls: pa.Array) -> pa.Array:
        found = [_scores(strings(urls[a:b]), weights) for a, b in text_slices(urls)]
        return pa.array(np.concatenate(found) if found else np.zeros(0))

    return score(F.concat(host, path))


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the rows of ``pages``.

    ``labelled`` has ``host``, ``path`` and ``verdict`` of known URLs; the
    default is ``example_urls``. ``rule`` is null
    where the model decides. Null URLs and those without ``://`` have an
    empty host and path and are judged like others. Other columns stay, unless
    they have the name of an added one; an empty table gives no rows.
    """
    columns = [name for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    split = pages.select(*columns, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    if labelled is None:
        labelled = example_urls(pages.sparkSession)
    fitting = fitting_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(block_score(F.col("host"), F.col("path"), train(labelled)) > 0, BLOCK).otherwise(ALLOW)
    return split.select(*columns, "host", "path", fitting["rule"].alias("rule"), F.coalesce(fitting["verdict"], learned).alias("verdict"))
