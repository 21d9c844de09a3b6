"""The grammar's paths against rules applied to each insult and threat of a clause, on words put together for the tests."""

from __future__ import annotations

import random

import pytest

from textmood.llm import toxicity

WORDS = {
    "other": ["house", "time", "green"],
    "target": ["you", "them"],
    "negation": ["not", "never"],
    "report": ["said"],
    "intention": ["will", "going"],
    "insult": ["zorgling"],
    "threat": ["kill", "hurt"],
}
INSULTS = (("zorg", 3.0),)


def by_rules(kinds: list[str]) -> float:
    """Weigh every insult and threat by what stands around it."""
    total = 0.0
    for i, kind in enumerate(kinds):
        before, behind = kinds[:i], kinds[i + 1 :]
        if kind not in ("insult", "threat"):
            continue
        if kind == "insult":
            weight = 3.0 * (1.5 if "target" in before + behind else 1.0) * (1.25 if before[-1:] == ["insult"] else 1.0)
            weight *= (0.5 if "negation" in before[-2:] else 1.0) * (0.6 if "report" in before else 1.0)
        else:
            weight = 2.0 if "target" in behind else 1.0 if "target" in before else 0.0
            weight *= (0.2 if "negation" in before[-2:] else 1.0) * (0.3 if "report" in before else 1.0) * (1.5 if "intention" in before else 1.0)
        total += weight
    return total


def test_paths_equal_the_rules():
    rng = random.Random(8)
    for _ in range(2000):
        kinds = rng.choices(list(WORDS), k=rng.randint(1, 12))
        clause = " ".join(rng.choice(WORDS[kind]) for kind in kinds)
        assert toxicity.document_weight(clause, INSULTS) == pytest.approx(by_rules(kinds)), clause


def test_the_strongest_clause_counts():
    rng = random.Random(9)
    for _ in range(300):
        clauses = [rng.choices(list(WORDS), k=rng.randint(0, 8)) for _ in range(rng.randint(1, 6))]
        text = "".join(" ".join(rng.choice(WORDS[kind]) for kind in clause) + rng.choice(".!?;:,\n") for clause in clauses)
        assert toxicity.document_weight(text, INSULTS) == pytest.approx(max(map(by_rules, clauses)))


def test_threats_need_somebody():
    weigh = lambda text: toxicity.document_weight(text, ())
    assert weigh("I will kill you") > weigh("You kill time") > weigh("They will not kill the process") > weigh("kill time") == 0
    assert weigh("we are going to shoot them") == weigh("I will kill you")


def test_clauses_have_no_limit():
    filler = "green house " * 100_000
    assert toxicity.document_weight(f"you {filler} zorgling", INSULTS) == 4.5
    assert toxicity.document_weight(f"I will kill {filler} you", ()) == 3.0
