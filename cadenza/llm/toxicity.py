"""Toxicity by a weighted grammar of clauses instead of single words.

Two layers of weighted transducers are composed. The lexicon reads a word letter by letter and gives
it a role (insult, threat, target, negation, report) and a weight; the weights of insults are learnt
from labelled documents for word beginnings, so inflected forms count too. Four small transducers
then read the roles of a clause: what is said, whether it has a target, is negated, or is reported
speech. Their composition ends in one state per clause pattern, whose weight scales what was said. A
logistic fit turns a document's clause scores into a probability.

Defined results: NULL and empty texts score as texts without any hostile clause; without labelled
documents of both kinds the built-in words and weights decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cadenza.llm.common import bounded_sample, is_held_out

# Roles of common words in English, German, French and Spanish.
ROLE_WORDS = {
    "insult": "idiot moron stupid pathetic scum trash loser worthless disgusting clown dumm abschaum imbécile ordure idiota basura",
    "threat": "kill hurt destroy beat burn shoot töten vernichten umbringen tuer détruire frapper matar destruir golpear",
    "target": "you your yourself they them their he she him her people du dich dir ihr euch sie tu toi te vous ils elles tú usted ustedes ellos",
    "negation": "not no never none without nicht kein keine nie ohne ne pas jamais sans nunca sin",
    "report": "said says wrote claimed called quoted sagte schrieb behauptete dit écrit dijo escribió",
}
ROLES = {word: role for role, words in ROLE_WORDS.items() for word in words.split()}

# What a clause pattern makes of the insults and threats in it.
TARGET, NEGATION, REPORT = 1.5, 0.4, 0.5

MAX_TRAINING_DOCS = 12_000
MIN_STEM, MAX_STEM = 3, 9
MIN_SUPPORT = 4
MIN_LOG_ODDS = 3.0
TOXIC_FROM = 0.7

_TOKENS = re.compile(r"[^\W\d_]+|[.!?;:\n]")


def _machine(role: str, seen: str) -> dict[tuple[str, str], str]:
    """A two-state transducer that moves from ``-`` to ``seen`` on a role and stays there."""
    return {("-", role): seen, (seen, role): seen}


def composed() -> tuple[dict[tuple[tuple, str], tuple], dict[tuple, float]]:
    """Moves of the composed clause transducers by (state, role), and the weight of each end state."""
    machines = [_machine("target", "target"), _machine("negation", "negated"), _machine("report", "reported")]
    states = list(product(("-", "target"), ("-", "negated"), ("-", "reported")))
    moves = {
        (state, role): tuple(m.get((s, role), s) for m, s in zip(machines, state, strict=True))
        for state in states
        for role in ROLE_WORDS
    }
    factors = {"target": TARGET, "negated": NEGATION, "reported": REPORT, "-": 1.0}
    return moves, {state: float(np.prod([factors[s] for s in state])) for state in states}


MOVES, ENDS = composed()
START = ("-", "-", "-")


class Lexicon:
    """Weighted word beginnings as a transducer over letters; a trailing ``$`` stands for the word's end."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.known: dict[str, tuple[str, float]] = {}
        self.harmless: set[str] = set()

    def read(self, word: str) -> tuple[str, float]:
        """Role and weight of a word; an empty role for most."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 500_000:
                self.known.clear()
            marked = f"{word}$"
            weight = max((self.stems.get(marked[:k], 0.0) for k in range(MIN_STEM, min(len(marked), MAX_STEM + 1) + 1)), default=0.0)
            role = ROLES.get(word, "")
            if weight > 0:
                role = "insult"
            elif role in ("insult", "threat"):
                weight = MIN_LOG_ODDS
            found = self.known[word] = (role, weight)
        return found

    def clears(self, text: str) -> bool:
        """True if no word of a text has a weight. Stretches between spaces are looked at once each."""
        if len(self.harmless) > 500_000:
            self.harmless.clear()
        for stretch in set(text.split()).difference(self.harmless):
            if any(self.read(word)[1] for word in _TOKENS.findall(stretch)):
                return False
            self.harmless.add(stretch)
        return True


def clause_scores(text: str | None, lexicon: Lexicon) -> tuple[float, int]:
    """Summed scores of a text's clauses, and its number of words and marks; (0, 0) without any score."""
    text = (text or "").lower()
    if lexicon.clears(text):
        return 0.0, 0
    tokens = _TOKENS.findall(text)
    total, said, state = 0.0, 0.0, START
    for token in [*tokens, "."]:
        if token in ".!?;:\n":
            total += said * ENDS[state]
            said, state = 0.0, START
            continue
        role, weight = lexicon.read(token)
        if role:
            said += weight
            state = MOVES[state, role]
    return total, len(tokens)


def _features(total: float, words: int) -> tuple[float, float, float]:
    return 1.0, np.log1p(total), np.log1p(100 * total / (words + 20))


def learn_stems(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of the word beginnings that mark toxic documents; rows of (text, toxic)."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = {f"{w}$" for w in _TOKENS.findall(text.lower())}
                counts.update((w[:k], toxic) for w, k in {(w[:k], k) for w in words for k in range(MIN_STEM, min(len(w), MAX_STEM + 1) + 1)})
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["stem", "toxic", "n"])

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return {}

    def documents(toxic: int) -> Column:
        return F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0))

    odds = ((documents(1) + 0.5) / (totals[1] + 1)) / ((documents(0) + 0.5) / (totals[0] + 1))
    rows = (
        labelled.select("text", "toxic")
        .mapInPandas(counted, "stem string, toxic int, n long")
        .groupBy("stem")
        .agg(F.log(odds).alias("weight"), documents(1).alias("support"))
        .where((F.col("support") >= MIN_SUPPORT) & (F.col("weight") >= MIN_LOG_ODDS))
        .collect()
    )
    return {r["stem"]: r["weight"] for r in rows}


def _fit_logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Newton steps for logistic regression, drawn weakly towards prior weights."""
    w = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.05 * (w - prior)
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w))
        w = w - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    Learns from about ``max_docs`` labelled documents at most, none of them held out. The driver gets
    word beginnings with enough support in that sample, and three numbers per document of it.
    """
    known = labels.where(~is_held_out("doc_id") & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(bounded_sample(known, "doc_id", max_docs), "doc_id")
    stems = learn_stems(sample)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(stems)
        for batch in batches:
            rows = [clause_scores(t, lexicon) for t in batch["text"]]
            yield pd.DataFrame(rows, columns=["total", "words"]).assign(toxic=batch["toxic"].to_numpy())

    weights = np.array([-4.0, 2.0, 1.0])
    fitted = sample.select("text", "toxic").mapInPandas(summed, "total double, words long, toxic int").toPandas()
    if fitted["toxic"].nunique() == 2:
        x = np.array([_features(t, n) for t, n in zip(fitted["total"], fitted["words"], strict=True)])
        weights = _fit_logistic(x, fitted["toxic"].to_numpy(float), weights)

    @F.pandas_udf(DoubleType())
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(stems)
        for texts in batches:
            x = np.array([_features(*clause_scores(t, lexicon)) for t in texts]).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

    return docs.select("doc_id", is_held_out("doc_id").alias("held_out"), scored("text").alias("score")).select(
        "*", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
