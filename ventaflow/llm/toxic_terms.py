"""Toxicity of texts, by the abusive terms they hold, misspelled ones included.

The lexicon is learned from labelled texts: terms that toxic ones hold far more
often than chance allows, copies of a text counted once. It is stored as a trie, on which Levenshtein automata accept
every spelling within one edit, so a word meets all terms at once.

A term found counts by how much it speaks for a toxic text when spelled exactly
or not, and by its context: terms in quotation marks, or near words that report
speech, are likely quoted; those near a form of address or other abusive terms
are likely meant. What counts in this way, set against the length of the text,
gives the score by logistic regression.

Learning is limited to about ``SAMPLE`` labelled texts. Scoring reads every text
whole, task by task, without a shuffle.

Edge cases: null and empty texts hold no terms and get the score of such texts;
null labels are not learned from; repeated rows are scored alike; without both
labels every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventaflow.session import materialize

SAMPLE = 20_000
#: Words before and after a term that are its context, and words that a task remembers.
WINDOW, REMEMBERED = 6, 300_000
#: Letters of a word from which on it may be misspelled, and states of an automaton that a worker keeps.
SPELLED, STATES = 5, 50_000

#: How surprising a term's share of toxic texts must be, against the logarithm of the number of terms; evidence that counts.
CHANCE, LEAST = 1.5, 0.5

#: Words, with signs that stand in for letters, and quotation marks.
QUOTES = frozenset('"“”„«»‹›')
WORD = re.compile(rf"\w+(?:[@$*!]\w+)*|[{''.join(QUOTES)}]")
REPORTING = frozenset(
    "said says say saying called calls calling wrote writes word words term terms quote quoted quotes "
    "sagte sagt nannte nennt schrieb wort wörter begriff zitat "
    "dijo dice llamó llama escribió palabra palabras término cita "
    "dit disait appelé appelle écrit mot mots terme citation".split()
)
ADDRESS = frozenset("you your you're u ur du dich dir dein deine ihr euch tú te ti tu eres vosotros usted ustedes vous toi votre vos".split())
#: What a term's context says for abuse: at rest, when quoted, reported, addressed, and for each other term nearby.
MEANT, QUOTED, REPORTED, ADDRESSED, COMPANY = 3.0, -3.0, -2.0, 1.5, 0.5


def logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


class TermAutomaton:
    """The Levenshtein automata of all terms at once: it accepts every word within ``edits`` of one of them.

    Terms share their beginnings in a trie. A state is a set of places in the trie, each with the edits spent to
    get there; a letter left out, added or exchanged is an edit, and so are two neighbours that changed places.
    States are worked out when a word first leads to them, so most words cost one step a letter, or fewer.
    """

    def __init__(self, terms: Iterable[str], edits: int):
        self.edits = edits
        self.next: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.term.append(None)
                node = self.next[node][letter]
            self.term[node] = term
        self.letters = {letter for node in self.next for letter in node}
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.places: list[dict[tuple[int, str], int]] = []
        self.steps: list[dict[str, int | None]] = []
        self.found: list[tuple[int, str] | None] = []
        self._state({(0, ""): 0})

    def _state(self, places: dict[tuple[int, str], int]) -> int | None:
        """The number of a state. A place is a node and, after a swap, the letter that must come next."""
        reached = [place for place in places if not place[1]]
        for node, _ in reached:  # grows by places reached by leaving a letter out
            spent = places[node, ""] + 1
            for child in self.next[node].values() if spent <= self.edits else ():
                if places.get((child, ""), spent + 1) > spent:
                    places[child, ""] = spent
                    reached.append((child, ""))
        if not places:
            return None
        key = frozenset(places.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.places)
            self.places.append(places)
            self.steps.append({})
            self.found.append(min(((e, self.term[n]) for (n, swapped), e in places.items() if not swapped and self.term[n] is not None), default=None))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int | None:
        new: dict[tuple[int, str], int] = {}

        def reach(place: tuple[int, str], spent: int) -> None:
            if spent <= self.edits and new.get(place, spent + 1) > spent:
                new[place] = spent

        for (node, swapped), spent in self.places[state].items():
            if swapped:
                if letter == swapped:
                    reach((node, ""), spent)
                continue
            reach((node, ""), spent + 1)
            for other, child in self.next[node].items():
                reach((child, ""), spent + (other != letter))
                if other != letter and letter in self.next[child]:
                    reach((self.next[child][letter], other), spent + 1)
        return self._state(new)

    def nearest(self, word: str) -> tuple[str, int] | None:
        """The term with the fewest edits, the first in order if several, and the edits."""
        if len(self.places) > STATES:
            self._forget()
        state: int | None = 0
        for letter in word:
            letter = letter if letter in self.letters else ""
            steps = self.steps[state]
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if state is None:
                return None
        found = self.found[state]
        return found and (found[1], found[0])


@lru_cache(maxsize=2)
def automaton_of(terms: tuple[str, ...], edits: int) -> TermAutomaton:
    """A worker keeps the states of its automaton from task to task."""
    return TermAutomaton(terms, edits)


@dataclass
class Lexicon:
    """``exact`` and ``near`` say how much a term speaks for a toxic text, from 0 to 1, as spelled and misspelled."""

    exact: dict[str, float]
    near: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.terms, self.ordinary = tuple(self.exact), set()

    def find(self, word: str) -> tuple[str, int] | None:
        """The term that a word in lower case stands for, and its edits."""
        if word in self.exact:
            return word, 0
        return automaton_of(self.terms, 1).nearest(word) if len(word) >= SPELLED else None

    def weight(self, word: str) -> float:
        """How much a word in lower case speaks for a toxic text."""
        term, edits = self.find(word) or (None, 0)
        return 0.0 if term is None else self.near.get(term, self.exact[term]) if edits else self.exact[term]

    def abuse(self, text: str | None) -> tuple[float, int]:
        """What the terms of a text add up to in their contexts, and its number of words."""
        words = WORD.findall((text or "").lower())
        weights = {w: self.weight(w) for w in set(words) - self.ordinary}
        if len(self.ordinary) > REMEMBERED:
            self.ordinary.clear()
        self.ordinary.update(w for w, weight in weights.items() if not weight)
        found = {i for i, w in enumerate(words) if weights.get(w)} if any(weights.values()) else ()
        total = 0.0
        for i in found:
            before, after = words[max(0, i - WINDOW) : i], words[i + 1 : i + 1 + WINDOW]
            near = before + after
            context = (
                MEANT
                + QUOTED * (sum(w in QUOTES for w in before) % 2 == 1 and not QUOTES.isdisjoint(after))
                + REPORTED * (not REPORTING.isdisjoint(near))
                + ADDRESSED * (not ADDRESS.isdisjoint(near))
                + COMPANY * (sum(j in found for j in range(i - WINDOW, i + WINDOW + 1)) - 1)
            )
            total += weights[words[i]] / (1 + math.exp(-context))
        return total, len(words)


def measures(abuse: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What scores are based on: a constant, a first term and a second one, all abuse, its share of the text, and the length."""
    first, second = np.clip(abuse, 0, 1), np.clip(abuse - 1, 0, 1)
    return np.stack([np.ones(len(abuse)), first, second, np.log1p(abuse), np.log1p(100 * abuse / (50 + words)), np.log1p(words) / 10], axis=1)


@dataclass
class Toxicity:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        found = np.array([self.lexicon.abuse(t) for t in texts], float).reshape(-1, 2)
        return logistic(measures(found[:, 0], found[:, 1]) @ self.weights)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Newton's method on the mean logistic loss, with a small penalty on all weights but the first."""
    weights, ridge = np.zeros(x.shape[1]), penalty * np.diag([1e-3] + [1.0] * (x.shape[1] - 1))
    for _ in range(steps):
        p = logistic(x @ weights)
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge
        step = np.linalg.solve(bend, x.T @ (p - y) / len(x) + ridge @ weights)
        weights = weights - step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return weights


def surprise(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How unlikely it is that texts with a term are toxic so often by chance (the log-likelihood ratio G²)."""
    both = toxic + clean
    with np.errstate(divide="ignore", invalid="ignore"):
        return 2 * (np.where(toxic, toxic * np.log(toxic / (both * share)), 0) + np.where(clean, clean * np.log(clean / (both * (1 - share))), 0))


def mark(text: str | None) -> int:
    """The smallest hash of two neighbouring words, which most copies of a text have in common."""
    words = WORD.findall((text or "").lower())
    return min((crc32(f"{a} {b}".encode("utf-8", "replace")) for a, b in pairwise(words)), default=0)


def one_of_copies(texts: DataFrame) -> DataFrame:
    """Texts without most of their copies, near ones included, whose words would all seem to go with the label."""
    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(mark=[mark(t) for t in batch["text"]])

    rows = texts.mapInPandas(marked, "label int, text string, mark long")
    return rows.groupBy("mark", "label").agg(F.min("text").alias("text")).select("label", "text")


def _term_counts(texts: DataFrame, found_in) -> DataFrame:
    """How many toxic and clean texts hold each key that ``found_in(text)`` names."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = {1: Counter(), 0: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                held[label].update(found_in(text))
            keys = list(held[0] | held[1])
            yield pd.DataFrame({"term": pd.Series(keys, dtype=object), "toxic": [held[1][t] for t in keys], "clean": [held[0][t] for t in keys]})

    counts = texts.mapInPandas(count, "term string, toxic long, clean long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE
) -> Toxicity | None:
    """Lexicon and weights from about ``sample`` labelled documents; null if one of the labels is missing."""
    labels = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    labels = labels.groupBy(F.col(id_col).alias("of")).agg(F.max(label_col).cast("int").alias("label"))
    picked = labels.where(F.pmod(F.xxhash64("of"), F.lit(1_000_003)) < 1_000_003 * sample / max(labels.count(), 1))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.join(F.broadcast(picked), F.col("id") == F.col("of")).select("label", "text")  # bounded by the sample
    texts = materialize(one_of_copies(texts), "labelled-texts")
    sizes = dict(map(tuple, texts.groupBy("label").count().collect()))
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return None

    counts = _term_counts(texts, lambda text: {w for w in WORD.findall((text or "").lower()) if len(w) > 2})
    size = counts.agg(F.count("*")).first()[0]
    often = counts.where((F.col("toxic") > 2) & (F.col("toxic") * clean > 4 * F.col("clean") * toxic)).toPandas()  # bounded by the sample
    # The more terms there are, the more surprising are some by chance.
    often = often[surprise(often["toxic"].to_numpy(), often["clean"].to_numpy(), toxic / (toxic + clean)) > CHANCE * math.log(max(size, 2))]

    def speaks(held: int, held_clean: int, known: float) -> float:
        """From 0, as often in clean texts, to 1; a text's worth of evidence is taken from what is known."""
        rate, other, one = held / toxic, held_clean / clean, 1 / toxic
        speaks = 2 * (rate + known * one) / (rate + other + one) - 1
        return speaks if speaks >= LEAST else 0.0

    exact = {row.term: speaks(row.toxic, row.clean, 0.5) for row in often.itertuples()}
    spelled = Lexicon(exact)

    def misspelled(text: str | None) -> set[str]:
        return {hit[0] for w in set(WORD.findall((text or "").lower())) if (hit := spelled.find(w)) and hit[1]}

    near = _term_counts(texts, misspelled).collect() if exact else []  # a row per term
    lexicon = Lexicon(exact, {row["term"]: speaks(row["toxic"], row["clean"], (1 + exact[row["term"]]) / 2) for row in near})

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([lexicon.abuse(t) for t in batch["text"]], float).reshape(-1, 2)
            yield pd.DataFrame({"label": batch["label"], "abuse": found[:, 0], "words": found[:, 1]})

    rows = texts.mapInPandas(measure, "label int, abuse double, words double").toPandas()  # bounded by the sample
    return Toxicity(lexicon, fit_logistic(measures(rows["abuse"].to_numpy(), rows["words"].to_numpy()), rows["label"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: Toxicity | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely every document is toxic: ``doc_id`` and ``score``."""
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(batch["text"]) if model else np.zeros(len(batch))})

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(score, f"doc_id {kind}, score double")
