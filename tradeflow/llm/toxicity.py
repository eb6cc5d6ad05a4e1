"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon comes from labelled documents: words and word beginnings that mark toxic ones. It
is held as a trie, and words are matched by the product of the trie with a Levenshtein
automaton for one edit, made deterministic as it is used. Words that clean documents use are no
misspellings. The words around a hit tell whether it is quoted or aimed at somebody.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST, LONGEST_STEM = 4, 9  # characters of a learned word beginning
STEM_FROM = 5  # characters a word beginning needs before one edit is allowed in it
NEAR = 4  # words before and after a hit that make its context
QUOTES = "\"'“”„«»‘’"
REPORTING = frozenset("said says say wrote writes called calls quote quoted quoting word term".split())
ADDRESSING = frozenset("you your you're youre u ur yourself".split())
QUOTED, AIMED, MISSPELLED = 0.4, 1.5, 0.7  # factors of a hit's weight
WEAKEST = 0.35  # of the strongest term's weight; weaker terms are chance
REMEMBERED = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms with weights (a trailing * marks a word beginning), the logistic curve over evidence,
    and words that resemble a term but occur in clean documents."""

    terms: tuple[tuple[str, float], ...]
    curve: tuple[float, float, float]
    proper: frozenset[str] = frozenset()


class TermMatcher(dict):
    """Weight of the lexicon term that a word matches, 0 if none; remembers the words it has seen."""

    def __init__(self, terms: tuple[tuple[str, float], ...], proper: frozenset[str] = frozenset()):
        self.proper = proper
        self.children: list[dict[str, int]] = [{}]
        self.whole: list[float] = [0.0]
        self.stem: list[float] = [0.0]
        self.last: list[str] = [""]  # character that leads to a node
        self.depth: list[int] = [0]
        for term, weight in terms:
            node, word = 0, term.rstrip("*")
            for c in word:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.whole.append(0.0)
                    self.stem.append(0.0)
                    self.last.append(c)
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][c]
            (self.whole if word == term else self.stem)[node] = weight
        start = frozenset({(0, 0)})
        self.states, self.numbers = [start], {start: 0}
        self.stems = [False]  # whether a state holds the end of a word beginning
        self.steps: dict[tuple[int, str], int] = {}

    def step(self, state: int, c: str) -> int:
        """The state after one more character: all trie nodes within one edit of what was read."""
        reached = set()
        for node, edits in self.states[state]:
            children = self.children[node]
            if c in children:
                reached.add((children[c], edits))
            if edits == 0:
                reached.add((node, 1))
                for child in children.values():
                    reached.add((child, 1))
                    if c in self.children[child]:
                        reached.add((self.children[child][c], 1))
        found = frozenset(reached)
        if found not in self.numbers:
            self.numbers[found] = len(self.states)
            self.states.append(found)
            self.stems.append(any(self.stem[node] for node, _ in found))
        self.steps[state, c] = self.numbers[found]
        return self.numbers[found]

    def match(self, word: str) -> tuple[float, float]:
        """Greatest weight of the terms that the word holds as such, and of those it holds with one edit.

        An edit may not touch the last character of a word beginning, or a shorter beginning would do.
        """
        state, exact, near = 0, 0.0, 0.0
        for c in word:
            following = self.steps.get((state, c))
            state = self.step(state, c) if following is None else following
            for node, edits in self.states[state] if self.stems[state] else ():
                if not edits:
                    exact = max(exact, self.stem[node])
                elif self.last[node] == c and self.depth[node] >= STEM_FROM:
                    near = max(near, self.stem[node])
        for node, edits in self.states[state]:
            if edits:
                near = max(near, self.whole[node])
            else:
                exact = max(exact, self.whole[node])
                near = max([near, *(self.whole[child] for child in self.children[node].values())])
        return exact, near

    def __missing__(self, token: str) -> float:
        word = token.strip("".join({c for c in token if not c.isalnum()}))
        exact, near = self.match(word) if len(word) >= SHORTEST - 1 else (0.0, 0.0)
        weight = exact if word in self.proper else max(exact, MISSPELLED * near)
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = weight
        return weight

    def resembling(self, text: str | None) -> set[str]:
        """Words of a text that only an edit turns into a term."""
        words = {token.strip("".join({c for c in token if not c.isalnum()})) for token in set((text or "").lower().split())}
        found = ((word, *self.match(word)) for word in words if len(word) >= SHORTEST - 1)
        return {word for word, exact, near in found if near and not exact}

    def evidence(self, text: str | None) -> tuple[float, int, int, int]:
        """Weighted hits of a text, its number of words, and how many hits and quoted hits there are."""
        words = (text or "").lower().split()
        weights = list(map(self.__getitem__, words))
        if not any(weights):
            return 0.0, len(words), 0, 0
        total, hits, quoted = 0.0, 0, 0
        for k, weight in enumerate(weights):
            if weight:
                before, after = words[max(0, k - NEAR) : k], words[k + 1 : k + 1 + NEAR]
                opened = words[k][0] in QUOTES or any(w[0] in QUOTES for w in before)
                closed = words[k].rstrip(".,;:!?")[-1:] in QUOTES or any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in after)
                if opened and closed or not REPORTING.isdisjoint(before):
                    weight *= QUOTED
                    quoted += 1
                elif not ADDRESSING.isdisjoint(before + after):
                    weight *= AIMED
                total += weight
                hits += 1
        return total, len(words), hits, quoted


_matchers: dict[tuple, TermMatcher] = {}


def _matcher(terms: tuple, proper: frozenset[str] = frozenset()) -> TermMatcher:
    if (terms, proper) not in _matchers:
        _matchers.clear()
        _matchers[terms, proper] = TermMatcher(terms, proper)
    return _matchers[terms, proper]


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (text, toxic): in how many toxic and clean texts each word and word beginning occurs."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            terms = set()
            for word in {w.strip(".,;:!?\"'()*#$%&|") for w in (text or "").lower().split()}:
                if SHORTEST <= len(word) <= 40:
                    terms.add(word)
                    terms.update(word[:k] + "*" for k in range(SHORTEST, min(len(word), LONGEST_STEM + 1)))
            counts[toxic].update(terms)
        terms = list(counts[0].keys() | counts[1].keys())
        columns = [pa.array(terms, pa.string()), *(pa.array([counts[k][t] for t in terms], pa.int64()) for k in (1, 0))]
        yield pa.RecordBatch.from_arrays(columns, ["term", "n_toxic", "n_clean"])


def choose_terms(counted: list[tuple[str, int, int]], toxic: int, clean: int) -> tuple[tuple[str, float], ...]:
    """Terms with the log odds they add. Of terms that begin alike, the one that tells most in sum stands, and the longest if equal."""
    odds = lambda bad, good: float(np.log((bad + 0.5) / (toxic + 1)) - np.log((good + 0.5) / (clean + 1)))
    chosen: list[tuple[str, float]] = []
    stems: set[str] = set()
    inner: set[str] = set()
    for term, bad, good in sorted(counted, key=lambda x: (-x[1] * odds(*x[1:]), -len(x[0].rstrip("*")) * 2 + x[0].endswith("*"), x[0])):
        word = term.rstrip("*")
        if word in inner or any(word[:k] in stems for k in range(SHORTEST, len(word) + 1)):
            continue
        chosen.append((term, odds(bad, good)))
        if term != word:
            stems.add(word)
        inner.update(word[:k] for k in range(SHORTEST, len(word) + 1))
    strongest = max((weight for _, weight in chosen), default=0.0)
    return tuple((term, weight) for term, weight in chosen if weight >= WEAKEST * strongest)


def features(evidence: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Evidence as such and per hundred words, on a logarithmic scale, and a constant."""
    return np.stack([np.log1p(evidence), np.log1p(100 * evidence / np.maximum(words, 20)), np.ones(len(evidence))], axis=1)


def fit_curve(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on the features, by Newton's method with a light penalty."""
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3)
        w += np.linalg.solve(hessian, x.T @ (toxic - p) - 0.05 * w)
    return tuple(map(float, w))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column, sample: int = 4000, max_terms: int = 2000, id_col: str = "doc_id", text_col: str = "text",
) -> ToxicityModel:
    """Learn a lexicon and its curve from labelled documents.

    Uses at most `sample` documents of each label, drawn by a hash of the id from the rows of
    `labels` (id, `toxic` 0 or 1) for which `usable` holds, and at most `max_terms` terms.
    Without documents of both labels the lexicon is empty and all scores are 0.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).distinct()
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(sample) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(drawn[0].union(drawn[1]), "id").select("text", "toxic").checkpoint()
    sizes = {row["toxic"]: row["n"] for row in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel((), (0.0, 0.0, -50.0))
    counted = texts.mapInArrow(count_terms, "term string, n_toxic long, n_clean long").groupBy("term").agg(F.sum("n_toxic").alias("bad"), F.sum("n_clean").alias("good"))
    telling = counted.where((F.col("bad") >= max(3, toxic * 0.02)) & (F.col("bad") * clean > 4 * F.col("good") * toxic))
    terms = choose_terms([tuple(row) for row in telling.orderBy(F.desc("bad"), "good", "term").limit(max_terms).collect()], toxic, clean)

    def resembling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = set().union(*(_matcher(terms).resembling(text) for text in batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(sorted(words), pa.string())], ["word"])

    clean_words = texts.where("toxic = 0").select("text").mapInArrow(resembling, "word string").distinct()
    proper = frozenset(row["word"] for row in clean_words.collect())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_matcher(terms, proper).evidence(text)[:2] for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(pa.array([f[k] for f in found], pa.float64()) for k in (0, 1)), batch.column(1)], ["evidence", "words", "toxic"])

    weighed = np.array([tuple(row) for row in texts.mapInArrow(weigh, "evidence double, words double, toxic int").collect()], float)
    return ToxicityModel(terms, fit_curve(features(weighed[:, 0], weighed[:, 1]), weighed[:, 2]), proper)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from its words alone.

    Returns one row per row of `docs`: the id, `score` (0 to 1), `predicted` (1 from `threshold`
    on), `n_terms` (lexicon hits) and `n_quoted`. A null or empty text has the score of a text without hits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matcher = _matcher(model.terms, model.proper)
            found = [matcher.evidence(text.as_py()) for text in batch.column(1)]
            x = features(*(np.array([f[k] for f in found], float) for k in (0, 1)))
            score = 1 / (1 + np.exp(-np.clip(x @ np.array(model.curve), -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), *(pa.array([f[k] for f in found], pa.int32()) for k in (2, 3))], ["id", "score", "n_terms", "n_quoted"])

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scored = narrow.mapInArrow(run, "id long, score double, n_terms int, n_quoted int")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "n_terms", "n_quoted")
