"""Toxicity scores from a learned lexicon, matched with spelling errors and read in context.

**Lexicon.** Terms are learned from labelled documents: words, and stems that
many different words begin with, that occur far more often in toxic texts
than chance allows. A term counts once per surrounding (the words beside it),
so an article that was copied a thousand times adds one occurrence.

**Matching.** The lexicon is a trie. A Levenshtein automaton that allows one
error runs against it, and the states of the pair are worked out on demand
and remembered. Most words leave the automaton after a few characters. Short
terms, first letters and stems must match exactly; a stem matches any ending.
Strong terms hardly occur in clean texts. Weak ones do, but far less often.

**Context.** A match inside quotation marks is a mention, not abuse. The numbers of
strong, weak, misspelled and quoted matches, on a logarithmic scale, give a text's
score through a logistic model. It is fitted on the same labelled documents and
pulled towards fixed weights, so that cases without examples keep a sensible weight.

Null and empty texts match nothing and get the lowest score. Repeated rows
get equal scores. Without labels of both kinds the lexicon is empty and every
text gets the same low score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetcast.llm.frames import shield, unshield, written

#: Labelled documents that the lexicon and the weights are fitted on, about.
FIT_DOCUMENTS = 20_000
#: Terms kept, the most telling first.
LEXICON_SIZE = 4_000
#: Shortest term that may be misspelled.
FUZZY_LENGTH = 5
#: Lengths of stems, in letters.
STEM_LENGTHS = (3, 4, 5, 6, 7)
#: Characters around a match in which quotation marks are looked for.
CONTEXT = 80
#: Times that a strong term is likelier in a toxic text than in a clean one.
STRONG_ODDS = 9
#: Evidence (in nats) that a term must give against chance.
EVIDENCE = 11.0
TOXIC_FROM = 0.7

WORD = re.compile(r"[^\W\d_]+")
#: Kinds of match, the surest first, and their columns in a row of counts; quoted ones come last.
STRONG, WEAK, MISSPELLED, NO_MATCH = 0, 1, 2, 9
KINDS = ("strong", "weak", "misspelled", "quoted")
#: Prior weights: the bias, then one for each of ``KINDS``.
PRIOR = np.array([-3.5, 6.0, 1.5, 2.0, 0.5])
#: Words whose match a task remembers before it starts anew.
REMEMBERED_WORDS = 100_000
OPENING, CLOSING = "\"“„«‹", "\"”“»›"


class Lexicon:
    """A trie of terms and the lazily built automaton that matches words against it.

    ``terms`` maps each term to whether it is strong. Stems end with ``*``.
    """

    def __init__(self, terms: dict[str, bool]):
        self._next: list[dict[str, int]] = [{}]
        self._word: list[int | None] = [None]  # the kind of match of a word that ends here
        self._stem: list[int | None] = [None]  # the kind of match of a word that goes on from here
        self._long = [False]  # a strong word ends here that is long enough to be misspelled
        for term, strong in terms.items():
            node = 0
            for char in term.rstrip("*"):
                if char not in self._next[node]:
                    self._next[node][char] = len(self._next)
                    self._next.append({})
                    for kinds in (self._word, self._stem, self._long):
                        kinds.append(None)
                node = self._next[node][char]
            (self._stem if term.endswith("*") else self._word)[node] = STRONG if strong else WEAK
            self._long[node] = self._long[node] or strong and not term.endswith("*") and len(term) >= FUZZY_LENGTH
        self._states: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._moves: list[dict[str, int]] = []
        self._ends: list[int] = []
        self._passes: list[int] = []
        self._known: dict[str, int] = {}
        self._start = self._state(frozenset([(0, 0)]))

    def _state(self, pairs: frozenset) -> int:
        """The number of a set of (node, errors) pairs, with what a word that ends in it or passes it matches."""
        if pairs not in self._states:
            self._states[pairs] = len(self._sets)
            self._sets.append(pairs)
            self._moves.append({})
            exact = [node for node, errors in pairs if errors == 0]
            kinds = [self._word[node] for node in exact if self._word[node] is not None]
            # The last letter of a term may be missing.
            near = any(self._long[node] for node, errors in pairs if errors) or any(self._long[c] for node in exact if node for c in self._next[node].values())
            self._ends.append(min(kinds + [MISSPELLED] * near, default=NO_MATCH))
            self._passes.append(min((self._stem[node] for node in exact if self._stem[node] is not None), default=NO_MATCH))
        return self._states[pairs]

    def _step(self, state: int, char: str) -> int:
        after = set()
        for node, errors in self._sets[state]:
            child = self._next[node].get(char)
            if child is not None:
                after.add((child, errors))
            if errors == 0 and node:
                after.add((node, 1))  # a letter too many
                for other in self._next[node].values():
                    after.add((other, 1))  # a wrong letter
                    if char in self._next[other]:
                        after.add((self._next[other][char], 1))  # a letter missing
        self._moves[state][char] = to = self._state(frozenset(after)) if after else -1
        return to

    def match(self, word: str) -> int:
        """The kind of match of a lower-case word: STRONG, WEAK, MISSPELLED or NO_MATCH."""
        found = self._known.get(word)
        if found is not None:
            return found
        state, found = self._start, NO_MATCH
        for char in word:
            to = self._moves[state].get(char)
            state = self._step(state, char) if to is None else to
            if state < 0:
                break
            found = min(found, self._passes[state])
        if state >= 0:
            found = min(found, self._ends[state])
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        self._known[word] = found
        return found


@dataclass
class ToxicityModel:
    """The terms of a fitted lexicon, each strong or weak, and the weights of its matches."""

    terms: dict[str, bool] = field(default_factory=dict)
    weights: list[float] = field(default_factory=lambda: PRIOR.tolist())


def _quoted(text: str, start: int, end: int) -> bool:
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    opened = max(before.rfind(c) for c in OPENING)
    if opened < 0 or "\n" in before[opened:]:
        return False
    # Straight marks open and close alike: an even number before the word are closed pairs.
    if before[opened] == '"' and before.count('"') % 2 == 0:
        return False
    if before[opened] != '"' and any(c in before[opened + 1:] for c in CLOSING):
        return False
    closed = min((after.find(c) for c in CLOSING if c in after), default=-1)
    return closed >= 0 and "\n" not in after[:closed]


def match_counts(lexicon: Lexicon, text: str | None) -> list[int]:
    """How many matches of each of ``KINDS`` a text has."""
    counts = [0] * len(KINDS)
    lower = (text or "").lower()
    hits = {word: kind for word in set(WORD.findall(lower)) if (kind := lexicon.match(word)) != NO_MATCH}
    if hits:
        for found in WORD.finditer(lower):
            kind = hits.get(found.group())
            if kind is not None:
                counts[-1 if _quoted(lower, found.start(), found.end()) else kind] += 1
    return counts


def _features(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(counts)), np.log2(1.0 + counts)])


def _probability(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_features(counts) @ weights, -30, 30)))


def _fit_weights(counts: np.ndarray, toxic: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Logistic weights by Newton steps, with a Gaussian prior around ``PRIOR``. Each row stands for ``times`` texts."""
    x, w = _features(counts), PRIOR.copy()
    for _ in range(60):
        p = _probability(counts, w)
        slope = x.T @ (times * (toxic - p)) - (w - PRIOR)
        curve = (x * (times * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        # Full steps can overshoot where the probabilities are nearly certain.
        step = np.linalg.solve(curve, slope)
        w = w + step / max(1.0, np.abs(step).max())
    # More matches never make a text less toxic.
    return np.concatenate([w[:1], np.maximum(w[1:], 0)])


def _terms_of(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) > n + 1)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn a lexicon and weights from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    All labelled documents take part up to ``fit_documents``; beyond that about that many do, chosen by a
    hash of the id. Toxic and clean ones are drawn apart, each up to half of the sample and what the
    other kind leaves free, so that rare toxic texts are not lost among clean ones.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {0: 0, 1: 0} | {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    share = {kind: min(1.0, max(fit_documents / 2, fit_documents - sizes[1 - kind]) / max(1, sizes[kind])) for kind in (0, 1)}
    favour = share[1] / share[0]  # how many times likelier a toxic text is drawn than a clean one
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    chosen = known.where(drawn < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")  # about fit_documents ids at most
    texts = written(texts.groupBy(F.xxhash64("text").alias("body")).agg(F.first("text").alias("text"), F.max("toxic").cast("int").alias("toxic")), "toxicity-sample")
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_all = totals.get(1, 0), sum(totals.values())
    if not n_toxic or n_toxic == n_all:
        return ToxicityModel()
    rate = n_toxic / n_all

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[int]] = {}

        def partial() -> pa.RecordBatch:
            counts = pa.RecordBatch.from_pydict({"term": list(found), "clean": [c for c, _ in found.values()], "toxic": [t for _, t in found.values()]}, schema=pa.schema([("term", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())]))
            found.clear()
            return counts

        for batch in batches:
            for text, toxic in zip(*batch.columns):
                for term in {t for word in set(WORD.findall(text.as_py().lower())) if len(word) > 2 for t in _terms_of(word)}:
                    found.setdefault(term, [0, 0])[toxic.as_py()] += 1
                if len(found) > REMEMBERED_WORDS:
                    yield partial()
        yield partial()

    def evidence(clean, toxic):
        # How much likelier the split is at its own rate than at the overall one.
        share_toxic = toxic / (toxic + clean)
        return toxic * F.log(share_toxic / rate) + F.when(clean > 0, clean * F.log((1 - share_toxic) / (1 - rate))).otherwise(0.0)

    def telling(counts: DataFrame) -> DataFrame:
        often = F.col("toxic") / (F.col("toxic") + F.col("clean")) >= min(3 * rate, (1 + rate) / 2)
        return counts.where((F.col("toxic") >= 4) & often).withColumn("evidence", evidence(F.col("clean"), F.col("toxic"))).where(F.col("evidence") >= EVIDENCE)

    counted = texts.select("text", "toxic").mapInArrow(count_terms, "term string, clean long, toxic long")
    likely = telling(counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    candidates = {r["term"] for r in likely.orderBy(F.desc("evidence"), "term").limit(LEXICON_SIZE).collect()}

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: set[tuple[str, str, str, int]] = set()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = ["", *WORD.findall(text.lower()), ""]
                for i in range(1, len(words) - 1):
                    for term in _terms_of(words[i]):
                        if term in candidates:
                            out.add((term, words[i], f"{words[i - 1]} {words[i + 1]}", toxic))
            term, word, beside, toxic = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_pydict({"term": term, "word": word, "beside": beside, "toxic": toxic}, schema=pa.schema([("term", pa.string()), ("word", pa.string()), ("beside", pa.string()), ("toxic", pa.int32())]))

    places = texts.select("text", "toxic").mapInArrow(surroundings, "term string, word string, beside string, toxic int").distinct()
    by_term = places.groupBy("term").agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic"), F.count_distinct("word").alias("words"))
    kept = {r["term"]: r for r in telling(by_term).collect()}
    strong = {term: counts["toxic"] >= STRONG_ODDS * favour * counts["clean"] for term, counts in kept.items()}
    terms = {term: strong[term] for term in sorted(_without_covered(kept, strong))}

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            counts = np.array([match_counts(lexicon, t) for t in batch.column(0).to_pylist()], dtype=np.int32).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays([*(pa.array(c.copy()) for c in counts.T), batch.column(1)], [*KINDS, "toxic"])

    # One row per distinct combination of counts, whatever the number of texts.
    matched = texts.select("text", "toxic").mapInArrow(count_matches, ", ".join(f"{k} int" for k in (*KINDS, "toxic")))
    cells = matched.groupBy(*(F.least(F.col(k), F.lit(15)).alias(k) for k in KINDS), "toxic").count().orderBy(*KINDS, "toxic").collect()
    # A clean text stands for those that were not drawn, so that scores keep to the true share of toxic texts.
    times = np.array([r["count"] * (1 if r["toxic"] else favour) for r in cells])
    counts, toxic = np.array([[r[k] for k in KINDS] for r in cells], dtype=float), np.array([r["toxic"] for r in cells], dtype=float)
    return ToxicityModel(terms, _fit_weights(counts, toxic, times).tolist())


def _without_covered(kept: dict[str, Row], strong: dict[str, bool]) -> set[str]:
    """Drop stems that stand for one frequent word, and terms that a stem of the same strength covers."""
    best: dict[str, int] = {}
    for term, counts in kept.items():
        if not term.endswith("*"):
            for stem in _terms_of(term)[1:]:
                best[stem] = max(best.get(stem, 0), counts["toxic"])
    stems = {t for t, counts in kept.items() if t.endswith("*") and counts["words"] >= 4 and counts["toxic"] >= 2 * best.get(t, 0)}
    covers = lambda term: (f"{term[:n]}*" for n in STEM_LENGTHS if n < len(term.rstrip("*")))
    return {t for t in kept if (t in stems or not t.endswith("*")) and not any(s in stems and strong[s] >= strong[t] for s in covers(t))}


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``toxicity``: a struct of score (0 to 1) and the number of matches of each kind."""
    terms, weights = model.terms, np.array(model.weights)

    @F.arrow_udf("struct<score:double," + ",".join(f"{k}:int" for k in KINDS) + ">")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(terms)
        for batch in batches:
            counts = np.array([match_counts(lexicon, t.as_py()) for t in batch], dtype=np.int32).reshape(-1, len(KINDS))
            yield pa.StructArray.from_arrays([pa.array(_probability(counts, weights)), *(pa.array(c.copy()) for c in counts.T)], ["score", *KINDS])

    rows, names = shield(docs)
    return rows.select(*unshield(names), score(F.col(names[text])).alias("toxicity"))
