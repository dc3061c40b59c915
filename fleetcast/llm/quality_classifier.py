"""Text quality learned from trusted texts and unlabelled ones, without examples of bad text.

Texts known to be good are positives. All others are unlabelled: a mix of good and bad.
If a share ``prior`` of the mix is good, the risk of a classifier on bad texts is its risk on
the mix less ``prior`` times its risk on good ones, each text taken as bad. That estimate
must not fall below zero, which it does once a model overfits. So training minimises the
non-negative risk, and takes a step back whenever the part for bad texts gets negative.

The prior is estimated, too. A first model learns to tell trusted texts from the mix. Among
the texts that it finds most trustworthy there are hardly any bad ones, so the mix has
``prior`` times the share of them that the trusted texts have. The least such ratio counts.

A text is described by ``MEASURES``: its make-up as a whole and that of its worst stretch of
``STRETCH`` words. Each measure is cut into bins at its quantiles, and the score adds up a
weight per bin.

A null text counts as empty. All texts without a word are alike to the model.
Texts are read whole, whatever their length. Repeated rows are scored alike. Without trusted
texts every score is 0.5. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.frames import shield, unshield
from fleetcast.llm.word_arrays import mix, text_blocks, window_hashes, word_bounds, word_hashes

#: About as many trusted texts, and as many unlabelled ones, take part in a fit at most.
FIT_DOCUMENTS = 20_000
STRETCH = 64
BINS = 16
MEASURES = [
    "words", "bytes per word", "capitals", "digits", "symbols", "exclamations", "stops", "lines", "other scripts",
    "capital starts", "repeated words", "repeated runs", "worst capitals", "worst symbols", "worst exclamations", "worst repetition",
]
#: Smallest share of the trusted texts from which the prior is read.
LEAST_SHARE = 0.3


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_CAPITAL = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _CAPITAL | _bytes("abcdefghijklmnopqrstuvwxyz")
_KINDS = [_CAPITAL, _bytes("0123456789"), _bytes("#*$%&|<>=_+~^@\\/{}[]"), _bytes("!?"), _bytes(".,;:"), _bytes("\n")]


def measure(texts: pa.Array) -> np.ndarray:
    """The ``MEASURES`` of each text, one row per text."""
    out = np.zeros((len(texts), len(MEASURES)))
    for first, end, data, bounds in text_blocks(texts):
        starts, ends, firsts = word_bounds(data, bounds)
        rows = np.repeat(np.arange(end - first), np.diff(firsts))
        words, size = np.diff(firsts), np.diff(bounds)
        # Stretches: STRETCH words each, and the rest of a text.
        stretch = rows * 0 + (np.arange(len(rows)) - firsts[:-1][rows]) // STRETCH
        opens = np.flatnonzero(np.r_[True, (np.diff(rows) != 0) | (np.diff(stretch) != 0)][:len(rows)])
        per_text, per_stretch = [], []
        for kind in [*_KINDS, _LETTER]:
            sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
            per_text.append(sums[bounds[1:]] - sums[bounds[:-1]])
            per_stretch.append(np.add.reduceat(sums[ends] - sums[starts], opens) if len(opens) else np.zeros(0))
        hashes = word_hashes(data, starts, ends, lower=True)
        again = _seen_before(rows, hashes)
        runs = window_hashes(hashes, 3)
        inside = rows[:len(runs)] == rows[2:2 + len(runs)]
        run_again = _seen_before(rows[:len(runs)][inside], runs[inside])
        per_word = 1 / np.maximum(words, 1)
        letters = np.maximum(per_text[-1], 1)
        high = np.concatenate([[0], np.cumsum(data >= 128)])
        count = lambda hit: np.bincount(rows[:len(hit)][hit], minlength=end - first)
        block = np.column_stack([
            np.log1p(words), size * per_word, per_text[0] / letters, *(per_text[k] * per_word for k in range(1, 6)),
            (high[bounds[1:]] - high[bounds[:-1]]) / np.maximum(size, 1), count(_CAPITAL[data[starts]]) * per_word,
            count(again) * per_word, np.bincount(rows[:len(runs)][inside][run_again], minlength=end - first) * per_word,
            np.zeros((end - first, 4)),
        ])
        if len(opens):
            length = np.diff(np.r_[opens, len(rows)])
            # Short stretches say little, so they count as if they had a few plain words more.
            shares = [per_stretch[0] / (per_stretch[-1] + 40), per_stretch[2] / (length + 8), per_stretch[3] / (length + 8), np.add.reduceat(np.r_[False, (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])].astype(int), opens) / (length + 8)]
            for k, share in enumerate(shares):
                np.maximum.at(block[:, 12 + k], rows[opens], share)
        out[first:end] = np.where(words[:, None] > 0, block, 0)
    return out


def _seen_before(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each value occurred earlier in its text."""
    keys = hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))
    seen = np.ones(len(keys), dtype=bool)
    seen[np.unique(keys, return_index=True)[1]] = False
    return seen


@dataclass
class QualityModel:
    """Bin edges and weights of each measure, and the share of good texts in the mix."""

    edges: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    prior: float = 0.5

    def score(self, measures: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        if not self.edges:
            return np.full(len(measures), 0.5)
        return 1 / (1 + np.exp(-np.clip(self.weights[_cells(measures, self.edges)].sum(axis=1), -30, 30)))


def _cells(measures: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([k * BINS + np.searchsorted(e, measures[:, k], side="left") for k, e in enumerate(edges)])


def _descend(cells_good: np.ndarray, cells_mixed: np.ndarray, size: int, slope, steps: int = 400, rate: float = 0.05, keep: float = 1e-4) -> np.ndarray:
    """Adam steps along ``slope(good, mixed)``, which gives the derivative for the score of each text."""
    weights, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        d_good, d_mixed = slope(weights[cells_good].sum(axis=1), weights[cells_mixed].sum(axis=1))
        gradient = keep * weights
        for cells, d in ((cells_good, d_good), (cells_mixed, d_mixed)):
            gradient = gradient + np.bincount(cells.ravel(), np.repeat(d, cells.shape[1]), minlength=size)
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights = weights - rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts in the mix, from scores that rise with trustworthiness."""
    levels = np.quantile(good, np.linspace(0, 1 - LEAST_SHARE, 50))
    shares = [((good >= t).mean(), (mixed >= t).mean()) for t in levels]
    # The least of many ratios is low by chance, so each counts with its standard error.
    chance = lambda g, m: np.sqrt((1 - g) / (g * len(good)) + (1 - m) / (max(m, 1 / len(mixed)) * len(mixed)))
    return float(min(1.0, min(m / g * (1 + chance(g, m)) for g, m in shares)))


def fit_measures(good: np.ndarray, mixed: np.ndarray) -> QualityModel:
    """A model from the measures of trusted and of unlabelled texts."""
    if not len(good) or not len(mixed):
        return QualityModel()
    together = np.concatenate([good, mixed])
    edges = [np.unique(np.quantile(together[:, k], np.arange(1, BINS) / BINS)) for k in range(together.shape[1])]
    cells_good, cells_mixed = _cells(good, edges), _cells(mixed, edges)
    size = BINS * len(edges)

    # Each half is judged by what the other half taught: a model knows its own trusted texts too well.
    scores = np.zeros(len(good)), np.zeros(len(mixed))
    for half in (0, 1):
        apart = _descend(cells_good[half::2], cells_mixed[half::2], size, lambda g, m: ((_sigmoid(g) - 1) / max(1, len(g)), _sigmoid(m) / max(1, len(m))))
        for found, cells in zip(scores, (cells_good, cells_mixed)):
            found[1 - half::2] = apart[cells[1 - half::2]].sum(axis=1)
    prior = estimate_prior(*scores)

    def non_negative_risk(g: np.ndarray, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        as_bad_good, as_bad_mixed = _sigmoid(g), _sigmoid(m)
        if np.logaddexp(0, m).mean() >= prior * np.logaddexp(0, g).mean():
            return (prior * (as_bad_good - 1) - prior * as_bad_good) / len(g), as_bad_mixed / len(m)
        return prior * as_bad_good / len(g), -as_bad_mixed / len(m)

    return QualityModel(edges, _descend(cells_good, cells_mixed, size, non_negative_risk), prior)


def fit_quality(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", fit_documents: int = FIT_DOCUMENTS) -> QualityModel:
    """Learn from ``docs``, of which those in ``trusted`` (doc_id) are known to be good.

    Above ``fit_documents`` trusted or unlabelled texts, about that many take part, chosen by a hash of the id.
    """
    def some(rows: DataFrame, salt: str) -> DataFrame:
        share = min(1.0, fit_documents / max(1, rows.count()))
        return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) < int(share * 1_000_000))

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    # The chosen ids number about fit_documents, so every task can hold them.
    chosen = F.broadcast(some(trusted.select(F.col(doc_id).alias("doc_id")).distinct(), "trusted"))
    sample = texts.join(chosen, "doc_id", "left_semi").select("text", F.lit(True).alias("good")).unionByName(some(texts, "mixed").select("text", F.lit(False).alias("good")))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = measure(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(rows.tolist(), pa.list_(pa.float64())), batch.column(1)], ["measures", "good"])

    found = sample.mapInArrow(measured, "measures array<double>, good boolean").toArrow()
    rows = found["measures"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
    # Tasks may end in any order; sorted rows give the same sums each time.
    rows, good = rows[order := np.lexsort(rows.T)], found["good"].to_numpy()[order]
    return fit_measures(rows[good], rows[~good])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "quality") -> DataFrame:
    """All columns of ``docs`` and the score as ``into``, which replaces a column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(shared.value.score(measure(batch)))

    rows, names = shield(docs)
    kept = {name: given for name, given in names.items() if name != into}
    return rows.select(*unshield(kept), score(F.col(names[text])).alias(into))
