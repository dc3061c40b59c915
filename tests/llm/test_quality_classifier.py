"""The quality classifier on made-up good and bad texts."""

import numpy as np
import pyarrow as pa

from fleetcast.llm.quality_classifier import MEASURES, QualityModel, estimate_prior, fit_quality, measure, score_quality


def made_up_texts(n, seed=1, bad_share=0.3):
    """Plain sentences, and junk: shouting, repeated words, and words with signs. Some junk starts plainly."""
    rng = np.random.default_rng(seed)
    words = np.array(["river", "stone", "the", "a", "über", "walks", "tree", "light", "of", "and", "été", "makes"] + [f"w{i}ord" for i in range(200)])
    texts, good = [], []
    for _ in range(n):
        picked = rng.choice(words, rng.integers(20, 300)).tolist()
        plain = ". ".join(" ".join(picked[i:i + 9]).capitalize() for i in range(0, len(picked), 9)) + "."
        bad = rng.random() < bad_share
        junk = [" ".join(w.upper() + "!!" for w in picked), " ".join(" ".join([w] * 12) for w in picked[:20]), " ".join(w + "###" for w in picked)][rng.integers(3)]
        texts.append((plain[:100] if rng.random() < 0.3 else "") + junk if bad else plain)
        good.append(not bad)
    return texts, np.array(good)


def test_scores_without_bad_examples(spark):
    texts, good = made_up_texts(3000)
    # The first third is labelled, but only its good texts are shown. The last third is never seen in the fit.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, quality string").repartition(4)
    trusted = spark.createDataFrame([(i,) for i in range(1000) if good[i]], "doc_id long")
    model = fit_quality(docs.where("doc_id < 2000"), trusted)
    assert abs(model.prior - 0.7) < 0.06
    rows = score_quality(docs, model).collect()
    assert rows[0].asDict().keys() == {"doc_id", "text", "quality"}
    held_out = [(r.quality, good[r.doc_id]) for r in rows if r.doc_id >= 2000]
    assert np.mean([(score >= 0.7) == is_good for score, is_good in held_out]) > 0.95


def test_odd_texts_and_missing_labels(spark):
    odd = [None, "", " \n\t", "word", "word", "a" * 400_000, "long text. " * 300_000]
    docs = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    none = docs.select("doc_id").limit(0)
    assert fit_quality(docs, none).edges == [] and fit_quality(docs.limit(0), none).edges == []
    assert {r.quality for r in score_quality(docs, QualityModel()).collect()} == {0.5}
    model = fit_quality(docs, docs.select("doc_id"))
    scores = {r.doc_id: r.quality for r in score_quality(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[1] == scores[2] and scores[3] == scores[4]
    assert score_quality(docs.limit(0), model).count() == 0


def test_measures_equal_a_plain_count():
    text = "One one two, THREE! one two\nthree x9 ## é"
    found = dict(zip(MEASURES, measure(pa.array(["", text, None]))[1]))
    words = text.split()
    assert np.isclose(found["words"], np.log1p(10)) and np.isclose(found["bytes per word"], len(text.encode()) / 10)
    assert np.isclose(found["capitals"], 6 / sum(c.isascii() and c.isalpha() for c in text))
    assert np.isclose(found["capital starts"], 2 / 10) and np.isclose(found["symbols"], 2 / 10)
    lowered = [w.lower() for w in words]
    assert np.isclose(found["repeated words"], sum(w in lowered[:i] for i, w in enumerate(lowered)) / 10)


def test_prior_of_a_known_mix():
    rng = np.random.default_rng(2)
    good, bad = rng.normal(2, 1, 9000), rng.normal(-2, 1, 2000)
    assert abs(estimate_prior(good[:4000], np.concatenate([good[4000:], bad])) - 5 / 7) < 0.03
