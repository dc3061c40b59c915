"""Frequent phrases and their scores against a plain count of every phrase."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np

from fleetcast.llm import phrase_mining
from fleetcast.llm.phrase_mining import frequent_phrases, score_phrases


def counted(rows):
    """Occurrences of every phrase, and all words, per language."""
    found, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    found[lang][tuple(words[i:i + size])] += 1
    return found, totals


def expected_scores(rows, least, top):
    out = []
    found, totals = counted(rows)
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in often.items():
            longer = [q for q in often if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * often[q] >= 80 * a for q in longer):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_rows(seed=5):
    """Random texts over few words, with fixed phrases, odd white space, and rare and missing languages."""
    rng = np.random.default_rng(seed)
    vocabulary = np.array(["The", "the", "Été", "über", "ab", "b", "New", "york", "x\x85y", "c-d", "99"])
    rows = []
    for i in range(300):
        words = rng.choice(vocabulary, rng.integers(1, 40)).tolist()
        for _ in range(rng.integers(0, 4)):
            words.insert(int(rng.integers(0, len(words) + 1)), "in the long run")
        marks = rng.choice([" ", "  ", "\t", ", ", ".", "\n", "\r\n", ": ", " ! "], len(words), p=[0.7, 0.05, 0.05, 0.05, 0.05, 0.03, 0.02, 0.03, 0.02])
        rows.append(("".join(w + m for w, m in zip(words, marks)), ["en", "de", None][i % 3]))
    # One text alone makes these frequent, so a sample easily misses them.
    rows.append(("only here once more " * 60, "fr"))
    return rows + [(None, "en"), ("", "en"), (" \n\t", None), ("word", None)] + [rows[0]] * 40


def check(spark, rows, least, top):
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found, totals = counted(rows)
    got = {(r.lang, tuple(r.phrase.split(" "))): (r["size"], r.a, r.n) for r in frequent_phrases(docs, least).collect()}
    assert got == {(lang, p): (len(p), a, totals[lang]) for lang, f in found.items() for p, a in f.items() if a >= least}
    scored = [tuple(r) for r in score_phrases(frequent_phrases(docs, least), top).collect()]
    assert sorted(scored) == expected_scores(rows, least, top)


def test_counts_and_scores_equal_a_full_count(spark):
    check(spark, made_up_rows(), 30, 25)


def test_the_sample_never_changes_the_result(spark, monkeypatch):
    # Without a sample nothing is proposed, so all phrases are left to the second pass.
    monkeypatch.setattr(phrase_mining, "SAMPLE", 0)
    check(spark, made_up_rows(8), 12, 2000)


def test_scores_that_outgrow_64_bits(spark):
    # Made-up counts of a very large corpus.
    many = 7 * 10**17
    rows = [("en", "a", 1, many + 1, 10**18), ("en", "b", 1, many + 2, 10**18), ("en", "a b", 2, many, 10**18)]
    (r,) = score_phrases(spark.createDataFrame(rows, "lang string, phrase string, size int, a long, n long")).collect()
    assert r.score == 2_000_000 * many // (2 * many + 3) == 999_999


def test_very_long_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([("a b " * 1_500_000 + "w" * 300_000, "en")], "text string, lang string")
    assert {(r.phrase, r.a) for r in frequent_phrases(docs, 1_000_000).collect()} >= {("a b", 1_500_000), ("b a b a", 1_499_998)}
    assert score_phrases(frequent_phrases(docs.limit(0))).count() == 0


def test_counting_holds_the_keys_of_a_task_once():
    random = np.random.default_rng(7)
    keys = [random.integers(0, 1 << 40, 1 << 19, dtype=np.uint64) for _ in range(12)]
    counts = Counter()
    tracemalloc.start()
    rows = [(batch.num_rows, sum(batch.column(1).to_numpy())) for batch in phrase_mining._tallies(iter(keys))]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(n for _, n in rows) == sum(map(len, keys))
    assert peak < 1.5 * 8 * phrase_mining._TOGETHER
    for batch in phrase_mining._tallies(iter([np.array([3, 1, 3], np.uint64), np.array([3], np.uint64)])):
        counts.update(dict(zip(*(c.to_pylist() for c in batch.columns))))
    assert counts == {1: 1, 3: 3}
