"""Operators that compare documents, against brute force on made-up rows."""

import hashlib
import itertools

import numpy as np

import corpus_pipeline
from corpus_pipeline import keep_one_of_each
from fleetcast.llm import passage_dedup
from fleetcast.llm.components import connected_components
from fleetcast.llm.curriculum_mix import place_documents, training_order
from fleetcast.llm.hash_forest import nearest_vectors
from fleetcast.llm.minhash_join import drop_near_duplicates, least_matches, near_duplicates
from fleetcast.llm.passage_dedup import WINDOW, cut_repeated_passages
from fleetcast.llm.site_lines import drop_site_lines


def made_up_texts(seed=3):
    """Groups of near copies, exact copies, short texts and texts that share a passage."""
    rng = np.random.default_rng(seed)
    fresh = lambda n: [f"w{x}" for x in rng.integers(0, 10**9, n)]
    texts = [None, "", " \n", "one two", "One  TWO", "a b c d e"]
    for _ in range(4):
        base = fresh(150)
        for _ in range(25):
            changed = list(base)
            for i in rng.choice(150, rng.integers(0, 7), replace=False):
                changed[i] = fresh(1)[0]
            texts.append(" ".join(changed))
        texts += [" ".join(base)] * 3
    passage = fresh(70)
    texts += [" ".join(fresh(40) + passage + fresh(30)) for _ in range(10)]
    return texts


def test_near_duplicate_components(spark):
    rows = list(enumerate(made_up_texts()))
    rows.append((None, rows[-1][1]))
    docs = spark.createDataFrame(rows + rows[10:12], "doc_id int, text string")
    sets = {}
    for i, text in rows[:-1]:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows) + 2
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    left = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    assert sorted(x for x in left if x is not None) == sorted(set(group.values())) and left.count(None) == 1
    assert near_duplicates(docs.limit(0)).count() == 0


def test_similarity_from_which_documents_link(spark):
    # Made-up texts: 3 of 150 words replaced leave 131 of 161 shingles in common, 81%.
    words = [f"w{i}" for i in range(150)]
    rows = [(1, " ".join(words)), (2, " ".join("new" if i in (30, 70, 110) else w for i, w in enumerate(words)))]
    docs = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)
    assert drop_near_duplicates(docs).count() == 2
    assert [r.doc_id for r in keep_one_of_each(spark, docs, "").collect()] == [1]
    assert (least_matches(85), least_matches(80), least_matches(100)) == (42, 37, 64)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (11, 10)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 120)}}


def test_repeated_passages_are_cut_once(spark):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame([*rows, rows[20], (None, rows[20][1])], "doc_id int, text string")
    first = {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - WINDOW + 1):
            first.setdefault(tuple(words[k:k + WINDOW]), i)
    found = cut_repeated_passages(docs).collect()
    assert len(found) == len(rows) + 2
    for r in found:
        words = (rows[20 if r.doc_id is None else r.doc_id][1] or "").split()
        gone = set()
        if r.doc_id is not None:
            for k in range(len(words) - WINDOW + 1):
                if first[tuple(words[k:k + WINDOW])] < r.doc_id:
                    gone |= set(range(k, k + WINDOW))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert r.kept_hash == hashlib.sha256(kept.encode()).hexdigest()
    assert cut_repeated_passages(docs.limit(0)).count() == 0


def test_a_phrase_of_many_documents_fills_no_shard(spark, monkeypatch):
    # Made-up texts: 45 words that all share, too few for a passage, then a part of one text and whole copies.
    rng = np.random.default_rng(8)
    fresh = lambda n: [f"w{x}" for x in rng.integers(0, 10**9, n)]
    phrase = fresh(45)
    texts = [fresh(40) + phrase + fresh(40) for _ in range(200)]
    texts += [fresh(10) + texts[7][20:80] + fresh(10), texts[3], texts[150]]
    search = passage_dedup._search_shard

    def search_small(stretches):
        assert sum(len(w.as_buffer()) for w in stretches["words"]) / 8 < 8000
        return search(stretches)

    monkeypatch.setattr(passage_dedup, "SHARD_WORDS", 4000)
    monkeypatch.setattr(passage_dedup, "_search_shard", search_small)
    found = cut_repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found} == {**dict.fromkeys(range(200), 0), 200: 60, 201: 125, 202: 125}


def test_site_lines(spark):
    # Made-up pages: one source repeats a footer, a copied article does not count as boilerplate.
    pages = [(i, f"story {i}\n footer \n\nend {i}", "big", "x") for i in range(60)]
    pages += [(100 + i, "copied story\nwith two lines", "big", "x") for i in range(40)]
    pages += [(200, "footer\nother site", "small", "x"), (201, None, None, "x"), (202, "", "big", "x")]
    got = {r.doc_id: r for r in drop_site_lines(spark.createDataFrame(pages, "doc_id int, text string, source string, frequent string")).collect()}
    assert len(got) == len(pages)
    assert all(got[i].text == f"story {i}\n\nend {i}" and got[i].lines_dropped == 1 for i in range(60))
    assert all(got[i].text == text and got[i].lines_dropped == 0 for i, text, _, _ in pages[60:])


def test_site_lines_of_small_sites(spark):
    # Made-up pages: sites of 2, 3 and 19 pages that repeat a footer.
    pages = [(100 * n + i, f"story {i}\nfooter", f"site {n}") for n in (2, 3, 19) for i in range(n)]
    got = drop_site_lines(spark.createDataFrame(pages, "doc_id int, text string, source string")).collect()
    assert {(r.source, r.lines_dropped, "footer" in r.text) for r in got} == {("site 2", 0, True), ("site 3", 1, False), ("site 19", 1, False)}


def test_mix_meets_its_targets(spark):
    sizes = {"a": 400, "b": 100, "c": 250, None: 50}
    docs = [(i, " ".join(["w"] * (1 + i % 9)), source, 1) for source, n in sizes.items() for i in range(n)] + [(5000, None, "a", 1)]
    placed = place_documents(spark.createDataFrame(docs, "doc_id int, text string, source string, size int"))
    rows = placed.select("source", "mix").collect()
    total = sum(r.mix["size"] for r in rows)
    by_source = {}
    for r in rows:
        assert r.mix.taken == len(r.mix.positions) * r.mix["size"] <= 2 * r.mix["size"]
        assert all(0 <= p <= 1 for p in r.mix.positions)
        by_source.setdefault(r.source, []).append(r.mix)
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    level = next(x for x in np.linspace(0, total, 200_001) if sum(min(2 * m[0].source_size, x * weights[s]) for s, m in by_source.items()) >= 1.5 * total)
    for source, mixes in by_source.items():
        target = min(2 * mixes[0].source_size, level * weights[source])
        assert abs(mixes[0].target - target) <= 0.01 * target
        assert abs(sum(m.taken for m in mixes) - mixes[0].target) <= 9
    assert training_order(placed).count() == sum(len(r.mix.positions) for r in rows)
    assert placed.limit(0).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    vectors = np.repeat(centres, 50, axis=0) + 0.3 * rng.normal(size=(1000, 16))
    vectors[500:510] = vectors[500]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0, None] * 8), (2080, [1.0])]
    found = {}
    for r in nearest_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>"), "vec_id % 20 = 0", k=10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 1000, 20))
    hits = 0
    for q, ranked in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1000), -scores)) if i != q][:10]
        assert [ranked[k][1] for k in range(1, 11)] == sorted((s for _, s in ranked.values()), reverse=True)
        assert all(s == scores[i] for i, s in ranked.values())
        hits += len(set(order) & {i for i, _ in ranked.values()})
    assert hits >= 0.9 * 10 * len(found)
    equal = [i for _, (i, _) in sorted(found[500].items()) if 500 < i < 510]
    assert equal and equal == sorted(equal)


def test_nearest_vectors_of_any_length_and_any_column(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 16)) * np.exp(rng.normal(size=1500))[:, None]
    found = nearest_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id int, embedding array<double>"), "vec_id % 20 = 0", k=10)
    assert found.count() == 750 and found.select("score").distinct().count() > 100
    hits = 0
    for q, i in found.select("query_id", "vec_id").collect():
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += i in np.argsort(-scores)[:10]
    assert hits >= 0.9 * 750


def test_stages_pass_other_columns_through(spark, tmp_path):
    # Made-up texts. The extra columns are named like those that the stages add.
    texts = ["You utter idiot, be gone. " * 3, "A calm walk by the river.", "Another calm day in the hills."] * 20
    rows = [(i, f"{text} {i}", "en", "site", i, i, i, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxicity long, lines_dropped long, _dropped long, mix long")
    docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert all(r.toxicity == r.lines_dropped == r["_dropped"] == r.mix == r.doc_id for r in kept.collect()), name
