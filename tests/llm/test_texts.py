"""Operators that work on each text alone, against plain readings of the same texts."""

import json
import os
import pickle
import re
import subprocess
import sys
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from fleetcast.llm import tree_bpe
from fleetcast.llm.language_filters import fit_languages, predict_languages
from fleetcast.llm.main_text import extract_main_text, main_text
from fleetcast.llm.quality_fences import judge_quality
from fleetcast.llm.toxicity import MISSPELLED, NO_MATCH, STRONG, WEAK, Lexicon, ToxicityModel, fit_toxicity, match_counts, score_toxicity

#: Made-up texts with odd content.
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c", "Ünï ñ \x1c x́  é", "don't 'll!!'s <|endoftext|> x<|startoftext|>y", "漢字かな交じり文 " * 5, "word " * 300, "a" * 900 + "'s " + "!'" * 40]


def reference_ids(tokenizer, text):
    return tree_bpe.load_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_token_ids_match_the_tokenizer_and_decode(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD_TEXTS * 2)], "doc_id int, text string, token_id string")
    # A low limit sends most texts through the pieces and their joins.
    for limit in (tree_bpe.LONG_TEXT, 16):
        rows = tree_bpe.encode_texts(docs, tokenizer, long_text=limit, decoded="back").collect()
        assert len(rows) == 2 * len(ODD_TEXTS) and {r.token_id for r in rows} == {"kept"}
        for r in rows:
            ids = reference_ids(tokenizer, r.text)
            assert np.frombuffer(r.token_ids, "<u4").tolist() == ids, r.text
            assert r.back == tree_bpe.load_tokenizer(tokenizer).decode(ids, skip_special_tokens=False)
    assert tree_bpe.encode_texts(docs.limit(0), tokenizer).count() == 0


def test_tasks_are_given_few_texts_at_once(spark, tokenizer):
    docs = spark.createDataFrame([("a text",)], "text string")
    plan = tree_bpe.encode_texts(docs, tokenizer, decoded="back")._jdf.queryExecution().executedPlan().toString()
    # Arrow batches hold thousands of texts, whatever their length.
    assert plan.count("BatchEvalPython") == 1 and "ArrowEvalPython" not in plan


@settings(max_examples=150, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("abethinrsABé́' !.,1\n 漢<|>"), min_size=2, max_size=160), most=st.integers(5, 40))
def test_joined_halves_equal_the_whole(tokenizer, text, most):
    spec = tree_bpe.load_tokenizer(tokenizer)
    cuts = tree_bpe.halves(0, len(text), most)
    pieces = [tree_bpe.encode_stretch(spec, text[a:b], a) for a, b in zip(cuts, [*cuts[1:], len(text)])]
    assert tree_bpe.join_tree(spec, text, pieces, cuts).ids.tolist() == spec.encode(text, add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.sampled_from("abAB1' \t\n\x0b\x85\xa0\u0301\u1112\u1161İΣ漢😀.<|>"), max_size=60), max_size=8))
def test_words_encoded_together_equal_whole_texts(tokenizer, texts):
    spec = tree_bpe.load_tokenizer(tokenizer)
    texts = [*texts, "one<|endoftext|>two <|endoftext|>", "".join(texts)]
    assert [ids.tolist() for ids in tree_bpe.WordEncoder(tokenizer).encode(texts)] == [spec.encode(text, add_special_tokens=False).ids for text in texts]


def test_tasks_of_a_worker_share_tokenizer_and_words(tokenizer):
    arrive = lambda: pickle.loads(cloudpickle.dumps(tree_bpe.WordEncoder(tokenizer)))
    encoder = arrive()
    encoder.encode(["some words"])
    assert arrive() is encoder
    # Looking the tokenizer up for each text would compare its whole JSON text each time.
    before = tree_bpe.load_tokenizer.cache_info()
    for i in range(50):
        encoder.decode(encoder.encode([f"word{i} again"])[0])
    assert tree_bpe.load_tokenizer.cache_info() == before


def test_words_met_again_are_not_forgotten(tokenizer, monkeypatch):
    monkeypatch.setattr(tree_bpe, "REMEMBERED_WORDS", 5)
    encoded = []
    stretch = tree_bpe.encode_stretch
    monkeypatch.setattr(tree_bpe, "encode_stretch", lambda spec, text: encoded.extend(text.split()) or stretch(spec, text))
    encoder, texts = tree_bpe.WordEncoder(tokenizer), [f"often w{i} x{i}\n" for i in range(40)]
    assert [encoder.encode([text])[0].tolist() for text in texts] == [reference_ids(tokenizer, text) for text in texts]
    assert encoded.count("often") == 1 and len(encoder._ids) + len(encoder._older) < 20


@pytest.mark.parametrize("decoder", [None, {"type": "BPEDecoder", "suffix": "</w>"}])
def test_decoded_text_is_the_tokenizers(tokenizer, decoder):
    spec = json.dumps(json.loads(tokenizer) | {"decoder": decoder})
    encoder = tree_bpe.WordEncoder(spec)
    for text in ODD_TEXTS:
        ids = encoder.encode([text or ""])[0]
        assert encoder.decode(ids) == tree_bpe.load_tokenizer(spec).decode(ids.tolist(), skip_special_tokens=False)


PAGE = """<html><head><title>T</title><script>var x = "</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">Menu, one</a></li></ul></nav>
<div class="cookie-notice">We use cookies, many of them, every day.</div>
<div id="content"><article><h1>Title &amp; more</h1><p>First   paragraph, with commas, and <b>bold</b> words.
<p>Second paragraph,<br>after a break.</p><div class="share-buttons">Share this</div>
<form><p>Your name, please</p></form></article>
<section class="comments"><p>A reader says, at great length, that this is wrong, very wrong, and that it should be taken down at once.</p></section></div>
<aside>Other, related, stories</aside><footer>&copy; nobody</footer></body></html>"""


def test_page_text(spark):
    expected = "Title & more\nFirst paragraph, with commas, and bold words.\nSecond paragraph, after a break."
    plain = "<div><div><p>" + "Long text, with commas, in a plain container. " * 5 + "</p><p>And more.</div><div class='sidebar'><p>Not this</p></div></div>"
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>"), (5, plain), (6, "just, text")], "page_id int, html string")
    got = {r.page_id: r.main_text for r in extract_main_text(pages).collect()}
    assert got[1] == expected
    assert (got[2], got[3], got[4], got[6]) == ("", "", "", "just, text")
    assert got[5].endswith("container.\nAnd more.") and "Not this" not in got[5]
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


@pytest.mark.parametrize("container", ["article", "div"])
def test_no_article_text_is_lost(container):
    # Made-up page with a caption, a coloured code listing, and attributes that only look like quotes or marks of hidden parts.
    page = f"""<{container}><p title=it's>It's a first paragraph, with commas, and of some length.</p>
    <figure><img src=a.png><figcaption>A caption, as long as captions are.</figcaption></figure>
    <pre><code>x = 1 <span class="comment"># one</span></code></pre>
    <p style="overflow:hidden" data-note="a hidden > thing">It isn't hidden, and it stays, commas included.</p><p hidden>Gone</p></{container}>"""
    assert main_text(page) == "It's a first paragraph, with commas, and of some length.\nA caption, as long as captions are.\nx = 1 # one\nIt isn't hidden, and it stays, commas included."


@pytest.mark.parametrize("tag", ["div", "span", "ul><li"])
def test_deep_and_unclosed_elements_take_no_longer(tag):
    started = time.monotonic()
    assert main_text(f"<{tag}>" * 100_000 + "deep" + "</div></b>" * 100_000) == "deep"
    assert time.monotonic() - started < 20


def brute_force_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_adaptive_fences(spark):
    # Made-up texts: plain ones, some full of symbols, and a source where symbols are common.
    plain = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(250)]
    noisy = [" ".join(f"n{i}x{j}" + "$" * (j % 2) for j in range(60)) for i in range(250)]
    rows = [(i, t, "en", "prose") for i, t in enumerate(plain)] + [(1000 + i, t, "en", "code") for i, t in enumerate(noisy)]
    rows += [(2000, noisy[0], "en", "prose"), *((3000 + i, t, None, None) for i, t in enumerate([*ODD_TEXTS, "a b c a b c d\nx\nx\n\n" * 9]))]
    judged = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    for doc_id, text, _, _ in rows:
        r = judged[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_force_measures(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert all(judged[i].kept for i in range(250)) and all(judged[1000 + i].kept for i in range(250))
    assert not judged[2000].kept and not judged[3000].kept


def test_lexicon_automaton():
    lexicon = Lexicon({"idiot": True, "scum": True, "slur*": True, "meh*": False})
    kinds = {w: lexicon.match(w) for w in ("idiot", "idiott", "idot", "idio", "ifiot", "adiot", "iidiot", "scum", "scam", "slurring", "slur", "mehxy", "other", "")}
    assert kinds == {"idiot": STRONG, "idiott": MISSPELLED, "idot": MISSPELLED, "idio": MISSPELLED, "ifiot": MISSPELLED, "adiot": NO_MATCH, "iidiot": MISSPELLED,
                     "scum": STRONG, "scam": NO_MATCH, "slurring": STRONG, "slur": STRONG, "mehxy": WEAK, "other": NO_MATCH, "": NO_MATCH}
    assert match_counts(lexicon, 'You IDIOT! He said "idiot" once.\nAn idot.') == [1, 0, 1, 1]
    assert match_counts(lexicon, None) == [0, 0, 0, 0]


def test_toxicity_is_learned_from_labels(spark):
    # Made-up texts; the invented word "blarg" marks the toxic ones.
    rng = np.random.default_rng(1)
    words = lambda n: " ".join("".join(rng.choice(list("aeioklmnrst"), 5)) for _ in range(n))
    texts = [(i, words(30) + (" blarg " if i % 5 == 0 else " ") + words(30), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id int, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 300"))
    assert model.terms == {"blarg": True}
    scored = {r.doc_id: r.toxicity.score for r in score_toxicity(docs, model).collect()}
    assert all((scored[i] >= 0.7) == (i % 5 == 0) for i in range(400))
    assert fit_toxicity(docs, docs.where("toxic = 0")) == ToxicityModel()
    odd = score_toxicity(spark.createDataFrame([(1, None), (2, "")], "toxicity int, text string"), model).collect()
    assert len(odd) == 2


def test_rare_toxic_texts_are_learned_from_a_small_sample(spark):
    # Made-up texts of invented words: 40 of 20,000 are toxic and hold "blarg".
    docs = spark.range(20_000).selectExpr("id AS doc_id", "int(id % 500 = 7) AS toxic", "concat_ws(' ', 'word', chr(97 + id % 26), hex(id), if(id % 500 = 7, 'you blarg', 'you there'), chr(97 + id % 23), 'end') AS text")
    model = fit_toxicity(docs, docs, 2_000)
    found = score_toxicity(docs, model).where("toxicity.score >= 0.7").selectExpr("count(*) AS n", "sum(toxic) AS toxic").first()
    assert (found.n, found.toxic) == (40, 40)


def test_languages_of_held_out_texts(spark):
    # Made-up texts in two alphabets of syllables.
    rng = np.random.default_rng(2)
    syllables = {"aa": ["ba", "do", "ki", "lu"], "bb": ["zer", "wim", "öst", "häk"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(20))
    docs = spark.createDataFrame([(i, text(lang), lang) for i in range(100) for lang in syllables], "doc_id int, text string, lang string")
    filters = fit_languages(docs.where("doc_id < 70"))
    found = predict_languages(docs.where("doc_id >= 70"), filters)
    assert found.where(F.col("language.name") != F.col("lang")).count() == 0
    assert [tuple(r.language) for r in predict_languages(spark.createDataFrame([(None,), ("12 !",)], "text string"), filters).collect()] == [("und", 0.0)] * 2
    empty = fit_languages(docs.where("false"))
    assert {r.language.name for r in predict_languages(docs, empty).collect()} == {"und"}


def test_rare_language_among_many_texts(spark):
    # Made-up texts: 5 of the rare language among 4,000 of the common one.
    docs = spark.range(4005).select(F.when(F.col("id") < 5, "rare").otherwise("common").alias("lang"), F.concat(F.when(F.col("id") < 5, "zerwim östhäk wimzer häköst ").otherwise("badoki lukido kibalu dolu "), F.col("id")).alias("text"))
    filters = fit_languages(docs, fit_documents=100)
    assert filters.languages == ["common", "rare"]
    assert predict_languages(docs, filters).where(F.col("language.name") != F.col("lang")).count() == 0


def test_encoding_tasks_load_no_pandas():
    # Every worker of an executor would hold its own copy of it.
    code = "import sys, fleetcast.llm.tree_bpe; sys.exit('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}).returncode == 0
