"""Encoding, languages, toxicity, pages, urls, fingerprints and benchmark leaks on made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from coursetrail.llm import bpe, decontaminate, html_text, language_id, link_trust, simhash, toxicity

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs TOKENIZER_DIR")
def test_ids_and_decoding_equal_the_tokenizers_library(spark, docs, texts):
    own = Tokenizer.from_file(VOCABULARY)
    odd = {100: "<|startoftext|>Hi<|endoftext|> ΣΑΣ İ ǅ \x1c\x85 don't 12½ 漢字🎉 é", 101: "x" * 3000}
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    for r in bpe.encode_and_decode(rows, VOCABULARY).collect():
        ids = own.encode({**texts, **odd}[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, own.decode(ids, skip_special_tokens=False))


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    common = {"aa": "the and of with that".split(), "bb": "der und nicht ist ein".split()}
    rows = [(k, " ".join(rng.choices(common[lang], k=12)), lang) for k in range(60) for lang in common]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 40"))
    found = language_id.identify(docs.where("doc_id >= 40"), model, [docs["lang"]]).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in found)
    assert model.predict([None, "", "12 !"])[0] == ["und"] * 3
    assert language_id.train(docs.limit(0)).predict(["text"])[0] == ["und"]


def test_toxic_words_are_found_with_marks_inside():
    rng = random.Random(2)
    plain = ["ba" + rng.choice("klmnrst") + rng.choice(["on", "er", "ing", "ou"]) for _ in range(200)]
    made = lambda bad: " ".join(rng.choices(plain, k=30) + (rng.sample(["zwoking", "gruffix", "vlomp"], 2) if bad else []))
    labels = [k % 4 == 0 for k in range(200)]
    model = toxicity.fit([made(t) for t in labels], np.array(labels))
    scores = model.score([made(True), made(False), made(False) + " z.w.o.king gru-ffix", "", None])
    assert (scores >= 0.7).tolist() == [True, False, True, False, False]
    assert toxicity.fit([], np.array([], dtype=bool)).score(["text"])[0] < 0.7


def test_toxic_words_survive_a_wrong_label():
    rng = random.Random(6)
    plain = ["ba" + rng.choice("klmnrst") + rng.choice(["on", "er", "ing", "ou"]) for _ in range(200)]
    insults = ["zwoking", "gruffix", "vlomp"]  # made up for the test
    labels = [k % 4 == 0 for k in range(200)]
    made = [" ".join(rng.choices(plain, k=30) + (rng.sample(insults, 2) if bad else [])) for bad in labels]
    made[1] += " " + " ".join(insults)
    model = toxicity.fit(made, np.array(labels))
    assert (model.score([" ".join(plain[:30]) + " gruffix vlomp", " ".join(plain[30:60])]) >= 0.7).tolist() == [True, False]


def test_main_text_of_a_page(spark):
    page = ('<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><header>Site</header><nav><a href="/">Home</a></nav>'
            '<div class="ad">Buy</div><article><h1>A &amp; B</h1><p>First  <b>bold</b>\n line<br><p>Second&nbsp;one</p>'
            '<div class="comments"><p>Reader says</p></div></article><footer>&copy;</footer></body></html>')
    rows = [(1, "http://a.com/x", page), (2, "http://a.com/y", None), (3, None, "no markup"), (4, "http://a.com/z", "")]
    found = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\nFirst bold line\nSecond one", 2: "", 3: "no markup", 4: ""}


@pytest.mark.parametrize("name", ["content has-sidebar", "site-content no-sidebar", "post with-comments", "layout sidebar-left", "post comments-open"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_a_wrapper_named_after_its_layout_keeps_the_article(name, tag):
    page = (f'<body><div class="{name}"><{tag} class="entry"><p>{"The story goes on. " * 9}</p></{tag}><div class="sidebar"><p>Most read</p></div>'
            f'<div class="comments"><p>{"Reader says. " * 9}</p></div></div></body>')
    assert html_text.main_text(page, None) == ("The story goes on. " * 9).strip()


def test_a_page_in_a_form_and_an_article_of_links():
    story = "The story goes on and on. " * 9
    form = f'<form id="aspnetForm"><div class="top"><a href="/">Home</a></div><div><p>{story}</p></div><div class="newsletter">Join us</div></form>'
    assert html_text.main_text(f"<html><body>{form}</body></html>", None) == story.strip()
    asked = f"<html><body><article><p>{story}</p><form><label>Your address</label></form></article></body></html>"
    assert html_text.main_text(asked, None) == story.strip()
    links = '<html><body><nav><a href="/">Home</a></nav><article><p><a href="1">First part</a></p><p><a href="2">Second part</a></p></article></body></html>'
    assert html_text.main_text(links, None) == "First part\nSecond part"


def test_pages_keep_their_headline_and_all_sections(spark):
    story, more = ("The story goes on. " * 20).strip(), ("Then it turns. " * 20).strip()
    pages = {1: f'<body><div class="post"><h1>Head</h1><div class="entry"><p>{story}</p></div></div></body>',
             2: f'<body><article><section class="a"><div><p>{story}</p></div></section><section class="b"><div><p>{more}</p></div></section></article></body>',
             3: f'<body><div class="post"><div class="entry"><p>Short</p></div></div><div class="report"><p>{more}</p></div></body>'}
    rows = [(k, f"http://{site}.com/{k}", p) for site in ("a", "b") for k, p in pages.items() if site == "a" or k == 1]
    found = {(r.url, r.text) for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {("http://a.com/1", f"Head\n{story}"), ("http://b.com/1", f"Head\n{story}"), ("http://a.com/2", f"{story}\n{more}"),
                     ("http://a.com/3", more)}


def test_urls_by_rule_and_by_standing(spark):
    rules = {"com/": "allow", "bad.com/x/": "block", "org/spam/": "block"}
    link = '<a href="http://spam.org/">s</a>'
    rows = [(1, "http://WWW.Bad.com/x/1", None), (2, "http://bad.com/y", None), (3, "http://spam.org/spam/1", None), (4, "http://friend.net/", link),
            (5, "http://spam.org/other?q", None), (6, None, None), (7, "no scheme", None), (8, "http://lone.net", None)]
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in
             link_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert found == {1: ("www.bad.com", "bad.com/x/", "block"), 2: ("bad.com", "com/", "allow"), 3: ("spam.org", "org/spam/", "block"),
                     4: ("friend.net", None, "block"), 5: ("spam.org", None, "block"), 6: ("", None, "allow"), 7: ("", None, "allow"),
                     8: ("lone.net", None, "allow")}


def test_distrust_reaches_hosts_many_links_away(spark):
    rows = [(k, f"http://h{k}.net/", f'<a href="http://h{k + 1}.net/">next</a>') for k in range(12)] + [(12, "http://h12.net/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.verdict for r in link_trust.judge_urls(pages, {"h12.net/": "block"}).collect()} == {"block"}


def test_fingerprints_tell_edits_from_other_texts(docs, texts):
    found = {r.doc_id: r for r in simhash.compare_with_edits(docs).collect()}
    assert set(found) == set(texts) and found[4].fingerprint == found[5].fingerprint
    assert found[1].n_chars == 0
    assert found[39].near_edited > found[39].near_next  # they share a passage, the edited text much more


def test_every_fingerprint_within_the_radius_is_found(spark):
    rng = random.Random(3)
    index = [rng.getrandbits(63) for _ in range(50)]
    queries = [f ^ sum(1 << b for b in rng.sample(range(63), k % 6)) for k, f in enumerate(index)]
    frame = lambda x: spark.createDataFrame([(v,) for v in x], "fingerprint long")
    found = {(r.query, r.found) for r in simhash.within_radius(frame(queries), frame(index), 3).collect()}
    assert found == {(q, f) for q in queries for f in index if (q ^ f).bit_count() <= 3}


def test_benchmark_items_are_found_with_edits(spark, texts):
    item = " ".join(texts[51].split()[:40])
    edited = item.replace("ko", "kx", 2).upper()
    rows = [(1, f"before {item} after"), (2, f"before\n{edited}"), (3, texts[50]), (4, None), (5, item[: len(item) // 2])]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.edits) for r in decontaminate.find_items(docs, benchmark).collect()) == [(1, 7, 0), (2, 7, 2)]
    assert decontaminate.find_items(docs, benchmark.limit(0)).count() == 0
    assert sorted(r.doc_id for r in decontaminate.without_benchmark(docs, benchmark).collect()) == [3, 4, 5]


def test_edited_items_of_every_length_are_found():
    rng = random.Random(8)
    for length in range(decontaminate.GRAM, 130):
        item = "".join(rng.choice("abcdefghij") for _ in range(length))
        edits = int(length * decontaminate.EDIT_SHARE)
        copy = list(item)
        for place in sorted(rng.sample(range(length), edits), reverse=True):
            copy[place : place + 1] = rng.choice(["", "z", copy[place] + "y"])
        text = "".join(rng.choice("klmnop ") for _ in range(200)) + "".join(copy) + "".join(rng.choice("klmnop ") for _ in range(200))
        found = {k: n for index in decontaminate.Items.of([7], [item]) for k, (n, _) in index.find([decontaminate.plain(text), "something else"]).items()}
        assert list(found) == [(0, 0)] and found[0, 0] <= edits, length
