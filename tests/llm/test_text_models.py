"""Held-out accuracy of the text models on small tables built here, with made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from chirpline.llm.html_blocks import blocks, fit_labeller, marked_blocks, with_article
from chirpline.llm.quality_classifier import fit_quality, with_score
from chirpline.llm.toxicity import ToxicityModel, fit_toxicity, typical_strings


def sentence(rng: random.Random, words: int = 9) -> str:
    return " ".join("".join(rng.choice("abdeilmnorstu") for _ in range(rng.randrange(3, 9))) for _ in range(words)).capitalize() + "."


def accuracy(scored) -> float:
    return scored.where((F.col("score") >= 0.5) == (F.col("label") == 1)).count() / scored.count()


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    rows = []
    for i in range(240):
        good = i % 3 > 0
        text = " ".join(sentence(rng) for _ in range(8))
        rows.append((i, text if good else text.upper().replace(" ", "!! "), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = table.select("doc_id", F.col("label").alias("quality"))
    model = fit_quality(table, labels, F.col("doc_id") % 4 != 0)
    assert accuracy(with_score(table.where("doc_id % 4 = 0"), model)) > 0.95
    assert 0 <= with_score(spark.createDataFrame([(None,)], "text string"), model).first()["score"] <= 1
    assert fit_quality(table, labels, F.lit(False)).score(["any"])[0] == 0.5


def test_toxicity_finds_words_with_inserted_characters(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        found = [sentence(rng) for _ in range(5)]
        if i % 3 == 0:
            found[i % 5] = found[i % 5].replace(" ", f" {rng.choice(['blockhead', 'nitwit'])} ", 2)
        rows.append((i, " ".join(found), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_toxicity(table, table.select("doc_id", F.col("label").alias("toxic")), F.col("doc_id") % 4 != 0)
    assert accuracy(with_score(table.where("doc_id % 4 = 0"), model)) > 0.95
    plain, spelled, clean, empty = model.score(["You nitwit. Nitwit!", "You n.i.t.w.i.t. N i t w i t!", "You reader. Reader!", None])
    assert min(plain, spelled) > max(clean, empty)


def test_toxicity_finds_short_words_and_unspaced_scripts():
    # Made-up texts; "zug" and the two characters stand for insults.
    rng = random.Random(5)
    han = lambda n: "".join(chr(rng.randrange(0x4E00, 0x4F00)) for _ in range(n))
    for insult, text in (("zug", lambda bad: sentence(rng).replace(" ", f" {bad} " if bad else " ", 1)), ("\u7b28\u86cb", lambda bad: han(6) + bad + han(6))):
        y = np.arange(200) % 4 == 0
        texts = [text(insult if bad else "") for bad in y]
        model = ToxicityModel(typical_strings(texts, y))
        model.fit(list(model.vectors(texts)), y.astype(float))
        toxic, clean = model.score([text(insult) for _ in range(20)]), model.score([text("") for _ in range(20)])
        assert toxic.min() > 0.5 > clean.max()


def test_articles_are_found_in_other_layouts(spark):
    rng = random.Random(3)
    page = lambda: (
        f"<html><head><title>x</title></head><body><nav><a href=a>{sentence(rng, 2)}</a></nav><article><h1>{sentence(rng, 4)}</h1>"
        + "".join(f"<p>{sentence(rng, 14)}" for _ in range(5)) + f"</article><footer>{sentence(rng, 3)}</footer></body></html>"
    )
    table = spark.createDataFrame([(page(),) for _ in range(80)] + [(None,), ("",)], "html string")
    model = fit_labeller(table)
    other = "<div id=menu><a>Home</a></div><div class='post-content'><p>One &amp; two\n three, at last.</p><p>Four more words here.</p></div><div class=comments><p>Nice one.</p></div>"
    found = with_article(spark.createDataFrame([(other, 1), (None, 2)], "html string, article int"), model).collect()
    assert [r["article"] for r in found] == ["One & two three, at last.\nFour more words here.", ""]


def test_articles_are_learnt_from_few_long_pages_among_others(spark):
    rng = random.Random(4)
    menu = lambda: "<nav>" + "".join(f"<a href=a>{sentence(rng, 2)}</a><hr>" for _ in range(20)) + "</nav>"
    long = lambda: f"<body>{menu()}<article>" + "".join(f"<p>{sentence(rng, 14)}</p>" for _ in range(300)) + f"</article><footer>{sentence(rng, 3)}</footer></body>"
    pages = [long() for _ in range(30)]
    assert min(map(len, pages)) > 15_000
    model = fit_labeller(spark.createDataFrame([(p,) for p in pages] + [(f"<div>{sentence(rng)}</div>",) for _ in range(2000)], "html string"))
    page = long()
    text = with_article(spark.createDataFrame([(page,)], "html string"), model).first()["article"]
    assert text.split("\n") == re.findall("<p>(.*?)</p>", page)


def test_head_ends_at_the_first_tag_of_the_body():
    texts = lambda html: [text for _, text, _ in blocks(html)]
    assert texts("<html><head><title>T</title><article><p>Hello there.</p></article>") == ["Hello there."]
    assert texts("<head><script>x<p></script><noscript><p>No</p></noscript><meta a=b><p>One<p>Two") == ["One", "Two"]


def test_adverts_and_comments_inside_an_article_are_not_text():
    page = blocks("<article class=post><p>Text.</p><div class='ad box'>Buy</div><ul id=comments><li>Nice</li></ul></article><p>Other")
    assert marked_blocks(page).tolist() == [1, 0, 0, 0]


def test_articles_are_found_if_no_page_marks_them(spark):
    rng = random.Random(9)
    deep = lambda inner: "<div>" * 15 + inner + "</div>" * 15
    page = lambda text: (
        f"<html><head><title>x</title><nav><a href=a>{sentence(rng, 2)}</a></nav><div class=story>{''.join(f'<p>{t}</p>' for t in text)}</div>"
        f"<div class=sidebar>{deep('<p>' + sentence(rng, 12) + '</p>')}</div><footer>{sentence(rng, 3)}</footer>"
    )
    model = fit_labeller(spark.createDataFrame([(page([sentence(rng, 14) for _ in range(5)]),) for _ in range(60)], "html string"))
    text = [sentence(rng, 14) for _ in range(4)]
    assert model.extract([blocks(page(text))]) == ["\n".join(text)]


def test_letter_triples_of_a_word_do_not_depend_on_its_neighbours():
    from chirpline.llm.toxicity import MAX_WORD, kernel_vectors

    words = ["^abc$", "", "a.b-c", "x", "漢字語", "ab" * MAX_WORD, "\ud800bcd", "^word$"]
    together = kernel_vectors(words)
    assert all((row == kernel_vectors([word])[0]).all() for word, row in zip(words, together))
    assert (together[2] == kernel_vectors(["abc"])[0]).all() and not together[[1, 3]].any()
    assert (together[5] == kernel_vectors(["ab" * (MAX_WORD // 2)])[0]).all()
