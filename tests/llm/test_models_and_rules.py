"""Learned scores by held-out accuracy, rules and token counts by brute force, pages by worked examples."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from latelabel.llm import html_text, quality_classifier, quality_rules, token_counts, toxicity
from tests.llm.corpus import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_base_statistics_equal_brute_force(spark):
    docs = documents(spark)
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for doc in docs.collect():
        text = doc.text or ""
        w = WORD.findall(text)
        runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = text.split("\n")
        same = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
        row = found[doc.doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(w), sum(map(len, w)), same, len(repeated))
        assert row.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_rule_order_never_changes_a_verdict(spark):
    rows = ["good words make a good text of some length here", "BAD WORDS MAKE A LOUD TEXT OF SOME LENGTH HERE NOW",
            "a& b& c& d& e& f& g& h& i& j& k&", "| 1 | 2 | 3 | 4 | 5 | 6 | 7 | 8 | 9 |"]
    verdicts = [
        {r.doc_id: r.kept for r in quality_rules.judge(documents(spark, rows), rules).collect()}
        for rules in (quality_rules.RULES, quality_rules.RULES[::-1], None)
    ]
    assert verdicts[0] == verdicts[1] == verdicts[2]
    assert sum(verdicts[0].values()) == 0 or not any(v for k, v in verdicts[0].items() if k)


def _labelled(spark, column, spoil, share=0.3):
    """Made-up documents; ``spoil`` turns a clean text into one with label 1."""
    rnd = random.Random(3)
    words = ["".join(rnd.choice("lmnoprstu") for _ in range(5)) for _ in range(500)]
    rows, labels = [], []
    for i in range(900):
        sentences = [" ".join(rnd.choice(words) for _ in range(9)) + "." for _ in range(rnd.randrange(2, 9))]
        label = int(rnd.random() < share)
        rows.append(" ".join(spoil(sentences, rnd) if label else sentences))
        labels.append((i * 3, label if i % 50 else None))
    return documents(spark, rows), spark.createDataFrame(labels, f"doc_id long, {column} int")


def _insult(sentences, rnd):
    """Add a made-up insult; "vile" and "foul" stand for real ones."""
    sentences[rnd.randrange(len(sentences))] += f" such {rnd.choice(['Vile', 'foul'])} things."
    return sentences


@pytest.mark.parametrize("share", [0.5, 0.8])
def test_toxicity_is_learned_where_most_labels_are_toxic(spark, share):
    docs, labels = _labelled(spark, "toxic", _insult, share)
    model = toxicity.train(docs, labels, F.col("doc_id") % 2 == 0)
    held = toxicity.score(docs, model).join(labels, "doc_id").where("doc_id % 2 = 1 and toxic is not null").collect()
    assert np.mean([(r.score >= 0.7) == r.toxic for r in held]) > 0.97


def test_toxicity_is_learned_from_documents_and_found_in_sentences(spark):
    docs, labels = _labelled(spark, "toxic", _insult)
    model = toxicity.train(docs, labels, F.col("doc_id") % 2 == 0)
    held = toxicity.score(docs, model).join(labels, "doc_id").where("doc_id % 2 = 1 and toxic is not null").collect()
    assert np.mean([(r.score >= 0.7) == r.toxic for r in held]) > 0.97
    found = toxicity.offending_sentences(docs, model).collect()
    assert found and np.mean([bool(re.search("vile|foul", r.sentence, re.I)) for r in found]) > 0.95
    odd = documents(spark)
    assert toxicity.score(odd, model).where("score between 0 and 1").count() == odd.count()
    assert toxicity.without_toxic(odd, model).columns == odd.columns
    untrained = toxicity.train(odd, labels.limit(0), F.lit(True))
    assert not toxicity.score(odd, untrained).where("score > 0.01").count()


def test_quality_scores_tell_held_out_documents_apart(spark):
    docs, labels = _labelled(spark, "quality", lambda sentences, rnd: [s.upper() for s in sentences])
    features = quality_classifier.described(docs)
    model = quality_classifier.train(features, labels, F.col("doc_id") % 2 == 0)
    held = quality_classifier.score(features, model).join(labels, "doc_id").where("doc_id % 2 = 1 and quality is not null").collect()
    assert np.mean([(r.score >= 0.3) == r.quality for r in held]) > 0.97
    odd = quality_classifier.described(documents(spark))
    assert quality_classifier.score(odd, model).where("score between 0 and 1").count() == odd.count()
    blank = quality_classifier.train(odd, labels.limit(0), F.lit(True))
    assert {r.score for r in quality_classifier.score(odd, blank).collect()} == {0.5}


def test_isotonic_pools_neighbours_out_of_order():
    assert quality_classifier.isotonic(np.array([1.0, 0, 2, 3]), np.array([2.0, 2, 4, 3])).tolist() == [0.25, 0.25, 0.5, 1.0]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_histogram_answers_every_limit(spark):
    counted = token_counts.lengths(documents(spark), token_counts.tokenizer_file()).cache()
    n = [r.length for r in counted.collect()]
    assert n.count(0) == 2
    table = token_counts.histogram(counted)
    for r in table.collect():
        assert (r.docs_at_least, r.tokens_at_least) == (sum(x >= r.length for x in n), sum(x for x in n if x >= r.length))
        assert r.truncated_total == sum(min(x, r.length) for x in n)
        assert r.share_up_to == pytest.approx(np.mean([x <= r.length for x in n]))
    assert token_counts.truncated_totals(table, [7, 100]) == {k: sum(min(x, k) for x in n) for k in (7, 100)}


PAGE = """<html><head><title>T</title></head><body><div class="cookie-notice">We use cookies.</div>
<header><a href=/>Home</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<main><article><h1>A &amp; B</h1><p>First <b>bold</b>  line,<br>still
the first.<p>Second&nbsp;line &lt;here&gt; with <a href="x>y">a link</a>.<script>var a = "</p>";</script>
<ul><li>Point one<li>Point two</ul></article><section id="comments"><p>Nice read!</p></section></main>
<aside>More stories</aside><form><p>Sign up</p></form><footer>Contact us"""


def test_pages_yield_their_article_only():
    assert html_text.main_text(PAGE).split("\n") == [
        "A & B", "First bold line, still the first.", "Second line <here> with a link.", "Point one", "Point two",
    ]
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""
    assert html_text.main_text("<p>" * 20_000 + "deep" + "<div>" * 20_000) == "deep"


LONG = "<p>" + "many words of text " * 16 + "</p>"
MENU = "<div>" + "<a href=/>Elsewhere</a> " * 9 + "</div>"


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_short_parts_of_an_article_stay(tag):
    parts = f"<h1>Title</h1><p>The lede.</p><div>{LONG * 10}</div><section><h2>Part</h2><p>Short.</p></section><section>{LONG}</section>"
    lines = html_text.main_text(f"<body>{MENU}<{tag}>{parts}</{tag}></body>").split("\n")
    assert lines[:2] == ["Title", "The lede."] and lines[12:14] == ["Part", "Short."] and len(lines) == 15


def test_a_title_beside_the_article_stays():
    page = f"<main><h1>Title</h1><article><p>The lede.</p><div>{LONG * 10}</div></article>{MENU}</main>"
    lines = html_text.main_text(page).split("\n")
    assert lines[:2] == ["Title", "The lede."] and len(lines) == 12


@pytest.mark.parametrize("start, end", [
    ('<div class="content-sidebar-wrap"><article>', "</article></div>"), ('<main class="no-sidebar">', "</main>"),
    ('<article class="post has-comments">', "</article>"), ("<form action=/><div>", "</div></form>"), ('<div class="with-banner">', "</div>"),
])
def test_wrappers_that_mention_a_sidebar_keep_their_article(start, end):
    page = f'{start}<h2>Title</h2>{LONG * 3}<div class="share">Share this</div>{end}<form><p>Sign up</p></form>'
    lines = html_text.main_text(page).split("\n")
    assert lines[0] == "Title" and len(lines) == 4


def test_comments_longer_than_the_article_stay_out():
    comments = f'<div id="comments"><article class="comment-body">{LONG * 4}</article></div>'
    assert html_text.main_text(f"<article><h1>Title</h1>{LONG}</article>{comments}").split("\n")[0] == "Title"
    assert len(html_text.main_text(f"<article><h1>Title</h1>{LONG}</article>{comments}").split("\n")) == 2


def test_text_after_a_self_closed_svg_stays():
    page = '<article><p>One <svg/>two.</p><p><svg class="a=b" />Three <svg id=x/><path></svg>four.</p></article>'
    assert html_text.main_text(page).split("\n") == ["One two.", "Three four."]
    assert html_text.main_text("<p>One <svg viewBox='0 0 1 1'/> two") == "One two"


def test_pages_keep_a_row_each(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (2, None, None)], "page_id int, url string, html string")
    assert sorted((r.page_id, r.n_chars == len(r.text)) for r in html_text.extract(pages).collect()) == [(1, True), (2, True), (2, True)]


@pytest.mark.parametrize("part", [
    "<form><h1>Sign up</h1><p>Your address</p></form>", '<div class="comments"><h1>Comments</h1><p>First!</p></div>',
    '<div class="adsbygoogle">Buy now</div>', '<ins class="x"><div class="ads"><h1>Offer</h1></div></ins>',
])
def test_headings_keep_no_form_advert_or_comment_in_an_article(part):
    assert html_text.main_text(f"<article><h1>Title</h1>{LONG}{part}{LONG}</article>") == html_text.main_text(f"<article><h1>Title</h1>{LONG}{LONG}</article>")


def test_inline_elements_neither_split_nor_join_words():
    page = "<article><p>One<img src='x'>word and <b>bo</b>ld <button>Share</button>text<br>here.</p></article>"
    assert html_text.main_text(page) == "Oneword and bold text here."
