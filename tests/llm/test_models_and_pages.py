"""Scoring models, near duplicates and page extraction on small rows that the tests make up."""

import random
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from eventlens.llm.bag_minhash import near_duplicates, shingles, signatures, similarity
from eventlens.llm.host_consensus import extract_main_text, page_blocks
from eventlens.llm.line_crf import marginals, score_quality
from eventlens.llm.toxicity_gru import score_toxicity
from eventlens.llm.winnowing import WordHashes


def held_out_accuracy(scored, labels, label, threshold):
    rows = scored.where("held_out").join(labels, "doc_id").select("score", label).collect()
    return np.mean([(r.score >= threshold) == r[label] for r in rows])


@pytest.mark.parametrize("score, label, threshold", [(score_quality, "quality", 0.3), (score_toxicity, "toxic", 0.7)])
def test_scores_on_held_out_documents(spark, data_root, odd_documents, score, label, threshold):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    scored = score(docs, labels, columns=["doc_id"])
    assert scored.count() == docs.count()
    assert held_out_accuracy(scored, labels, label, threshold) > 0.95
    odd = score(odd_documents, labels).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
    assert len({r.score for r in score(odd_documents, labels.limit(0)).collect()}) == 1
    assert score(odd_documents.limit(0), labels).count() == 0


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    scores, links, n = rng.normal(size=(1, 5, 2)), rng.normal(size=(2, 2)), 4
    total, good = 0, np.zeros(n)
    for path in np.ndindex(*[2] * n):
        weight = np.exp(sum(scores[0, i, y] for i, y in enumerate(path)) + sum(links[a, b] for a, b in zip(path, path[1:])))
        total += weight
        good += weight * np.array(path)
    assert np.allclose(marginals(scores, np.array([n]), links)[0][0, :n, 1], good / total)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    estimates, exact = [], []
    for _ in range(40):
        keys = np.unique(rng.integers(0, 1 << 62, 200).astype(np.uint64))
        weights = rng.integers(1, 9, len(keys))
        a, b = (keys, weights), (keys[20:], weights[20:] + rng.integers(0, 3, len(keys) - 20))
        one, two = signatures([a, b])
        estimates.append((one == two).mean())
        exact.append(similarity(a, b))
    assert abs(np.mean(estimates) - np.mean(exact)) < 0.02


def test_near_duplicate_classes_equal_brute_force(spark, odd_documents):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(3, 150))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((100 + len(rows), " ".join(copy)))
    docs = odd_documents.unionByName(spark.createDataFrame([(i, t, "en", "s", 1, 1, "x", "y") for i, t in rows], odd_documents.schema))
    result = near_duplicates(docs).collect()
    assert len(result) == docs.count()
    hashes = WordHashes()
    texts = {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}
    bags = {i: shingles(t, hashes) for i, t in texts.items()}
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and (texts[a] == texts[b] or similarity(bags[a], bags[b]) >= 0.8):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert {r.doc_id: r.class_id for r in result if r.doc_id is not None} == root
    assert near_duplicates(docs.limit(0)).count() == 0


def test_edited_copies_of_one_text(spark):
    """Many copies that share buckets: most are too different, a few are linked through shorter ones."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(90):
        copy = list(base[: rng.choice([120, 120, 105, 98])])
        for at in rng.sample(range(len(copy)), rng.choice([0, 1, 2, 4, 4, 4, 5])):
            copy[at] = f"x{i}-{at}"
        rows.append((i, " ".join(copy)))
    hashes = WordHashes()
    bags = [shingles(t, hashes) for _, t in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if root[a] != root[b] and similarity(bags[a], bags[b]) >= 0.8:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert 5 < len(set(root)) < 85
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>no</p>";</script></head><body>
<header>Site</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">Cookies</div>
<article class=post12><h1>Big&nbsp;&amp;  <i>bo</i>ld</h1><p>One &lt;b&gt;<br>two<p>three <!-- x --> a < b
<form>Mail</form><div class="comments"><p>Nice!</div></article><aside>Side</aside><footer>&copy;</footer></body></html>"""


def test_main_text_by_host(spark):
    text = "Big & bold One <b> two three a < b"
    plain = '<div id="main1"><div class="{}"><p>{}</div></div><div class="teaser">short</div>'
    rows = [(1, "http://a.example/1", PAGE), (2, None, None), (3, None, ""), (4, "x", "no markup &eacute;"), (4, "x", "no markup &eacute;"),
            (5, "http://b.example/1", plain.format("story", "long " * 50)), (6, "http://b.example/2", plain.format("story", "long " * 40)),
            (7, "http://b.example/3", plain.format("story", "tiny").replace("short", "a longer teaser than text")), (8, "http://a.example/", '<p "unclosed')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert found[1] == text and found[2] == found[3] == "" and found[4] == "no markup é"
    assert found[5] == " ".join(["long"] * 50) and found[7] == "tiny"
    assert extract_main_text(pages).count() == len(rows) and extract_main_text(pages.limit(0)).count() == 0
    assert page_blocks("<p>a<script>b") == [("", False, "a")]


@pytest.mark.parametrize("page, text", [
    ('<article><p>One <svg class="icon"/>two</p><p>three</p></article>', "One two three"),
    ("<article><p>a<svg><path/>no</svg>b<iframe src=x /><p>c</article>", "a b c"),
    ('<article><p>a<p class="advert">Buy<br>now<p>b<ul><li>c<li class="share">Tell<li>d</ul><p class="cookie-notice">We bake</p>e</article>', "a b c d e"),
    ('<article><p>a</p></article><section class="user-responses"><p>Nice one, but far longer than the article</p></section>', "a"),
    ('<article><ul><li class="promo">x<ul><li>y</li></ul>z</li><li>a</ul><table><tr><td>b<td class="ad">x<td>c</table></article>', "a b c"),
])
def test_marked_blocks_go_and_text_after_empty_elements_stays(page, text):
    # The expected texts are made up for the test; so are the pages.
    assert " ".join(" ".join(t for _, beside, t in page_blocks(page) if not beside).split()) == text


@pytest.mark.parametrize("tag", ["td", "div"])
def test_many_unclosed_containers_need_little_memory(tag):
    page = "<table><tr>" + "".join(f'<{tag} class="cell">{i}' for i in range(50_000))
    tracemalloc.start()
    blocks = page_blocks(page)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(blocks) == 50_000 and peak < 100e6 and sum(len(path) for path, _, _ in blocks) < 60e6


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><p>{}</p><div class="sidebar">x</div></body>',
    '<body class="widget"><p>{}</p><div class="widget">x</div></body>',
    '<div class="elementor-widget"><p>{}</p></div><div class="menu">x</div>',
    '<div class="widget"><article><p>{}</p></article></div><div class="comments">' + "reply " * 90 + "</div>",
    '<main class="content-with-sidebar"><p>{}</p><div id="comments"><article class="comment">' + "reply " * 90 + "</article></div></main>",
])
def test_wrappers_named_after_what_stands_beside_keep_their_article(page):
    text = "The whole article, " * 9 + "to its end."
    assert [t for _, beside, t in page_blocks(page.format(text)) if not beside] == [text]


def test_articles_without_an_element_are_taken_whole(spark):
    lead, text, items = "What it is about, in short. " * 4, "The long rest of it. " * 45, "<li>one more thing to buy</li>" * 40
    short = f'<div class="post"><div class="text">{text}</div></div>'
    rows = [("a", f'<div class="post"><div class="lead">{lead}</div><div class="text">{text}</div></div><div class="teaser">short</div>'),
            ("b", f'<div class="post"><p>{lead}</p><ul>{items}</ul></div>'), ("c", f'<body><div class="lead">{lead}</div><div class="text">{text}</div></body>'),
            ("d", f'<div class="post"><div class="lead">{lead}</div><div class="text">{text}</div></div>'), ("d", short), ("d", short)]
    found = extract_main_text(spark.createDataFrame([(f"http://{host}.example/{i}", page) for i, (host, page) in enumerate(rows)], "url string, html string"))
    texts = [r.text for r in found.orderBy("url").collect()]
    both = (lead + text).strip()
    assert texts == [both, lead + " ".join(["one more thing to buy"] * 40), both, both, text.strip(), text.strip()]


def test_pipeline_keeps_one_of_equal_rows(spark, odd_documents, sf001):
    text = " ".join(f"word{i}" for i in range(60))
    copies = [(70, text), (70, text), (None, text), (60, text + " more"), (None, "alone " * 9), (None, "alone " * 9), (80, "another text of a few words")]
    docs = odd_documents.unionByName(spark.createDataFrame([(i, t, "en", "s", 1, 1, "x", "y") for i, t in copies], odd_documents.schema))
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, sf001)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 2, 4, 5, 7, 8, 9, 60, 80]
    assert corpus_pipeline.keep_one_of_each_class(spark, docs.limit(0), sf001).count() == 0


def test_pipeline_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns and 0.7 * before < docs.count() <= before
    assert corpus_pipeline.pack_sequences(spark, docs, sf001).select("doc_id").distinct().count() == docs.count()
