import re

import pytest

from eventlens.llm.host_rules import judge_by_host, text_counts
from eventlens.llm.queries import SITE_RULES
from eventlens.llm.url_filter import judge_urls
from eventlens.llm.winnowing import find_passages


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_text_counts(odd_documents):
    for row in odd_documents.where("doc_id is null or doc_id != 8").collect():
        assert text_counts(row.text) == brute_counts(row.text)
    assert text_counts("a b c d e f g h a b c d e f g h a") == (17, 17, 0, 0, 17)
    assert text_counts("word " * 9000)[4] == 9000


def test_host_record_decides_single_failures(spark):
    good = " ".join(f"plain{i}" for i in range(40))
    symbols = good + " #### ####"
    rows = [(i, good, "clean.example") for i in range(300)] + [(1000, symbols, "clean.example")]
    rows += [(2000 + i, symbols if i % 2 else good, "mixed.example") for i in range(40)]
    rows += [(3000 + i, symbols if i % 50 else good, "bad.example") for i in range(200)]
    kept = {r.doc_id: r.kept for r in judge_by_host(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(kept[i] for i in range(300)) and kept[1000]
    assert kept[2000] and not kept[2001]
    assert not any(kept[3000 + i] for i in range(200))


def test_host_rules_take_odd_rows(odd_documents):
    rows = judge_by_host(odd_documents).collect()
    assert len(rows) == odd_documents.count() and rows[0].asDict().keys() >= {"key", "row", "host", "kept"}
    assert all(not r.kept for r in rows if r.n_words < 20)
    assert judge_by_host(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://Blog.Shop.NET/en/1?x=/de/", "blog.shop.net", "/en/1", "net/", "block"),
    ("http://a.example.net/en/9#top", "a.example.net", "/en/9", "example.net/en/", "allow"),
    ("http://notexample.net/en/9", "notexample.net", "/en/9", "net/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http://net", "net", "", None, "allow"),
    ("http://x.org/fr/free-porn", "x.org", "/fr/free-porn", "org/fr/", "allow"),
    ("http://x.org/free-porn", "x.org", "/free-porn", None, "block"),
    ("http://x.org/pornography/sussex", "x.org", "/pornography/sussex", None, "allow"),
    ("http://x.org/casino/casino", "x.org", "/casino/casino", None, "allow"),
    ("http://casino.org/Poker", "casino.org", "/Poker", None, "block"),
    ("http://É.org?q=://b/c", "É.org", "", None, "allow"),
    ("example.net/en/1", "", "", None, "allow"),
    ("://\nx/y", "\nx", "/y", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_urls(spark, url, host, path, rule, verdict):
    row = judge_urls(spark.createDataFrame([(1, url, "mine")], "page_id int, url string, host string"), SITE_RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def brute_passages(text, items, window=10):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for item_id, item in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        size = min(window, len(own))
        runs = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words)):
            if tuple(words[i:i + size]) in runs:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_benchmark_passages(spark, odd_documents):
    letters = "abcdefghijklmnopqrstuvwxyz"
    items = [(1, " ".join(letters)), (2, "Lazy DOG"), (3, None), (4, "?!"), (10, " ".join(letters[12:25]) + " Ä Ö"),
             (10, " ".join(letters[12:25]) + " Ä Ö"), (11, "漢字 🙂")]
    texts = [(100, "x, " + "-".join(letters[3:14]) + " and " + "; ".join(letters[10:23]) + " lazy... dog lazy dog"), (101, " ".join(letters[:9]) + " " + " ".join(letters[:9])),
             (102, " ".join(letters) * 3), (103, " ".join(letters[12:25]) + " ä Ö"), (104, "lazy")]
    extra = spark.createDataFrame([(i, t, "en", "s", 1, 1, "x", "y") for i, t in texts], odd_documents.schema)
    docs = odd_documents.unionByName(extra)
    for bits in (1 << 15, 1 << 25):  # the small bit set lets many runs pass by chance
        rows = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), bits=bits).collect()
        assert len(rows) == docs.count()
        for row in rows:
            assert (row.n_words, row.n_hit, row.item_ids) == brute_passages(row.text, items)
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert not any(r.n_hit for r in find_passages(docs, nothing).collect())
    assert find_passages(docs.limit(0), nothing).count() == 0
