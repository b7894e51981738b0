import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventlens.llm import hard_negatives, piece_codec, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="session")
def piece_model():
    return piece_codec.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


# --- vocabulary ids -------------------------------------------------------------

def test_agenda_merges_like_the_library(piece_model):
    encoder, library = piece_codec.MergeEncoder(piece_model), SentencePieceProcessor(model_proto=piece_model)
    draw = random.Random(5)
    parts = [" ", "   ", "\n", "\t", "▁", "the", "ing", "é", "漢字", "🙂", "a", "b", "\x00", "<0x0A>", "</s>", ".", ",", "​", "é́"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)]
    texts += ["x" * 5000, "abcdefgh" * 4000, " " * 3000 + "end"]
    for text in texts:
        ids = [i for word in (encoder.cut.findall("▁" + text.replace(" ", "▁")) if text else []) for i in encoder.merge(word)]
        assert ids == library.encode(text), text[:80]
    ids, agreed = encoder.encode(texts)
    assert [np.frombuffer(i, np.int32).tolist() for i in ids] == library.encode(texts)
    assert all(agreed) and not encoder.differing


def test_encoded_documents_decode_again(spark, odd_documents, piece_model):
    library = SentencePieceProcessor(model_proto=piece_model)
    got = piece_codec.encode_pieces(odd_documents, piece_model)
    assert got.columns == [*odd_documents.columns, "ids", "decoded", "agreed"]
    rows = got.collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert row["agreed"] and list(row["ids"]) == library.encode(row["text"] or "", add_eos=True)
        assert row["decoded"] == (row["text"] or "")
    clash = odd_documents.withColumn("ids", F.lit("own"))
    assert piece_codec.encode_pieces(clash, piece_model, decode=False).where("decoded IS NULL").count() == len(rows)
    assert piece_codec.encode_pieces(odd_documents.limit(0), piece_model, columns=["doc_id"]).collect() == []


# --- ranked search --------------------------------------------------------------

def ranked_by_reading(documents, items, size=20):
    """Every document scored for every item."""
    terms = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in documents]
    n, total = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    df = Counter(t for _, ts in terms for t in set(ts))
    rows = []
    for item, text in set(items):
        scored = []
        for doc_id, ts in terms:
            times, score = Counter(ts), 0
            for term in TERM.findall((text or "").translate(LOWER)):
                if times[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
                    score += weight * (10**9 * times[term] // (1000 * times[term] + 12 * (75 + 25 * len(ts) * n // total)))
            if score:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:size])]
    return sorted(rows, key=repr)


def test_search_equals_scoring_every_document(spark):
    draw = random.Random(3)
    words = [f"w{int(draw.paretovariate(0.6)) % 400}" for _ in range(3000)] + ["Über", "naïve", "A1", "漢字"]
    documents = [(i * 3 % 701, " ".join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(700)]
    documents += [(1000 + i, "the very same text w1 w2 w77") for i in range(300)]  # ties, decided by id
    documents += [(None, "w1 w2 w77"), (5, None), (5, ""), (9, "--- ,,,"), (2000, "w3 " * 30_000), (2000, "w3 " * 30_000)]
    items = [("a", "W1 w2 w2, w77"), ("b", "über w3 naïve"), ("c", None), ("d", ""), ("e", "nowhere found"), (None, "w5 w6"),
             ("f", "the same text"), ("f", "the same text"), ("g", " ".join(draw.choices(words, k=300)))]
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumn("n", F.lit("extra")).repartition(5)
    asked = spark.createDataFrame(items, "item_id string, text string")
    got = ranked_search.search_documents(docs, asked)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == ranked_by_reading(documents, items)


def test_search_takes_many_items_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 40)
    monkeypatch.setattr(ranked_search, "CELLS", 16)
    documents = [(i, f"w{i % 7} w{i % 5} w{i % 3}") for i in range(60)]
    items = [(i, f"w{i} w{i + 1} longer") for i in range(6)]
    got = ranked_search.search_documents(spark.createDataFrame(documents, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == ranked_by_reading(documents, items)


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert ranked_search.search_documents(none, items).collect() == []
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert ranked_search.search_documents(docs, items.limit(0)).collect() == []


# --- hard negatives -------------------------------------------------------------

def mined_by_scoring(rows, every, positives=5, negatives=10):
    """Every row scored for every anchor."""
    known = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for anchor, label, vector in known:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in known if i != anchor)
        for negative_of, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, i) for s, i, other in scored if other != label and 30 * -negative_of <= 100 * -s <= 90 * -negative_of]
            result += [(anchor, positive, rank + 1, i, -negative_of, -s) for rank, (s, i) in enumerate(fits[:negatives])]
    return sorted(result)


def embedding_rows(count, size=12):
    draw = random.Random(11)
    rows = [(i, draw.randrange(4), [draw.gauss(0, 0.3) * (1 + i % 5) for _ in range(size)]) for i in range(count)]
    return rows + [(count + i, i % 4, [0.25] * size) for i in range(count // 2)]  # a third of the rows are equal vectors


def test_mined_negatives_equal_scoring_every_row(spark):
    rows = embedding_rows(600)
    rows += [(5000, None, [0.1] * 12), (5010, 1, None), (5020, 1, [None, 0.2]), (5030, 1, [math.nan] * 12), (5040, 2, [math.inf] * 12),
             (None, 1, [0.5] * 12), (5050, 3, []), (5060, 3, [0.0] * 12), (5070, 2, [0.9, 0.8]), (5080, 1, [-0.5] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit("extra"))
    rows = [(i, label, None if v is None else list(v)) for i, label, v, _ in table.collect()]
    got = hard_negatives.mine_negatives(table.repartition(4), anchors=F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == mined_by_scoring(rows, 10)
    assert mined_by_scoring(rows, 10)


def test_anchors_in_turns_give_the_same(spark):
    rows = embedding_rows(200)
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = hard_negatives.mine_negatives(table, anchors=F.col("vec_id") % 10 == 0, at_once=8)
    assert sorted(map(tuple, got.collect())) == mined_by_scoring(rows, 10)
    assert hard_negatives.mine_negatives(table.limit(0), anchors=F.col("vec_id") % 10 == 0).collect() == []


def test_coordinate_ranges_keep_every_result_and_drop_others():
    draw = np.random.default_rng(2)
    vectors = np.floor(256 * draw.normal(size=(4000, 8)) / 3)
    bucket = hard_negatives.LengthBucket(np.arange(4000), np.zeros(4000), vectors)
    dropped = 0
    for anchor in vectors[:50]:
        length = np.linalg.norm(anchor)
        scores = vectors @ anchor
        low = np.sort(scores)[-5]
        feasible = bucket.candidates(anchor / length, length, low)
        assert feasible[scores >= low].all()
        dropped += (~feasible).sum()
    assert dropped > 50 * 4000 // 4
