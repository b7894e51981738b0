import random

import numpy as np

from eventlens.llm import bwt_merge
from eventlens.llm.bwt_merge import remove_repeats, repeated_starts


def brute(rows, length):
    """Removed bytes per row, judging every string of every text."""
    seen, removed = {}, {}
    for doc, text in sorted(rows):
        raw = text.encode()
        own = removed.setdefault(doc, set())
        for i in range(len(raw) - length + 1):
            if seen.setdefault(raw[i:i + length], (doc, i)) != (doc, i):
                own.update(range(i, i + length))
    return {d: (b"".join(t.encode()[i:i + 1] for i in range(len(t.encode())) if i not in removed[d]), len(removed[d])) for d, t in rows}


def test_merged_transforms_find_repeated_strings():
    rng = random.Random(3)
    for length in (10, 20):
        pieces = ["".join(rng.choice("ab") for _ in range(rng.randint(length, 90))).encode() for _ in range(40)]
        ids = np.array([rng.randint(0, 9) for _ in pieces])
        firsts = np.arange(len(pieces)) * 1000
        seen, expected = {}, []
        for doc, start, string in sorted((ids[j], firsts[j] + i, p[i:i + length]) for j, p in enumerate(pieces) for i in range(len(p) - length + 1)):
            if string in seen:
                expected.append((doc, start))
            seen[string] = True
        found = repeated_starts(pieces, ids, firsts, length)
        assert sorted(zip(*(f.tolist() for f in found))) == sorted(expected)


def test_repeats_across_documents(spark, odd_documents):
    rng = random.Random(5)
    sentence = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(n))
    passage, rows = sentence(60), []
    for i in range(60):
        text = sentence(rng.randint(0, 80))
        if i % 3 == 0:
            text += passage[rng.randint(0, 90):rng.randint(150, 400)] + sentence(10)
        if i % 7 == 1:
            text = rows[rng.randrange(len(rows))][1][rng.randint(0, 40):] + text
        rows.append((i + 100, text))
    rows += [(200, "ab" * 300), (201, "x" * 99), (202, "x" * 100), (203, "x" * 230), (204, "b" + "ab" * 200)]
    docs = odd_documents.unionByName(spark.createDataFrame([(i, t, "en", "s", 1, 1, "x", "y") for i, t in rows], odd_documents.schema))
    result = remove_repeats(docs).collect()
    assert len(result) == docs.count()
    distinct = {(r.doc_id or 0, r.text or "") for r in result}
    expected = brute(distinct, 100)
    for row in result:
        kept, removed = expected[row.doc_id or 0]
        assert (bytes(row.kept), row.n_removed) == (kept, removed), row.doc_id
    assert sum(r.n_removed for r in result) > 5000
    assert remove_repeats(docs.limit(0)).count() == 0


def test_passage_in_very_many_documents_is_compared_in_small_blocks(spark, monkeypatch):
    def small_blocks_only(pieces, *rest):
        assert sum(map(len, pieces)) < 100_000
        return repeated_starts(pieces, *rest)

    monkeypatch.setattr(bwt_merge, "repeated_starts", small_blocks_only)
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = letters(300)
    rows = [(i, letters(rng.randint(90, 150)) + passage[rng.randint(0, 3):] + letters(120)) for i in range(1500)]
    expected = brute(rows, 100)
    result = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in result} == expected


def test_narrower_keys_agree_on_equal_strings():
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("ab") for _ in range(n)).encode()
    shared = letters(140)
    texts = [letters(rng.randint(0, 60)) + shared[rng.randint(0, 9):] + letters(rng.randint(0, 60)) for _ in range(40)]
    for width in (18, 5, 2, 1):
        keys, contents = {}, {}
        for text in texts:
            key, first, count = bwt_merge.cut_pieces(np.frombuffer(text, np.uint8), 100)
            pieces = [text[a:a + n + 99] for a, n in zip(first, count)]
            for piece, gram, n in zip(pieces, bwt_merge.gram_places(pieces, key), count):
                starts = []
                for new, content, at, size in bwt_merge.narrower(piece, int(gram), 100, width):
                    starts += range(at, at + size)
                    contents.setdefault(new, set()).add(content)
                    for i in range(at, at + size):
                        assert keys.setdefault(piece[i:i + 100], new) == new
                assert sorted(starts) == list(range(n))
        assert width > 1 or all(len(c) == 1 for c in contents.values())
