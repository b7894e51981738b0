import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlens.llm.harmonic_packing import _batches, cut_lengths, pack_documents
from eventlens.llm.sequence_files import SequenceFile, read_documents, write_sequences
from eventlens.llm.tokens import WordEncoder, default_tokenizer_path, load_tokenizer

TOKENIZER = load_tokenizer(default_tokenizer_path())
WHOLE = Tokenizer.from_str(TOKENIZER)
ENCODER = WordEncoder(TOKENIZER, remembered=50)


def ids_of(text, end):
    return [*WHOLE.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n\t'sΣİ́<|endoftext|>")), max_size=60))
def test_word_by_word_ids_equal_whole_text_ids(text):
    assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == WHOLE.encode(text, add_special_tokens=False).ids


def test_few_words_are_remembered_and_frequent_ones_stay():
    encoder = WordEncoder(TOKENIZER, remembered=50)
    for i in range(500):
        encoder.encode(f"often word{i}")
    assert len(encoder.words) + len(encoder.older_words) <= 54
    assert b"often" in {**encoder.words, **encoder.older_words}


def test_packed_rows_leave_in_small_batches():
    rows = ((1, i, 4096, 4096 * 2000, b"\0" * 16384, 1, i, 0) for i in range(2000))
    assert max(batch.nbytes for batch in _batches(rows)) < 10_000_000


@given(st.integers(1, 40_000))
def test_cut_pieces_nearly_fill_their_share(tokens):
    lengths = cut_lengths(tokens, 4096, 0.02)
    assert sum(lengths) == tokens and min(lengths) > 0
    for length in lengths:
        k = 4096 // length
        assert 4096 - k * length <= 0.02 * 4096 + k


def check_packing(docs, pieces, capacity, end=2):
    expected = sorted((i is not None, i or 0, crc(ids_of(t, end))) for i, t in docs)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    found = []
    for doc_id, own in by_document.items():
        copies = sum(p.start == 0 for p in own)
        own.sort(key=lambda p: p.start)
        ids = b"".join(p.ids for p in own[::copies])
        assert len(ids) == 4 * own[0].doc_tokens
        found += [(doc_id is not None, doc_id or 0, zlib.crc32(ids))] * copies
    assert sorted(found) == expected
    padding = 0
    for members in by_sequence.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= capacity
        padding += 0 if math.log2(end).is_integer() else capacity - end
    return padding / sum(p.length for p in pieces)


def test_packing_holds_every_id_once(spark, odd_documents):
    docs = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    for capacity in (64, 4096):
        check_packing(docs, pack_documents(odd_documents, TOKENIZER, capacity).collect(), capacity)
    assert pack_documents(odd_documents.limit(0), TOKENIZER).count() == 0


def test_packing_pads_little(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert check_packing(rows, pack_documents(docs, TOKENIZER).collect(), 4096) < 0.015


def test_files_hold_every_document_in_order(spark, odd_documents):
    files = write_sequences(odd_documents, TOKENIZER, end_id=1, length=64)
    rows = read_documents(files).orderBy("start").collect()
    docs = sorted((tuple(r) for r in odd_documents.select("doc_id", "text").collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for row, (doc_id, text) in zip(rows, docs, strict=True):
        ids = ids_of(text, 1)
        assert tuple(row) == (doc_id, start, len(ids), crc(ids))
        start += len(ids)
    assert read_documents(write_sequences(odd_documents.limit(0), TOKENIZER, end_id=1)).count() == 0


def test_random_access_is_zero_copy(spark, odd_documents):
    files = write_sequences(odd_documents.coalesce(1), TOKENIZER, end_id=1, length=8).collect()
    total = 0
    for listed in files:
        import pyarrow as pa

        file = SequenceFile(pa.memory_map(listed.path))
        assert len(file) == -(-listed.tokens // 8)
        for i in range(len(file)):
            ids, mask = file[i]
            assert len(ids) == len(mask) == 8 and not ids.flags.owndata
            total += int(mask.sum())
        with pytest.raises(IndexError):
            file[len(file)]
    assert total == sum(f.tokens for f in files)
