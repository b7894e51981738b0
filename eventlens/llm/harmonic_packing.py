"""Pack tokenized documents into training sequences by reciprocal-capacity classes."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import written
from eventlens.llm.tokens import WordEncoder
from eventlens.session import ship_code

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary, class long, sequence_id long, offset long"
COLUMNS = [field.split()[0] for field in PIECE.split(", ")]


def cut_lengths(tokens: int, capacity: int, slack: float) -> list[int]:
    """Piece lengths of a document: full sequences, then pieces that nearly fill a class's share.

    A piece of class k takes up to ``capacity // k`` tokens.  A rest that would
    leave more than ``slack`` of its share empty is cut at the next smaller
    share; what remains is treated the same way.
    """
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        share = capacity // k
        piece = rest if share - rest <= max(1, slack * share) or k >= 32 else capacity // (k + 1)
        lengths.append(piece)
        rest -= piece
    return lengths


def fill_classes(pieces: Iterator[tuple], capacity: int, first_id: int) -> Iterator[tuple]:
    """Close a sequence whenever a class has as many pieces as fit; the rest keeps no sequence."""
    waiting = defaultdict(list)
    for piece in pieces:
        k = capacity // piece[2]
        waiting[k].append(piece)
        if len(waiting[k]) == k:
            yield from place(waiting.pop(k), k, first_id)
            first_id += 1
    for k, rest in waiting.items():
        for piece in rest:
            yield (*piece[:5], k, None, None)


def place(pieces: list[tuple], k: int, sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield (*piece[:5], k, sequence_id, offset)
        offset += piece[2]


def best_fit(pieces: list[tuple], capacity: int, first_id: int) -> Iterator[tuple]:
    """Longest piece first, each into the fullest sequence that still has room."""
    room: list[tuple[int, int]] = []
    bins: list[list[tuple]] = []
    for piece in sorted(pieces, key=lambda p: (-p[2], p[0] is None, p[0] or 0, p[1])):
        at = bisect_left(room, (piece[2], -1))
        left, number = room.pop(at) if at < len(room) else (capacity, len(bins))
        if number == len(bins):
            bins.append([])
        bins[number].append(piece)
        if left > piece[2]:
            insort(room, (left - piece[2], number))
    for number, members in enumerate(bins):
        yield from place(members, 0, first_id + number)


def _batches(rows: Iterator[tuple], size: int = 500) -> Iterator[pa.RecordBatch]:
    """Rows of ``PIECE`` a few at a time, since each may hold a whole sequence's ids."""
    while some := list(islice(rows, size)):
        columns = zip(COLUMNS, zip(*some))
        yield pa.RecordBatch.from_pydict({c: pa.array(v, pa.binary() if c == "ids" else pa.int64()) for c, v in columns})


def _rows(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """Rows as Python values, one at a time, so that a batch of long texts is not held twice."""
    for batch in batches:
        for row in zip(*(batch[c] for c in columns)):
            yield tuple(value.as_py() for value in row)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 2,
                   slack: float = 0.02) -> DataFrame:
    """One row per piece of a document, with the sequence that holds it and its place there.

    Each document is its text's ids plus ``end_id``.  Documents are cut into
    pieces of nearly 1/k of the capacity, and k pieces of class k make a
    sequence.  Every task fills sequences of its own while it reads.  What is
    left, less than k pieces per class and task, is brought together by class
    and filled again; the fewer than k pieces per class that remain then, a
    number that does not depend on the input, are packed by best fit.

    Null or empty text: a document of one token.  Null ``doc_id``: kept.
    Repeated rows: packed each.  Empty table: no rows.  Other columns are not
    carried along.  ``ids`` holds the piece's ids as little-endian unsigned
    32-bit integers.
    """
    ship_code()
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)

        def pieces():
            for doc_id, text in _rows(batches, ["doc_id", "text"]):
                ids = encoder.encode(text) + end
                start = 0
                for length in cut_lengths(len(ids) // 4, capacity, slack):
                    yield doc_id, start, length, len(ids) // 4, ids[4 * start:4 * (start + length)]
                    start += length

        yield from _batches(fill_classes(pieces(), capacity, TaskContext.get().partitionId() << 32))

    def refill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(fill_classes(_rows(batches, COLUMNS[:5]), capacity, (1 << 61) + (TaskContext.get().partitionId() << 32)))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(best_fit(list(_rows(batches, COLUMNS[:5])), capacity, 1 << 62))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    first = written(texts.mapInArrow(encode, PIECE), "packing")
    unfilled = F.col("sequence_id").isNull()
    second = written(first.where(unfilled).repartition("class").mapInArrow(refill, PIECE), "packing-rest")
    last = second.where(unfilled).repartition(1).mapInArrow(finish, PIECE)
    return first.where(~unfilled).unionByName(second.where(~unfilled)).unionByName(last)
